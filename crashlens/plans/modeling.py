"""Model jobs on the Gold feature table: training, the benchmark runs table, promotion,
hyperparameter search, importances, ablations, drift, and explained batch scoring.

Temporal split: train up to 2021, validation 2022 (thresholds), test 2023 (metrics). No fit
ever sees validation or test rows; search folds expand forward in time within train.
"""

from __future__ import annotations

import json
import os
import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.models import explain as ex
from crashlens.models import train as tr
from crashlens.operators import drift as drift_ops
from crashlens.operators import evaluation as ev
from crashlens.operators.reshape import attach
from crashlens.plans import evaluation as evplans
from crashlens.plans import medallion
from crashlens.plans.enrichment import section_traffic_enrichment
from crashlens.sources.lake import input_version
from crashlens.sources.tables import run_dir

ENRICHED = presets.FEATURE_SETS["enriched"]


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return medallion.gold_feature_table(spark, data_dir)


def split(df: DataFrame, name: str) -> DataFrame:
    if name == "train":
        return df.where(F.col("annee") <= presets.TRAIN_LAST_VINTAGE)
    if name == "validation":
        return df.where(F.col("annee") == presets.VALIDATION_VINTAGE)
    return df.where(F.col("annee") == presets.TEST_VINTAGE)


def scored(model, spec: tr.ModelSpec, rows: DataFrame) -> DataFrame:
    """accident_id, y, p (and other row columns) for the rows."""
    out = tr.predict(model, spec, rows)
    return out.withColumn("y", F.col(presets.LABEL).cast("int")).withColumn("p", F.col("probability"))


_BUNDLES: dict[tuple, str] = {}


def fitted_bundle(spark: SparkSession, data_dir: str, spec: tr.ModelSpec,
                  rows: DataFrame | None = None, tag: str = "gold"):
    """Fit (once per application) on train, calibrate on validation, save; returns bundle, model."""
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir), spec.key(), tag)
    if key in _BUNDLES:
        return tr.load_bundle(spark, _BUNDLES[key])
    data = rows if rows is not None else features(spark, data_dir)
    model = tr.fit(spec, split(data, "train"))
    val = scored(model, spec, split(data, "validation"))
    t = ev.calibrate_threshold(val).first()["threshold"]
    path = os.path.join(run_dir(spark, "models"), f"{spec.family}-{spec.key()}")
    b = tr.save_bundle(spark, model, spec, t, path)
    _BUNDLES[key] = path
    return b, model


def _test_probabilities(spark: SparkSession, data_dir: str, spec: tr.ModelSpec) -> DataFrame:
    b, model = fitted_bundle(spark, data_dir, spec)
    test = split(features(spark, data_dir), "test")
    return tr.predict(model, spec, test).select("accident_id", "probability")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted logistic regression on one-hot features; test-year probabilities."""
    return _test_probabilities(spark, data_dir, tr.ModelSpec("logistic", ENRICHED, {"C": 1.0}))


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted random forest of 300 trees with a fixed seed; test-year probabilities."""
    return _test_probabilities(spark, data_dir, tr.ModelSpec("random_forest", ENRICHED,
                                                             tr.PRESETS["random_forest"]))


BOOSTED_300 = {"maxIter": 300, "stepSize": 0.05, "maxDepth": 5, "minInstancesPerNode": 20}


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, 300 trees at learning rate 0.05, positives weighted by the
    class ratio; test-year probabilities."""
    return _test_probabilities(spark, data_dir, tr.ModelSpec("boosted_leafwise", ENRICHED, BOOSTED_300))


def evaluate_spec(spark: SparkSession, data_dir: str, spec: tr.ModelSpec,
                  rows: DataFrame | None = None, tag: str = "gold") -> dict:
    """Validation threshold and recall; test recall, macro F1, average precision."""
    b, model = fitted_bundle(spark, data_dir, spec, rows, tag)
    data = rows if rows is not None else features(spark, data_dir)
    val = scored(model, spec, split(data, "validation"))
    cal = ev.calibrate_threshold(val).first()
    test = scored(model, spec, split(data, "test")).cache()
    rates = ev.with_rates(ev.confusion(test.withColumn("pred", F.col("p") >= cal["threshold"]))).first()
    ap = ev.average_precision(test).first()
    test.unpersist()
    return {"family": spec.family, "val_threshold": float(cal["threshold"]),
            "val_recall": float(cal["recall"]), "test_recall": float(rates["recall1"]),
            "test_macro_f1": float(rates["macro_f1"]),
            "test_ap": None if ap["average_precision"] is None else float(ap["average_precision"]),
            "test_rows": int(ap["rows"]), "test_positives": int(ap["positives"]),
            "version": b.version, "bundle": b.path, "params": json.dumps(spec.params, sort_keys=True)}


RUNS_SCHEMA = ("family string, feature_set string, val_threshold double, val_recall double, "
               "test_recall double, test_macro_f1 double, test_ap double, test_rows bigint, "
               "test_positives bigint, version string, bundle string, params string")
_RUNS: dict[tuple, str] = {}


def benchmark_runs(spark: SparkSession, data_dir: str, feature_set: str = "enriched",
                   families: Sequence[str] = presets.FAMILIES, draws: int = presets.TUNING_DRAWS,
                   folds: int = presets.TUNING_FOLDS) -> DataFrame:
    """The runs table (written once per application and input) with bundle paths.

    Each family is fitted with the best of a few draws, scored on the latest training rows. The
    wider search is ``random_search``; this one is kept short, as scoring jobs wait for it.
    """
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir), feature_set,
           tuple(families), draws, folds)
    if key not in _RUNS:
        feats = presets.FEATURE_SETS[feature_set]
        # the star schema is built once, then the families fit as concurrent Spark jobs
        medallion.gold_lake(spark, data_dir)
        rows = features(spark, data_dir)
        parts = Folds(rows, feats, folds)
        for family in families:  # encode the folds first: the searches below share them
            parts.prepared(folds - 1, family)
        with ThreadPoolExecutor(max_workers=len(families)) as pool:
            results = list(pool.map(lambda family: evaluate_spec(
                spark, data_dir, tuned_spec(parts, family, draws)), families))
        parts.release()
        runs = []
        for r in results:
            runs.append((r["family"], feature_set, r["val_threshold"], r["val_recall"], r["test_recall"],
                         r["test_macro_f1"], r["test_ap"], r["test_rows"], r["test_positives"],
                         r["version"], r["bundle"], r["params"]))
        path = os.path.join(run_dir(spark, "benchmark"), "runs")
        spark.createDataFrame(runs, RUNS_SCHEMA).write.mode("overwrite").parquet(path)
        _RUNS[key] = path
    return spark.read.parquet(_RUNS[key])


def severity_model_benchmark(spark: SparkSession, data_dir: str, feature_set: str = "enriched") -> DataFrame:
    """One run per family: validation threshold and recall, test recall, macro F1 and AP."""
    return benchmark_runs(spark, data_dir, feature_set).select(
        "family", "feature_set", "val_threshold", "val_recall", "test_recall", "test_macro_f1",
        "test_ap", "test_rows", "test_positives")


def choose(runs: DataFrame, allowed: Sequence[str] = presets.FAMILIES,
           recall_gate: float = presets.RECALL_GATE, f1_gate: float = presets.MACRO_F1_GATE) -> DataFrame:
    """Candidate run and whether it may be promoted, with the reason."""
    ok = F.col("test_recall") >= recall_gate
    ranked = runs.withColumn("__ok", ok).orderBy(
        F.desc("__ok"), F.when(F.col("__ok"), -F.col("test_macro_f1")).otherwise(-F.col("test_recall")),
        F.asc("family")).limit(1)
    allowed_c = F.col("family").isin(list(allowed))
    reason = (F.when(~ok, F.lit("recall_gate")).when(F.col("test_macro_f1") < f1_gate, F.lit("f1_gate"))
              .when(~allowed_c, F.lit("family_not_allowed")).otherwise(F.lit("promotable")))
    return ranked.select("feature_set", "family", "test_recall", "test_macro_f1",
                         (reason == "promotable").alias("promotable"), reason.alias("reason"),
                         "bundle", "version")


def model_promotion(spark: SparkSession, data_dir: str, feature_set: str = "enriched") -> DataFrame:
    """The run to promote among the benchmark runs, whether it may be promoted and why."""
    return choose(benchmark_runs(spark, data_dir, feature_set)).drop("bundle", "version")


def promoted_bundle(spark: SparkSession, data_dir: str, tree_only: bool = False):
    runs = benchmark_runs(spark, data_dir)
    if tree_only:
        runs = runs.where(F.col("family").isin(list(tr.TREE_FAMILIES)))
    row = choose(runs).first()
    return tr.load_bundle(spark, row["bundle"])


# Search spaces per family (integer upper bounds exclusive), drawn with a seeded generator.
def draw_params(family: str, rng: random.Random) -> dict:
    if family == "logistic":
        return {"C": 10 ** rng.uniform(-3, 2)}
    if family == "random_forest":
        return {"numTrees": rng.randrange(100, 400), "maxDepth": rng.randrange(4, 30),
                "minInstancesPerNode": rng.randrange(1, 20),
                "featureSubsetStrategy": rng.choice(["sqrt", "log2", "all"])}
    rate = 10 ** rng.uniform(-2, -0.69897)
    if family == "boosted_leafwise":
        leaves = rng.randrange(15, 127)
        depth = rng.randrange(3, 15)
        return {"maxIter": rng.randrange(100, 500), "stepSize": rate, "validationTol": presets.EARLY_STOP,
                "maxDepth": min(depth, (leaves - 1).bit_length()), "minInstancesPerNode": rng.randrange(5, 100)}
    return {"maxIter": rng.randrange(100, 500), "stepSize": rate, "maxDepth": rng.randrange(3, 12),
            "validationTol": presets.EARLY_STOP,
            "minWeightFractionPerNode": rng.randrange(1, 10) / 1000.0,
            "subsamplingRate": rng.uniform(0.6, 1.0)}


class Folds:
    """Expanding time folds of the training rows, encoded once for all fits that can share them."""

    def __init__(self, rows: DataFrame, feature_list: Sequence[str], folds: int):
        self.features, self.count = tuple(feature_list), folds
        self.rows = split(rows, "train").cache()
        self.roles = evplans.expanding_folds(
            self.rows, [F.asc("annee"), F.asc_nulls_first("mois"), F.asc("accident_id")], folds).cache()
        self.encoded: dict[tuple, tuple[tr.Prepared, DataFrame]] = {}

    def prepared(self, fold: int, family: str) -> tuple[tr.Prepared, DataFrame]:
        """The fold's encoded training rows and its validation rows, ready to be scored."""
        key = (fold, family in tr.BOOSTED)
        if key not in self.encoded:
            spec = tr.ModelSpec(family, self.features)
            part = {role: self.rows.join(self.roles.where((F.col("fold") == fold) & (F.col("role") == role)),
                                         "accident_id", "left_semi") for role in ("train", "valid")}
            data = tr.prepare(spec, part["train"])
            valid = data.encoder.transform(tr.model_frame(part["valid"], spec)).select("features", "label")
            self.encoded[key] = data, valid.coalesce(data.rows.rdd.getNumPartitions()).cache()
        return self.encoded[key]

    def release(self) -> None:
        for data, valid in self.encoded.values():
            data.rows.unpersist()
            valid.unpersist()
        self.roles.unpersist()
        self.rows.unpersist()


def search(folds: Folds, family: str, draws: int = presets.SEARCH_DRAWS, trees: int | None = None,
           seed: int = presets.SEED, parallelism: int = 8) -> list[dict]:
    """Seeded random search scored by mean average precision over expanding time folds.

    Boosting stops by its error on held rows, or, with ``trees``, after that number of trees.
    """
    rng = random.Random(seed)
    params = [draw_params(family, rng) for _ in range(draws)]
    if trees and family in tr.BOOSTED:
        params = [{k: min(v, trees) if k == "maxIter" else v for k, v in p.items() if k != "validationTol"}
                  for p in params]
    data = [folds.prepared(f, family) for f in range(folds.count)]

    def scores(job: tuple[int, int]) -> DataFrame:
        draw, fold = job
        train, valid = data[fold]
        model = tr.fit_prepared(tr.ModelSpec(family, folds.features, params[draw], seed), train).stages[-1]
        return model.transform(valid).select(
            F.lit(draw).alias("draw"), F.lit(fold).alias("fold"), F.col("label").alias("y"),
            vector_to_array("probability")[1].alias("p"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(scores, [(i, f) for i in range(draws) for f in range(folds.count)]))
    found: dict[int, list[float]] = {}
    for r in ev.average_precision(medallion.union_all(parts), ["draw", "fold"]).collect():
        if r["average_precision"] is not None:
            found.setdefault(r["draw"], []).append(r["average_precision"])
    return [{"family": family, "draw": i, "params": json.dumps(params[i], sort_keys=True),
             "mean_ap": sum(found[i]) / len(found[i]) if i in found else None, "folds": len(found.get(i, []))}
            for i in range(draws)]


def best_draw(results: Sequence[dict]) -> dict | None:
    """The draw with the highest mean AP; None if no fold could be scored."""
    return max((r for r in results if r["mean_ap"] is not None), key=lambda r: r["mean_ap"], default=None)


def tuned_spec(folds: Folds, family: str, draws: int = presets.TUNING_DRAWS) -> tr.ModelSpec:
    """The family with the best draw of its search, which reads training rows only."""
    best = best_draw(search(folds, family, draws, presets.TUNING_TREES))
    if best is None:
        raise ValueError(f"no fold of the training years has severe accidents to score {family} on")
    return tr.ModelSpec(family, folds.features, json.loads(best["params"]))


def random_search(spark: SparkSession, data_dir: str, families: Sequence[str] = presets.FAMILIES,
                  draws: int = presets.SEARCH_DRAWS, folds: int = presets.SEARCH_FOLDS) -> DataFrame:
    """Per family, 15 seeded draws scored by mean AP over 3 forward folds, best draw refit on
    all training years; returns every draw with its score and the refit's test AP."""
    rows = features(spark, data_dir)
    parts = Folds(rows, ENRICHED, folds)
    results = []
    for fam in families:
        res = search(parts, fam, draws)
        best = best_draw(res)
        refit_ap = None
        if best is not None:
            spec = tr.ModelSpec(fam, ENRICHED, json.loads(best["params"]))
            model = tr.fit(spec, split(rows, "train"))
            refit_ap = ev.average_precision(scored(model, spec, split(rows, "test"))).first()["average_precision"]
        for r in res:
            results.append((fam, r["draw"], r["params"], r["mean_ap"], r["folds"],
                            best is not None and r["draw"] == best["draw"],
                            refit_ap if best is not None and r["draw"] == best["draw"] else None))
    parts.release()
    return spark.createDataFrame(results, "family string, draw int, params string, mean_ap double, "
                                          "folds int, best boolean, refit_test_ap double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's importances summed back to its 23 source features, ranked."""
    spec = tr.ModelSpec("random_forest", ENRICHED, tr.PRESETS["random_forest"])
    b, model = fitted_bundle(spark, data_dir, spec)
    prepared = PipelineModel(stages=model.stages[:-1]).transform(
        tr.model_frame(split(features(spark, data_dir), "train").limit(1), spec, "__none__"))
    groups = ex.source_groups(model, prepared, spec.features)
    imp = model.stages[-1].featureImportances.toArray()
    vals = [float(sum(imp[i] for i in g)) for g in groups]
    total = sum(vals) or 1.0
    rows = [(f, v / total) for f, v in zip(spec.features, vals)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _fixed_boosted(feature_list: Sequence[str]) -> tr.ModelSpec:
    return tr.ModelSpec("boosted_leafwise", tuple(feature_list), tr.PRESETS["boosted_leafwise"])


def date_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model with and without month and hour; change in recall and macro F1."""
    medallion.gold_lake(spark, data_dir)
    specs = [_fixed_boosted(ENRICHED), _fixed_boosted([f for f in ENRICHED if f not in ("mois", "heure")])]
    # the two fits are independent Spark jobs, run concurrently
    with ThreadPoolExecutor(max_workers=2) as pool:
        with_date, without = pool.map(lambda spec: evaluate_spec(spark, data_dir, spec), specs)
    rows = [("with_date", with_date["val_threshold"], with_date["test_recall"], with_date["test_macro_f1"],
             with_date["test_rows"], None, None),
            ("without_date", without["val_threshold"], without["test_recall"], without["test_macro_f1"],
             without["test_rows"], without["test_recall"] - with_date["test_recall"],
             without["test_macro_f1"] - with_date["test_macro_f1"])]
    return spark.createDataFrame(rows, "feature_set string, threshold double, recall double, "
                                       "macro_f1 double, test_rows bigint, delta_recall double, "
                                       "delta_macro_f1 double")


TRAFFIC = ("tmja", "ratio_pl", "has_traffic")


def traffic_gain_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does section traffic improve recall and macro F1, nationally and on matched accidents?"""
    feats = features(spark, data_dir)
    sec = section_traffic_enrichment(spark, data_dir).select("accident_id", "matched", "tmja", "ratio_pl")
    rows = feats.join(sec, "accident_id", "left").select(
        *feats.columns, F.coalesce("matched", F.lit(False)).alias("matched"),
        F.col("tmja").cast("double").alias("tmja"), "ratio_pl",
        F.col("tmja").isNotNull().cast("double").alias("has_traffic"))
    def study(name: str, flist: Sequence[str]) -> list[tuple]:
        spec = _fixed_boosted(flist)
        b, model = fitted_bundle(spark, data_dir, spec, rows, tag="traffic")
        test = scored(model, spec, split(rows, "test")).withColumn("pred", F.col("p") >= b.threshold)
        both = test.withColumn("slice", F.lit("national")).unionByName(
            test.where("matched").withColumn("slice", F.lit("matched")))
        r = ev.with_rates(ev.confusion(both, ["slice"]))
        return [(name, row["slice"], int(row["n"]), b.threshold, float(row["recall1"]),
                 float(row["macro_f1"])) for row in r.collect()]

    # the two fits are independent Spark jobs, run concurrently
    with ThreadPoolExecutor(max_workers=2) as pool:
        parts = list(pool.map(lambda a: study(*a), (("enriched", ENRICHED),
                                                    ("with_traffic", ENRICHED + TRAFFIC))))
    out = [row for part in parts for row in part]
    return spark.createDataFrame(out, "feature_set string, slice string, n bigint, threshold double, "
                                      "recall double, macro_f1 double")


def area_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global, per-zone, per-area and hierarchical thresholds on the promoted model's scores."""
    b, model = promoted_bundle(spark, data_dir)
    feats = features(spark, data_dir)
    rows = feats.where(F.col("annee").isin(presets.VALIDATION_VINTAGE, presets.TEST_VINTAGE)).withColumn(
        "area", F.col("departement")).withColumn(
        "zone", F.when(F.col("agglomeration"), F.lit(2)).otherwise(F.lit(1)))
    s = scored(model, b.spec, rows).select(
        "y", "p", "area", "zone",
        F.when(F.col("annee") == presets.VALIDATION_VINTAGE, F.lit("validation")).otherwise(F.lit("test"))
        .alias("split"))
    return evplans.compare_policies(s)


def _drift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features(spark, data_dir)
    cats = list(presets.CATEGORICAL_FEATURES) + list(presets.BOOLEAN_FEATURES) + list(presets.FLAG_FEATURES)
    nums = list(presets.NUMERIC_FEATURES)
    ref = drift_ops.long_sample(split(feats, "train"), "reference", cats, nums)
    cur = drift_ops.long_sample(split(feats, "test"), "current", cats, nums)
    res = drift_ops.psi(ref.unionByName(cur))
    return res.select("feature", "kind", "bins", "psi", (F.col("psi") >= presets.PSI_ALERT).alias("drifted"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every enriched-set feature between the training years and the test year."""
    return _drift_features(spark, data_dir)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and the score ranked by PSI, with a retraining recommendation; written."""
    fd = _drift_features(spark, data_dir).select(F.col("feature").alias("name"), "psi")
    sd = evplans.prediction_drift(spark, data_dir).select(F.lit("__score__").alias("name"), "psi")
    allr = fd.unionByName(sd)
    w = Window.orderBy(F.desc("psi"), F.asc("name"))
    ranked = allr.select("name", "psi", F.row_number().over(w).cast("int").alias("rank"),
                         (F.col("psi") >= presets.PSI_ALERT).alias("drifted"))
    retrain = ranked.agg(F.bool_or("drifted").alias("retrain"))
    report = attach(ranked, retrain)
    path = os.path.join(run_dir(spark, "drift_report"), "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _explained(spark: SparkSession, data_dir: str, rows: DataFrame, tree_only: bool,
               key: str = "accident_id"):
    b, model = promoted_bundle(spark, data_dir, tree_only)
    train_rows = split(features(spark, data_dir), "train") if b.family == "logistic" else None
    return b, model, ex.contributions(spark, b, model, rows, key, train_rows)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley contributions of the promoted tree model, per test row and feature."""
    test = split(features(spark, data_dir), "test")
    b, _, c = _explained(spark, data_dir, test, tree_only=True)
    names = F.array(*[F.lit(f) for f in b.features])
    return c.select("accident_id", F.arrays_zip(names.alias("feature"), F.col("contributions").alias("contribution"))
                    .alias("z")).select("accident_id", F.explode("z").alias("e")).select(
        "accident_id", "e.feature", "e.contribution")


def top_k(contribs: F.Column, names: Sequence[str], k: int = 5) -> F.Column:
    """The k contributions of largest absolute value, sign kept; ties in feature-list order."""
    items = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"),
                         contribs.alias("contribution"),
                         F.sequence(F.lit(0), F.lit(len(names) - 1)).alias("pos"))
    ordered = F.array_sort(items, lambda a, b: F.when(F.abs(a.contribution) > F.abs(b.contribution), -1)
                           .when(F.abs(a.contribution) < F.abs(b.contribution), 1)
                           .when(a.pos < b.pos, -1).when(a.pos > b.pos, 1).otherwise(0))
    return F.transform(F.slice(ordered, 1, k), lambda e: F.struct(e.feature.alias("feature"),
                                                                  e.contribution.alias("contribution")))


def top_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each explained test row, its five largest contributions by absolute value."""
    test = split(features(spark, data_dir), "test")
    b, _, c = _explained(spark, data_dir, test, tree_only=True)
    top = c.select("accident_id", F.posexplode(top_k(F.col("contributions"), b.features)).alias("i", "e"))
    return top.select("accident_id", (F.col("i") + 1).cast("int").alias("position"), "e.feature",
                      "e.contribution")


def score_rows(spark: SparkSession, b: tr.Bundle, model: PipelineModel, rows: DataFrame, key: str,
               train_rows: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Probability, decision, threshold, version and top contributions of a loaded bundle, beside
    the key and the ``keep`` columns."""
    out = ex.contributions(spark, b, model, rows, key, train_rows, keep)
    return out.select(
        key, *keep, F.when(F.col("probability") >= b.threshold, F.lit("grave")).otherwise(F.lit("non_grave"))
        .alias("gravite_predite"), F.col("probability").alias("probabilite"),
        F.lit(b.threshold).alias("seuil_decision"), F.lit(b.version).alias("modele_version"),
        top_k(F.col("contributions"), b.features).alias("top_contributions"))


def promoted_for_scoring(spark: SparkSession, data_dir: str):
    """The promoted bundle, its model, and the training rows a linear explanation needs."""
    b, model = promoted_bundle(spark, data_dir)
    train_rows = split(features(spark, data_dir), "train") if b.family == "logistic" else None
    return b, model, train_rows


def score_with_bundle(spark: SparkSession, data_dir: str, rows: DataFrame, key: str) -> DataFrame:
    """Score rows with the promoted bundle, loaded once for the job."""
    b, model, train_rows = promoted_for_scoring(spark, data_dir)
    return score_rows(spark, b, model, rows, key, train_rows)


def batch_score_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test year scored by the promoted bundle with its threshold and five top contributions;
    the scored table is written and read back."""
    test = split(features(spark, data_dir), "test")
    out = score_with_bundle(spark, data_dir, test, "accident_id")
    path = os.path.join(run_dir(spark, "batch_score"), "scored")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def department_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore one fixed accident once per training area value: spread of the score."""
    feats = features(spark, data_dir)
    base = split(feats, "test").orderBy("accident_id").limit(1).drop("departement")
    areas = split(feats, "train").select("departement").distinct()
    variants = attach(areas, base)
    b, model = promoted_bundle(spark, data_dir)
    p = tr.predict(model, b.spec, variants)
    return p.agg(F.count(F.lit(1)).alias("variants"), F.min("probability").alias("min_probability"),
                 F.max("probability").alias("max_probability"),
                 (F.max("probability") - F.min("probability")).alias("spread"),
                 F.count_if(F.col("probability") >= b.threshold).alias("at_or_above"))
