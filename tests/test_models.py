"""Model families on a planted signal, exact TreeSHAP, top contributions and stream scoring."""

from __future__ import annotations

import itertools
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.models import train as tr
from crashlens.plans import modeling
from crashlens.plans.modeling import top_k


def _cond(t, x, S, node=0):
    if t.left[node] < 0:
        return t.value[node]
    if t.feature[node] in S:
        return _cond(t, x, S, t.left[node] if x[t.feature[node]] <= t.threshold[node] else t.right[node])
    l, r = t.left[node], t.right[node]
    return (t.cover[l] * _cond(t, x, S, l) + t.cover[r] * _cond(t, x, S, r)) / t.cover[node]


def _brute(trees, scales, x, p):
    phi = np.zeros(p)
    for t, s in zip(trees, scales):
        for i in range(p):
            rest = [j for j in range(p) if j != i]
            for k in range(p):
                for S in itertools.combinations(rest, k):
                    w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                    phi[i] += s * w * (_cond(t, x, set(S) | {i}) - _cond(t, x, set(S)))
    return phi


def _planted(spark, n=600, seed=42):
    """Made-up feature rows with a planted signal: severe when the speed limit is high."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        year = 2019 + (i % 5)
        speed = float(rng.choice([30, 50, 80, 90, 110, 130]))
        y = bool(rng.random() < (0.8 if speed >= 90 else 0.15))
        cats = {c: str(int(rng.integers(1, 4))) for c in presets.CATEGORICAL_FEATURES}
        rows.append({"accident_id": f"{i:06d}", "annee": year, **cats, "nb_voies": float(rng.integers(1, 4)),
                     "vitesse_max": speed, "heure": float(rng.integers(0, 24)), "nb_vehicules": float(rng.integers(1, 3)),
                     "mois": float(rng.integers(1, 13)), "agglomeration": bool(rng.random() < .5),
                     **{f: bool(rng.random() < .2) for f in presets.FLAG_FEATURES}, "is_grave": y})
    return spark.createDataFrame(rows)


def test_top_five_by_absolute_value_ties_in_feature_order(spark):
    names = ["a", "b", "c", "d", "e", "f", "g"]
    df = spark.createDataFrame([([0.1, -0.5, 0.5, 0.0, 0.2, -0.3, 0.05],)], "c array<double>")
    top = df.select(top_k(F.col("c"), names)).first()[0]
    assert [(t["feature"], t["contribution"]) for t in top] == [
        ("b", -0.5), ("c", 0.5), ("f", -0.3), ("e", 0.2), ("a", 0.1)]


def _small_draws(family, rng):
    """Draws of a few small trees, so that a search over every family stays short."""
    if family == "logistic":
        return {"C": 10 ** rng.uniform(-3, 2)}
    size = "numTrees" if family == "random_forest" else "maxIter"
    return {size: rng.randrange(2, 4), "maxDepth": rng.randrange(1, 3)}


def test_random_search_covers_every_family(spark, monkeypatch):
    rows = _planted(spark, 300).cache()
    monkeypatch.setattr(modeling, "features", lambda *_: rows)
    monkeypatch.setattr(modeling, "draw_params", _small_draws)
    found = modeling.random_search(spark, "planted", draws=2, folds=1).collect()
    assert sorted((r["family"], r["draw"]) for r in found) == sorted(
        (family, draw) for family in presets.FAMILIES for draw in range(2))
    best = [r for r in found if r["best"]]
    assert sorted(r["family"] for r in best) == sorted(presets.FAMILIES)
    assert all(r["refit_test_ap"] is not None for r in best)


def test_benchmark_fits_the_best_draw_of_a_search_on_training_rows(spark, monkeypatch):
    rows = _planted(spark, 300).cache()
    monkeypatch.setattr(modeling, "features", lambda *_: rows)
    monkeypatch.setattr(modeling.medallion, "gold_lake", lambda *_: None)
    monkeypatch.setattr(modeling, "draw_params", _small_draws)
    families = ("logistic", "boosted_leafwise")
    runs = {r["family"]: r["params"] for r in modeling.benchmark_runs(
        spark, "planted", families=families, draws=3, folds=1).collect()}
    train = rows.where(F.col("annee") <= presets.TRAIN_LAST_VINTAGE)
    for family in families:
        draws = modeling.search(modeling.Folds(train, presets.FEATURE_SETS["enriched"], 1), family, 3, presets.TUNING_TREES)
        assert runs[family] == max(draws, key=lambda r: r["mean_ap"])["params"]


def test_boosting_learns_where_missing_values_go(spark):
    """Made-up rows: accidents without a traffic count are severe, all measured ones are not."""
    rows = _planted(spark, 300).withColumn("tmja", F.when(F.col("nb_vehicules") == 1, F.col("vitesse_max") * 100))
    rows = rows.withColumn("is_grave", F.col("tmja").isNull())
    spec = tr.ModelSpec("boosted_leafwise", ("tmja", "heure"), {"maxIter": 3, "maxDepth": 1, "validationTol": 1e-4})
    scored = tr.predict(tr.fit(spec, rows), spec, rows)
    low, high = (scored.where(F.col("is_grave") == grave).agg(F.min("probability"), F.max("probability")).first()
                 for grave in (False, True))
    assert low[1] < 0.5 < high[0]


def test_forest_training_rows_reach_every_core_in_a_fixed_order(spark):
    count = 3 * tr.COSTLY_ROWS
    rows = spark.range(count).coalesce(1).select(
        F.col("id").cast("string").alias("accident_id"), (F.col("id") % 24).cast("double").alias("heure"),
        (F.col("id") % 3 == 0).alias("is_grave"))
    cores = spark.sparkContext.defaultParallelism
    forest = [tr.prepare(tr.ModelSpec("random_forest", ("heure",)), r).rows for r in (rows, rows.repartition(5))]
    assert [f.rdd.getNumPartitions() for f in forest] == [min(cores, 4)] * 2
    assert forest[0].collect() == forest[1].collect() and forest[0].count() == count
    boosted = tr.prepare(tr.ModelSpec("boosted_leafwise", ("heure",)), rows).rows
    assert boosted.rdd.getNumPartitions() == 1
