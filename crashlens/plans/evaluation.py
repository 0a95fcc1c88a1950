"""Threshold, metric, fairness and score-drift jobs on a deterministic accident score.

The score stands in for a model so that every evaluation rule can be checked exactly: for an
accident N with label y, p = ((N mod 600) + 400 y + 0.5) / 1000, which never falls on a 0.01
grid point. The same operators run unchanged on model probabilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.functions.columns import lenient_int, strip, strip_nonempty
from crashlens.operators import accidents as acc
from crashlens.operators import drift as drift_ops
from crashlens.operators import evaluation as ev
from crashlens.operators.calibration import calibration_levels
from crashlens.operators.reshape import attach
from crashlens.plans import sqltext as q
from crashlens.plans.rollups import single_drivers
from crashlens.sources.tables import checkpointed, read_table, run_dir


def scored_accidents(usagers: DataFrame) -> DataFrame:
    """accident_id, vintage, split, y, p for every labelled people key."""
    g = strip("grav")
    lab = (usagers.select(strip_nonempty("Num_Acc").alias("accident_id"), "vintage", g.alias("g"))
           .where(F.col("accident_id").isNotNull())
           .groupBy("accident_id")
           .agg(F.bool_or(F.col("g").isin(acc.SEVERE_TEXT)).alias("sev"),
                F.min("vintage").alias("vintage"))
           .where(F.col("sev").isNotNull()))
    n = F.col("accident_id").try_cast("bigint")
    y = F.col("sev").cast("int")
    return lab.select("accident_id", "vintage", acc.split_name(F.col("vintage")).alias("split"),
                      y.alias("y"), ((F.pmod(n, F.lit(600)) + 400 * y + 0.5) / 1000.0).alias("p"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_accidents(read_table(spark, data_dir, "usagers", ["Num_Acc", "vintage", "grav"]))


SCORED = f"""
  scored AS (SELECT accident_id, vintage, {q.split_case('vintage')} AS split, y,
                    ((TRY_CAST(accident_id AS BIGINT) % 600) + 400 * y + 0.5) / 1000 AS p
             FROM (SELECT {q.nonempty('Num_Acc')} AS accident_id, min(vintage) AS vintage,
                          CAST(bool_or({q.strip('grav')} IN ('2', '3')) AS INTEGER) AS y
                   FROM usagers WHERE {q.nonempty('Num_Acc')} IS NOT NULL GROUP BY 1)
             WHERE y IS NOT NULL)"""


def _calibrate_sql(source: str, group: str, target: float = presets.RECALL_TARGET) -> str:
    """Reference SQL of the threshold rule: brute force over the 99 grid points."""
    gsel = f"{group}, " if group else ""
    return f"""
  SELECT {gsel}threshold, recall, positives, rows FROM (
    SELECT {gsel}t AS threshold, recall, positives, rows,
           row_number() OVER (PARTITION BY {group or 'NULL'}
                              ORDER BY CASE WHEN recall >= {target} THEN 0 ELSE 1 END,
                                       CASE WHEN recall >= {target} THEN -t ELSE t END) AS rn
    FROM (SELECT {gsel}g.t, count(*) FILTER (WHERE s.y = 1) AS positives, count(*) AS rows,
                 coalesce((count(*) FILTER (WHERE s.y = 1 AND s.p >= g.t))
                          / nullif(count(*) FILTER (WHERE s.y = 1), 0), 0) AS recall
          FROM {source} s CROSS JOIN (SELECT k / 100 AS t FROM range(1, 100) r(k)) g
          GROUP BY {gsel}g.t)) WHERE rn = 1"""


def calibrate_threshold(spark: SparkSession, data_dir: str,
                        target_recall: float = presets.RECALL_TARGET) -> DataFrame:
    """Recall-targeted threshold on the 0.01 grid, per data split."""
    s = _scored(spark, data_dir).where(F.col("split").isNotNull())
    return ev.calibrate_threshold(s, ["split"], target_recall)


CALIBRATE_THRESHOLD_SQL = f"""WITH {SCORED}
{_calibrate_sql("(SELECT * FROM scored WHERE split IS NOT NULL)", "split")}"""


def classification_report(spark: SparkSession, data_dir: str,
                          threshold: float = presets.DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support of thresholded test predictions."""
    test = _scored(spark, data_dir).where(F.col("split") == "test")
    return ev.classification_report(test.withColumn("pred", F.col("p") >= threshold))


CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED},
  c AS (SELECT count(*) FILTER (WHERE y = 1 AND p >= 0.47) AS tp,
               count(*) FILTER (WHERE y = 0 AND p >= 0.47) AS fp,
               count(*) FILTER (WHERE y = 1 AND p < 0.47) AS fn,
               count(*) FILTER (WHERE y = 0 AND p < 0.47) AS tn
        FROM scored WHERE split = 'test'),
  r AS (SELECT *, tp + fp + fn + tn AS n,
          coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
          coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0
        FROM c),
  f AS (SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
               coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
               coalesce((tp + tn) / nullif(n, 0), 0) AS acc FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * (tn + fp) + p1 * (tp + fn)) / nullif(n, 0), 0),
  coalesce((r0 * (tn + fp) + r1 * (tp + fn)) / nullif(n, 0), 0),
  coalesce((f0 * (tn + fp) + f1 * (tp + fn)) / nullif(n, 0), 0), n FROM f"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the scores per data split."""
    s = _scored(spark, data_dir).where(F.col("split").isNotNull())
    return ev.average_precision(s, ["split"])


AVERAGE_PRECISION_SQL = f"""WITH {SCORED},
  d AS (SELECT split, p, count(*) FILTER (WHERE y = 1) AS tp, count(*) AS cnt
        FROM scored WHERE split IS NOT NULL GROUP BY split, p),
  c AS (SELECT split, p, tp, sum(tp) OVER w AS ctp, sum(cnt) OVER w AS ccnt FROM d
        WINDOW w AS (PARTITION BY split ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
  t AS (SELECT split, count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives
        FROM scored WHERE split IS NOT NULL GROUP BY split)
SELECT t.split, t.rows, t.positives,
       CASE WHEN t.positives > 0 THEN (SELECT sum(tp * ctp / ccnt) FROM c WHERE c.split = t.split)
            / t.positives END AS average_precision
FROM t"""


def _with_area_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test scored accidents with their header area and built-up zone."""
    carac = read_table(spark, data_dir, "caracteristiques",
                       ["Num_Acc", "Accident_Id", "vintage", "line_no", "source_file", "dep", "agg"])
    heads = acc.first_header_rows(carac).select(
        "accident_id", strip_nonempty("dep").alias("area"),
        F.when(lenient_int("agg").isin(1, 2), lenient_int("agg")).alias("zone"))
    s = _scored(spark, data_dir).where(F.col("split").isin("validation", "test"))
    return s.join(heads, "accident_id", "inner").where(F.col("area").isNotNull())


AREA_ZONE = f"""{SCORED},
  heads AS (SELECT accident_id, area, zone FROM (
      SELECT {q.HEADER_KEY} AS accident_id, {q.nonempty('dep')} AS area,
             CASE WHEN {q.as_int('agg')} IN (1, 2) THEN {q.as_int('agg')} END AS zone,
             row_number() OVER (PARTITION BY {q.HEADER_KEY} ORDER BY line_no, vintage, source_file) AS rn
      FROM caracteristiques WHERE {q.HEADER_KEY} IS NOT NULL) WHERE rn = 1),
  az AS (SELECT s.*, h.area, h.zone FROM scored s JOIN heads h USING (accident_id)
         WHERE s.split IN ('validation', 'test') AND h.area IS NOT NULL),
  val AS (SELECT * FROM az WHERE split = 'validation')"""


def policy_counts(rows: DataFrame) -> DataFrame:
    """All that threshold policies need to know of scored rows: counts per split, area, zone, label
    and grid cell. They are stored, so the rows are scored once however many policies are compared."""
    return checkpointed(ev.grid_counts(rows, ["split", "area", "zone"]))


def area_thresholds(cells: DataFrame, min_positives: int = presets.MIN_GROUP_POSITIVES,
                    target: float = presets.RECALL_TARGET) -> DataFrame:
    """area, val_positives, threshold, source ('area' or 'global') for areas in ``policy_counts``."""
    val = cells.where(F.col("split") == "validation")
    glob = ev.calibrate_threshold(val, [], target, n="n").select(F.col("threshold").alias("global_t"))
    per = ev.calibrate_threshold(val, ["area"], target, n="n").select(
        "area", F.col("threshold").alias("area_t"), F.col("positives").alias("val_positives"))
    areas = cells.select("area").distinct()
    out = attach(areas.join(per, "area", "left"), glob)
    use_area = F.coalesce(F.col("val_positives"), F.lit(0)) >= min_positives
    return out.select("area", F.coalesce(F.col("val_positives"), F.lit(0)).alias("val_positives"),
                      F.when(use_area, F.col("area_t")).otherwise(F.col("global_t")).alias("threshold"),
                      F.when(use_area, F.lit("area")).otherwise(F.lit("global")).alias("source"))


def group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area thresholds on validation, global threshold for areas with few positives."""
    return area_thresholds(policy_counts(_with_area_zone(spark, data_dir)))


GROUP_THRESHOLDS_SQL = f"""WITH {AREA_ZONE},
  g AS ({_calibrate_sql('val', '')}),
  a AS ({_calibrate_sql('val', 'area')}),
  areas AS (SELECT DISTINCT area FROM az)
SELECT areas.area, coalesce(a.positives, 0) AS val_positives,
       CASE WHEN coalesce(a.positives, 0) >= 30 THEN a.threshold ELSE g.threshold END AS threshold,
       CASE WHEN coalesce(a.positives, 0) >= 30 THEN 'area' ELSE 'global' END AS source
FROM areas LEFT JOIN a USING (area) CROSS JOIN g"""


def hierarchy(cells: DataFrame, min_positives: int = presets.MIN_GROUP_POSITIVES,
              target: float = presets.RECALL_TARGET) -> DataFrame:
    """area, threshold, level ('area', 'zone', 'global') and dominant_zone for areas in ``policy_counts``."""
    val = cells.where(F.col("split") == "validation")
    glob = ev.calibrate_threshold(val, [], target, n="n").select(F.col("threshold").alias("global_t"))
    zone_t = ev.calibrate_threshold(val.where(F.col("zone").isNotNull()), ["zone"], target, n="n").select(
        F.col("zone").alias("dominant_zone"), F.col("threshold").alias("zone_t"))
    per = ev.calibrate_threshold(val, ["area"], target, n="n").select(
        "area", F.col("threshold").alias("area_t"), F.col("positives").alias("val_positives"))
    zc = (val.where(F.col("zone").isNotNull()).groupBy("area", "zone").agg(F.sum("n").alias("count"))
          .groupBy("area").agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("zone")))
                               .alias("m"))
          .select("area", F.col("m.zone").alias("dominant_zone")))
    areas = cells.select("area").distinct()
    out = attach(areas.join(per, "area", "left").join(zc, "area", "left")
                 .join(F.broadcast(zone_t), "dominant_zone", "left"), glob)
    use_area = F.coalesce(F.col("val_positives"), F.lit(0)) >= min_positives
    use_zone = F.col("zone_t").isNotNull()
    return out.select(
        "area",
        F.when(use_area, F.col("area_t")).when(use_zone, F.col("zone_t"))
        .otherwise(F.col("global_t")).alias("threshold"),
        F.when(use_area, F.lit("area")).when(use_zone, F.lit("zone")).otherwise(F.lit("global"))
        .alias("level"),
        F.col("dominant_zone").cast("int").alias("dominant_zone"))


def hierarchical_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-area thresholds falling back to the dominant zone's, then to the global one."""
    return hierarchy(policy_counts(_with_area_zone(spark, data_dir)))


HIERARCHICAL_THRESHOLDS_SQL = f"""WITH {AREA_ZONE},
  g AS ({_calibrate_sql('val', '')}),
  z AS ({_calibrate_sql('(SELECT * FROM val WHERE zone IS NOT NULL)', 'zone')}),
  a AS ({_calibrate_sql('val', 'area')}),
  dz AS (SELECT area, zone AS dominant_zone FROM (
           SELECT area, zone, row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, zone) AS rn
           FROM val WHERE zone IS NOT NULL GROUP BY area, zone) WHERE rn = 1),
  areas AS (SELECT DISTINCT area FROM az)
SELECT areas.area,
  CASE WHEN coalesce(a.positives, 0) >= 30 THEN a.threshold
       WHEN z.threshold IS NOT NULL THEN z.threshold ELSE g.threshold END AS threshold,
  CASE WHEN coalesce(a.positives, 0) >= 30 THEN 'area'
       WHEN z.threshold IS NOT NULL THEN 'zone' ELSE 'global' END AS level,
  CAST(dz.dominant_zone AS INTEGER) AS dominant_zone
FROM areas LEFT JOIN a USING (area) LEFT JOIN dz USING (area)
LEFT JOIN z ON z.zone = dz.dominant_zone CROSS JOIN g"""


def compare_policies(rows: DataFrame, paris_area: str = "75") -> DataFrame:
    """Recall and macro F1 on test rows for the four threshold policies, national and Paris."""
    cells = policy_counts(rows)
    val = cells.where(F.col("split") == "validation")
    glob = ev.calibrate_threshold(val, [], n="n").select(F.col("threshold").alias("t_global"))
    zone_t = ev.calibrate_threshold(val.where(F.col("zone").isNotNull()), ["zone"], n="n").select(
        "zone", F.col("threshold").alias("t_zone_own"))
    area_t = area_thresholds(cells).select("area", F.col("threshold").alias("t_area"))
    hier_t = hierarchy(cells).select("area", F.col("threshold").alias("t_hier"))
    test = (attach(cells.where(F.col("split") == "test"), glob)
            .join(F.broadcast(zone_t), "zone", "left")
            .join(area_t, "area", "left").join(hier_t, "area", "left"))
    pol = test.select(
        "y", "p", "n", "area",
        F.col("t_global").alias("global"),
        F.coalesce("t_zone_own", "t_global").alias("zone"),
        F.coalesce("t_area", "t_global").alias("area_t"),
        F.coalesce("t_hier", "t_global").alias("hierarchical"))
    long = pol.unpivot(["y", "p", "n", "area"], ["global", "zone", "area_t", "hierarchical"],
                       "policy", "t").withColumn(
        "policy", F.when(F.col("policy") == "area_t", F.lit("area")).otherwise(F.col("policy")))
    long = long.withColumn("pred", F.col("p") >= F.col("t"))
    sliced = long.withColumn("slice", F.lit("national")).unionByName(
        long.where(F.col("area") == paris_area).withColumn("slice", F.lit("paris")))
    r = ev.with_rates(ev.confusion(sliced, ["policy", "slice"], n="n"))
    return r.select("policy", "slice", "n", F.col("recall1").alias("recall"), "macro_f1")


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year recall and macro F1 of global, zone, area and hierarchical thresholds."""
    return compare_policies(_with_area_zone(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores as probabilities, fitted on the validation year and checked on the test year."""
    rows = _scored(spark, data_dir)
    return calibration_levels(*[rows.where(F.col("split") == s) for s in ("validation", "test")])


def _test_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    usagers = read_table(spark, data_dir, "usagers",
                         ["Num_Acc", "vintage", "grav", "catu", "sexe", "an_nais"])
    test = scored_accidents(usagers).where(F.col("split") == "test")
    return test.join(single_drivers(usagers), "accident_id", "inner").withColumn(
        "pred", F.col("p") >= presets.DEFAULT_THRESHOLD)


def _fairness_long(df: DataFrame) -> DataFrame:
    sex = F.create_map(*[x for k, v in presets.SEX_LABELS.items() for x in (F.lit(k), F.lit(v))])
    both = df.select("y", "pred", F.try_element_at(sex, F.col("sexe").cast("int")).alias("sexe"),
                     F.when(F.col("tranche_age").isin(list(presets.KNOWN_AGE_BANDS)),
                            F.col("tranche_age")).alias("tranche_age"))
    return both.unpivot(["y", "pred"], ["sexe", "tranche_age"], "dimension", "grp").where(
        F.col("grp").isNotNull())


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver-sex and age-band group: base rate, prediction rate, recall and FPR."""
    return ev.group_metrics(_fairness_long(_test_with_drivers(spark, data_dir)), ["dimension", "grp"])


def max_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest between-group difference of each fairness metric per dimension."""
    return ev.max_gap(group_metrics(spark, data_dir))


def fairness_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recall and FPR gaps by driver sex and age band on single-driver test accidents.

    The report is written as a table and read back; it reports and does not decide.
    """
    rows = _test_with_drivers(spark, data_dir)
    long = _fairness_long(rows)
    gaps = ev.max_gap(ev.group_metrics(long, ["dimension", "grp"]))
    wide = gaps.groupBy("dimension").agg(
        F.max(F.when(F.col("metric") == "recall", F.col("gap"))).alias("recall_gap"),
        F.max(F.when(F.col("metric") == "fpr", F.col("gap"))).alias("fpr_gap"))
    audited = long.groupBy("dimension").agg(F.count(F.lit(1)).alias("audited"))
    single = rows.agg(F.count(F.lit(1)).alias("single_driver"))
    dims = spark.createDataFrame([("sexe",), ("tranche_age",)], "dimension string")
    report = (attach(dims.join(audited, "dimension", "left"), single)
              .join(wide, "dimension", "left")
              .select("dimension", F.coalesce("audited", F.lit(0)).cast("bigint").alias("audited"),
                      "single_driver", "recall_gap", "fpr_gap"))
    path = out_dir or run_dir(spark, "fairness_audit")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights and the positive-class multiplier on the training split."""
    train = _scored(spark, data_dir).where(F.col("split") == "train")
    counts = train.groupBy().agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col("y") == 0).alias("neg"),
                                 F.count_if(F.col("y") == 1).alias("pos"))
    rows = counts.select("n", "neg", "pos", F.explode(F.array(F.lit(0), F.lit(1))).alias("class"))
    n_c = F.when(F.col("class") == 0, F.col("neg")).otherwise(F.col("pos"))
    return rows.select(
        F.col("class").cast("int").alias("class"), n_c.alias("rows"),
        F.when(n_c > 0, F.col("n") / (2 * n_c)).alias("balanced_weight"),
        F.when(n_c > 0, F.when(F.col("class") == 0, F.lit(1.0))
               .otherwise(F.try_divide(F.col("neg"), F.col("pos")))).alias("boost_weight"))


CLASS_WEIGHTS_SQL = f"""WITH {SCORED},
  c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 0) AS neg, count(*) FILTER (WHERE y = 1) AS pos
        FROM scored WHERE split = 'train')
SELECT 0 AS class, neg AS rows, CASE WHEN neg > 0 THEN n / (2 * neg) END AS balanced_weight,
       CASE WHEN neg > 0 THEN 1.0 END AS boost_weight FROM c
UNION ALL
SELECT 1, pos, CASE WHEN pos > 0 THEN n / (2 * pos) END, CASE WHEN pos > 0 THEN neg / pos END FROM c"""


def expanding_folds(rows: DataFrame, order: list[F.Column], k: int = presets.SEARCH_FOLDS,
                    key: str = "accident_id") -> DataFrame:
    """Expanding-window folds by row position in a total order.

    With n rows and s = floor(n / (k + 1)), fold i trains on the first n - (k - i) s rows and
    validates on the next s. Positions come from a distributed prefix sum, not a global window.
    Returns key, fold, role ('train' or 'valid').
    """
    ranked = ev.prefix_sums(rows.withColumn("__one", F.lit(1)), [], order, ["__one"])
    n = rows.agg(F.count(F.lit(1)).alias("__n"))
    pos = attach(ranked, n).select(key, F.col("cum___one").alias("pos"), "__n")
    s = F.floor(F.col("__n") / (k + 1))
    folds = pos.select(key, "pos", s.alias("s"), "__n",
                       F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    cut = F.col("__n") - (k - F.col("fold")) * F.col("s")
    role = (F.when(F.col("pos") <= cut, F.lit("train"))
            .when(F.col("pos") <= cut + F.col("s"), F.lit("valid")))
    return folds.select(key, F.col("fold").cast("int").alias("fold"), role.alias("role")).where(
        F.col("role").isNotNull())


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding folds over the training split in (vintage, month, accident) order."""
    train = _scored(spark, data_dir).where(F.col("split") == "train")
    carac = read_table(spark, data_dir, "caracteristiques",
                       ["Num_Acc", "Accident_Id", "vintage", "line_no", "source_file", "mois"])
    months = acc.first_header_rows(carac).select("accident_id", lenient_int("mois").alias("month"))
    rows = train.join(months, "accident_id", "left")
    return expanding_folds(rows, [F.asc("vintage"), F.asc_nulls_first("month"), F.asc("accident_id")])


TIME_SERIES_FOLDS_SQL = f"""WITH {SCORED},
  m AS (SELECT accident_id, month FROM (
          SELECT {q.HEADER_KEY} AS accident_id, {q.as_int('mois')} AS month,
                 row_number() OVER (PARTITION BY {q.HEADER_KEY} ORDER BY line_no, vintage, source_file) AS rn
          FROM caracteristiques WHERE {q.HEADER_KEY} IS NOT NULL) WHERE rn = 1),
  r AS (SELECT s.accident_id, row_number() OVER (ORDER BY s.vintage, m.month NULLS FIRST, s.accident_id) AS pos,
               count(*) OVER () AS n
        FROM scored s LEFT JOIN m USING (accident_id) WHERE s.split = 'train'),
  f AS (SELECT accident_id, pos, n, n // 4 AS s, fold FROM r CROSS JOIN range(0, 3) t(fold))
SELECT accident_id, CAST(fold AS INTEGER) AS fold,
       CASE WHEN pos <= n - (3 - fold) * s THEN 'train' ELSE 'valid' END AS role
FROM f WHERE pos <= n - (3 - fold) * s + s"""


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of scores between the validation year and the test year."""
    s = _scored(spark, data_dir)
    ref = s.where(F.col("split") == "validation").select("p")
    cur = s.where(F.col("split") == "test").select("p")
    long = drift_ops.long_sample(ref, "reference", [], ["p"]).unionByName(
        drift_ops.long_sample(cur, "current", [], ["p"]))
    res = drift_ops.psi(long)
    counts = s.agg(F.count_if(F.col("split") == "validation").alias("reference_rows"),
                   F.count_if(F.col("split") == "test").alias("current_rows"))
    return attach(res, counts).select(
        "reference_rows", "current_rows", "bins", "psi",
        (F.col("psi") >= presets.PSI_ALERT).alias("drifted"))
