"""Threshold calibration, metrics, average precision, fairness gaps, promotion and PSI."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from crashlens.operators import evaluation as ev
from crashlens.operators.calibration import calibration_levels
from crashlens.plans.modeling import choose


def _scored(spark, ys, ps, group=None):
    rows = [(g if group else "all", int(y), float(p)) for y, p, g in zip(ys, ps, group or [None] * len(ys))]
    return spark.createDataFrame(rows, "g string, y int, p double")


def test_threshold_keeps_target_recall(spark):
    s = _scored(spark, [1, 0, 1, 0, 1, 1], [.31, .44, .52, .58, .77, .83])
    r = ev.calibrate_threshold(s, [], 0.7).first()  # three of the four positives reach 0.52
    assert r["threshold"] == pytest.approx(0.52)
    assert r["recall"] == pytest.approx(0.75)


def test_threshold_falls_back_to_first_grid_point(spark):
    s = _scored(spark, [0, 1, 1, 1, 0], [.41, .62, .004, .0, .13])
    r = ev.calibrate_threshold(s, [], 0.95).first()
    assert r["threshold"] == pytest.approx(0.01)
    assert r["recall"] == pytest.approx(1 / 3)


def test_threshold_without_positives(spark):
    r = ev.calibrate_threshold(_scored(spark, [0, 0], [.3, .8]), [], 0.8).first()
    assert (r["threshold"], r["recall"], r["positives"], r["rows"]) == (0.01, 0.0, 0, 2)


def test_grid_cell_on_awkward_points(spark):
    # 0.29, 0.57 and 0.58 are one cell too low with floor(100 p) alone
    df = spark.createDataFrame([(0.29,), (0.57,), (0.58,), (0.005,), (1.0,)], "p double")
    assert [r[0] for r in df.select(ev.grid_cell(F.col("p"))).collect()] == [29, 57, 58, 0, 99]


def _brute_ap(y, p):
    order = sorted(set(p), reverse=True)
    pos = sum(y)
    ap, prev = 0.0, 0.0
    for s in order:
        tp = sum(1 for a, b in zip(y, p) if b >= s and a == 1)
        n = sum(1 for b in p if b >= s)
        rec = tp / pos
        ap += (rec - prev) * tp / n
        prev = rec
    return ap


def test_average_precision_matches_brute_force_and_ignores_partitioning(spark):
    rng = np.random.default_rng(7)
    y = rng.integers(0, 2, 400).tolist()
    p = (np.round(rng.random(400), 2)).tolist()  # many ties
    want = _brute_ap(y, p)
    s = _scored(spark, y, p)
    for parts in (1, 3, 8):
        got = ev.average_precision(s.repartition(parts), []).first()["average_precision"]
        assert got == pytest.approx(want, abs=1e-12)


def test_average_precision_null_without_positives(spark):
    assert ev.average_precision(_scored(spark, [0, 0], [.1, .2]), []).first()["average_precision"] is None


def test_classification_report_rows(spark):
    df = spark.createDataFrame([(1, True), (1, False), (0, True), (0, False), (0, False)], "y int, pred boolean")
    r = {x["label"]: x for x in ev.classification_report(df).collect()}
    assert r["1"]["precision"] == pytest.approx(0.5) and r["1"]["recall"] == pytest.approx(0.5)
    assert r["0"]["recall"] == pytest.approx(2 / 3) and r["0"]["support"] == 3
    assert r["accuracy"]["f1"] == pytest.approx(0.6) and r["accuracy"]["support"] == 5
    assert r["macro avg"]["f1"] == pytest.approx((0.5 + 2 / 3 * 2 * 2 / 3 / (2 / 3 + 2 / 3)) / 2)


def test_fairness_gaps(spark):
    same = spark.createDataFrame([("d", g, y, p) for g in ("a", "b") for y, p in ((1, True), (0, False))],
                                 "dimension string, grp string, y int, pred boolean")
    gaps = {r["metric"]: r["gap"] for r in ev.max_gap(ev.group_metrics(same, ["dimension", "grp"])).collect()}
    assert gaps["recall"] == 0 and gaps["fpr"] == 0
    opposite = spark.createDataFrame(
        [("d", "a", 1, True), ("d", "a", 0, False), ("d", "b", 1, False), ("d", "b", 0, True)],
        "dimension string, grp string, y int, pred boolean")
    gaps = {r["metric"]: r["gap"] for r in ev.max_gap(ev.group_metrics(opposite, ["dimension", "grp"])).collect()}
    assert gaps["recall"] == 1 and gaps["fpr"] == 1
    single = spark.createDataFrame([("d", "a", 1, True)], "dimension string, grp string, y int, pred boolean")
    r = {x["metric"]: x for x in ev.max_gap(ev.group_metrics(single, ["dimension", "grp"])).collect()}
    assert r["recall"]["gap"] is None and r["recall"]["groups"] == 1


def _runs(spark, rows):
    return spark.createDataFrame([(f, "enriched", r, m, "b", "v") for f, r, m in rows],
                                 "family string, feature_set string, test_recall double, "
                                 "test_macro_f1 double, bundle string, version string")


def test_promotion_prefers_f1_among_recall_passers(spark):
    runs = _runs(spark, [("trees", .93, .71), ("bagged", .79, .88), ("linear", .81, .72)])
    r = choose(runs, allowed=("linear", "trees")).first()
    assert (r["family"], r["promotable"], r["reason"]) == ("linear", True, "promotable")


def test_promotion_falls_back_to_recall(spark):
    r = choose(_runs(spark, [("linear", .31, .66), ("trees", .78, .12), ("bagged", .5, .9)])).first()
    assert (r["family"], r["promotable"], r["reason"]) == ("trees", False, "recall_gate")


def test_promotion_blocked_by_family_or_f1(spark):
    r = choose(_runs(spark, [("linear", .97, .64)]), allowed=("trees",)).first()
    assert r["reason"] == "f1_gate"
    r = choose(_runs(spark, [("linear", .88, .91)]), allowed=("trees",)).first()
    assert r["reason"] == "family_not_allowed" and not r["promotable"]


def _psi_numpy(ref, cur):
    lo, hi = min(ref.min(), cur.min()), max(ref.max(), cur.max())
    k = math.ceil(math.log2(len(ref))) + 1
    edges = np.linspace(lo, hi, k + 1)
    r = np.histogram(ref, edges)[0] / len(ref)
    c = np.histogram(cur, edges)[0] / len(cur)
    r = np.where(r == 0, 1e-4, r)
    c = np.where(c == 0, 1e-4, c)
    return float(((c - r) * np.log(c / r)).sum()), k


def test_prefix_sums_cross_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("o"), F.lit(1).alias("v"))
    out = ev.prefix_sums(df, ["g"], [F.asc("o")], ["v"], partitions=5)
    rows = out.select("g", "o", "cum_v").collect()
    for r in rows:
        assert r["cum_v"] == r["o"] // 7 + 1


def test_prefix_sums_number_shuffled_keys_exactly_once(spark):
    n = 20000
    keys = (spark.range(n).select(((F.col("id") * 7919) % n).alias("k"))
            .repartition(16).distinct().withColumn("one", F.lit(1)))
    out = ev.prefix_sums(keys, [], [F.asc("k")], ["one"], partitions=8)
    got = sorted((r["k"], r["cum_one"]) for r in out.collect())
    assert got == [(k, k + 1) for k in range(n)]


def test_grid_counts_answer_every_threshold(spark):
    rng = np.random.default_rng(3)
    scores = [*rng.random(300), 0.0, 1.0, 0.07, 0.29, 0.57, 0.99]  # the last four lie on the grid
    rows = spark.createDataFrame([(int(rng.random() < p), float(p), "ab"[i % 2]) for i, p in enumerate(scores)],
                                 "y int, p double, area string")
    cells = ev.grid_counts(rows, ["area"])
    assert sorted(ev.calibrate_threshold(cells, ["area"], n="n").collect()) == sorted(
        ev.calibrate_threshold(rows, ["area"]).collect())
    for t in (0.01, 0.07, 0.29, 0.57, 0.99):
        counted, plain = (ev.confusion(df.withColumn("pred", F.col("p") >= t), ["area"], n=n)
                          for df, n in ((cells, "n"), (rows, None)))
        assert sorted(counted.collect()) == sorted(plain.collect())


def test_calibration_is_the_best_non_decreasing_fit(spark):
    rng = np.random.default_rng(5)
    rows = [(int(rng.random() < p), float(p)) for p in rng.integers(1, 30, 400) / 32]
    test = [(1, 0.001), (0, 0.5), (1, 0.501), (0, 0.999)]  # below, on, between and above the known scores
    frames = [spark.createDataFrame(r, "y int, p double") for r in (rows, test)]
    scores = sorted({p for _, p in rows})
    mean = {(a, b): np.mean([y for y, p in rows if a <= p <= b]) for a in scores for b in scores if a <= b}
    best = {s: max(min(mean[a, b] for b in scores if b >= s) for a in scores if a <= s) for s in scores}
    levels = [r.asDict() for r in calibration_levels(*frames).orderBy("level").collect()]
    assert [r["level"] for r in levels] == list(range(1, len(levels) + 1))
    assert [r["calibrated"] for r in levels] == pytest.approx(sorted(set(best.values())))
    for r in levels:
        held = [s for s in scores if best[s] == pytest.approx(r["calibrated"], abs=1e-12)]
        assert (r["score_from"], r["score_to"]) == (held[0], held[-1])
        assert r["validation_rows"] == sum(p in held for _, p in rows)
    below = [max([s for s in scores if s <= p], default=scores[0]) for _, p in test]
    assert [r["test_rows"] for r in levels] == [sum(r["score_from"] <= s <= r["score_to"] for s in below) for r in levels]
    assert all((r["observed"] is None) == (r["test_rows"] == 0) for r in levels)
