"""Evaluation operators over scored rows (a label ``y`` in {0, 1} and a score ``p``).

They take any grouping columns, so one job calibrates or reports per split, area or zone in a
single pass. Row-level data is always reduced first (a histogram of 99 threshold cells, counts
per distinct score, four confusion counts), and only the reduced rows meet a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.operators.reshape import attach
from crashlens.sources.tables import checkpointed

GRID = 99  # threshold grid t = k / 100, k = 1..99


def grid_cell(p: F.Column) -> F.Column:
    """Largest k in 0..99 with k / 100 <= p, comparing against ``k / 100`` exactly.

    ``floor(100 * p)`` alone can be one too low or high in floating point, so the candidate
    is corrected by comparing with the grid values themselves.
    """
    k0 = F.floor(p * 100).cast("int")
    k = (F.when((k0 + 1) / F.lit(100.0) <= p, k0 + 1)
         .when(k0 / F.lit(100.0) > p, k0 - 1).otherwise(k0))
    return F.least(F.greatest(k, F.lit(0)), F.lit(GRID))


def grid_counts(scored: DataFrame, group_cols: Sequence[str] = (), y: str = "y", p: str = "p") -> DataFrame:
    """Scored rows counted (``n``) per group, label and cell of the threshold grid.

    ``p`` becomes the cell's lower end, which lies on the same side of every grid threshold as the
    scores it stands for. So the counts answer every threshold and every metric at one, and counts
    of different rows can be added up.
    """
    cell = (grid_cell(F.col(p)) / F.lit(100.0)).alias("p")
    return scored.groupBy(*group_cols, F.col(y).alias("y"), cell).agg(F.count(F.lit(1)).alias("n"))


def _rows(n: str | None, condition: F.Column | None = None) -> F.Column:
    """How many rows meet the condition; with ``n``, each row stands for that many."""
    condition = F.lit(True) if condition is None else condition
    return F.count_if(condition) if n is None else F.coalesce(F.sum(F.when(condition, F.col(n))), F.lit(0))


def calibrate_threshold(scored: DataFrame, group_cols: Sequence[str] = (),
                        target_recall: float = presets.RECALL_TARGET,
                        y: str = "y", p: str = "p", n: str | None = None) -> DataFrame:
    """Largest grid threshold whose recall meets the target, per group.

    A row is predicted positive at t when p >= t. Recall(k) is the share of positives whose
    cell is at least k, a reverse running sum over a 99-cell histogram per group. When no
    grid point meets the target, the smallest point of best recall (0.01) is kept.

    Rows may be counted ones, see ``grid_counts``; ``n`` then names their count.

    Returns group columns, threshold, recall, positives, rows.
    """
    g = list(group_cols)
    totals = scored.groupBy(*g).agg(_rows(n).alias("rows"), _rows(n, F.col(y) == 1).alias("positives"))
    hist = (scored.where(F.col(y) == 1).withColumn("k", grid_cell(F.col(p)))
            .groupBy(*g, "k").agg(_rows(n).alias("cnt")))
    spine = totals.select(*g, "rows", "positives",
                          F.explode(F.sequence(F.lit(1), F.lit(GRID))).alias("k"))
    cells = spine.join(hist, [*g, "k"], "left").fillna(0, ["cnt"])
    w = Window.partitionBy(*g).orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("caught", F.sum("cnt").over(w))
    cells = cells.withColumn(
        "recall", F.when(F.col("positives") > 0, F.col("caught") / F.col("positives")).otherwise(0.0))
    best = cells.groupBy(*g).agg(
        F.coalesce(F.max(F.when(F.col("recall") >= target_recall, F.col("k"))), F.lit(1)).alias("k"))
    chosen = cells.join(best, [*g, "k"], "inner")
    return chosen.select(*g, (F.col("k") / F.lit(100.0)).alias("threshold"), "recall",
                         "positives", "rows")


def confusion(df: DataFrame, group_cols: Sequence[str] = (), y: str = "y",
              pred: str = "pred", n: str | None = None) -> DataFrame:
    """tp, fp, fn, tn per group; ``n`` as in ``calibrate_threshold``."""
    return df.groupBy(*group_cols).agg(
        _rows(n, (F.col(y) == 1) & F.col(pred)).alias("tp"),
        _rows(n, (F.col(y) == 0) & F.col(pred)).alias("fp"),
        _rows(n, (F.col(y) == 1) & ~F.col(pred)).alias("fn"),
        _rows(n, (F.col(y) == 0) & ~F.col(pred)).alias("tn"))


def _div0(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _f1(pr: F.Column, rc: F.Column) -> F.Column:
    return _div0(2 * pr * rc, pr + rc)


def with_rates(conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 from confusion counts; zero denominators give 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (conf.withColumn("n", tp + fp + fn + tn)
            .withColumn("precision1", _div0(tp, tp + fp)).withColumn("recall1", _div0(tp, tp + fn))
            .withColumn("precision0", _div0(tn, tn + fn)).withColumn("recall0", _div0(tn, tn + fp))
            .withColumn("f1_1", _f1(F.col("precision1"), F.col("recall1")))
            .withColumn("f1_0", _f1(F.col("precision0"), F.col("recall0")))
            .withColumn("macro_f1", (F.col("f1_0") + F.col("f1_1")) / 2)
            .withColumn("accuracy", _div0(tp + tn, F.col("n"))))


def classification_report(df: DataFrame, y: str = "y", pred: str = "pred") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg': precision, recall, f1, support."""
    r = with_rates(confusion(df, (), y, pred))
    s1 = F.col("tp") + F.col("fn")
    s0 = F.col("tn") + F.col("fp")
    n = F.col("n")

    def row(label, prec, rec, f1, support):
        return F.struct(F.lit(label).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    def wavg(a, b):
        return _div0(a * s0 + b * s1, n)

    rows = F.array(
        row("0", F.col("precision0"), F.col("recall0"), F.col("f1_0"), s0),
        row("1", F.col("precision1"), F.col("recall1"), F.col("f1_1"), s1),
        row("accuracy", F.col("accuracy"), F.col("accuracy"), F.col("accuracy"), n),
        row("macro avg", (F.col("precision0") + F.col("precision1")) / 2,
            (F.col("recall0") + F.col("recall1")) / 2, F.col("macro_f1"), n),
        row("weighted avg", wavg(F.col("precision0"), F.col("precision1")),
            wavg(F.col("recall0"), F.col("recall1")), wavg(F.col("f1_0"), F.col("f1_1")), n))
    return r.select(F.explode(rows).alias("r")).select("r.*")


def prefix_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[F.Column],
                value_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` per group along a total order.

    Distributed prefix sum: rows are range-partitioned on (group, order), each partition sums
    locally, and the totals of earlier partitions (one row per partition and group, so at most
    partitions x groups rows) are added back. No window ever holds a whole group.
    ``order`` must be a total order (break ties) for the sums to be deterministic.
    """
    g = list(group_cols)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # stored once: the local sums and the partition totals below must see the same partitions
    ranged = checkpointed(df.repartitionByRange(n, *[F.asc(c) for c in g], *order).withColumn(
        "__part", F.spark_partition_id()))
    local_w = (Window.partitionBy("__part", *g).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, 0))
    local = ranged
    for v in value_cols:
        local = local.withColumn(f"__loc_{v}", F.sum(v).over(local_w))
    totals = ranged.groupBy("__part", *g).agg(*[F.sum(v).alias(f"__tot_{v}") for v in value_cols])
    off_w = (Window.partitionBy(*g).orderBy("__part")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("__part", *g, *[F.coalesce(F.sum(f"__tot_{v}").over(off_w), F.lit(0))
                                            .alias(f"__off_{v}") for v in value_cols])
    out = local.join(F.broadcast(offsets), ["__part", *g], "left")
    for v in value_cols:
        out = out.withColumn(f"cum_{v}", F.col(f"__loc_{v}") + F.col(f"__off_{v}"))
    return out.drop("__part", *[f"__loc_{v}" for v in value_cols],
                    *[f"__off_{v}" for v in value_cols])


def average_precision(scored: DataFrame, group_cols: Sequence[str] = (),
                      y: str = "y", p: str = "p") -> DataFrame:
    """Average precision per group: sum over distinct scores (descending) of dR * P.

    Equal scores enter together. Null when a group has no positives.
    """
    g = list(group_cols)
    per_score = scored.groupBy(*g, p).agg(F.count_if(F.col(y) == 1).alias("tp"),
                                          F.count(F.lit(1)).alias("cnt"))
    cum = prefix_sums(per_score, g, [F.desc(p)], ["tp", "cnt"])
    totals = scored.groupBy(*g).agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_if(F.col(y) == 1).alias("positives"))
    terms = cum.groupBy(*g).agg(
        F.sum(F.col("tp") * (F.col("cum_tp") / F.col("cum_cnt"))).alias("__ap_num"))
    joined = totals.join(terms, g, "left") if g else attach(totals, terms)
    return joined.select(
        *g, "rows", "positives",
        F.when(F.col("positives") > 0, F.col("__ap_num") / F.col("positives")).alias("average_precision"))


def group_metrics(df: DataFrame, group_cols: Sequence[str], y: str = "y",
                  pred: str = "pred") -> DataFrame:
    """n, true rate, predicted rate, recall and false-positive rate; zero denominators give null."""
    c = confusion(df, group_cols, y, pred)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return c.select(*group_cols, n.alias("n"),
                    F.try_divide(tp + fn, n).alias("true_rate"),
                    F.try_divide(tp + fp, n).alias("predicted_rate"),
                    F.try_divide(tp, tp + fn).alias("recall"),
                    F.try_divide(fp, fp + tn).alias("fpr"))


FAIRNESS_METRICS = ("true_rate", "predicted_rate", "recall", "fpr")


def max_gap(metrics: DataFrame, dimension_col: str = "dimension",
            metric_cols: Sequence[str] = FAIRNESS_METRICS) -> DataFrame:
    """Max - min of each metric over groups with a value; null with fewer than two values."""
    long = metrics.unpivot([dimension_col], list(metric_cols), "metric", "value")
    return long.groupBy(dimension_col, "metric").agg(
        F.count("value").cast("int").alias("groups"),
        F.when(F.count("value") >= 2, F.max("value") - F.min("value")).alias("gap"))
