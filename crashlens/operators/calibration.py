"""Scores turned into probabilities by isotonic regression."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.sources.tables import checkpointed


def calibration_levels(validation: DataFrame, test: DataFrame, y: str = "y", p: str = "p") -> DataFrame:
    """Levels of the non-decreasing function of the score that fits the validation labels best.

    Rows are counted per distinct score first. Between two validation scores the function keeps the
    lower one's value, below all of them the lowest. Returns per level its calibrated probability, the
    validation scores that have it, and what became of the test rows that it covers.
    """
    def per_score(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col(p).alias("p")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(y) == 1).alias("hits"))

    known = checkpointed(per_score(validation))
    fit = IsotonicRegression(featuresCol="p", labelCol="share", weightCol="n").fit(
        known.select("p", (F.col("hits") / F.col("n")).alias("share"), F.col("n").cast("double").alias("n")))
    steps = sorted(zip(fit.boundaries.toArray(), fit.predictions.toArray()))
    starts = [float(at) for i, (at, value) in enumerate(steps) if i == 0 or value != steps[i - 1][1]]
    place = Bucketizer(inputCol="p", outputCol="step", splits=[-float("inf"), *starts[1:], float("inf")])
    steps_known = place.transform(known).groupBy("step").agg(
        F.min("p").alias("score_from"), F.max("p").alias("score_to"), F.sum("n").alias("rows"), F.sum("hits").alias("hits"))
    # the share from whole counts is exact, so that neighbours of equal share become one level
    shares = steps_known.withColumn("calibrated", F.col("hits") / F.col("rows"))
    tested = place.transform(per_score(test)).groupBy("step").agg(
        F.sum("n").alias("t_rows"), F.sum("hits").alias("t_hits"), F.sum(F.col("p") * F.col("n")).alias("t_score"))
    levels = shares.join(tested, "step", "left").groupBy("calibrated").agg(
        F.min("score_from").alias("score_from"), F.max("score_to").alias("score_to"), F.sum("rows").alias("validation_rows"),
        F.coalesce(F.sum("t_rows"), F.lit(0)).alias("test_rows"), F.sum("t_score").alias("t_score"), F.sum("t_hits").alias("t_hits"))
    order = Window.partitionBy(F.lit(0)).orderBy("calibrated")  # one row per level of the fitted function
    return levels.select(
        F.row_number().over(order).cast("int").alias("level"), "calibrated", "score_from", "score_to", "validation_rows",
        "test_rows", F.try_divide("t_score", "test_rows").alias("mean_score"), F.try_divide("t_hits", "test_rows").alias("observed"))
