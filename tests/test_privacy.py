"""Accidents that stand alone at one level of coarseness only. The rows are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.plans.privacy import cell_sizes


def test_an_accident_can_be_alone_at_one_level_only(spark):
    rows = [(2021, "x1", "x", 1), (2021, "x2", "x", 1), (2021, "x2", "x", 1), (2021, None, "y", 1), (2022, "x1", "x", 1)]
    found = cell_sizes(spark.createDataFrame(rows, "vintage int, town string, area string, day int"), {
        "town": [F.col("town"), F.col("day")], "area": [F.col("area"), F.col("day")]}).collect()
    assert {tuple(r) for r in found} == {("town", 2021, 3, 2, 1, 1 / 3), ("area", 2021, 4, 2, 1, 0.25),
                                         ("town", 2022, 1, 1, 1, 1.0), ("area", 2022, 1, 1, 1, 1.0)}
