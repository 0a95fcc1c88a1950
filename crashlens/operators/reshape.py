"""Reshaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def melt(df: DataFrame, ids: list[str], values: list[str], name: str, value: str) -> DataFrame:
    """Wide to long: one row per (id columns, value column), the column name in ``name``."""
    return df.unpivot(ids, values, name, value)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global threshold, a total) to every row.

    An equi-join on a constant key with the one-row side broadcast: no cartesian product.
    """
    from pyspark.sql import functions as F

    key = "__attach"
    return (df.withColumn(key, F.lit(0))
            .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key, "inner").drop(key))
