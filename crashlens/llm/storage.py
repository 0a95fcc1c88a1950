"""Intermediate tables in the shared folder: computed once, and safe when executors are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.sources.tables import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the session's shared folder and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
