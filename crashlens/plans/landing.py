"""Landing a folder of yearly accident files as Bronze tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.operators import clean
from crashlens.plans.medallion import Lake, in_parallel, union_all
from crashlens.sources import lake as lk
from crashlens.sources import landing
from crashlens.sources.tables import run_dir


class Landed(NamedTuple):
    """What a landing found: one row per table, vintage and column; and why vintages stayed out."""
    columns: DataFrame
    missing: dict[int, str]


def land_files(spark: SparkSession, folder: str, vintages: Sequence[int] = presets.VINTAGES,
               lake_dir: str | None = None) -> Landed:
    """Write the yearly files in ``folder`` as text-faithful Bronze tables of a lake.

    A vintage is landed when all its files are there; otherwise ``missing`` names the file and every
    name tried, and the vintage's earlier Bronze rows stay. ``columns`` describes the tables as
    written: table_name, vintage, column_name, source_file, rows, filled (values that aren't null)
    and characters (their total length).
    """
    lake = Lake(lake_dir or run_dir(spark, "lake"))
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    found, missing = {}, {}
    for vintage in vintages:
        try:
            found[vintage] = {t: landing.find_file(spark, folder, t, vintage) for t in presets.ACCIDENT_TABLES}
        except landing.FileMissing as error:
            missing[vintage] = str(error)
    if not found:
        raise landing.FileMissing("; ".join(missing.values()))

    def land(table: str) -> DataFrame:
        names = {vintage: files[table] for vintage, files in found.items()}
        rows, headers = landing.read_files(spark, folder, names)
        lk.write_vintages(clean.to_bronze(rows, stamp), lake.bronze(table))
        return _described(lk.read_layer(spark, lake.bronze(table), list(found)), table, names, headers)

    return Landed(union_all(in_parallel([lambda t=t: land(t) for t in presets.ACCIDENT_TABLES])), missing)


def _described(bronze: DataFrame, table: str, names: dict[int, str], headers: dict[int, list[str]]) -> DataFrame:
    spark = bronze.sparkSession
    columns = [c for c in bronze.columns if c not in clean.PROVENANCE]
    sizes = bronze.groupBy(F.col("_millesime").cast("int").alias("vintage")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.struct(F.count(c).alias("filled"), F.coalesce(
            F.sum(F.char_length(c)), F.lit(0)).alias("characters")).alias(c) for c in columns])
    present = spark.createDataFrame(
        [(vintage, column, names[vintage]) for vintage, header in headers.items()
         for column in dict.fromkeys("Num_Acc" if c in clean.KEY_ALIASES else c for c in header)],
        "vintage int, column_name string, source_file string")
    return (sizes.unpivot(["vintage", "rows"], columns, "column_name", "size").join(present, ["vintage", "column_name"])
            .select(F.lit(table).alias("table_name"), "vintage", "column_name", "source_file", "rows",
                    "size.filled", "size.characters"))
