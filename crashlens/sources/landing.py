"""The yearly accident files as their producer publishes them: one ``;``-separated text file per
table and year, under names and with a key column that change from year to year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.lake import path_exists

# names that the accident headers have been published under; the other tables keep theirs
FILE_NAMES: dict[str, tuple[str, ...]] = {
    "caracteristiques": ("caracteristiques-{}.csv", "carcteristiques-{}.csv", "caract-{}.csv"),
}


class FileMissing(FileNotFoundError):
    """No file of a table and year under any of its names."""


def find_file(spark: SparkSession, folder: str, table: str, vintage: int) -> str:
    """The name under which a table's file of one year lies in the folder, by the first that fits."""
    names = [name.format(vintage) for name in FILE_NAMES.get(table, (table + "-{}.csv",))]
    for name in names:
        if path_exists(spark, f"{folder.rstrip('/')}/{name}"):
            return name
    raise FileMissing(f"{table} {vintage}: none of {', '.join(names)} in {folder}")


def read_file(spark: SparkSession, folder: str, name: str, vintage: int) -> DataFrame:
    """The rows of one file, every value as text, with vintage, source_file and line_no.

    Blanks, zeros, quotes, separators and line breaks inside a value stay; an empty value is null.
    Quoted line breaks keep a file in one task, which streams through it, so that line_no follows
    the file's order. Files are read side by side.
    """
    rows = spark.read.csv(f"{folder.rstrip('/')}/{name}", sep=";", header=True, quote='"', escape='"', multiLine=True,
                          encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns],
                       F.lit(vintage).alias("vintage"), F.lit(name).alias("source_file"),
                       (F.monotonically_increasing_id() + 1).alias("line_no"))


def read_files(spark: SparkSession, folder: str, names: dict[int, str]) -> tuple[DataFrame, dict[int, list[str]]]:
    """A table's files of several years by column name, and the columns that each year's file has."""
    files = {vintage: read_file(spark, folder, name, vintage) for vintage, name in names.items()}
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), files.values()),
            {vintage: rows.columns[:-3] for vintage, rows in files.items()})
