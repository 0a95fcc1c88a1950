"""What a new yearly delivery writes differently than the one before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.plans.medallion import union_all
from crashlens.sources.tables import read_table
from crashlens.specs import SILVER_SPECS

PROVENANCE = ("vintage", "source_file", "line_no")


def written_form(value: Column) -> Column:
    """How a text is written: runs of letters become 'a', runs of digits '9', all else stays."""
    return F.regexp_replace(F.regexp_replace(value, r"\p{L}+", "a"), "[0-9]+", "9")


def code_columns(table: str) -> tuple[str, ...]:
    """Columns of whole numbers, whose very text matters: '05' is not '5'."""
    spec = SILVER_SPECS[table]
    return spec.tinyint + spec.smallint + spec.int_


def form_changes(rows: DataFrame, codes: tuple[str, ...]) -> DataFrame:
    """Forms per column that a vintage has and the one before it hasn't ('new'), or the reverse ('gone').

    Forms are counted once per vintage; each count then speaks for its own vintage and for the
    next one, so that one group-by compares every pair of neighbours.
    """
    values = [c for c in rows.columns if c not in PROVENANCE]
    long = rows.select("vintage", *[F.col(c).cast("string").alias(c) for c in values]).unpivot(
        ["vintage"], values, "column_name", "value").where("value <> ''")
    form = F.when(F.col("column_name").isin(list(codes)), F.col("value")).otherwise(written_form(F.col("value")))
    counts = long.groupBy("vintage", "column_name", form.alias("form")).agg(F.count(F.lit(1)).alias("rows"))
    years = Window.partitionBy(F.lit(0)).orderBy("vintage")  # a handful of rows
    known = rows.select("vintage").distinct().select(
        "vintage", F.lag("vintage").over(years).alias("before"), F.lead("vintage").over(years).alias("after"))
    speaks_for = F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("vintage")).alias("vintage"), F.lit("new").alias("change")),
                         F.struct(F.col("after").alias("vintage"), F.lit("gone").alias("change")))
    sides = counts.join(F.broadcast(known), "vintage").select(
        "column_name", "form", "rows", F.explode(speaks_for).alias("side")).where("side.vintage IS NOT NULL")
    return sides.groupBy("side.vintage", "column_name", "form").agg(
        F.count(F.lit(1)).alias("sides"), F.first("side.change").alias("change"), F.first("rows").alias("rows")).where(
        "sides = 1").select("vintage", "column_name", "form", "change", "rows")


def vintage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and vanished codes, paddings, decimal signs, blanks and error texts in each yearly delivery."""
    return union_all([form_changes(read_table(spark, data_dir, t), code_columns(t)).select(
        F.lit(t).alias("table_name"), F.col("vintage").cast("int").alias("vintage"), "column_name", "form", "change", "rows")
        for t in presets.ACCIDENT_TABLES])


def _changes_sql() -> str:
    parts = []
    for t in presets.ACCIDENT_TABLES:
        codes = ", ".join(f"'{c}'" for c in code_columns(t))
        parts.append(f"""SELECT * FROM (WITH
  c AS (SELECT vintage, column_name, form, count(*) AS n FROM (
          SELECT vintage, column_name, CASE WHEN column_name IN ({codes}) THEN value ELSE regexp_replace(
                   regexp_replace(value, '\\p{{L}}+', 'a', 'g'), '[0-9]+', '9', 'g') END AS form
          FROM (UNPIVOT {t} ON COLUMNS(* EXCLUDE (vintage, source_file, line_no)) INTO NAME column_name VALUE value)
          WHERE value <> '') GROUP BY ALL),
  y AS (SELECT vintage, lag(vintage) OVER (ORDER BY vintage) AS before FROM (SELECT DISTINCT vintage FROM {t}))
SELECT '{t}' AS table_name, CAST(y.vintage AS INTEGER) AS vintage, column_name, form, 'new' AS change, n AS rows
FROM c JOIN y USING (vintage) WHERE before IS NOT NULL AND NOT EXISTS (
  FROM c o WHERE o.vintage = before AND o.column_name = c.column_name AND o.form = c.form)
UNION ALL
SELECT '{t}', CAST(y.vintage AS INTEGER), column_name, form, 'gone', n FROM c JOIN y ON c.vintage = before WHERE NOT EXISTS (
  FROM c o WHERE o.vintage = y.vintage AND o.column_name = c.column_name AND o.form = c.form))""")
    return "\nUNION ALL\n".join(parts)


VINTAGE_CHANGES_SQL = _changes_sql()
