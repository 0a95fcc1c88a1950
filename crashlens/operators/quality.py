"""Data-quality rules evaluated as one fused aggregate per table, grouped by vintage.

Nulls are ignored by the in-set, between and unique rules, both as failures and in the
denominator; a rule with nothing evaluated passes. Uniqueness needs its own count per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.specs import Rule

VINTAGE = "_millesime"


class QualityGateError(RuntimeError):
    """Raised once, naming every failed rule of every checked table and vintage."""


def _violation(rule: Rule) -> F.Column:
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == "between":
        return c.isNotNull() & ~c.between(rule.low, rule.high)
    raise ValueError(rule.kind)


def run_suite(df: DataFrame, table: str, rules: Sequence[Rule], vintage: str = VINTAGE) -> DataFrame:
    """One row per (table_name, vintage, rule): evaluated, failed, success.

    Rules on absent columns are skipped; an optional rule applies only to vintages where its
    column holds a value.
    """
    rules = [r for r in rules if r.column in df.columns]
    row_rules = [r for r in rules if r.kind != "unique"]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(row_rules):
        evaluated = F.count(F.lit(1)) if r.kind == "not_null" else F.count(r.column)
        aggs += [evaluated.alias(f"__e{i}"), F.count_if(_violation(r)).alias(f"__f{i}"),
                 F.count(r.column).alias(f"__p{i}")]
    per_vintage = df.groupBy(vintage).agg(*aggs)
    entries = [F.struct(F.lit(r.name).alias("rule"), F.col(f"__e{i}").alias("evaluated"),
                        F.col(f"__f{i}").alias("failed"), F.lit(r.mostly).alias("mostly"),
                        F.col(f"__p{i}").alias("present"), F.lit(r.optional).alias("optional"))
               for i, r in enumerate(row_rules)]
    parts = []
    if entries:
        parts.append(per_vintage.select(F.col(vintage).alias("vintage"),
                                        F.explode(F.array(*entries)).alias("e")).select("vintage", "e.*"))
    for r in [r for r in rules if r.kind == "unique"]:
        counts = df.where(F.col(r.column).isNotNull()).groupBy(vintage, r.column).count()
        rows = counts.groupBy(vintage).agg(
            F.sum("count").alias("evaluated"),
            F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("failed"))
        rows = per_vintage.select(vintage).join(rows, vintage, "left").select(
            F.col(vintage).alias("vintage"), F.lit(r.name).alias("rule"),
            F.coalesce("evaluated", F.lit(0)).cast("bigint").alias("evaluated"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            F.lit(r.mostly).alias("mostly"), F.lit(1).cast("bigint").alias("present"),
            F.lit(False).alias("optional"))
        parts.append(rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(~F.col("optional") | (F.col("present") > 0))
    ok = ((F.col("failed") == 0) | (F.col("evaluated") == 0)
          | ((F.col("mostly") < 1.0)
             & ((F.col("evaluated") - F.col("failed")) / F.col("evaluated") >= F.col("mostly"))))
    return out.select(F.lit(table).alias("table_name"), F.col("vintage").cast("int"), "rule",
                      F.col("evaluated").cast("bigint"), F.col("failed").cast("bigint"),
                      ok.alias("success"))


def with_vintage_verdict(report: DataFrame) -> DataFrame:
    """Adds vintage_ok: every rule of every table of the vintage succeeded."""
    verdict = report.groupBy("vintage").agg(F.bool_and("success").alias("vintage_ok"))
    return report.join(verdict, "vintage", "left").select(
        "table_name", "vintage", "rule", "evaluated", "failed", "success", "vintage_ok")


def enforce(report_rows: list) -> None:
    """Raise one error naming every failed rule, after all pairs were checked."""
    failed = [f"{r['table_name']}/{r['vintage']}/{r['rule']}" for r in report_rows if not r["success"]]
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(sorted(failed)))
