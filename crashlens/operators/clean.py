"""Bronze and Silver transformations of the raw accident tables.

Bronze keeps the landed text untouched, harmonizes the accident key and adds provenance.
Silver strips every value, drops blank keys, repairs sentinels, casts leniently, derives age
bands, removes location columns and keeps the first road-site row per accident.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.columns import age_band, strip, stripped_double, stripped_int
from crashlens.operators.accidents import first_rows
from crashlens.specs import SilverSpec

PROVENANCE = ("_millesime", "_source_file", "_line_no", "_ingested_at")
KEY_ALIASES = ("Accident_Id",)


def harmonize_key(df: DataFrame, canonical: str = "Num_Acc",
                  aliases: tuple[str, ...] = KEY_ALIASES) -> DataFrame:
    """Fold the first known alias into the canonical key; the canonical value wins."""
    present = [a for a in aliases if a in df.columns]
    if canonical not in df.columns and not present:
        raise ValueError(f"no accident key among {(canonical,) + aliases}")
    if not present:
        return df
    key = F.col(canonical) if canonical in df.columns else F.lit(None).cast("string")
    out = df.withColumn(canonical, F.coalesce(key, F.col(present[0])))
    return out.drop(*present)


def to_bronze(raw: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Landed text plus provenance: _millesime, _source_file, _line_no, _ingested_at."""
    df = harmonize_key(raw)
    values = [c for c in df.columns if c not in ("vintage", "source_file", "line_no")]
    return df.select(*values,
                     F.col("vintage").cast("int").alias("_millesime"),
                     F.col("source_file").alias("_source_file"),
                     F.col("line_no").cast("bigint").alias("_line_no"),
                     F.lit(ingested_at).cast("timestamp").alias("_ingested_at"))


def silver_key(c: str = "Num_Acc") -> F.Column:
    return F.nullif(strip(c), F.lit(""))


def to_silver(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Typed, pseudonymized Silver rows of one table (blank keys dropped, sites deduplicated)."""
    missing = [c for c in spec.drop if c not in bronze.columns]
    if missing:
        raise ValueError(f"{spec.table}: columns to remove are absent: {missing}")
    values = [c for c in bronze.columns if c not in PROVENANCE]
    # a step of its own: every value is stripped once, however often the expressions below read it
    text = bronze.select(*[strip(c).alias(c) for c in values], *[c for c in PROVENANCE if c in bronze.columns])
    typed = {}
    for c in values:
        s = F.col(c)
        if c in spec.sentinels:
            s = F.when(s.isin(*spec.sentinels[c]), F.lit("-1")).otherwise(s)
        if c in spec.tinyint:
            typed[c] = stripped_int(s, "tinyint")
        elif c in spec.smallint:
            typed[c] = stripped_int(s, "smallint")
        elif c in spec.int_:
            typed[c] = stripped_int(s, "int")
        elif c in spec.double:
            typed[c] = stripped_double(s)
        else:
            typed[c] = s
    if spec.age_band_from:
        typed["tranche_age"] = age_band(F.col("_millesime"), stripped_int(F.col(spec.age_band_from)))
    keep = [c for c in typed if c not in spec.drop]
    df = text.where(F.nullif("Num_Acc", F.lit("")).isNotNull()).select(
        *[typed[c].alias(c) for c in keep], *[c for c in PROVENANCE if c in bronze.columns])
    if spec.first_row_per_key:
        df = first_rows(df, "Num_Acc", ["_line_no", "_source_file"], within=("_millesime",))
    return df
