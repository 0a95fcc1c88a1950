"""Accident-level operators over the raw (text) accident tables.

Children (vehicles, people) are reduced to one row per accident *before* any join, so every
join downstream is one-to-one on the accident key and shuffles only reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.functions.columns import any_in, lenient_int, strip, strip_nonempty

SEVERE_TEXT = [str(g) for g in presets.SEVERE_GRAV]


def header_key(df: DataFrame) -> F.Column:
    """Accident key of a header row: Num_Acc, else Accident_Id, stripped; empty is null."""
    cols = df.columns
    key = F.col("Num_Acc")
    if "Accident_Id" in cols:
        key = F.coalesce(F.col("Num_Acc"), F.col("Accident_Id"))
    return strip_nonempty(key)


def header_accidents(carac: DataFrame) -> DataFrame:
    """One row per distinct header key with its (smallest) vintage."""
    return (carac.select(header_key(carac).alias("accident_id"), "vintage")
            .where(F.col("accident_id").isNotNull())
            .groupBy("accident_id").agg(F.min("vintage").alias("vintage")))


def first_rows(df: DataFrame, key: str, order: list[str], within: tuple[str, ...] = ()) -> DataFrame:
    """Keep the first row per key in the given order (the order columns must break ties).

    With ``within``, the first per key and value of these columns. Implemented as a min over a
    struct, which has a partial (map-side) step: a hot key never gathers all its rows in one task.
    """
    others = [c for c in df.columns if c != key and c not in within]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__v_{c}") for c in others])
    best = df.groupBy(key, *within).agg(F.min(packed).alias("__first"))
    return best.select(key, *within, *[F.col(f"__first.__v_{c}").alias(c) for c in others])


def text_labels(usagers: DataFrame) -> DataFrame:
    """Severity label per accident from the stripped ``grav`` text.

    Severe when some grav is '2' or '3'; not severe when some grav is non-null and none is;
    keys whose grav are all null get no row.
    """
    g = strip(F.col("grav"))
    return (usagers.select(strip_nonempty("Num_Acc").alias("accident_id"), g.alias("g"))
            .where(F.col("accident_id").isNotNull())
            .groupBy("accident_id")
            .agg(F.bool_or(F.col("g").isin(SEVERE_TEXT)).alias("is_grave"))
            .where(F.col("is_grave").isNotNull()))


def labelled_accidents(carac: DataFrame, usagers: DataFrame) -> DataFrame:
    """Header accidents that carry a label: accident_id, vintage, is_grave."""
    return header_accidents(carac).join(text_labels(usagers), "accident_id", "inner")


def label_rollup(usagers: DataFrame) -> DataFrame:
    """Per accident: headcount, pedestrian flag and the three-valued severity label."""
    grav = lenient_int("grav")
    return (usagers.where(strip_nonempty("Num_Acc").isNotNull())
            .groupBy(strip_nonempty("Num_Acc").alias("accident_id"))
            .agg(F.count(F.lit(1)).alias("nb_usagers"),
                 any_in(lenient_int("catu"), [presets.PEDESTRIAN_CATU]).alias("flag_pieton"),
                 F.bool_or(grav.isin(list(presets.SEVERE_GRAV))).alias("is_grave")))


def child_flag_rollup(vehicules: DataFrame) -> DataFrame:
    """Per accident: distinct vehicle count (null counts once) and the three vehicle flags."""
    catv = lenient_int("catv")
    return (vehicules.where(strip_nonempty("Num_Acc").isNotNull())
            .groupBy(strip_nonempty("Num_Acc").alias("accident_id"))
            .agg(F.count_distinct(F.struct(strip("num_veh"))).alias("nb_vehicules"),
                 any_in(catv, presets.TWO_WHEELER_CATV).alias("flag_2roues_motorise"),
                 any_in(catv, presets.HEAVY_VEHICLE_CATV).alias("flag_poids_lourd"),
                 any_in(catv, presets.BIKE_SCOOTER_CATV).alias("flag_velo_edp")))


def split_name(vintage: F.Column) -> F.Column:
    """'train' up to the last training vintage, 'validation', 'test'; later years get null."""
    return (F.when(vintage <= presets.TRAIN_LAST_VINTAGE, F.lit("train"))
            .when(vintage == presets.VALIDATION_VINTAGE, F.lit("validation"))
            .when(vintage == presets.TEST_VINTAGE, F.lit("test")))


def first_site_rows(lieux: DataFrame) -> DataFrame:
    """Each accident's road-site row of smallest (vintage, line_no)."""
    keyed = lieux.withColumn("accident_id", strip_nonempty("Num_Acc")).where(
        F.col("accident_id").isNotNull())
    return first_rows(keyed, "accident_id", ["vintage", "line_no", "source_file"])


def first_header_rows(carac: DataFrame) -> DataFrame:
    """Each header key's row of smallest (vintage, line_no)."""
    keyed = carac.withColumn("accident_id", header_key(carac)).where(
        F.col("accident_id").isNotNull())
    return first_rows(keyed, "accident_id", ["line_no", "vintage", "source_file"])


def rank_rows(df: DataFrame, order: list[F.Column], name: str = "rank") -> DataFrame:
    """Global dense ordering for small, already aggregated outputs (tables of a few rows)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
