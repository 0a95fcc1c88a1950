"""Per-accident rollups of the child tables, the missing-label guard and driver attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.functions.columns import age_band, lenient_int, strip, strip_nonempty
from crashlens.operators import accidents as acc
from crashlens.plans import sqltext as q
from crashlens.sources.tables import read_table


def child_flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles reduced to one row per accident: distinct vehicles and the three type flags."""
    return acc.child_flag_rollup(read_table(spark, data_dir, "vehicules", ["Num_Acc", "num_veh", "catv"]))


CHILD_FLAG_ROLLUP_SQL = f"WITH {q.VEHICLE_FLAGS} SELECT * FROM veh"


def label_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """People reduced to one row per accident: headcount, pedestrian flag, severity label."""
    return acc.label_rollup(read_table(spark, data_dir, "usagers", ["Num_Acc", "catu", "grav"]))


LABEL_ROLLUP_SQL = f"""
SELECT {q.nonempty('Num_Acc')} AS accident_id, count(*) AS nb_usagers,
       coalesce(bool_or({q.as_int('catu')} = 3), false) AS flag_pieton,
       bool_or({q.as_int('grav')} IN (2, 3)) AS is_grave
FROM usagers WHERE {q.nonempty('Num_Acc')} IS NOT NULL GROUP BY 1"""


def label_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header accidents whose label cannot be built: no people rows, or only null grav."""
    carac = read_table(spark, data_dir, "caracteristiques", ["Num_Acc", "Accident_Id", "vintage"])
    people = label_rollup(spark, data_dir).select("accident_id", "is_grave")
    heads = acc.header_accidents(carac)
    marked = people.withColumn("has_people", F.lit(True))
    out = heads.join(marked, "accident_id", "left").where(F.col("is_grave").isNull())
    return out.select("accident_id", "vintage",
                      F.when(F.col("has_people").isNull(), F.lit("no_people"))
                      .otherwise(F.lit("null_label")).alias("reason"))


LABEL_GUARD_SQL = f"""
WITH hdr AS (SELECT {q.HEADER_KEY} AS accident_id, min(vintage) AS vintage FROM caracteristiques
             WHERE {q.HEADER_KEY} IS NOT NULL GROUP BY 1),
  ppl AS (SELECT {q.nonempty('Num_Acc')} AS accident_id, bool_or({q.as_int('grav')} IN (2, 3)) AS is_grave
          FROM usagers WHERE {q.nonempty('Num_Acc')} IS NOT NULL GROUP BY 1)
SELECT h.accident_id, h.vintage,
       CASE WHEN p.accident_id IS NULL THEN 'no_people' ELSE 'null_label' END AS reason
FROM hdr h LEFT JOIN ppl p USING (accident_id) WHERE p.is_grave IS NULL"""


def single_drivers(usagers: DataFrame) -> DataFrame:
    """Accidents with exactly one driver row: that driver's sex code and age band."""
    drivers = usagers.select(
        strip_nonempty("Num_Acc").alias("accident_id"), "vintage",
        strip("catu").alias("catu"), lenient_int("sexe").alias("sexe"),
        lenient_int("an_nais").alias("an_nais")).where(
        F.col("accident_id").isNotNull() & (F.col("catu") == str(presets.DRIVER_CATU)))
    one = drivers.groupBy("accident_id").agg(
        F.count(F.lit(1)).alias("drivers"),
        F.min(F.struct("sexe", "vintage", "an_nais")).alias("d"))
    return one.where(F.col("drivers") == 1).select(
        "accident_id", F.col("d.sexe").cast("tinyint").alias("sexe"),
        age_band(F.col("d.vintage"), F.col("d.an_nais")).alias("tranche_age"))


def single_driver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and age band of the driver for accidents with exactly one driver."""
    return single_drivers(read_table(spark, data_dir, "usagers",
                                     ["Num_Acc", "vintage", "catu", "sexe", "an_nais"]))


def _age_sql(age: str) -> str:
    cases = " ".join(f"WHEN {age} <= {u} THEN '{b}'" for u, b in presets.AGE_BANDS)
    return (f"(CASE WHEN {age} IS NULL OR {age} < 0 OR {age} > {presets.AGE_MAX} THEN "
            f"'{presets.AGE_UNKNOWN}' {cases} ELSE '{presets.AGE_OLDEST_BAND}' END)")


SINGLE_DRIVER_ATTRIBUTES_SQL = f"""
SELECT accident_id, CAST(any_value(sexe) AS TINYINT) AS sexe,
       any_value({_age_sql('vintage - an_nais')}) AS tranche_age
FROM (SELECT {q.nonempty('Num_Acc')} AS accident_id, vintage, {q.as_int('sexe')} AS sexe,
             {q.as_int('an_nais')} AS an_nais
      FROM usagers WHERE {q.nonempty('Num_Acc')} IS NOT NULL AND {q.strip('catu')} = '1')
GROUP BY accident_id HAVING count(*) = 1"""
