"""Star-schema assembly: one fact row per accident and four dimensions.

Children (vehicles, people) are reduced to one row per accident before joining the header and
the (already deduplicated) road site, so every join is one-to-one on ``Num_Acc``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.functions.columns import any_in, decode, hour_of_hrmn


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural: tuple[str, ...]


DIMENSIONS: tuple[DimensionSpec, ...] = (
    DimensionSpec("gold_dim_date", "date_key", ("annee", "mois", "heure")),
    DimensionSpec("gold_dim_lieu", "lieu_key", (
        "departement", "agglomeration", "intersection", "categorie_route", "regime_circulation",
        "nb_voies", "voie_reservee", "profil_route", "trace_plan", "vitesse_max", "infrastructure",
        "situation")),
    DimensionSpec("gold_dim_conditions", "conditions_key", ("luminosite", "meteo", "etat_surface")),
    DimensionSpec("gold_dim_collision", "collision_key", ("type_collision",)),
)

FACT_COLUMNS = ("accident_id", "_millesime", "nb_vehicules", "nb_usagers", "flag_2roues_motorise",
                "flag_poids_lourd", "flag_velo_edp", "flag_pieton", "is_grave", "date_key",
                "lieu_key", "conditions_key", "collision_key")


# What a fact takes from its accident's road site.
SITE_COLUMNS = ("catr", "circ", "nbv", "vosp", "prof", "plan", "vma", "surf", "infra", "situ")


def vehicle_rollup(vehicules: DataFrame) -> DataFrame:
    return vehicules.groupBy("Num_Acc").agg(
        F.count_distinct(F.struct("num_veh")).alias("nb_vehicules"),
        any_in("catv", presets.TWO_WHEELER_CATV).alias("flag_2roues_motorise"),
        any_in("catv", presets.HEAVY_VEHICLE_CATV).alias("flag_poids_lourd"),
        any_in("catv", presets.BIKE_SCOOTER_CATV).alias("flag_velo_edp"))


def people_rollup(usagers: DataFrame) -> DataFrame:
    return usagers.groupBy("Num_Acc").agg(
        F.count(F.lit(1)).alias("nb_usagers"),
        any_in("catu", [presets.PEDESTRIAN_CATU]).alias("flag_pieton"),
        F.bool_or(F.col("grav").isin(list(presets.SEVERE_GRAV))).alias("is_grave"),
        F.lit(True).alias("__has_people"))


def assemble(carac: DataFrame, lieux: DataFrame, vehicules: DataFrame, usagers: DataFrame) -> DataFrame:
    """Header left-joined to site and child rollups: one wide row per header row.

    Columns keep Silver values; ``label_missing`` marks accidents whose label cannot be built
    and ``valid_date`` whether (an, mois, jour) is a real calendar date.
    """
    site = lieux.select("Num_Acc", *SITE_COLUMNS)
    wide = (carac.join(site, "Num_Acc", "left")
            .join(vehicle_rollup(vehicules), "Num_Acc", "left")
            .join(people_rollup(usagers), "Num_Acc", "left"))
    day = F.try_make_timestamp_ntz(F.col("an"), F.col("mois").cast("int"), F.col("jour").cast("int"),
                                   F.lit(0), F.lit(0), F.lit(0))
    return (wide.withColumn("label_missing", F.col("is_grave").isNull())
            .withColumn("label_reason", F.when(F.col("__has_people").isNull(), F.lit("no_people"))
                        .when(F.col("is_grave").isNull(), F.lit("null_label")))
            .withColumn("valid_date", day.isNotNull()))


def conform(wide: DataFrame) -> DataFrame:
    """Natural dimension values and fact measures with defaults: codes -1, counts 0, flags false.

    ``heure`` and ``departement`` get no default: a null there is an integrity violation.
    """
    def code(c):
        return F.coalesce(F.col(c).cast("smallint"), F.lit(-1).cast("smallint"))

    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))

    return wide.select(
        F.col("Num_Acc").alias("accident_id"),
        F.col("_millesime").cast("smallint").alias("_millesime"),
        F.coalesce(F.col("nb_vehicules"), F.lit(0)).cast("smallint").alias("nb_vehicules"),
        F.coalesce(F.col("nb_usagers"), F.lit(0)).cast("smallint").alias("nb_usagers"),
        flag("flag_2roues_motorise").alias("flag_2roues_motorise"),
        flag("flag_poids_lourd").alias("flag_poids_lourd"),
        flag("flag_velo_edp").alias("flag_velo_edp"),
        flag("flag_pieton").alias("flag_pieton"),
        F.col("is_grave"),
        F.col("an").cast("smallint").alias("annee"), code("mois").alias("mois"),
        hour_of_hrmn(F.col("hrmn")).cast("smallint").alias("heure"),
        F.col("dep").alias("departement"),
        F.coalesce(F.col("agg") == 2, F.lit(False)).alias("agglomeration"),
        code("int").alias("intersection"), code("catr").alias("categorie_route"),
        code("circ").alias("regime_circulation"), code("nbv").alias("nb_voies"),
        code("vosp").alias("voie_reservee"), code("prof").alias("profil_route"),
        code("plan").alias("trace_plan"), code("vma").alias("vitesse_max"),
        code("infra").alias("infrastructure"), code("situ").alias("situation"),
        code("lum").alias("luminosite"), code("atm").alias("meteo"), code("surf").alias("etat_surface"),
        decode(F.col("col").cast("int"), presets.COLLISION_LABELS, presets.COLLISION_UNKNOWN)
        .alias("type_collision"),
    )


def integrity(facts: DataFrame) -> DataFrame:
    """Per vintage: facts, duplicate ids, null heure or departement, ok."""
    dup = facts.groupBy("_millesime", "accident_id").count()
    dups = dup.groupBy("_millesime").agg(
        F.sum(F.when(F.col("count") > 1, F.col("count")).otherwise(0)).alias("duplicate_ids"))
    base = facts.groupBy("_millesime").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("heure").isNull() | F.col("departement").isNull()).alias("null_violations"))
    out = base.join(dups, "_millesime", "left")
    return out.select(F.col("_millesime").cast("int").alias("vintage"), "facts",
                      F.coalesce("duplicate_ids", F.lit(0)).cast("bigint").alias("duplicate_ids"),
                      "null_violations",
                      ((F.coalesce("duplicate_ids", F.lit(0)) == 0) & (F.col("null_violations") == 0))
                      .alias("ok"))
