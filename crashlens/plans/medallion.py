"""The accident lake: raw files to Bronze, Silver, a quality gate and the Gold star schema.

Every layer is written partitioned by vintage under a lake folder, so a rerun replaces only the
vintages it processes and each layer cuts the lineage of the next. A vintage that fails the
gate, the label check or the integrity checks never reaches Gold and never blocks the others.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.operators import clean, quality, star
from crashlens.operators.accidents import first_rows
from crashlens.sources import lake as lk
from crashlens.sources.tables import read_table, run_dir
from crashlens.specs import QUALITY_SUITES, SILVER_SPECS


@dataclass(frozen=True)
class Lake:
    root: str

    def bronze(self, table: str) -> str:
        return os.path.join(self.root, "bronze", table)

    def silver(self, table: str) -> str:
        return os.path.join(self.root, "silver", table)

    def gold(self, table: str) -> str:
        return os.path.join(self.root, "gold", table)

    def report(self, name: str) -> str:
        return os.path.join(self.root, "reports", name)

    def staging(self, name: str) -> str:
        return os.path.join(self.root, "staging", name)


class VintageMissing(ValueError):
    """A requested vintage has no rows for a table."""


def _lake(spark: SparkSession, lake_dir: str | None, job: str) -> Lake:
    return Lake(lake_dir or run_dir(spark, job))


def bronze_ingest(spark: SparkSession, data_dir: str,
                  vintages: Sequence[int] = presets.VINTAGES, lake_dir: str | None = None,
                  ingested_at: dt.datetime | None = None) -> DataFrame:
    """Land the four accident tables as Bronze, one partition per vintage.

    Returns table_name, vintage, source_file, rows (Bronze rows written per table and vintage).
    """
    lake = _lake(spark, lake_dir, "lake")
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    bronze = {t: clean.to_bronze(read_table(spark, data_dir, t).where(F.col("vintage").isin(list(vintages))),
                                 stamp) for t in presets.ACCIDENT_TABLES}
    counts = union_all([b.groupBy("_millesime").agg(F.count(F.lit(1)).alias("rows"),
                                                   F.min("_source_file").alias("source_file"))
                        .withColumn("table_name", F.lit(t)) for t, b in bronze.items()]).collect()
    found = {(r["table_name"], r["_millesime"]): r for r in counts}
    missing = [(t, v) for t in presets.ACCIDENT_TABLES for v in vintages if (t, v) not in found]
    if missing:
        raise VintageMissing(f"no rows for (table, vintage) pairs {missing}")
    in_parallel([lambda t=t, b=b: lk.write_vintages(b, lake.bronze(t)) for t, b in bronze.items()])
    reports = [(t, int(v), found[(t, v)]["source_file"], int(found[(t, v)]["rows"]))
               for t in presets.ACCIDENT_TABLES for v in vintages]
    return spark.createDataFrame(reports, "table_name string, vintage int, source_file string, rows bigint")


def complete_vintages(spark: SparkSession, data_dir: str, vintages: Sequence[int]) -> list[int]:
    """Those of the vintages that have rows in all four accident tables."""
    held = union_all([read_table(spark, data_dir, t, ["vintage"]).distinct() for t in presets.ACCIDENT_TABLES])
    counts = held.groupBy("vintage").count().where(F.col("count") == len(presets.ACCIDENT_TABLES)).collect()
    return [v for v in vintages if v in {r["vintage"] for r in counts}]


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def in_parallel(tasks: list, workers: int = 4) -> list:
    """Run independent Spark actions (one per table or dimension) as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _bronze_counts(spark: SparkSession, lake: Lake, vintages: Sequence[int]) -> DataFrame:
    return union_all([lk.read_layer(spark, lake.bronze(t), vintages).groupBy("_millesime").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(clean.silver_key().isNull()).alias("null_keys")).withColumn("table_name", F.lit(t))
        for t in presets.ACCIDENT_TABLES])


def build_silver(spark: SparkSession, lake: Lake, vintages: Sequence[int]) -> DataFrame:
    """Silver tables from Bronze; returns the per (table, vintage) cleaning report."""
    in_parallel([lambda t=t, spec=spec: lk.write_vintages(
        clean.to_silver(lk.read_layer(spark, lake.bronze(t), vintages), spec), lake.silver(t))
        for t, spec in SILVER_SPECS.items()])
    rows_out = union_all([lk.read_layer(spark, lake.silver(t), vintages).groupBy("_millesime")
                          .agg(F.count(F.lit(1)).alias("rows_out")).withColumn("table_name", F.lit(t))
                          for t in SILVER_SPECS])
    report = _bronze_counts(spark, lake, vintages).join(rows_out, ["table_name", "_millesime"], "left")
    report = report.select(
        "table_name", F.col("_millesime").cast("int").alias("vintage"), "rows_in", "null_keys",
        (F.col("rows_in") - F.col("null_keys") - F.coalesce("rows_out", F.lit(0))).alias("duplicates"),
        F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"))
    report.write.mode("overwrite").parquet(lake.report("silver_clean"))
    return spark.read.parquet(lake.report("silver_clean"))


def silver_clean(spark: SparkSession, data_dir: str,
                 vintages: Sequence[int] = presets.VINTAGES, lake_dir: str | None = None) -> DataFrame:
    """Bronze text to typed, pseudonymized Silver tables; returns the cleaning counts."""
    lake = _lake(spark, lake_dir, "lake")
    bronze_ingest(spark, data_dir, vintages, lake.root)
    return build_silver(spark, lake, vintages)


def check_silver(spark: SparkSession, lake: Lake, vintages: Sequence[int]) -> DataFrame:
    """Run every table's suite on every vintage; write and return the rule report."""
    parts = [quality.run_suite(lk.read_layer(spark, lake.silver(t), vintages), t, QUALITY_SUITES[t])
             for t in presets.ACCIDENT_TABLES]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = quality.with_vintage_verdict(report)
    report.write.mode("overwrite").parquet(lake.report("quality"))
    return spark.read.parquet(lake.report("quality"))


def silver_quality_gate(spark: SparkSession, data_dir: str,
                        vintages: Sequence[int] = presets.VINTAGES, lake_dir: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Rule report of every Silver table and vintage; with ``strict``, raise once on failures."""
    lake = _lake(spark, lake_dir, "lake")
    silver_clean(spark, data_dir, vintages, lake.root)
    report = check_silver(spark, lake, vintages)
    if strict:
        quality.enforce(report.where(~F.col("success")).collect())
    return report


def passing_vintages(report: DataFrame) -> list[int]:
    return sorted(r["vintage"] for r in report.where("vintage_ok").select("vintage").distinct().collect())


def conformed_facts(spark: SparkSession, lake: Lake, vintages: Sequence[int]) -> DataFrame:
    """Assembled, labelled and dated facts of the vintages with natural dimension values."""
    s = {t: lk.read_layer(spark, lake.silver(t), vintages) for t in presets.ACCIDENT_TABLES}
    # Silver keeps one site row per accident and vintage; an accident has one
    order = ["_millesime", "_line_no", "_source_file"]
    s["lieux"] = first_rows(s["lieux"].select("Num_Acc", *star.SITE_COLUMNS, *order), "Num_Acc", order)
    return star.assemble(s["caracteristiques"], s["lieux"], s["vehicules"], s["usagers"])


def load_gold(spark: SparkSession, lake: Lake, vintages: Sequence[int], drop_missing_labels: bool) -> DataFrame:
    """Load the star schema for the given vintages; returns a per-vintage load report.

    Order: label check (before the date filter), date filter, integrity checks, dimension
    upserts, then the facts of all loadable vintages published in one step.
    """
    wide = conformed_facts(spark, lake, vintages).persist(StorageLevel.MEMORY_AND_DISK)
    per = wide.groupBy("_millesime").agg(
        F.count_if("label_missing").alias("missing_labels"),
        F.count_if(~F.col("label_missing") & ~F.col("valid_date")).alias("invalid_dates"))
    kept = wide.where(~F.col("label_missing")) if drop_missing_labels else wide
    dated = kept.where("valid_date")
    facts = star.conform(dated)
    checks = star.integrity(facts).withColumnRenamed("vintage", "_millesime")
    status = per.join(checks, "_millesime", "left").select(
        F.col("_millesime").cast("int").alias("vintage"), "missing_labels", "invalid_dates",
        F.coalesce("facts", F.lit(0)).alias("facts"), "duplicate_ids", "null_violations",
        (F.coalesce("ok", F.lit(True)) & (F.lit(drop_missing_labels) | (F.col("missing_labels") == 0)))
        .alias("loadable"))
    status.write.mode("overwrite").parquet(lake.report("gold_load"))
    status = spark.read.parquet(lake.report("gold_load"))
    loadable = sorted(r["vintage"] for r in status.where("loadable").collect())
    if loadable:
        facts = facts.where(F.col("_millesime").isin(loadable))
        in_parallel([lambda d=d: lk.upsert_dimension(spark, facts, lake.gold(d.name), d.natural, d.key,
                                                     lake.staging(d.name)) for d in star.DIMENSIONS])
        keyed = facts
        for d in star.DIMENSIONS:
            dim = spark.read.parquet(lake.gold(d.name))
            keyed = keyed.join(dim, list(d.natural), "left")
        keyed = keyed.select(*star.FACT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        dangling = [r[0] for r in keyed.where(
            F.col("date_key").isNull() | F.col("lieu_key").isNull() | F.col("conditions_key").isNull()
            | F.col("collision_key").isNull()).select("_millesime").distinct().collect()]
        status = status.withColumn("loadable", F.col("loadable") & ~F.col("vintage").isin(dangling))
        lk.publish_vintages(spark, keyed, lake.gold("gold_fact_accident"), [v for v in loadable if v not in dangling])
        keyed.unpersist()
    wide.unpersist()
    return status


def _gold(spark: SparkSession, data_dir: str, vintages: Sequence[int], lake_dir: str | None,
          drop_missing_labels: bool) -> tuple[Lake, DataFrame, DataFrame]:
    lake = _lake(spark, lake_dir, "lake")
    complete = complete_vintages(spark, data_dir, vintages)
    if not complete:
        raise VintageMissing(f"none of {list(vintages)} has rows in all accident tables")
    report = silver_quality_gate(spark, data_dir, complete, lake.root)
    passing = passing_vintages(report)
    status = load_gold(spark, lake, passing, drop_missing_labels) if passing else None
    return lake, report, status


_BUILT: dict[tuple, str] = {}


def gold_lake(spark: SparkSession, data_dir: str, vintages: Sequence[int] = presets.VINTAGES,
              drop_missing_labels: bool = True) -> Lake:
    """The star schema of ``data_dir`` in drop mode, built once per application and state of the input."""
    key = (spark.sparkContext.applicationId, data_dir, lk.input_version(spark, data_dir), tuple(vintages),
           drop_missing_labels)
    if key not in _BUILT or not lk.path_exists(spark, _BUILT[key]):
        lake, _, _ = _gold(spark, data_dir, vintages, None, drop_missing_labels)
        _BUILT[key] = lake.root
    return Lake(_BUILT[key])


def read_facts(spark: SparkSession, lake: Lake) -> DataFrame:
    facts = lk.read_published(spark, lake.gold("gold_fact_accident"))
    if facts is None:
        schema = ("accident_id string, nb_vehicules smallint, nb_usagers smallint, "
                  "flag_2roues_motorise boolean, flag_poids_lourd boolean, flag_velo_edp boolean, "
                  "flag_pieton boolean, is_grave boolean, date_key bigint, lieu_key bigint, "
                  "conditions_key bigint, collision_key bigint, _millesime smallint")
        return spark.createDataFrame([], schema)
    return facts.withColumn("_millesime", F.col("_millesime").cast("smallint"))


def gold_star_load(spark: SparkSession, data_dir: str,
                   vintages: Sequence[int] = presets.VINTAGES, lake_dir: str | None = None) -> DataFrame:
    """Fact rows of the star schema loaded from the passing vintages (drop mode)."""
    if lake_dir is None:
        lake = gold_lake(spark, data_dir, vintages)
    else:
        lake, _, _ = _gold(spark, data_dir, vintages, lake_dir, True)
    return read_facts(spark, lake).select(*star.FACT_COLUMNS)


def medallion_run(spark: SparkSession, data_dir: str,
                  vintages: Sequence[int] = presets.VINTAGES, lake_dir: str | None = None) -> DataFrame:
    """Ingest, clean, validate and load each vintage; report each vintage's outcome.

    Missing labels fail their vintage here (no drop mode). A vintage without rows in one of the
    tables fails as "failed_quality" and isn't read; the others load.
    """
    lake, report, status = _gold(spark, data_dir, vintages, lake_dir, False)
    layers = spark.read.parquet(lake.report("silver_clean")).groupBy("vintage").agg(
        F.sum("rows_in").alias("bronze_rows"), F.sum("rows_out").alias("silver_rows"))
    gate = report.groupBy("vintage").agg(F.bool_and("vintage_ok").alias("gate_ok"))
    facts = read_facts(spark, lake).groupBy(F.col("_millesime").cast("int").alias("vintage")).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    years = spark.createDataFrame([(int(v),) for v in vintages], "vintage int")
    out = years.join(layers, "vintage", "left").join(gate, "vintage", "left")
    if status is not None:
        out = out.join(status.select("vintage", "loadable"), "vintage", "left")
    else:
        out = out.withColumn("loadable", F.lit(None).cast("boolean"))
    out = out.join(facts, "vintage", "left")
    st = (F.when(~F.coalesce("gate_ok", F.lit(False)), F.lit("failed_quality"))
          .when(~F.coalesce("loadable", F.lit(False)), F.lit("failed_load")).otherwise(F.lit("loaded")))
    return out.select("vintage", st.alias("status"),
                      F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
                      F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
                      F.when(st == "loaded", F.coalesce("fact_rows", F.lit(0))).otherwise(0)
                      .cast("bigint").alias("fact_rows"))


def star_integrity(spark: SparkSession, data_dir: str,
                   vintages: Sequence[int] = presets.VINTAGES, lake_dir: str | None = None) -> DataFrame:
    """Primary-key and not-null violations of facts assembled from every vintage, gate aside."""
    lake = _lake(spark, lake_dir, "lake")
    silver_clean(spark, data_dir, vintages, lake.root)
    wide = conformed_facts(spark, lake, vintages)
    facts = star.conform(wide.where(~F.col("label_missing") & F.col("valid_date")))
    return star.integrity(facts)


def flatten_star(spark: SparkSession, lake: Lake) -> DataFrame:
    """Facts inner-joined to their four dimensions: the typed model feature table."""
    facts = read_facts(spark, lake)
    wide = facts
    for d in star.DIMENSIONS:
        wide = wide.join(spark.read.parquet(lake.gold(d.name)), d.key, "inner")
    cat = {c: F.col(c).cast("string") for c in presets.CATEGORICAL_FEATURES}
    return wide.select(
        "accident_id", F.col("_millesime").cast("int").alias("annee"),
        *[cat[c].alias(c) for c in presets.CATEGORICAL_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in presets.NUMERIC_FEATURES],
        "agglomeration", *presets.FLAG_FEATURES, "nb_usagers", "is_grave")


def gold_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table of the star schema, one typed row per fact."""
    return flatten_star(spark, gold_lake(spark, data_dir))


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two upserts of the conditions dimension; keys of the first run never change."""
    lake = gold_lake(spark, data_dir)
    facts = flatten_star(spark, lake).select(
        "annee", *[F.col(c).cast("smallint").alias(c) for c in ("luminosite", "meteo", "etat_surface")])
    work = Lake(run_dir(spark, "dimension_upsert"))
    path = work.gold("conditions")
    nat = ("luminosite", "meteo", "etat_surface")
    lk.upsert_dimension(spark, facts.where(F.col("annee").isin(2019, 2021)), path, nat,
                        "conditions_key", work.staging("run1"))
    first = spark.read.parquet(path).withColumn("first_run", F.lit(1))
    first.write.mode("overwrite").parquet(work.staging("after_run1"))
    lk.upsert_dimension(spark, facts.where(F.col("annee").isin(2022, 2023)), path, nat,
                        "conditions_key", work.staging("run2"))
    run1 = spark.read.parquet(work.staging("after_run1")).select(*nat, "first_run")
    dim = spark.read.parquet(path)
    return dim.join(run1, [dim[c].eqNullSafe(run1[c]) for c in nat], "left").select(
        *[dim[c] for c in nat], F.coalesce(run1["first_run"], F.lit(2)).cast("int").alias("first_run"),
        dim["conditions_key"])


def fact_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vintage fact replacement sequence; returns the stored rows per vintage."""
    lake = gold_lake(spark, data_dir)
    facts = read_facts(spark, lake)
    dates = spark.read.parquet(lake.gold("gold_dim_date")).select("date_key", "heure")
    facts = facts.join(dates, "date_key", "left")
    work = Lake(run_dir(spark, "fact_year_reload"))
    path = work.gold("facts")
    for v in (2019, 2021, 2022, 2023):
        lk.replace_vintage(spark, facts, path, v)
    lk.replace_vintage(spark, facts.where(F.col("heure") < 12), path, 2022)
    lk.replace_vintage(spark, facts.limit(0), path, 2023)
    lk.replace_vintage(spark, facts, path, 2019)
    stored = spark.read.parquet(path)
    years = spark.createDataFrame([(v,) for v in (2019, 2021, 2022, 2023)], "vintage int")
    counts = stored.groupBy(F.col("_millesime").cast("int").alias("vintage")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("accident_id").alias("distinct_accidents"))
    return years.join(counts, "vintage", "left").select(
        "vintage", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("distinct_accidents", F.lit(0)).cast("bigint").alias("distinct_accidents"))


def level_index(rows: DataFrame, features: Sequence[str], train_last: int = presets.TRAIN_LAST_VINTAGE,
                test_vintage: int = presets.TEST_VINTAGE) -> DataFrame:
    """Per categorical feature: train levels in byte order get 0-based indexes; levels seen only
    in test share the index equal to the number of train levels."""
    long = rows.where((F.col("annee") <= train_last) | (F.col("annee") == test_vintage)).select(
        (F.col("annee") <= train_last).alias("train"), *features).unpivot(
        ["train"], list(features), "feature", "level")
    levels = long.groupBy("feature", "level").agg(F.count_if("train").alias("train_rows"))
    from pyspark.sql import Window
    w = Window.partitionBy("feature").orderBy(F.col("level").cast("binary"))
    seen = levels.where(F.col("train_rows") > 0).withColumn("index", F.row_number().over(w) - 1)
    n = seen.groupBy("feature").agg(F.count(F.lit(1)).alias("n_train"))
    out = levels.join(seen.select("feature", "level", "index"), ["feature", "level"], "left").join(
        n, "feature", "left")
    return out.select("feature", "level", "train_rows",
                      F.coalesce("index", F.coalesce("n_train", F.lit(0))).cast("int").alias("index"))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-years level indexes of every categorical feature, unseen levels sharing one."""
    return level_index(gold_feature_table(spark, data_dir), presets.CATEGORICAL_FEATURES)
