"""Profiling jobs over the raw accident files: severity rates, frequency tables, null and
sentinel profiles, code pivots, first-row dedup, route keys and event times.

Every profile aggregates first and reshapes after: a per-column profile is one pass with one
conditional count per column, unpivoted only once it is a handful of rows per vintage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.functions.columns import (
    hour_of_hrmn, lenient_int, route_key as route_key_col, strip, strip_nonempty,
)
from crashlens.operators import accidents as acc
from crashlens.operators.reshape import melt
from crashlens.plans import sqltext as q
from crashlens.sources.tables import read_table


def _labelled(spark: SparkSession, data_dir: str, header_cols: list[str] | None = None) -> DataFrame:
    carac = read_table(spark, data_dir, "caracteristiques",
                       ["Num_Acc", "Accident_Id", "vintage", "line_no", "source_file"]
                       + list(header_cols or []))
    usagers = read_table(spark, data_dir, "usagers", ["Num_Acc", "grav"])
    keyed = carac.select(acc.header_key(carac).alias("accident_id"),
                         "vintage", "line_no", "source_file", *(header_cols or []))
    heads = acc.first_rows(keyed.where(F.col("accident_id").isNotNull()),
                           "accident_id", ["vintage", "line_no", "source_file"])
    return heads.join(acc.text_labels(usagers), "accident_id", "inner")


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.count_if(F.col("is_grave")).alias("severe"))
            .withColumn("severe_rate", F.col("severe") / F.col("accidents")))


def severity_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled accidents and the share that are severe, per header vintage."""
    return _rates(_labelled(spark, data_dir), ["vintage"]).orderBy("vintage")


SEVERITY_RATE_BY_YEAR_SQL = f"""
WITH {q.LABELLED}
SELECT vintage, count(*) AS accidents, count(*) FILTER (WHERE is_grave) AS severe,
       (count(*) FILTER (WHERE is_grave)) / count(*) AS severe_rate
FROM labelled GROUP BY vintage ORDER BY vintage"""


def rate_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and severe rate of the train, validation and test splits."""
    df = _labelled(spark, data_dir).withColumn("split", acc.split_name(F.col("vintage")))
    return _rates(df.where(F.col("split").isNotNull()), ["split"])


RATE_BY_SPLIT_SQL = f"""
WITH {q.LABELLED}
SELECT {q.split_case('vintage')} AS split, count(*) AS accidents,
       count(*) FILTER (WHERE is_grave) AS severe,
       (count(*) FILTER (WHERE is_grave)) / count(*) AS severe_rate
FROM labelled WHERE {q.split_case('vintage')} IS NOT NULL GROUP BY 1"""


def top_groups(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` areas with the most labelled accidents, ranked by severe rate.

    The ordering runs on the per-area aggregate (one row per area), never on accident rows.
    """
    df = _labelled(spark, data_dir, ["dep"]).withColumn("area", strip_nonempty("dep"))
    rates = _rates(df.where(F.col("area").isNotNull()), ["area"])
    biggest = rates.orderBy(F.desc("accidents"), F.asc("area")).limit(top_n)
    ranked = acc.rank_rows(biggest, [F.desc("severe_rate"), F.desc("accidents"), F.asc("area")])
    return ranked.select("area", "accidents", "severe_rate", F.col("rank").cast("int"))


TOP_GROUPS_SQL = f"""
WITH {q.LABELLED},
  areas AS (SELECT {q.nonempty('dep')} AS area, {q.HEADER_KEY} AS accident_id
            FROM caracteristiques),
  r AS (SELECT area, count(*) AS accidents, (count(*) FILTER (WHERE is_grave)) / count(*) AS severe_rate
        FROM labelled JOIN (SELECT accident_id, min(area) AS area FROM areas
                            WHERE accident_id IS NOT NULL GROUP BY 1) a USING (accident_id)
        WHERE area IS NOT NULL GROUP BY area ORDER BY accidents DESC, area LIMIT 20)
SELECT area, accidents, severe_rate,
       CAST(row_number() OVER (ORDER BY severe_rate DESC, accidents DESC, area) AS INTEGER) AS rank
FROM r"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of vehicle categories, most frequent first."""
    veh = read_table(spark, data_dir, "vehicules", ["Num_Acc", "catv"])
    counts = (veh.where(strip_nonempty("Num_Acc").isNotNull())
              .groupBy(strip_nonempty("catv").alias("value")).agg(F.count(F.lit(1)).alias("n")))
    ranked = acc.rank_rows(counts, [F.desc("n"), F.asc_nulls_last("value")])
    return ranked.select("value", "n", F.col("rank").cast("int"))


VALUE_COUNTS_SQL = f"""
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {q.nonempty('catv')} AS value, count(*) AS n FROM vehicules
      WHERE {q.nonempty('Num_Acc')} IS NOT NULL GROUP BY 1)"""

FLAGS = presets.FLAG_FEATURES


def flag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident count and severe rate with and without each involvement flag."""
    lab = _labelled(spark, data_dir)
    veh = acc.child_flag_rollup(read_table(spark, data_dir, "vehicules", ["Num_Acc", "num_veh", "catv"]))
    ped = acc.label_rollup(read_table(spark, data_dir, "usagers", ["Num_Acc", "catu", "grav"]))
    df = (lab.join(veh, "accident_id", "left").join(ped.select("accident_id", "flag_pieton"),
                                                    "accident_id", "left")
          .select("is_grave", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS]))
    long = melt(df, ["is_grave"], list(FLAGS), "flag", "present")
    return _rates(long, ["flag", "present"])


FLAG_EFFECTS_SQL = f"""
WITH {q.LABELLED}, {q.VEHICLE_FLAGS},
  ped AS (SELECT {q.nonempty('Num_Acc')} AS accident_id,
                 coalesce(bool_or({q.as_int('catu')} = 3), false) AS flag_pieton
          FROM usagers WHERE {q.nonempty('Num_Acc')} IS NOT NULL GROUP BY 1),
  f AS (SELECT l.is_grave,
          coalesce(v.flag_2roues_motorise, false) AS flag_2roues_motorise,
          coalesce(v.flag_poids_lourd, false) AS flag_poids_lourd,
          coalesce(v.flag_velo_edp, false) AS flag_velo_edp,
          coalesce(p.flag_pieton, false) AS flag_pieton
        FROM labelled l LEFT JOIN veh v USING (accident_id) LEFT JOIN ped p USING (accident_id)),
  long AS (UNPIVOT f ON flag_2roues_motorise, flag_poids_lourd, flag_velo_edp, flag_pieton
           INTO NAME flag VALUE present)
SELECT flag, present, count(*) AS accidents, count(*) FILTER (WHERE is_grave) AS severe,
       (count(*) FILTER (WHERE is_grave)) / count(*) AS severe_rate
FROM long GROUP BY flag, present"""

HEADER_FEATURES = ("lum", "agg", "int", "atm", "col")
SITE_FEATURES = ("catr", "circ", "surf", "situ", "vma")


def severity_by_value(spark: SparkSession, data_dir: str, min_n: int = 500) -> DataFrame:
    """Severe rate per (feature, value), without the unknown value and values under ``min_n``."""
    lab = _labelled(spark, data_dir, list(HEADER_FEATURES))
    lieux = read_table(spark, data_dir, "lieux",
                       ["Num_Acc", "vintage", "line_no", "source_file", *SITE_FEATURES])
    sites = acc.first_site_rows(lieux).select("accident_id", *SITE_FEATURES)
    df = lab.join(sites, "accident_id", "left").select(
        "is_grave", *[lenient_int(c).alias(c) for c in HEADER_FEATURES + SITE_FEATURES])
    long = melt(df, ["is_grave"], list(HEADER_FEATURES + SITE_FEATURES), "feature", "value")
    long = long.where(F.col("value").isNotNull() & (F.col("value") != -1))
    return _rates(long, ["feature", "value"]).where(F.col("accidents") >= min_n)


SEVERITY_BY_VALUE_SQL = f"""
WITH {q.LABELLED},
  h AS (SELECT {q.HEADER_KEY} AS accident_id,
          {', '.join(f"{q.as_int(c)} AS {c}" for c in HEADER_FEATURES)},
          row_number() OVER (PARTITION BY {q.HEADER_KEY} ORDER BY vintage, line_no, source_file) AS rn
        FROM caracteristiques WHERE {q.HEADER_KEY} IS NOT NULL),
  s AS (SELECT {q.nonempty('Num_Acc')} AS accident_id,
          {', '.join(f"{q.as_int(c)} AS {c}" for c in SITE_FEATURES)},
          row_number() OVER (PARTITION BY {q.nonempty('Num_Acc')} ORDER BY vintage, line_no, source_file) AS rn
        FROM lieux WHERE {q.nonempty('Num_Acc')} IS NOT NULL),
  f AS (SELECT l.is_grave, {', '.join('h.' + c for c in HEADER_FEATURES)},
               {', '.join('s.' + c for c in SITE_FEATURES)}
        FROM labelled l JOIN h ON h.accident_id = l.accident_id AND h.rn = 1
        LEFT JOIN s ON s.accident_id = l.accident_id AND s.rn = 1),
  long AS (UNPIVOT f ON {', '.join(HEADER_FEATURES + SITE_FEATURES)} INTO NAME feature VALUE value)
SELECT feature, value, count(*) AS accidents, count(*) FILTER (WHERE is_grave) AS severe,
       (count(*) FILTER (WHERE is_grave)) / count(*) AS severe_rate
FROM long WHERE value IS NOT NULL AND value <> -1
GROUP BY feature, value HAVING count(*) >= 500"""


def _value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in presets.LANDING_COLUMNS]


def _column_profile(spark: SparkSession, data_dir: str, count_name: str, share_name: str,
                    condition) -> DataFrame:
    parts = []
    for table in presets.ACCIDENT_TABLES:
        df = read_table(spark, data_dir, table)
        cols = _value_columns(df)
        agg = df.groupBy("vintage").agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(condition(F.col(c))).alias(c) for c in cols])
        long = melt(agg, ["vintage", "rows"], cols, "column_name", count_name)
        parts.append(long.withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "vintage", "column_name", "rows", count_name,
                      (F.col(count_name) / F.col("rows")).alias(share_name))


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of values stated as unknown ('-1' once stripped) per table, vintage and column."""
    return _column_profile(spark, data_dir, "minus_one", "share", lambda c: strip(c) == "-1")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of null or blank values per table, vintage and column."""
    return _column_profile(spark, data_dir, "nulls", "null_share",
                           lambda c: F.coalesce(strip(c) == "", F.lit(True)))


def code_pivot(spark: SparkSession, data_dir: str,
               vintages: tuple[int, ...] = presets.VINTAGES,
               expected: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7, 9)) -> DataFrame:
    """Vintage-by-code counts of road class, zero-filled, flagging undocumented codes."""
    lieux = read_table(spark, data_dir, "lieux", ["Num_Acc", "catr", "vintage"])
    rows = lieux.where(strip_nonempty("Num_Acc").isNotNull()).select(
        strip_nonempty("catr").alias("code"), "vintage")
    wide = rows.groupBy("code").pivot("vintage", list(vintages)).count()
    counts = [F.coalesce(F.col(str(v)), F.lit(0)).cast("bigint").alias(f"n{v}") for v in vintages]
    return wide.select("code", *counts,
                       F.coalesce(lenient_int("code").isin(list(expected)), F.lit(False)).alias("expected"))


CODE_PIVOT_SQL = f"""
SELECT code,
  {', '.join(f"count(*) FILTER (WHERE vintage = {v}) AS n{v}" for v in presets.VINTAGES)},
  coalesce(any_value({q.as_int('code')}) IN (1, 2, 3, 4, 5, 6, 7, 9), false) AS expected
FROM (SELECT {q.nonempty('catr')} AS code, vintage FROM lieux WHERE {q.nonempty('Num_Acc')} IS NOT NULL)
GROUP BY code"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First road-site row of each accident in (vintage, line_no) order."""
    lieux = read_table(spark, data_dir, "lieux", ["Num_Acc", "vintage", "line_no", "source_file", "catr"])
    first = acc.first_site_rows(lieux)
    return first.select(F.col("accident_id").alias("Num_Acc"), "vintage", "line_no",
                        strip("catr").alias("catr"))


DEDUP_KEEP_FIRST_SQL = f"""
SELECT Num_Acc, vintage, line_no, catr FROM (
  SELECT {q.nonempty('Num_Acc')} AS Num_Acc, vintage, line_no, {q.strip('catr')} AS catr,
         row_number() OVER (PARTITION BY {q.nonempty('Num_Acc')} ORDER BY vintage, line_no, source_file) AS rn
  FROM lieux WHERE {q.nonempty('Num_Acc')} IS NOT NULL) WHERE rn = 1"""


def route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motorway and national-road names normalized into ``A0063``-style route keys."""
    lieux = read_table(spark, data_dir, "lieux", ["source_file", "line_no", "Num_Acc", "catr", "voie"])
    catr = strip("catr")
    rows = lieux.where(strip_nonempty("Num_Acc").isNotNull() & catr.isin("1", "2"))
    return rows.select("source_file", "line_no", strip_nonempty("Num_Acc").alias("Num_Acc"), "voie",
                       route_key_col(F.col("voie"), catr.cast("int")).alias("route_key"))


ROUTE_KEY_SQL = f"""
SELECT source_file, line_no, {q.nonempty('Num_Acc')} AS Num_Acc, voie,
  CASE WHEN regexp_full_match(voie, '\\s*[AN]?\\s*(\\d{{1,4}})[A-Za-z]{{0,2}}\\s*')
       THEN (CASE WHEN {q.strip('catr')} = '1' THEN 'A' ELSE 'N' END)
            || lpad(regexp_extract(voie, '^\\s*[AN]?\\s*(\\d{{1,4}})', 1), 4, '0') END AS route_key
FROM lieux WHERE {q.nonempty('Num_Acc')} IS NOT NULL AND {q.strip('catr')} IN ('1', '2')"""


def event_time_columns(carac: DataFrame) -> list[F.Column]:
    """event_hour (timestamp without zone) and iso_weekday of header rows."""
    y, m, d = lenient_int("an"), lenient_int("mois"), lenient_int("jour")
    day = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    h = hour_of_hrmn(F.col("hrmn"))
    hour = F.when(day.isNotNull() & h.between(0, 23),
                  F.try_make_timestamp_ntz(y, m, d, h, F.lit(0), F.lit(0)))
    weekday = F.when(day.isNotNull(), F.weekday(day.cast("date")) + 1)
    return [hour.alias("event_hour"), weekday.cast("int").alias("iso_weekday")]


def accident_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header row's hour timestamp and ISO weekday from its date parts and time text."""
    carac = read_table(spark, data_dir, "caracteristiques",
                       ["Num_Acc", "Accident_Id", "an", "mois", "jour", "hrmn"])
    keyed = carac.withColumn("accident_id", acc.header_key(carac)).where(F.col("accident_id").isNotNull())
    return keyed.select("accident_id", *event_time_columns(keyed))


def vintage_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the yearly people tables by column name and count what each vintage brings.

    Each vintage keeps only the columns holding a value in it; the union matches by name and
    reads a missing column as null. Column presence is found with one aggregate pass.
    """
    usagers = read_table(spark, data_dir, "usagers")
    cols = usagers.columns
    presence = usagers.groupBy("vintage").agg(*[F.count(c).alias(c) for c in cols]).collect()
    frames = []
    for row in sorted(presence, key=lambda r: r["vintage"]):
        kept = [c for c in cols if row[c] > 0]
        frames.append(usagers.where(F.col("vintage") == row["vintage"]).select(*kept)
                      .withColumn("__columns", F.lit(len(kept))))
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    if "id_usager" not in union.columns:
        union = union.withColumn("id_usager", F.lit(None).cast("string"))
    return union.groupBy("vintage").agg(
        F.count(F.lit(1)).alias("rows"), F.count("id_usager").alias("with_id_usager"),
        F.max("__columns").cast("int").alias("columns"))


def _profile_sql(count_name: str, share_name: str, condition: str) -> str:
    parts = []
    for t in presets.ACCIDENT_TABLES:
        parts.append(f"""
  SELECT '{t}' AS table_name, vintage, column_name, count(*) AS rows,
         count(*) FILTER (WHERE {condition}) AS {count_name}
  FROM (SELECT * FROM {t} UNPIVOT INCLUDE NULLS
        (v FOR column_name IN (COLUMNS(* EXCLUDE (vintage, source_file, line_no)))))
  GROUP BY vintage, column_name""")
    body = " UNION ALL ".join(parts)
    return (f"SELECT table_name, vintage, column_name, rows, {count_name}, "
            f"{count_name} / rows AS {share_name} FROM ({body})")


SENTINEL_PROFILE_SQL = _profile_sql("minus_one", "share", f"{q.strip('v')} = '-1'")
NULL_PROFILE_SQL = _profile_sql("nulls", "null_share", f"coalesce({q.strip('v')} = '', true)")

_DAY = (f"TRY_CAST(printf('%04d-%02d-%02d', {q.as_int('an')}, {q.as_int('mois')}, "
        f"{q.as_int('jour')}) AS DATE)")
_HOUR = q.as_int("substr(" + q.strip("hrmn") + ", 1, 2)")
ACCIDENT_EVENT_TIME_SQL = f"""
SELECT accident_id,
  CASE WHEN d IS NOT NULL AND h BETWEEN 0 AND 23 THEN CAST(d AS TIMESTAMP) + to_hours(h) END AS event_hour,
  CAST(isodow(d) AS INTEGER) AS iso_weekday
FROM (SELECT {q.HEADER_KEY} AS accident_id,
             CASE WHEN {q.as_int('an')} BETWEEN 1 AND 9999 THEN {_DAY} END AS d, {_HOUR} AS h
      FROM caracteristiques) WHERE accident_id IS NOT NULL"""
