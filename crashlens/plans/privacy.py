"""How well coarser places and dates hide single accidents, and how long reports stay personal."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.columns import hour_of_hrmn, lenient_int, strip_nonempty
from crashlens.operators.accidents import first_rows
from crashlens.plans import sqltext as q
from crashlens.plans.service import SCORING, scoring_requests
from crashlens.sources.tables import read_table, run_dir


def cell_sizes(accidents: DataFrame, levels: dict[str, list[Column]]) -> DataFrame:
    """Accidents, cells and accidents alone in their cell, per level and vintage.

    A level's columns form its cells within a vintage; an accident with a null among them is left
    out there. All levels are counted in one pass over the accidents.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("level"), F.when(
        ~F.greatest(*[c.isNull() for c in columns], F.lit(False)),
        F.to_json(F.array(*[c.cast("string") for c in columns]))).alias("cell")) for name, columns in levels.items()])
    sizes = (accidents.select("vintage", F.explode(cells).alias("c")).where("c.cell IS NOT NULL")
             .groupBy("c.level", "vintage", "c.cell").agg(F.count(F.lit(1)).alias("n")))
    alone = F.count_if(F.col("n") == 1)
    return sizes.groupBy("level", "vintage").agg(
        F.sum("n").alias("accidents"), F.count(F.lit(1)).alias("cells"), alone.alias("alone"),
        (alone / F.sum("n")).alias("share_alone"))


def reidentification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accidents that their place and time alone would single out: by commune and day as
    published, by area and day, and by area, month and hour as the star schema keeps them."""
    heads = read_table(spark, data_dir, "caracteristiques", [
        "Num_Acc", "Accident_Id", "vintage", "line_no", "com", "dep", "an", "mois", "jour", "hrmn"])
    keyed = heads.withColumn("key", strip_nonempty(F.coalesce("Num_Acc", "Accident_Id"))).where("key IS NOT NULL")
    accidents = first_rows(keyed, "key", ["line_no"], within=("vintage",))
    commune, area = (F.nullif(strip_nonempty(c), F.lit("-1")) for c in ("com", "dep"))
    year, month, day, hour = (F.nullif(c, F.lit(-1)) for c in (
        *(lenient_int(c) for c in ("an", "mois", "jour")), hour_of_hrmn(F.col("hrmn"))))
    return cell_sizes(accidents, {"commune_day": [commune, year, month, day], "area_day": [area, year, month, day],
                                  "area_hour": [area, year, month, hour]})


def _audit_sql() -> str:
    place = {c: f"nullif({q.nonempty(c)}, '-1')" for c in ("com", "dep")}
    date = {c: f"nullif({q.as_int(c)}, -1)" for c in ("an", "mois", "jour")}
    hour = f"nullif({q.as_int('substr(' + q.strip('hrmn') + ', 1, 2)')}, -1)"
    levels = {"commune_day": [place["com"], *date.values()], "area_day": [place["dep"], *date.values()],
              "area_hour": [place["dep"], date["an"], date["mois"], hour]}
    parts = [f"SELECT '{name}' AS level, vintage, {', '.join(f'{c} AS c{k}' for k, c in enumerate(columns))} FROM heads"
             for name, columns in levels.items()]
    return f"""WITH
  heads AS (SELECT * FROM caracteristiques WHERE {q.HEADER_KEY} IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY vintage, {q.HEADER_KEY} ORDER BY line_no) = 1),
  cells AS (SELECT level, vintage, count(*) AS n FROM ({' UNION ALL '.join(parts)})
            WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL
            GROUP BY level, vintage, c0, c1, c2, c3)
SELECT level, vintage, CAST(sum(n) AS BIGINT) AS accidents, count(*) AS cells, count(*) FILTER (WHERE n = 1) AS alone,
       count(*) FILTER (WHERE n = 1) / sum(n) AS share_alone
FROM cells GROUP BY level, vintage"""


REIDENTIFICATION_AUDIT_SQL = _audit_sql()


RETENTION_DAYS = 30


def request_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 12, 15),
                      out_dir: str | None = None) -> DataFrame:
    """The scoring requests as the retention rule leaves them at ``as_of`` (UTC), written as a table.

    Reports received 30 days before or earlier keep only area, year, month and hour. The table is the
    only thing written, so nothing that the job leaves behind holds the removed values.
    """
    log = read_table(spark, data_dir, "api_requests", ["request_id", "received_at", "caller", "endpoint", "method", "body"])
    received = F.to_utc_timestamp("received_at", F.current_timezone())
    limit = F.lit((as_of - dt.timedelta(days=RETENTION_DAYS)).isoformat(sep=" ")).cast("timestamp_ntz")
    old = F.coalesce(received.cast("timestamp_ntz") <= limit, F.lit(False))
    body = F.try_parse_json("body")
    area = F.try_variant_get(body, "$.departement", "variant")
    whole = F.schema_of_variant(body).startswith("OBJECT") & (F.schema_of_variant(area) == "STRING")
    kept = scoring_requests(log).select(
        old.alias("anonymised"), F.year(received).alias("annee"), F.month(received).alias("mois"), F.hour(received).alias("heure"),
        F.when(whole, F.try_variant_get(body, "$.departement", "string")).alias("departement"),
        *[F.when(~old, F.col(c)).alias(c) for c in ("request_id", "received_at", "caller", "body")])
    path = os.path.join(out_dir or run_dir(spark, "request_retention"), "requests")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REQUEST_RETENTION_SQL = f"""WITH
  r AS (SELECT DISTINCT ON (request_id) *, received_at <= TIMESTAMP '2026-11-15 00:00:00' AS old FROM api_requests
        WHERE endpoint = '{SCORING}' AND method = 'POST')
SELECT old AS anonymised, CAST(year(received_at) AS INTEGER) AS annee, CAST(month(received_at) AS INTEGER) AS mois,
       CAST(hour(received_at) AS INTEGER) AS heure,
       CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END, '$.departement') = 'VARCHAR'
            THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.departement') END AS departement,
       CASE WHEN NOT old THEN request_id END AS request_id, CASE WHEN NOT old THEN received_at END AS received_at,
       CASE WHEN NOT old THEN caller END AS caller, CASE WHEN NOT old THEN body END AS body FROM r"""
