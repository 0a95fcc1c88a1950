"""Bronze, Silver, the quality gate and the star schema on small invented tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens import presets
from crashlens.operators import clean, quality, star
from crashlens.plans import medallion
from crashlens.sources import lake as lk
from crashlens.specs import QUALITY_SUITES, SILVER_SPECS

STAMP = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_key_harmonization(spark):
    df = spark.createDataFrame([(None, "1"), ("2", "9"), ("3", None)], "Num_Acc string, Accident_Id string")
    assert [r[0] for r in clean.harmonize_key(df).orderBy("Num_Acc").collect()] == ["1", "2", "3"]
    with pytest.raises(ValueError):
        clean.harmonize_key(spark.createDataFrame([("x",)], "other string"))


def _landed(spark, rows, schema):
    return spark.createDataFrame(rows, schema + ", vintage int, source_file string, line_no long")


def test_bronze_keeps_text(spark):
    raw = _landed(spark, [("1", "05", " -1", 2023, "f.csv", 2)], "Num_Acc string, jour string, lum string")
    b = clean.to_bronze(raw, STAMP).first()
    assert (b["Num_Acc"], b["jour"], b["lum"]) == ("1", "05", " -1")
    assert (b["_millesime"], b["_source_file"], b["_line_no"]) == (2023, "f.csv", 2)


def test_silver_lieux_casts_repairs_and_dedups(spark):
    cols = ["Num_Acc", "catr", "voie", "v1", "v2", "circ", "nbv", "vosp", "prof", "pr", "pr1", "plan",
            "lartpc", "larrout", "surf", "infra", "situ", "vma"]
    def row(key, nbv, larrout, line):
        vals = {c: None for c in cols}
        vals.update(Num_Acc=key, nbv=nbv, larrout=larrout, catr="4")
        return tuple(vals[c] for c in cols) + (2023, "lieux-2023.csv", line)
    raw = _landed(spark, [row("1", "#ERREUR", "1,50", 3), row("1", "2", "9", 4), row("2", " #VALEURMULTI", " -1", 5),
                          row("3", "2", "7.5", 6), row(None, None, None, 7)],
                  ", ".join(f"{c} string" for c in cols))
    s = clean.to_silver(clean.to_bronze(raw, STAMP), SILVER_SPECS["lieux"])
    got = {r["Num_Acc"]: (r["nbv"], r["larrout"]) for r in s.collect()}
    assert got == {"1": (-1, 1.5), "2": (-1, -1.0), "3": (2, 7.5)}
    assert "voie" not in s.columns and "pr" not in s.columns


def test_silver_drops_blank_rows_and_bands_ages(spark):
    cols = ["Num_Acc", "id_usager", "id_vehicule", "num_veh", "place", "catu", "grav", "sexe", "an_nais",
            "trajet", "secu1", "secu2", "secu3", "locp", "actp", "etatp"]
    base = {c: None for c in cols}
    r1 = dict(base, Num_Acc="1", an_nais="1990", catu="1", grav=" -1")
    rows = [tuple(r1[c] for c in cols) + (2023, "u.csv", 2), tuple(base[c] for c in cols) + (2023, "u.csv", 3)]
    s = clean.to_silver(clean.to_bronze(_landed(spark, rows, ", ".join(f"{c} string" for c in cols)), STAMP),
                        SILVER_SPECS["usagers"]).collect()
    assert len(s) == 1 and s[0]["tranche_age"] == "25-34" and s[0]["grav"] == -1
    assert "an_nais" not in s[0].asDict()


def test_silver_strips_every_value_once(spark, sf001):
    for table, spec in SILVER_SPECS.items():
        bronze = clean.to_bronze(spark.read.parquet(f"{sf001}/{table}.parquet"), STAMP)
        plan = clean.to_silver(bronze, spec)._jdf.queryExecution().optimizedPlan().toString()
        key = 1  # rows without a key are left out first
        assert 0 < plan.count("TRIM(BOTH") + plan.count("trim(") <= len(bronze.columns) + key


def test_in_set_rule_fails_and_gate_raises(spark):
    df = spark.createDataFrame([("1", 1, 2023), ("2", 99, 2023)], "Num_Acc string, agg tinyint, _millesime int")
    rep = quality.run_suite(df, "caracteristiques", [r for r in QUALITY_SUITES["caracteristiques"]
                                                     if r.column in ("agg", "Num_Acc")])
    rows = {r["rule"]: r for r in rep.collect()}
    assert not rows["in_set:agg"]["success"] and rows["in_set:agg"]["failed"] == 1
    assert rows["unique:Num_Acc"]["success"]
    with pytest.raises(quality.QualityGateError, match="in_set:agg"):
        quality.enforce(rep.collect())


def test_mostly_rule_and_optional_rule(spark):
    vals = [("1", v, None, 2023) for v in [2] * 999] + [("2", 99, None, 2023)]
    df = spark.createDataFrame(vals, "Num_Acc string, nbv smallint, id_usager string, _millesime int")
    rules = [r for r in QUALITY_SUITES["lieux"] if r.column == "nbv"] + \
            [r for r in QUALITY_SUITES["usagers"] if r.column == "id_usager"]
    rows = {r["rule"]: r for r in quality.run_suite(df, "t", rules).collect()}
    assert rows["between:nbv"]["success"] and rows["between:nbv"]["failed"] == 1
    assert "not_null:id_usager" not in rows


def test_label_and_date_checks(spark):
    carac = spark.createDataFrame([("1", 2023, 4, 31, "19:41", "2B", 2, 88), ("2", 2023, 3, 1, "08:00", "75", 1, 7),
                                   ("3", 2023, 3, 2, "08:00", "13", 1, 1)],
                                  "Num_Acc string, an int, mois tinyint, jour tinyint, hrmn string, dep string, agg tinyint, col tinyint")
    for c in ("lum", "int", "atm"):
        carac = carac.withColumn(c, F.lit(1).cast("tinyint"))
    carac = carac.withColumn("_millesime", F.lit(2023))
    lieux = spark.createDataFrame([("2", 4)], "Num_Acc string, catr tinyint")
    for c in ("circ", "nbv", "vosp", "prof", "plan", "vma", "surf", "infra", "situ"):
        lieux = lieux.withColumn(c, F.lit(None).cast("tinyint"))
    veh = spark.createDataFrame([("2", "A01", 31), ("2", "B01", 15), ("2", "C01", 7), ("3", "A01", 1)], "Num_Acc string, num_veh string, catv tinyint")
    usa = spark.createDataFrame([("1", 1, 1), ("2", 3, 3), ("2", 1, 1)], "Num_Acc string, grav tinyint, catu tinyint")
    wide = {r["Num_Acc"]: r for r in star.assemble(carac, lieux, veh, usa).collect()}
    assert not wide["1"]["valid_date"]
    assert wide["3"]["label_missing"] and wide["3"]["label_reason"] == "no_people"
    facts = {r["accident_id"]: r for r in star.conform(star.assemble(carac, lieux, veh, usa)).collect()}
    f2 = facts["2"]
    assert (f2["nb_vehicules"], f2["flag_2roues_motorise"], f2["flag_poids_lourd"], f2["is_grave"]) == (3, True, True, True)
    assert f2["nb_voies"] == -1 and f2["type_collision"] == "Sans collision" and f2["departement"] == "75"
    assert facts["1"]["heure"] == 19 and facts["1"]["departement"] == "2B"
    assert facts["1"]["type_collision"] == "Non renseigné" and facts["1"]["agglomeration"]


def test_dimension_upsert_keeps_keys(spark):
    root = tempfile.mkdtemp(prefix="dim-")
    path = os.path.join(root, "dim")
    first = spark.createDataFrame([(1, 1), (2, 1), (1, 1)], "a int, b int")
    lk.upsert_dimension(spark, first, path, ["a", "b"], "k", os.path.join(root, "s1"))
    keys1 = {(r["a"], r["b"]): r["k"] for r in spark.read.parquet(path).collect()}
    second = spark.createDataFrame([(2, 1), (0, 5), (3, 3)], "a int, b int")
    lk.upsert_dimension(spark, second, path, ["a", "b"], "k", os.path.join(root, "s2"))
    lk.upsert_dimension(spark, second, path, ["a", "b"], "k", os.path.join(root, "s3"))
    keys2 = {(r["a"], r["b"]): r["k"] for r in spark.read.parquet(path).collect()}
    assert len(keys2) == 4 and all(keys2[k] == v for k, v in keys1.items())
    assert min(v for k, v in keys2.items() if k not in keys1) > max(keys1.values())


def test_vintage_replacement(spark):
    root = tempfile.mkdtemp(prefix="facts-")
    facts = spark.createDataFrame([("a", 2019), ("b", 2019), ("c", 2020)], "accident_id string, _millesime int")
    for v in (2019, 2020):
        lk.replace_vintage(spark, facts, root, v)
    lk.replace_vintage(spark, facts.limit(0), root, 2020)
    lk.replace_vintage(spark, facts.where("accident_id = 'a'"), root, 2019)
    stored = {r["accident_id"]: r["_millesime"] for r in spark.read.parquet(root).collect()}
    assert stored == {"a": 2019}


def test_published_vintages_change_in_one_step(spark, tmp_path):
    path = str(tmp_path / "facts")
    facts = spark.createDataFrame([("a", 2019), ("b", 2019), ("c", 2020), ("d", 2021)], "accident_id string, _millesime int")

    def current():
        return {(r["accident_id"], r["_millesime"]) for r in lk.read_published(spark, path).collect()}

    assert lk.read_published(spark, path) is None
    lk.publish_vintages(spark, facts, path, [2019, 2020])
    assert current() == {("a", 2019), ("b", 2019), ("c", 2020)}
    lk.publish_vintages(spark, facts.where("accident_id IN ('b', 'd')"), path, [2020, 2021])  # 2020 is emptied
    assert current() == {("a", 2019), ("b", 2019), ("d", 2021)}
    broken = facts.withColumn("accident_id", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        lk.publish_vintages(spark, broken, path, [2019])
    os.makedirs(os.path.join(path, "snapshots", "00000003"))  # as a run leaves it that stops while it writes its list
    assert current() == {("a", 2019), ("b", 2019), ("d", 2021)}
    lk.publish_vintages(spark, facts.limit(0), path, [2019, 2021])
    assert lk.read_published(spark, path) is None


def test_lake_on_test_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="lake-")
    runs = {r["vintage"]: r for r in medallion.medallion_run(spark, sf001, lake_dir=root).collect()}
    again = {r["vintage"]: r for r in medallion.medallion_run(spark, sf001, lake_dir=root).collect()}
    assert runs == again
    report = spark.read.parquet(os.path.join(root, "reports", "quality"))
    failing = {r["vintage"] for r in report.where("NOT vintage_ok").collect()}
    for v, r in runs.items():
        assert (r["status"] == "failed_quality") == (v in failing)
        assert (r["fact_rows"] > 0) == (r["status"] == "loaded")
    facts = medallion.read_facts(spark, medallion.Lake(root))
    assert {r[0] for r in facts.select("_millesime").distinct().collect()} == {
        v for v, r in runs.items() if r["status"] == "loaded"}
    for d in star.DIMENSIONS:
        dim = spark.read.parquet(os.path.join(root, "gold", d.name))
        assert facts.join(dim, d.key, "left_anti").count() == 0
        assert dim.groupBy(d.key).count().where("count > 1").count() == 0


def test_feature_table_has_one_row_per_fact_at_the_larger_scale(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    lake = medallion.gold_lake(spark, d)
    facts = medallion.read_facts(spark, lake)
    feats = medallion.gold_feature_table(spark, d)
    assert feats.count() == facts.count() == feats.select("accident_id").distinct().count()
    for dim in star.DIMENSIONS:
        table = spark.read.parquet(lake.gold(dim.name))
        assert table.select(dim.key).distinct().count() == table.count()


def test_a_vintage_absent_from_one_table_fails_alone(spark, sf001, tmp_path):
    whole, partial = str(tmp_path / "whole"), str(tmp_path / "partial")
    for t in presets.ACCIDENT_TABLES:
        rows = spark.read.parquet(f"{sf001}/{t}.parquet").where("vintage IN (2022, 2023)")
        rows.write.parquet(f"{partial}/{t}.parquet")
        if t == "vehicules":
            rows.where("vintage = 2022").write.mode("overwrite").parquet(f"{whole}/{t}.parquet")
        else:
            rows.write.parquet(f"{whole}/{t}.parquet")
    both, one = ({r["vintage"]: r for r in medallion.medallion_run(spark, d, (2022, 2023)).collect()} for d in (partial, whole))
    assert one[2022] == both[2022] and one[2022]["status"] == "loaded"
    assert (one[2023]["status"], one[2023]["fact_rows"]) == ("failed_quality", 0)


def test_new_input_under_the_same_path_is_seen(spark, sf001, tmp_path):
    for t in presets.ACCIDENT_TABLES:
        spark.read.parquet(f"{sf001}/{t}.parquet").where("vintage = 2022").write.parquet(f"{tmp_path}/{t}.parquet")
    before = medallion.gold_lake(spark, str(tmp_path), (2022,))
    assert medallion.gold_lake(spark, str(tmp_path), (2022,)) == before
    spark.read.parquet(f"{sf001}/usagers.parquet").where("vintage = 2022").limit(50).write.mode("overwrite").parquet(
        f"{tmp_path}/usagers.parquet")
    after = medallion.gold_lake(spark, str(tmp_path), (2022,))
    assert medallion.read_facts(spark, after).count() < medallion.read_facts(spark, before).count()


def test_layer_write_needs_no_sort_and_replaces_only_its_vintages(spark, tmp_path):
    path = str(tmp_path / "layer")
    rows = spark.range(40).select("id", (F.col("id") % 4 + 2019).cast("int").alias("_millesime"))
    lk.write_vintages(rows, path)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in runs.last().physicalPlanDescription()
    lk.write_vintages(rows.where("_millesime = 2020").limit(3), path)
    counts = {r["_millesime"]: r["count"] for r in spark.read.parquet(path).groupBy("_millesime").count().collect()}
    assert counts == {2019: 10, 2020: 3, 2021: 10, 2022: 10}
