"""The yearly accident files as landed from a folder. The files are made up for the test."""

from __future__ import annotations

import os

import pytest

from crashlens.plans.landing import land_files
from crashlens.sources import landing

HEADS = {2021: ("carcteristiques-2021.csv", "Num_Acc;jour;adr"), 2022: ("caract-2022.csv", "Accident_Id;jour;adr")}
ROWS = '001; 05;"rue ""A""; n° 3\nbâtiment 2"\n;;\n002;-1 ;\n'


@pytest.fixture
def folder(tmp_path):
    for vintage, (name, header) in HEADS.items():
        (tmp_path / name).write_text(f"{header}\n{ROWS}", encoding="utf-8")
        for table in ("lieux", "vehicules", "usagers"):
            (tmp_path / f"{table}-{vintage}.csv").write_text("Num_Acc;x\n001;é\n", encoding="utf-8")
    return str(tmp_path)


def test_values_survive_whatever_the_file_is_called(spark, folder, tmp_path):
    lake = str(tmp_path / "lake")
    found = land_files(spark, folder, [2021, 2022], lake)
    assert found.missing == {}
    columns = {(r["table_name"], r["vintage"], r["column_name"]): tuple(r)[3:] for r in found.columns.collect()}
    for vintage, (name, _) in HEADS.items():
        assert columns["caracteristiques", vintage, "Num_Acc"] == (name, 3, 2, 6)
        assert columns["caracteristiques", vintage, "jour"] == (name, 3, 2, 6)
        assert columns["caracteristiques", vintage, "adr"] == (name, 3, 1, len('rue "A"; n° 3\nbâtiment 2'))
        assert columns["usagers", vintage, "x"] == (f"usagers-{vintage}.csv", 1, 1, 1)
    assert len(columns) == 2 * 9
    bronze = spark.read.parquet(os.path.join(lake, "bronze", "caracteristiques")).where("_millesime = 2022")
    assert [tuple(r) for r in bronze.orderBy("_line_no").select("Num_Acc", "jour", "adr").collect()] == [
        ("001", " 05", 'rue "A"; n° 3\nbâtiment 2'), (None, None, None), ("002", "-1 ", None)]


def test_a_missing_file_stops_its_own_vintage(spark, folder):
    found = land_files(spark, folder, [2021, 2022, 2023])
    assert {r["vintage"] for r in found.columns.select("vintage").distinct().collect()} == {2021, 2022}
    assert list(found.missing) == [2023]
    for name in ("caracteristiques-2023.csv", "carcteristiques-2023.csv", "caract-2023.csv"):
        assert name in found.missing[2023]
    with pytest.raises(landing.FileMissing, match="caract-1999.csv"):
        land_files(spark, folder, [1999])
