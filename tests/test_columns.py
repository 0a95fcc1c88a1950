"""Golden cases of the column builders (text rules, casts, age bands, route keys, distances)."""

from __future__ import annotations

import math
import time

from pyspark.sql import functions as F

from crashlens.functions.columns import (
    WHITE_SPACE, age_band, decode, haversine_m, lenient_double, lenient_int, pad_left, route_key, strip,
)
from crashlens import presets


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_removes_unicode_blanks(spark):
    rows = [(" a ",), (" b ",), ("\tc ",), (None,), ("d e",)]
    assert _one(spark, rows, "s string", strip("s")) == ["a", "b", "c", None, "d e"]


def test_strip_equals_trimming_whatever_stands_at_the_ends(spark):
    ends = ["", "a", "~", "!", "é", "\x7f", "~é", *WHITE_SPACE]
    rows = [(a + middle + b,) for a in ends for middle in ("", "x y") for b in ends]
    assert _one(spark, rows, "s string", strip("s")) == [r[0].strip(WHITE_SPACE) for r in rows]


def test_clean_values_are_stripped_for_less_than_a_trim(spark):
    text = spark.range(0, 1_000_000, 1, 1).select(F.concat(F.lit("a"), F.col("id").cast("string")).alias("s"))

    def seconds(stripped):
        start = time.perf_counter()
        text.agg(F.sum(F.length(stripped))).collect()
        return time.perf_counter() - start

    runs = [(seconds(strip("s")), seconds(F.btrim("s", F.lit(WHITE_SPACE)))) for _ in range(3)]
    assert min(r[0] for r in runs) < 0.8 * min(r[1] for r in runs)


def test_lenient_int_reads_codes(spark):
    rows = [(" -1",), ("2",), ("abc",), ("",), ("05",), (None,), ("1.0",)]
    assert _one(spark, rows, "s string", lenient_int("s")) == [-1, 2, None, None, 5, None, None]


def test_lenient_int_out_of_range_is_null(spark):
    assert _one(spark, [("300",), ("-128",)], "s string", lenient_int("s", "tinyint")) == [None, -128]


def test_decimal_comma(spark):
    rows = [("1,50",), (" -1",), ("7.5",), ("1d",), ("NaN",), (None,)]
    assert _one(spark, rows, "s string", lenient_double("s")) == [1.5, -1.0, 7.5, None, None, None]


def test_age_bands_in_order(spark):
    rows = [(2023, b) for b in (2010, 2000, 1995, 1980, 1965, 1950)]
    got = _one(spark, rows, "v int, b int", age_band("v", F.col("b")))
    assert got == ["0-17", "18-24", "25-34", "35-49", "50-64", "65+"]


def test_age_bands_unknown(spark):
    rows = [(2023, None), (2023, 2030), (2023, 1800)]
    assert _one(spark, rows, "v int, b int", age_band("v", F.col("b"))) == ["Inconnu"] * 3


def test_age_band_bounds_are_inclusive(spark):
    rows = [(2023, 2023 - a) for a in (0, 17, 18, 24, 25, 64, 65, 110, 111)]
    got = _one(spark, rows, "v int, b int", age_band("v", F.col("b")))
    assert got == ["0-17", "0-17", "18-24", "18-24", "25-34", "50-64", "65+", "65+", "Inconnu"]


def test_collision_labels(spark):
    rows = [(7,), (99,), (None,), (1,)]
    got = _one(spark, rows, "c int", decode("c", presets.COLLISION_LABELS, presets.COLLISION_UNKNOWN))
    assert got == ["Sans collision", "Non renseigné", "Non renseigné", "Deux véhicules - frontale"]


def test_route_keys(spark):
    rows = [("A63", 1), (" A63A ", 1), ("63", 2), ("AUTOROUTE A 63", 1), ("RN 10", 2), (None, 1),
            ("a63", 1), ("N 7", 1)]
    got = _one(spark, rows, "v string, c int", route_key(F.col("v"), F.col("c")))
    assert got == ["A0063", "A0063", "N0063", None, None, None, None, "A0007"]


def test_pad_never_truncates(spark):
    rows = [("971",), ("5",), ("2A",)]
    assert _one(spark, rows, "s string", pad_left(F.col("s"), 2)) == ["971", "05", "2A"]


def test_haversine_matches_formula(spark):
    lat1, lon1, lat2, lon2 = 48.8566, 2.3522, 48.8584, 2.2945
    got = _one(spark, [(lat1, lon1, lat2, lon2)], "a double, b double, c double, d double",
               haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")))[0]
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    assert abs(got - 2 * 6_371_000 * math.asin(math.sqrt(h))) < 1e-6
