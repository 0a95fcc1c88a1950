"""Column builders shared by every job.

All of them are plain ``pyspark.sql.functions`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens import presets

# White space removed at both ends of every raw value: ASCII controls tab to carriage return,
# the blank, next-line, and every Unicode space, line and paragraph separator (no-break
# spaces included).
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode included; null stays null.

    Trimming looks every end character up in the whole list of white space. Most values begin and
    end with a visible ASCII character, which two comparisons tell for less, and stay as they are.
    """
    def visible(text: Column) -> Column:
        return (text >= "!") & (text <= "~")

    value = col_(c)
    return F.when(visible(value) & visible(F.substring(value, -1, 1)), value).otherwise(
        F.btrim(value, F.lit(WHITE_SPACE)))


def strip_nonempty(c: str | Column) -> Column:
    """Stripped text, or null when nothing is left."""
    return F.nullif(strip(c), F.lit(""))


def lenient_int(c: str | Column, type_: str = "int") -> Column:
    """Stripped text read as an integer: ``" -1"`` is -1, ``"05"`` is 5, anything else is null."""
    return stripped_int(strip(c), type_)


def stripped_int(s: Column, type_: str = "int") -> Column:
    """``lenient_int`` of text that is stripped already."""
    return F.when(s.rlike(_INTEGER), s.try_cast(type_))


def lenient_double(c: str | Column, decimal_comma: bool = True) -> Column:
    """Stripped text read as a plain decimal, a comma standing for the point when allowed."""
    return stripped_double(strip(c), decimal_comma)


def stripped_double(s: Column, decimal_comma: bool = True) -> Column:
    """``lenient_double`` of text that is stripped already."""
    if decimal_comma:
        s = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def in_codes(c: str | Column, codes: Iterable[int]) -> Column:
    """True when the integer column is in the code set; null input gives false."""
    return F.coalesce(col_(c).isin(list(codes)), F.lit(False))


def any_in(c: str | Column, codes: Iterable[int]) -> Column:
    """Aggregate: some row of the group has a code in the set; false otherwise."""
    return F.coalesce(F.bool_or(in_codes(c, codes)), F.lit(False))


def age_band(vintage: str | Column, birth_year: Column) -> Column:
    """Age band of age = vintage - birth year; null, negative or over the maximum is unknown."""
    age = col_(vintage) - birth_year
    expr = F.when(age.isNull() | (age < 0) | (age > presets.AGE_MAX), F.lit(presets.AGE_UNKNOWN))
    for upper, label in presets.AGE_BANDS:
        expr = expr.when(age <= upper, F.lit(label))
    return expr.otherwise(F.lit(presets.AGE_OLDEST_BAND))


def decode(c: str | Column, labels: Mapping[int, str], default: str) -> Column:
    """Code to label through a literal map; null and unknown codes get the default."""
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_(c)), F.lit(default))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = presets.EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; the asin argument is clamped to 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def pad_left(c: Column, width: int, fill: str = "0") -> Column:
    """Left pad to at least ``width`` characters, never truncating longer text."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), fill)


# A typed road number: optional A or N, one to four digits, up to two letter suffixes.
ROUTE_PATTERN = r"^\s*[AN]?\s*(\d{1,4})[A-Za-z]{0,2}\s*$"


def route_key(voie: Column, catr_code: Column) -> Column:
    """``A0063``-style key of a motorway (catr 1) or national road (catr 2); null otherwise."""
    digits = F.when(voie.rlike(ROUTE_PATTERN), F.regexp_extract(voie, ROUTE_PATTERN, 1))
    prefix = F.when(catr_code == 1, F.lit("A")).when(catr_code == 2, F.lit("N"))
    return F.concat(prefix, F.lpad(digits, 4, "0"))


def hour_of_hrmn(hrmn: Column) -> Column:
    """Integer of the first two characters of an ``HH:MM`` text; null when not an integer."""
    return lenient_int(F.substring(strip(hrmn), 1, 2))
