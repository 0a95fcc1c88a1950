"""DuckDB SQL fragments used to state, independently of Spark, what some jobs return.

Each job module keeps its reference SQL as a top-level constant next to the job; these helpers
keep the shared text rules (stripping, lenient integer reading, labels) identical everywhere.
"""

from __future__ import annotations

from crashlens import presets

_WS = r"[\x{09}-\x{0D}\x{20}\x{85}\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def nonempty(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def as_int(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def as_double(x: str) -> str:
    s = f"replace({strip(x)}, ',', '.')"
    pat = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({s}, '{pat}') THEN TRY_CAST({s} AS DOUBLE) END)"


def codes(values) -> str:
    return "(" + ", ".join(str(v) for v in values) + ")"


HEADER_KEY = nonempty("coalesce(Num_Acc, Accident_Id)")

# Header accidents with a text label, one row per key: accident_id, vintage, is_grave.
LABELLED = f"""
  hdr AS (SELECT {HEADER_KEY} AS accident_id, min(vintage) AS vintage
          FROM caracteristiques WHERE {HEADER_KEY} IS NOT NULL GROUP BY 1),
  lab AS (SELECT {nonempty('Num_Acc')} AS accident_id,
                 bool_or({strip('grav')} IN ('2', '3')) AS is_grave
          FROM usagers WHERE {nonempty('Num_Acc')} IS NOT NULL GROUP BY 1
          HAVING bool_or({strip('grav')} IN ('2', '3')) IS NOT NULL),
  labelled AS (SELECT hdr.accident_id, hdr.vintage, lab.is_grave
               FROM hdr JOIN lab USING (accident_id))"""

# Per-accident vehicle flags, as in the vehicle rollup.
VEHICLE_FLAGS = f"""
  veh AS (SELECT {nonempty('Num_Acc')} AS accident_id,
            count(DISTINCT coalesce({strip('num_veh')}, chr(0) || 'null')) AS nb_vehicules,
            coalesce(bool_or({as_int('catv')} IN {codes(presets.TWO_WHEELER_CATV)}), false)
              AS flag_2roues_motorise,
            coalesce(bool_or({as_int('catv')} IN {codes(presets.HEAVY_VEHICLE_CATV)}), false)
              AS flag_poids_lourd,
            coalesce(bool_or({as_int('catv')} IN {codes(presets.BIKE_SCOOTER_CATV)}), false)
              AS flag_velo_edp
          FROM vehicules WHERE {nonempty('Num_Acc')} IS NOT NULL GROUP BY 1)"""


def split_case(v: str) -> str:
    return (f"(CASE WHEN {v} <= {presets.TRAIN_LAST_VINTAGE} THEN 'train' "
            f"WHEN {v} = {presets.VALIDATION_VINTAGE} THEN 'validation' "
            f"WHEN {v} = {presets.TEST_VINTAGE} THEN 'test' END)")
