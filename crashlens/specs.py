"""Declarative specs of the Silver tables and of their quality suites."""

from __future__ import annotations

from dataclasses import dataclass, field

from crashlens import presets


@dataclass(frozen=True)
class SilverSpec:
    """How one raw accident table becomes typed Silver: casts, repairs, drops, dedup."""

    table: str
    text: tuple[str, ...] = ()
    tinyint: tuple[str, ...] = ()
    smallint: tuple[str, ...] = ()
    int_: tuple[str, ...] = ()
    double: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    sentinels: dict[str, tuple[str, ...]] = field(default_factory=dict)
    first_row_per_key: bool = False
    age_band_from: str | None = None


# Error markers typed into the lane count from 2022 on; they mean "unknown" (-1).
LANE_SENTINELS = ("#ERREUR", "#VALEURMULTI")

SILVER_SPECS: dict[str, SilverSpec] = {
    "caracteristiques": SilverSpec(
        "caracteristiques", text=("Num_Acc", "hrmn", "dep"),
        tinyint=("jour", "mois", "lum", "agg", "int", "atm", "col"), int_=("an",),
        drop=presets.PSEUDONYMIZED_COLUMNS["caracteristiques"]),
    "lieux": SilverSpec(
        "lieux", text=("Num_Acc",),
        tinyint=("catr", "circ", "vosp", "prof", "plan", "surf", "infra", "situ"),
        smallint=("nbv", "vma"), double=("lartpc", "larrout"),
        drop=presets.PSEUDONYMIZED_COLUMNS["lieux"], sentinels={"nbv": LANE_SENTINELS},
        first_row_per_key=True),
    "vehicules": SilverSpec(
        "vehicules", text=("Num_Acc", "id_vehicule", "num_veh"),
        tinyint=("senc", "catv", "obs", "obsm", "choc", "manv", "motor"), smallint=("occutc",)),
    "usagers": SilverSpec(
        "usagers", text=("Num_Acc", "id_usager", "id_vehicule", "num_veh", "actp"),
        tinyint=("place", "catu", "grav", "sexe", "trajet", "secu1", "secu2", "secu3", "locp",
                 "etatp"),
        drop=("an_nais",), age_band_from="an_nais"),
}


@dataclass(frozen=True)
class Rule:
    """One row rule: kind in {'unique', 'not_null', 'in_set', 'between'}."""

    kind: str
    column: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    mostly: float = 1.0
    optional: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.column}"


def _r(a: int, b: int) -> tuple[int, ...]:
    return tuple(range(a, b + 1))


# Quality suites of the Silver tables; ranges are inclusive.
QUALITY_SUITES: dict[str, tuple[Rule, ...]] = {
    "caracteristiques": (
        Rule("unique", "Num_Acc"),
        Rule("not_null", "dep"),
        Rule("in_set", "mois", _r(1, 12)),
        Rule("in_set", "lum", (-1,) + _r(1, 5)),
        Rule("in_set", "agg", (1, 2)),
        Rule("in_set", "int", _r(-1, 9)),
        Rule("in_set", "atm", _r(-1, 9)),
        Rule("in_set", "col", _r(-1, 7)),
        Rule("between", "jour", low=1, high=31),
        Rule("between", "an", low=2005, high=2030),
    ),
    "lieux": (
        Rule("unique", "Num_Acc"),
        Rule("in_set", "catr", _r(1, 7) + (9,)),
        Rule("in_set", "circ", (-1,) + _r(1, 4)),
        Rule("in_set", "prof", (-1,) + _r(1, 4)),
        Rule("in_set", "plan", (-1,) + _r(1, 4)),
        Rule("in_set", "vosp", _r(-1, 3)),
        Rule("in_set", "surf", _r(-1, 9)),
        Rule("in_set", "infra", _r(-1, 9)),
        Rule("in_set", "situ", (-1,) + _r(1, 6) + (8,)),
        Rule("between", "nbv", low=-1, high=20, mostly=0.999),
        Rule("between", "vma", low=-1, high=200, mostly=0.999),
    ),
    "vehicules": (
        Rule("not_null", "Num_Acc"),
        Rule("not_null", "id_vehicule"),
        Rule("in_set", "senc", _r(-1, 3)),
        Rule("in_set", "obsm", _r(-1, 2) + _r(4, 6) + (9,)),
        Rule("between", "catv", low=-1, high=99),
        Rule("between", "obs", low=-1, high=17),
        Rule("between", "choc", low=-1, high=9),
        Rule("between", "manv", low=-1, high=26),
        Rule("between", "motor", low=-1, high=6),
    ),
    "usagers": (
        Rule("not_null", "Num_Acc"),
        Rule("not_null", "id_usager", optional=True),
        Rule("in_set", "catu", _r(1, 3)),
        Rule("in_set", "grav", (-1,) + _r(1, 4)),
        Rule("in_set", "sexe", (-1, 1, 2)),
        Rule("in_set", "trajet", _r(-1, 5) + (9,)),
        Rule("in_set", "etatp", (-1,) + _r(1, 3)),
        Rule("in_set", "tranche_age", presets.ALL_AGE_BANDS),
        Rule("between", "place", low=-1, high=10),
    ),
}
