"""Domain constants of the road-accident severity workload.

Operators take these as default parameters; a caller may pass other values.
"""

from __future__ import annotations

# Yearly vintages of the accident files and the temporal split used by model training.
VINTAGES: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)
TRAIN_LAST_VINTAGE = 2021
VALIDATION_VINTAGE = 2022
TEST_VINTAGE = 2023

# The four raw accident tables and their provenance columns as landed.
ACCIDENT_TABLES: tuple[str, ...] = ("caracteristiques", "lieux", "vehicules", "usagers")
LANDING_COLUMNS: tuple[str, ...] = ("vintage", "source_file", "line_no")

# Severity label: an injury code (grav) of 2 (killed) or 3 (hospitalised) makes an accident severe.
SEVERE_GRAV: tuple[int, ...] = (2, 3)
# Person categories (catu): 1 driver, 3 pedestrian.
DRIVER_CATU = 1
PEDESTRIAN_CATU = 3

# Vehicle categories (catv) behind the three vehicle involvement flags.
TWO_WHEELER_CATV: tuple[int, ...] = (2, 30, 31, 32, 33, 34, 35, 36, 41, 42, 43)
HEAVY_VEHICLE_CATV: tuple[int, ...] = (13, 14, 15, 16, 17, 37, 38)
BIKE_SCOOTER_CATV: tuple[int, ...] = (1, 50, 60, 80)

# Collision type labels by code (col); every other code, and null, is "Non renseigné".
COLLISION_LABELS: dict[int, str] = {
    1: "Deux véhicules - frontale",
    2: "Deux véhicules - par l'arrière",
    3: "Deux véhicules - par le côté",
    4: "Trois véhicules et plus - en chaîne",
    5: "Trois véhicules et plus - collisions multiples",
    6: "Autre collision",
    7: "Sans collision",
}
COLLISION_UNKNOWN = "Non renseigné"

# Age bands by inclusive upper age; older is "65+"; unknown or implausible ages are "Inconnu".
AGE_BANDS: tuple[tuple[int, str], ...] = (
    (17, "0-17"),
    (24, "18-24"),
    (34, "25-34"),
    (49, "35-49"),
    (64, "50-64"),
)
AGE_OLDEST_BAND = "65+"
AGE_UNKNOWN = "Inconnu"
AGE_MAX = 110
KNOWN_AGE_BANDS: tuple[str, ...] = tuple(b for _, b in AGE_BANDS) + (AGE_OLDEST_BAND,)
ALL_AGE_BANDS: tuple[str, ...] = KNOWN_AGE_BANDS + (AGE_UNKNOWN,)

# Driver sex codes as reported by the fairness audit.
SEX_LABELS: dict[int, str] = {1: "Homme", 2: "Femme"}

# Columns removed from Silver so that no location or address survives.
PSEUDONYMIZED_COLUMNS: dict[str, tuple[str, ...]] = {
    "caracteristiques": ("lat", "long", "adr", "com"),
    "lieux": ("voie", "v1", "v2", "pr", "pr1"),
}

# Model features, in the order the models see them.
CATEGORICAL_FEATURES: tuple[str, ...] = (
    "luminosite",
    "departement",
    "intersection",
    "meteo",
    "type_collision",
    "categorie_route",
    "regime_circulation",
    "voie_reservee",
    "profil_route",
    "trace_plan",
    "etat_surface",
    "infrastructure",
    "situation",
)
NUMERIC_FEATURES: tuple[str, ...] = ("nb_voies", "vitesse_max", "heure", "nb_vehicules", "mois")
BOOLEAN_FEATURES: tuple[str, ...] = ("agglomeration",)
FLAG_FEATURES: tuple[str, ...] = (
    "flag_2roues_motorise",
    "flag_poids_lourd",
    "flag_velo_edp",
    "flag_pieton",
)
NULLABLE_FEATURES: tuple[str, ...] = ("tmja", "ratio_pl")

FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "baseline": CATEGORICAL_FEATURES + NUMERIC_FEATURES + BOOLEAN_FEATURES,
    "enriched": CATEGORICAL_FEATURES + NUMERIC_FEATURES + BOOLEAN_FEATURES + FLAG_FEATURES,
}
LABEL = "is_grave"
YEAR = "annee"

# Promotion gates, drift alert level and search budget.
RECALL_TARGET = 0.80
RECALL_GATE = 0.80
MACRO_F1_GATE = 0.70
PSI_ALERT = 0.2
SEARCH_DRAWS = 15
SEARCH_FOLDS = 3
TUNING_DRAWS = 3   # per family in the benchmark, which every job with a promoted model waits for
TUNING_FOLDS = 1
TUNING_TREES = 40  # of boosted models there: each level of each tree is a Spark job
EARLY_STOP = 1e-4  # boosting ends when a tree lessens the error on held rows by a smaller share
SEED = 42
DEFAULT_THRESHOLD = 0.47

# A per-group threshold needs this many validation positives.
MIN_GROUP_POSITIVES = 30

# Spatial matching of accidents to counting arcs.
MATCH_RADIUS_M = 300.0
EARTH_RADIUS_M = 6_371_000.0

# Model families of the benchmark.
FAMILIES: tuple[str, ...] = ("logistic", "random_forest", "boosted_leafwise", "boosted_depthwise")
