"""Severity classifiers on MLlib: feature encoding, class weights, the four model families,
scoring and saved model bundles (a fitted pipeline plus its threshold and version).

Categorical levels are learned from the training rows only: StringIndexer orders them by
bytes and keeps one extra index for unseen levels. Linear and forest models one-hot encode
with that extra index dropped (an unseen level is all zeros); boosted trees split natively
on the indexed categories.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import presets

TREE_FAMILIES = ("random_forest", "boosted_leafwise", "boosted_depthwise")
BOOSTED = ("boosted_leafwise", "boosted_depthwise")


@dataclass(frozen=True)
class ModelSpec:
    """A family, its feature list and its hyperparameters."""

    family: str
    features: tuple[str, ...]
    params: dict = field(default_factory=dict)
    seed: int = presets.SEED

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f in presets.CATEGORICAL_FEATURES)

    @property
    def other(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f not in presets.CATEGORICAL_FEATURES)

    def key(self) -> str:
        text = json.dumps({"f": self.family, "x": self.features, "p": self.params, "s": self.seed},
                          sort_keys=True)
        return hashlib.sha1(text.encode()).hexdigest()[:10]


# Fixed parameters of each family when no search is run. Boosted presets mirror the two
# boosting styles: leaf-wise (31 leaves, so depth 5) and depth-wise (depth 6, row subsampling).
PRESETS: dict[str, dict] = {
    "logistic": {"C": 1.0},
    "random_forest": {"numTrees": 300, "maxDepth": 8, "minInstancesPerNode": 1,
                      "featureSubsetStrategy": "sqrt"},
    "boosted_leafwise": {"maxIter": 60, "stepSize": 0.1, "maxDepth": 5, "minInstancesPerNode": 20},
    "boosted_depthwise": {"maxIter": 60, "stepSize": 0.1, "maxDepth": 6, "subsamplingRate": 0.8,
                          "minInstancesPerNode": 1},
}


ROWS_PER_TASK = 50_000   # of encoded training rows; every tree level is a job over them
COSTLY_ROWS = 5_000      # the same where each row passes hundreds of trees at once, while cores are free
_ENDS = (("_low", -1e9), ("_high", 1e9))  # below and above every measured value


def _inputs(spec: ModelSpec) -> list[str]:
    """Columns of ``model_frame`` that hold the features other than categories."""
    return [f"{c}__x{side}" for c in spec.other for side in
            ([name for name, _ in _ENDS] if spec.family in BOOSTED and c in presets.NULLABLE_FEATURES else [""])]


def model_frame(df: DataFrame, spec: ModelSpec, label: str = presets.LABEL) -> DataFrame:
    """Typed model input: categoricals as text, other features as doubles, label as double.

    Missing values of nullable features: 0 for linear models and forests, see below for boosting.
    """
    cols = [F.col(c).cast("string").alias(c) for c in spec.categorical]
    for c in spec.other:
        value = F.col(c).cast("double")
        if spec.family in BOOSTED and c in presets.NULLABLE_FEATURES:
            # twice, with missing values at either end, so that a split can send them both ways
            cols += [F.coalesce(value, F.lit(end)).alias(f"{c}__x{side}") for side, end in _ENDS]
        else:
            cols.append((F.coalesce(value, F.lit(0.0)) if c in presets.NULLABLE_FEATURES else value).alias(f"{c}__x"))
    extra = [c for c in df.columns if c not in spec.features]
    lab = [F.col(label).cast("double").alias("label")] if label in df.columns else []
    return df.select(*extra, *cols, *lab)


@dataclass(frozen=True)
class Prepared:
    """Encoded training rows (features, label, w, held), ready for any number of fits.

    ``held``: one row in ten, on which boosting can watch its error; other fits use all rows.
    """

    encoder: PipelineModel
    rows: DataFrame
    count: int
    levels: int


def class_weights(rows: int, positives: int, family: str) -> tuple[float, float]:
    """Weights of the two classes: n / (2 n_c), or 1 and negatives / positives for boosting."""
    negatives = rows - positives
    if family in BOOSTED:
        return 1.0, negatives / positives if positives else 1.0
    return (rows / (2 * negatives) if negatives else 1.0), (rows / (2 * positives) if positives else 1.0)


def _dealt(encoded: DataFrame, count: int, boosted: bool) -> DataFrame:
    """Encoded rows in as many partitions as their fits can use.

    Boosting runs many short jobs, so it gets few tasks. A forest's jobs are few and long: it gets a
    task for every core. Rows dealt anew are sorted, as a seed gives the same forest only for rows in
    the same order.
    """
    few = count // ROWS_PER_TASK + 1
    wanted = min(encoded.sparkSession.sparkContext.defaultParallelism, count // COSTLY_ROWS + 1)
    if boosted or wanted <= few:
        return encoded.drop("order").coalesce(few)
    return encoded.repartition(wanted, "order").sortWithinPartitions("order").drop("order")


def prepare(spec: ModelSpec, rows: DataFrame) -> Prepared:
    """Learn the encoding of a family's features from training rows and store the encoded rows."""
    train = model_frame(rows, spec)
    cats = list(spec.categorical)
    idx, hot = [f"{c}__i" for c in cats], [f"{c}__oh" for c in cats]
    boosted = spec.family in BOOSTED
    stages = []
    if cats:
        stages.append(StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        if not boosted:
            stages.append(OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=(idx if boosted else hot) + _inputs(spec),
                                  outputCol="features", handleInvalid="keep"))
    encoder = Pipeline(stages=stages).fit(train)
    size = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")).first()
    weights = class_weights(size["n"], size["positives"], spec.family)
    encoded = encoder.transform(train)
    order = F.xxhash64(*[c for c in ("accident_id",) if c in train.columns] or ["features"])
    held = F.pmod(order, F.lit(10)) == 0
    encoded = encoded.select("features", "label", held.alias("held"), F.when(
        F.col("label") == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])).alias("w"), order.alias("order"))
    levels = max(map(len, encoder.stages[0].labelsArray)) + 1 if cats else 2
    return Prepared(encoder, _dealt(encoded, size["n"], boosted).cache(), size["n"], levels)


def fit_prepared(spec: ModelSpec, data: Prepared) -> PipelineModel:
    """Fit a family on prepared rows; the result includes the encoding.

    Boosting whose parameters have a ``validationTol`` stops at the first tree that doesn't lessen
    the error on the held rows by that share; the number of trees is then a ceiling.
    """
    params = dict(spec.params)
    common = dict(featuresCol="features", labelCol="label", weightCol="w")
    bins = max(32, data.levels + 1)
    if spec.family == "logistic":
        estimator = LogisticRegression(maxIter=1000, regParam=1.0 / (params.get("C", 1.0) * max(data.count, 1)),
                                       elasticNetParam=0.0, standardization=True, **common)
    elif spec.family == "random_forest":
        estimator = RandomForestClassifier(seed=spec.seed, maxBins=bins, **params, **common)
    elif spec.family in BOOSTED:
        if "validationTol" in params:
            common["validationIndicatorCol"] = "held"
        estimator = GBTClassifier(seed=spec.seed, maxBins=bins, **params, **common)
    else:
        raise ValueError(f"unknown family {spec.family}")
    return PipelineModel(stages=[*data.encoder.stages, estimator.fit(data.rows)])


def fit(spec: ModelSpec, rows: DataFrame) -> PipelineModel:
    """Fit a family on the given (training) rows with class weights."""
    data = prepare(spec, rows)
    try:
        return fit_prepared(spec, data)
    finally:
        data.rows.unpersist()


def predict(model: PipelineModel, spec: ModelSpec, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` (of severe) to the rows; other columns pass through."""
    out = model.transform(model_frame(rows, spec, label="__none__"))
    keep = [c for c in rows.columns if c not in spec.features]
    return out.select(*keep, severe_probability().alias("probability"))


def severe_probability() -> Column:
    """The probability of the severe class in a fitted model's output."""
    return F.greatest(F.least(vector_to_array(F.col("probability"))[1], F.lit(1.0)), F.lit(0.0))


@dataclass(frozen=True)
class Bundle:
    """A saved model: pipeline folder, family, features, threshold and version."""

    path: str
    family: str
    features: tuple[str, ...]
    params: dict
    threshold: float
    version: str

    @property
    def spec(self) -> ModelSpec:
        return ModelSpec(self.family, tuple(self.features), dict(self.params))


def save_bundle(spark: SparkSession, model: PipelineModel, spec: ModelSpec, threshold: float,
                path: str) -> Bundle:
    version = f"{spec.family}-{spec.key()}"
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    b = Bundle(path, spec.family, tuple(spec.features), dict(spec.params), float(threshold), version)
    meta = {k: v for k, v in asdict(b).items() if k != "path"}
    spark.createDataFrame([(json.dumps(meta),)], "bundle string").coalesce(1).write.mode(
        "overwrite").text(os.path.join(path, "bundle"))
    return b


def load_bundle(spark: SparkSession, path: str) -> tuple[Bundle, PipelineModel]:
    """Load a bundle once; the threshold and version travel with the model."""
    meta = json.loads(spark.read.text(os.path.join(path, "bundle")).first()[0])
    b = Bundle(path, meta["family"], tuple(meta["features"]), meta["params"], meta["threshold"],
               meta["version"])
    return b, PipelineModel.load(os.path.join(path, "pipeline"))
