"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the rows that go on; its result is written as
Parquet in the session's shared folder and read back before the next stage begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import packing, quality_classifier, quality_rules, simhash
from crashlens.llm.queries import BYTE_TOKENIZER, quality_model
from crashlens.llm.storage import stored
from crashlens.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, quality_model(spark, data_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in sequences of 2048 tokens."""
    return packing.pack(docs, BYTE_TOKENIZER, end_id=1, capacity=2048)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", apply_quality_rules),
    ("SimHash near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
