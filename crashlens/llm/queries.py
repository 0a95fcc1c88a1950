"""Jobs over a folder of tables: each reads its table whole and applies one operator."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    cover_tree, infill, language_model, packing, pattern_packing, phrases, pieces, quality_classifier,
    quality_rules, simhash, token_counts, token_store, warc,
)
from crashlens.llm.text import fold
from crashlens.sources.tables import read_table, run_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back: place, length and checksum of each."""
    path = run_dir(spark, "token-store")
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    token_store.write_token_store(docs, path, WORD_TOKENIZER, end_id=2)
    read = token_store.read_token_store(spark, path, with_ids=False)
    return read.join(token_store.block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with what each context limit would keep of the corpus."""
    docs = read_table(spark, data_dir, "documents", ["text"])
    return token_counts.context_limits(token_counts.length_histogram(docs, BYTE_TOKENIZER))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: where each piece lies."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.pack(docs, BYTE_TOKENIZER, end_id=1, capacity=2048)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and group those that differ in at most three bits."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return simhash.simhash_groups(docs, shingle=3, distance=3)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    path = run_dir(spark, "warc")
    warc.write_archives(pages, date).write.option("compression", "none").parquet(path)
    return warc.read_archives(spark.read.parquet(path), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure all documents and judge them by the table of quality rules."""
    return quality_rules.judge(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def quality_model(spark: SparkSession, data_dir: str) -> quality_classifier.Model:
    """The quality model learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return quality_classifier.train(quality_classifier.training_rows(docs),
                                    read_table(spark, data_dir, "labels", ["doc_id", "quality"]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents with a model learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = quality_classifier.score(docs, quality_model(spark, data_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.CUT).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model learned from four fifths of them."""
    held_out = fold(F.col("doc_id"), 5) == 1
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("train", ~held_out)
    return language_model.score_texts(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more and name their groups."""
    return cover_tree.near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), 0.95)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into SentencePiece ids and check that decoding restores them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_and_restore(docs, model, merges=True).drop("ids")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language, mined from all documents."""
    return phrases.collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))


def whole_documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into few sequences of 1024 tokens, cutting only those that are longer."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return pattern_packing.pack_whole(docs, BYTE_TOKENIZER, end_id=2, capacity=1024)


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn all documents into fill-in-the-middle examples, with checksums of each and of the text
    restored from it."""
    made = infill.fill_in_middle(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
