"""Corpus jobs: each applies one operator to a whole table of the folder ``sf_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    chat,
    cosine_links,
    decontamination,
    language,
    licenses,
    lm_scoring,
    pii,
    quality,
    repeats,
    simhash,
    vectors,
    whitening,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    judged = quality.judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score", "threshold")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle=4, radius=4)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth whose labels were not used.
    """
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = docs.where(~held_out).select("doc_id", "text", "lang")
    found = language.identify_languages(docs.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = _vocabulary()
    encoded = bpe.encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary)
    return bpe.decode_ids(encoded.drop("text"), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document.

    ``base_sha256`` covers the spans that exact patterns find, ``spans`` also
    those that the tagger adds, each as kind:start:end.
    """
    found = pii.find_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def place(s: Column) -> Column:
        return F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"])
    both = F.transform(F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        place(s).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(both).alias("spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark items that each document contains, with their similarity."""
    return decontamination.find_benchmark_items(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), similarity=0.8)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.find_licenses(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered for training."""
    return chat.format_chats(_table(spark, sf_dir, "conversations"))


def document_lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return lm_scoring.score_documents(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document 200-byte strings cover that occur again, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight leading components, each with variance 1.

    Entries are taken as multiples of 1/1024. ``deviation`` is null where it
    exceeds 64 bits; ``full_deviation`` holds it always.
    """
    given = _table(spark, sf_dir, "embeddings").where(vectors.is_finite(F.col("embedding")))
    fixed = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    return whitening.whiten(given.select("vec_id", fixed.alias("vector")), components=8).select(
        "vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
        "explained", "identity_error", F.col("deviation").alias("full_deviation"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many others each embedding is nearly equal to, and the group that these links form."""
    given = _table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return cosine_links.near_duplicate_vectors(given, cosine=0.9)
