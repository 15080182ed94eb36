"""Corpus pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema and row values. See the operators' docstrings for how they
handle nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.llm import exact, language, mixing, pieces, simhash
from playledger.llm.queries import PIECE_MODEL_FILE, SOURCE_WEIGHTS, get_tokenizer_path
from playledger.session import materialize_as_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or whose top language probability is below 0.5."""
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact.get_distinct_documents(exact.build_index(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each at most three times."""
    mix = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mixing.get_mixed_documents(docs, mix).select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and flag whether the ids decode back to its text."""
    return pieces.encode_and_verify(
        docs, get_tokenizer_path(PIECE_MODEL_FILE)
    ).selectExpr(
        "doc_id", "lang", "source", "bigint(size(encoded.ids)) AS n_tokens", "encoded.*"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
