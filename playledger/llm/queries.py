"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    crc32,
    expr,
    inline,
    lit,
    size,
    sort_array,
)

from playledger.llm import (
    embeddings,
    exact,
    language,
    licenses,
    mixing,
    pieces,
    simhash,
    token_records,
    toxicity,
)
from playledger.llm.license_templates import FAMILY_NAME_TEMPLATES
from playledger.session import new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Sampling weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover matches that name the MIT,
    Apache or General Public License. ``labels`` and the maximum ``score`` cover all templates.
    """

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    template_names = [template.name for template in FAMILY_NAME_TEMPLATES]
    scanned = licenses.scan_licenses(_read_table(spark, data_dir, "documents"))
    flattened = scanned.select("doc_id", inline(array("license_scan")))
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(template_names)
    )
    return flattened.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix of up to three epochs."""
    docs = _read_table(spark, data_dir, "documents")
    return mixing.count_sampled_words(
        mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact.group_exact_duplicates(exact.build_index(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by SimHash of three-word shingles, with a Hamming distance threshold of 3."""
    return simhash.group_near_duplicates(_read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group the embeddings within each label, with a cosine similarity threshold of 0.98."""
    return embeddings.group_similar_vectors(_read_table(spark, data_dir, "embeddings"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of documents ``held_out`` as a test set."""
    held_out = expr("crc32(string(doc_id)) % 5 <=> 0")
    docs = _read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. The classifier chain predicts spam (quality 0) first."""
    docs = _read_table(spark, data_dir, "documents")
    labels = _read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    chain = toxicity.train_chain(docs, labels, ["spam", "toxic"])
    return toxicity.score_categories(docs, chain).selectExpr(
        "doc_id",
        "toxicity.toxic >= 0.5 AS toxic",
        "toxicity.toxic AS score",
        "toxicity.spam AS spam_score",
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read back each record's position and checksum."""
    docs = _read_table(spark, data_dir, "documents")
    location = new_scratch_path(spark)
    token_records.write_token_records(
        docs, location, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    records = token_records.read_all_records(spark, location, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_file = get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    return pieces.encode_and_verify(
        _read_table(spark, data_dir, "documents"), model_file
    ).selectExpr("doc_id", "bigint(size(encoded.ids)) AS n_tokens", "encoded.*")


def get_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
