"""Multi-label toxicity scoring with a chain of linear classifiers.

Categories are predicted sequentially, and each model receives the text features plus the
probabilities of the preceding categories. During training, those probabilities are out-of-fold
predictions from models that never saw the row, so later models weight them according to how
reliable they are on unseen text.

Features are log-scaled counts of words, word prefixes (which generalise across inflections) and
symbol sequences. Feature weights are non-negative, so padding an insult with harmless text cannot
hide it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from playledger.llm.batches import (
    flat_map_distinct,
    extract_words,
    lists_from_parent_indices,
    get_parent_indices,
    with_arrow_column,
)
from playledger.llm.documents import valid_utf8_text
from playledger.llm.logistic import SparseMatrix, fit_logistic
from playledger.llm.sampling import balanced_sample
from playledger.operators.joins import look_up
from playledger.session import materialize_as_table, create_snapshot

_PREFIX_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain of logistic regression models, one per category.

    ``weights[n]`` holds a bias, one weight per feature, and one for each of ``categories[:n]``.
    ``held_out_accuracy`` is each category's out-of-fold accuracy on the training sample.
    """

    categories: list[str]
    features: pa.Array
    weights: list[np.ndarray]
    held_out_accuracy: dict[str, float]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = 8000,
    folds: int = 3,
    min_z: float = 3.5,
    penalty: float = 1.0,
) -> ClassifierChain:
    """Train a classifier chain in the order of ``categories``, which are 0/1 columns of ``labels``.

    Training uses the full texts of at most ``sample_rows`` labelled rows, balanced across label
    combinations. Each model uses only features whose association with its category has a z-score of
    at least ``min_z`` in its own training folds. ``penalty`` is the L1 regularisation strength.

    A null label excludes the row from that category's fit, and null ids never match. Duplicate
    texts count once and are positive if any duplicate is. A category with no positive rows gets a
    probability of 0.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_exprs = [
        (labels[name] != 0).cast("int").alias(alias)
        for name, alias in zip(categories, label_cols)
    ]
    labelled = labels.select("doc_id", *label_exprs).dropna(
        how="all", subset=label_cols
    )
    sampled_labels = create_snapshot(
        balanced_sample(labelled, struct(*label_cols), lit(1), sample_rows)
    )
    sample = materialize_as_table(
        look_up(
            docs.select("doc_id", "text"), sampled_labels.for_join(), "doc_id", "inner"
        )
        .groupBy(valid_utf8_text().alias("text"))
        .agg(*(F.max(name).alias(name) for name in label_cols))
        .withColumn("lot", xxhash64("text"))
        .withColumn("fold", pmod("lot", lit(folds)))
    )

    selected = (
        _select_features(sample, label_cols, folds, min_z).toArrow().sort_by("feature")
    )
    features = selected["feature"].combine_chunks()
    feature_mask = (
        pc.list_flatten(selected["allowed"])
        .to_numpy()
        .reshape(-1, len(label_cols), folds + 1)
    )
    count_features = partial(_count_features, features=features)
    return_type = "array<struct<feature: int, count: int>>"
    vectorized = with_arrow_column(
        sample, "text", return_type, col("text"), lambda: count_features
    )
    table = vectorized.toArrow().sort_by("lot")
    inputs, fold_ids = (
        _build_feature_matrix(table["text"].combine_chunks(), len(features)),
        table["fold"].to_numpy(),
    )

    weights, accuracy = [], {}
    for i, category in enumerate(categories):
        y_true = table[label_cols[i]].fill_null(-1).to_numpy()
        input_mask = np.vstack([feature_mask[:, i], np.ones((i, folds + 1), bool)])
        *fold_weights, final_weights = (
            fit_logistic(
                inputs,
                y_true > 0,
                (y_true >= 0) & (fold_ids != fold),
                input_mask[:, fold],
                penalty,
            )
            for fold in range(folds + 1)
        )
        oof_probs = np.choose(fold_ids, [inputs.probabilities(w) for w in fold_weights])
        inputs = inputs.with_column(oof_probs)
        weights.append(final_weights)
        accuracy[category] = float(
            np.sum((oof_probs >= 0.5) == y_true) / max(1, np.sum(y_true >= 0))
        )
    return ClassifierChain(list(categories), features, weights, accuracy)


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``toxicity`` struct with the probability of each category. Requires no shuffle.

    Each row is scored independently on its full text. A null or empty text has no features.
    """

    def predict_proba(texts: pa.Array) -> pa.StructArray:
        inputs = _build_feature_matrix(
            _count_features(texts, chain.features), len(chain.features)
        )
        probs = []
        for weights in chain.weights:
            probs.append(inputs.probabilities(weights))
            inputs = inputs.with_column(probs[-1])
        return pa.StructArray.from_arrays(probs, chain.categories)

    return_type = (
        f"struct<{', '.join(f'`{name}`: double' for name in chain.categories)}>"
    )
    return with_arrow_column(
        docs, "toxicity", return_type, valid_utf8_text(), lambda: predict_proba
    )


def _select_features(
    sample: DataFrame, label_cols: list[str], folds: int, min_z: float
) -> DataFrame:
    """Return the features selected for at least one model.

    ``allowed`` has one flag per label and held-out fold, where each label's last flag covers the
    full sample. A flag is set if the feature's count of positive rows has a z-score of at least
    ``min_z`` under the hypergeometric distribution.
    """
    train_labels = [
        f"if(fold = {fold}, NULL, {label})"
        for label in label_cols
        for fold in range(folds + 1)
    ]
    stats_sql = ", ".join(
        f"struct(count({expr}) AS rows, sum({expr}) AS hits)" for expr in train_labels
    )
    stats_expr = F.expr(f"array({stats_sql}) AS tallies")
    totals = sample.agg(stats_expr).first()["tallies"]

    featurized = with_arrow_column(
        sample, "text", "array<string>", col("text"), lambda: _extract_all_features
    )
    counts = (
        featurized.withColumn("feature", explode("text"))
        .groupBy("feature")
        .agg(stats_expr)
    )
    flags = []
    for i, total in enumerate(totals):
        stats = col("tallies")[i]
        base_rate = (total.hits or 0) / max(1, total.rows)
        variance = (
            stats.rows
            * base_rate
            * (1 - base_rate)
            * (1 - stats.rows / max(1, total.rows))
        )
        z_score = try_divide(stats.hits - stats.rows * base_rate, sqrt(variance))
        flags.append(coalesce(z_score >= min_z, lit(False)))
    return counts.select("feature", array(*flags).alias("allowed")).filter(
        "array_max(allowed)"
    )


def _extract_token_features(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the features of whitespace-delimited tokens and the token index of each feature."""
    word_lists = extract_words(tokens)
    words = word_lists.values
    parents = get_parent_indices(word_lists)
    lengths = pc.utf8_length(word_lists.values).to_numpy()
    symbols = pc.replace_substring_regex(tokens, r"[\pL\pM\pN]+", "")
    has_symbols = pc.binary_length(symbols).to_numpy() > 0
    features = [
        pc.binary_join_element_wise(words, "", " "),
        symbols.filter(has_symbols),
    ]
    token_indices = [parents, np.flatnonzero(has_symbols)]
    for length in _PREFIX_LENGTHS:
        features.append(
            pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
        )
        token_indices.append(parents[lengths >= length])
    return pa.concat_arrays(features), np.concatenate(token_indices)


def _count_features(texts: pa.Array, features: pa.Array) -> pa.ListArray:
    """For each text, return the index and ``count`` of every entry of ``features`` it contains."""

    def get_feature_ids(tokens: pa.Array) -> pa.ListArray:
        token_features, token_indices = _extract_token_features(tokens)
        ids = pc.index_in(token_features, features).fill_null(-1).to_numpy()
        return lists_from_parent_indices(
            ids[ids >= 0], token_indices[ids >= 0], len(tokens)
        )

    id_lists = flat_map_distinct(pc.ascii_split_whitespace(texts), get_feature_ids)
    packed_keys, counts = np.unique(
        get_parent_indices(id_lists) << 32 | id_lists.values.to_numpy(),
        return_counts=True,
    )
    fields = {"feature": packed_keys.astype(np.int32), "count": counts.astype(np.int32)}
    return lists_from_parent_indices(
        pa.record_batch(fields).to_struct_array(), packed_keys >> 32, len(texts)
    )


def _build_feature_matrix(
    feature_counts: pa.ListArray, num_features: int
) -> SparseMatrix:
    features, counts = (field.to_numpy() for field in feature_counts.values.flatten())
    return SparseMatrix(
        get_parent_indices(feature_counts),
        features,
        np.log2(1 + counts),
        len(feature_counts),
        num_features,
    )


def _extract_all_features(texts: pa.Array) -> pa.ListArray:
    features = _extract_token_features(
        pc.ascii_split_whitespace(texts).values.unique()
    )[0].unique()
    feature_counts = _count_features(texts, features)
    return pa.ListArray.from_arrays(
        feature_counts.offsets, features.take(feature_counts.values.field("feature"))
    )
