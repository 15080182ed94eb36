import random

import numpy as np
import pytest

from playledger.llm import queries, toxicity
from playledger.llm.logistic import SparseMatrix, fit_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def test_classifies_held_out_documents(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    chain = toxicity.train_chain(docs, labels.filter("doc_id % 4 > 0"), ["toxic"])
    scored = toxicity.score_categories(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    grouped_by_label = scored.selectExpr(
        "toxic", "int(toxicity.toxic >= 0.5) AS flagged"
    ).groupBy("toxic")
    flag_rates = dict(grouped_by_label.avg("flagged").collect())
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def test_every_document_is_scored(spark, sample_dir):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == [
        row["doc_id"] for row in read_rows(sample_dir)
    ]
    assert all(0 <= row.score <= 1 and row.toxic == (row.score >= 0.5) for row in rows)


def test_classifier_chain_uses_earlier_predictions_as_features(spark):
    # Synthetic insults and threats. Every "blarg" row has a null toxic label, so the last model
    # can only flag that word through the earlier predictions in the chain.
    templates = [("", 0, 0, 0)] * 3 + [
        ("snork", 1, 0, 1),
        ("dweeb", 1, 0, 1),
        ("fudge", 1, 0, 1),
    ]
    templates += [("blarg", 1, 0, None), ("zap", 0, 1, 1)]
    cases = list(enumerate(templates * 40))
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 12)} {template[0]}{'xyz'[n % 3]}")
            for n, template in cases
        ],
    )
    label_rows = [(n, *template[1:]) for n, template in cases]
    labels = spark.createDataFrame(
        label_rows * 2 + [(None, 1, 1, 1), (9999, 1, 1, 1)], LABEL_SCHEMA
    )
    chain = toxicity.train_chain(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels, "text"),
        labels.columns[1:],
    )
    assert min(chain.held_out_accuracy.values()) > 0.98

    texts = [
        "You BLARGISH one!",
        f"{generate_text(1, 20_000)} zapped",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    scored = toxicity.score_categories(
        with_conflicting_columns(documents(spark, texts), "toxicity"), chain
    )
    predictions = [
        [round(p) for p in row.toxicity] for row in scored.orderBy("doc_id").collect()
    ]
    assert predictions == [[1, 0, 1], [0, 1, 1]] + [[0, 0, 0]] * 2 * len(
        EDGE_CASE_TEXTS
    )


def test_classifier_chain_uses_out_of_fold_probabilities(spark):
    rng = random.Random(0)
    labels = spark.createDataFrame(
        [(n, *[rng.randint(0, 1)] * 3) for n in range(300)], LABEL_SCHEMA
    )
    docs = documents(spark, [generate_text(n, 40) for n in range(300)])
    chain = toxicity.train_chain(docs, labels, ["insult"], min_z=0.5, penalty=0.2)
    scored = toxicity.score_categories(docs, chain).join(labels, "doc_id")
    assert scored.filter("round(toxicity.insult) = insult").count() > 0.9 * 300
    assert chain.held_out_accuracy["insult"] < 0.6


def test_scores_are_zero_without_training_labels(spark):
    docs = documents(spark, ["a", None])
    chain = toxicity.train_chain(
        docs, spark.createDataFrame([], LABEL_SCHEMA), ["insult", "toxic"]
    )
    scored = toxicity.score_categories(docs, chain).collect()
    assert [row.toxicity for row in scored] == [(0, 0)] * 2
    assert toxicity.score_categories(documents(spark, []), chain).collect() == []


def test_fit_logistic_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((400, 60)) < 0.2
    labels = rng.random(400) < 0.1 + 0.4 * matrix[:, :2].sum(axis=1)
    features = SparseMatrix(*np.nonzero(matrix), np.ones(matrix.sum()), *matrix.shape)
    weights = fit_logistic(
        features, labels, np.ones(400, bool), np.ones(60, bool), penalty=2.0
    )
    gradient = (labels - features.probabilities(weights)) @ matrix
    assert weights[1:].min() == 0 and gradient.max() < 2.03
    assert gradient[weights[1:] > 0] == pytest.approx(2.0, abs=0.02)
