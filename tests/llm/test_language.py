import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql.functions import col, lit

from playledger.llm import language, queries
from playledger.llm.sampling import balanced_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": ("ta", "ren", "os", "mi"),
    "bb": ("żu", "vo", "os", "ké"),
    "cc": ("да", "но"),
}
TRAINING_ROWS = [
    (n, generate_text(n, 30, SYLLABLES[lang]), lang)
    for n, lang in enumerate(list(SYLLABLES) * 3)
]


def extract_words(text):
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").replace("İ", "i").lower())


def features(word, ngram_size):
    padded = f" {word} "
    ngrams = [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
    return ngrams if ngram_size else [word]


def reference_identify_language(counts, text):
    log_likelihoods = dict.fromkeys(SYLLABLES, 0.0)
    for word, word_count in Counter(extract_words(text)).items():
        for ngram_size in 0, 4, 3, 2, 1:
            counts_by_lang = {
                lang: counts[lang, ngram_size] for lang in log_likelihoods
            }
            if known_features := [
                f
                for f in features(word, ngram_size)
                if any(f in c for c in counts_by_lang.values())
            ]:
                for lang, lang_counts in counts_by_lang.items():
                    log_probs = [
                        (
                            math.log(lang_counts[f] / lang_counts.total())
                            if f in lang_counts
                            else -17
                        )
                        for f in known_features
                    ]
                    log_likelihoods[lang] += (
                        word_count * sum(log_probs) / len(known_features)
                    )
                break
    best_lang = max(log_likelihoods, key=log_likelihoods.get)
    score = 1 / sum(
        math.exp(value - log_likelihoods[best_lang])
        for value in log_likelihoods.values()
    )
    return (
        (best_lang, pytest.approx(score, abs=1e-4))
        if extract_words(text)
        else ("und", 0)
    )


def test_scores_match_reference_implementation(spark):
    counts = defaultdict(Counter)
    for _, text, lang in TRAINING_ROWS:
        for word in extract_words(text):
            for ngram_size in range(5):
                counts[lang, ngram_size].update(features(word, ngram_size))
    invalid_rows = [(90, "ignored", None), (91, None, "dd"), (None, "123", "ee")]
    model = language.train_language_model(
        documents(spark, TRAINING_ROWS * 2 + invalid_rows)
    )
    assert model.languages == list(SYLLABLES)

    texts = [
        *EDGE_CASE_TEXTS,
        "os",
        "OS, osos!",
        "xxrenxx",
        "qżq",
        "д",
        "\u0301",
        generate_text(99, 2),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "language")
    for row in language.identify_languages(docs_df, model).collect():
        assert tuple(row.language) == reference_identify_language(
            counts, row.text
        ), row.text

    docs_df = with_conflicting_columns(
        documents(spark, ["tami ren", "tami ren", "123", None, "日本語"]), "language"
    )
    filtered_df = language.filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    rows = queries.languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_training_excludes_held_out_rows_and_handles_empty_input(spark, tmp_path):
    held_out_id = next(n for n in range(99) if zlib.crc32(b"%d" % n) % 5 == 0)
    data_dir = write_documents(tmp_path, [(held_out_id, "some words", "aa")])
    assert queries.languages(spark, data_dir).collect() == [
        (held_out_id, True, "und", 0.0)
    ]
    model = language.train_language_model(documents(spark, []))
    assert language.identify_languages(documents(spark, []), model).collect() == []
    assert (
        language.filter_by_language_score(
            documents(spark, ["a", "1", None]), model
        ).count()
        == 1
    )


def test_balanced_sample_respects_budget_and_keeps_rare_classes(spark):
    df = spark.range(5000).selectExpr("id", "id < 20 AS rare")
    sample = balanced_sample(df.union(df), col("rare"), lit(2), budget=400).collect()
    class_counts = Counter(row.rare for row in sample)
    assert (
        len(set(sample)) == len(sample)
        and class_counts[True] == 20
        and 80 <= class_counts[False] <= 100
    )
