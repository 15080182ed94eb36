from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from playledger.llm import queries
from playledger.session import materialize_as_table
from tests.llm.corpus import (
    write_documents,
    documents,
    generate_text,
    with_conflicting_columns,
)

LONG_TEXT = generate_text("long", 20_000)
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 400), "aa", ["a", "b", None][n % 3], n) for n in range(120)
]
DIRTY_DOCUMENTS = [
    *[(200, None, "aa", "a"), (201, "", None, None), (202, "12 34 !!", "aa", "b")],
    *[(210, CLEAN_DOCUMENTS[5][1], None, "b")] * 2,
    (None, CLEAN_DOCUMENTS[6][1], "aa", "a"),
    *[
        (220, LONG_TEXT, "aa", "a"),
        (221, f"{LONG_TEXT} ta", "aa", "b"),
        (222, LONG_TEXT.upper(), "aa", None),
    ],
]


def test_each_stage_produces_expected_output(spark):
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS), "language", "ids"
    )
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    after_lang_filter, after_exact_dedup, after_near_dedup, after_mix, _ = (
        Counter(r.doc_id for r in rows) for rows in stage_outputs
    )

    assert after_lang_filter == Counter([*range(120), 210, 210, None, 220, 221, 222])
    assert after_lang_filter - after_exact_dedup == Counter([5, 210, None])
    assert after_exact_dedup - after_near_dedup == Counter([221, 222])
    assert set(after_mix) < set(after_near_dedup) and 1 < max(after_mix.values()) <= 3
    total_words = sum(len(row.text.split()) for row in stage_outputs[2])
    for source, share in ("b", 2 / 8), (None, 1 / 8):
        source_words = sum(
            len(row.text.split()) for row in stage_outputs[3] if row.source == source
        )
        assert source_words == pytest.approx(share * total_words, abs=200)

    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text)) for row in stage_outputs[3]
    )
    assert sorted((row.doc_id, row.ids) for row in stage_outputs[4]) == expected


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
