import hashlib
from collections import Counter, defaultdict

import pytest

from playledger.llm import exact, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(generate_text(n % 90, 8) for n in range(200)),
    *["hot text"] * 150,
]


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_sample_matches_brute_force(spark, sample_dir):
    groups_df = queries.exact_duplicates(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    assert sorted(map(tuple, groups_df.collect())) == expected_groups(rows)
    assert not uses_python_udf(groups_df)


@pytest.mark.parametrize("key_bits", [3, 63])
def test_hash_collisions_and_overflow_pages_do_not_affect_results(spark, key_bits):
    index = exact.build_index(
        documents(spark, TEXTS), bucket_bytes=2000, key_bits=key_bits
    )
    expected = expected_groups(enumerate(TEXTS))
    assert sorted(map(tuple, exact.group_exact_duplicates(index).collect())) == expected
    distinct_texts = {
        row.doc_id: row.text for row in exact.get_distinct_documents(index).collect()
    }
    assert distinct_texts == {row[0]: TEXTS[row[0]] for row in expected if row[3]}
    assert (index.entries.filter("link > 1").count() > 0) == (key_bits == 3)


def test_splits_only_overfull_buckets_and_spreads_duplicates_across_pages(
    spark, tmp_path
):
    texts = [f"{i:036}" for i in range(320)] + ["hot text"] * 300
    exact.build_index(documents(spark, texts), f"{tmp_path}/index", bucket_bytes=1000)
    index = exact.open_index(spark, f"{tmp_path}/index")
    directory = index.directory.collect()
    entries = index.entries.collect()

    assert sorted(row.slot for row in directory) == list(range(1 << index.depth))
    assert len({row.local_depth for row in directory}) > 1
    for row in directory:
        unused_bits = index.depth - row.local_depth
        assert row.bucket == row.slot >> unused_bits << unused_bits
    assert (
        max(Counter(row.bucket for row in entries if row.page is None).values()) <= 10
    )
    assert (
        max(Counter(row.page for row in entries if row.page is not None).values()) < 20
    )

    incoming_df = documents(spark, [texts[7], "hot text", "new", None])
    assert {
        row.text for row in exact.filter_unseen_documents(incoming_df, index).collect()
    } == {"new", None}


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "keep_id")
    index = exact.build_index(docs_df)
    actual = Counter(
        tuple(row)[:4] for row in exact.group_exact_duplicates(index).collect()
    )
    assert actual == Counter(
        [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False)]
        + [(None, None, 2, True), (None, None, 2, False), (1, 1, 1, True)]
    )
    distinct_df = exact.get_distinct_documents(index)
    assert distinct_df.columns == docs_df.columns
    assert sorted(row.text for row in distinct_df.collect()) == ["a", "b", "c"]


def test_handles_empty_input(spark):
    index = exact.build_index(documents(spark, []))
    assert (
        exact.group_exact_duplicates(index).count()
        == exact.get_distinct_documents(index).count()
        == 0
    )
