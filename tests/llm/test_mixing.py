import math
from collections import Counter, defaultdict

import pytest

from playledger.llm import draws, mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    generate_text,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)

SKEWED_DOCUMENTS = [
    *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + n, generate_text(n, 5 + n), None, ["B", "a", "é", "", "😀"][n % 5])
        for n in range(150)
    ),
    (300, "tiny source", None, "A"),
    (301, None, None, "silent"),
]


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / (
            sum(weights.values()) or 1
        )
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("corpus", ["sample", "skewed", "empty"])
def test_each_source_meets_its_target_size(spark, sample_dir, tmp_path, corpus):
    rows = SKEWED_DOCUMENTS if corpus == "skewed" else []
    data_dir = sample_dir if corpus == "sample" else write_documents(tmp_path, rows)
    docs_by_id = {row["doc_id"]: row for row in read_rows(data_dir)}
    doc_sizes = {
        doc_id: len((row["text"] or "").encode().split())
        for doc_id, row in docs_by_id.items()
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in docs_by_id.items():
        source_sizes[row["source"]] += doc_sizes[doc_id]
    targets = expected_targets(source_sizes)

    mix_df = queries.source_mix(spark, data_dir)
    result = mix_df.collect()
    assert sorted(row.doc_id for row in result) == sorted(docs_by_id)
    for row in result:
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert not uses_python_udf(mix_df)


def test_assigns_blocks_once_to_balanced_shards_with_random_shuffle_variance(spark):
    quotas = {"a": 2000, "b": 1500, "c": 497, "d": 1, "e": 0}
    quotas_df = spark.createDataFrame(list(quotas.items()), "stream string, quota long")
    assignments = mixing.assign_blocks_to_shards(quotas_df, shard_blocks=20).collect()
    for stream, quota in quotas.items():
        assert sorted(row.block for row in assignments if row.stream == stream) == list(
            range(quota)
        )
    shard_sizes = Counter(row.shard for row in assignments)
    assert sorted(shard_sizes) == list(range(200)) and set(shard_sizes.values()) == {
        19,
        20,
    }
    stream_a_counts = Counter(row.shard for row in assignments if row.stream == "a")
    assert sum(
        (stream_a_counts[shard] - 10) ** 2 for shard in shard_sizes
    ) / 200 == pytest.approx(5, rel=0.3)
    early_shard_blocks = [
        row.block for row in assignments if row.stream == "a" and row.shard < 20
    ]
    assert sum(early_shard_blocks) / len(early_shard_blocks) == pytest.approx(
        1000, rel=0.15
    )


def test_hypergeometric_samples_match_expected_distribution(spark):
    sample_expr = draws.sample_hypergeometric("20L", "7L", "15L", "id")
    observed_counts = dict(
        spark.range(20_000)
        .selectExpr(f"{sample_expr} AS k")
        .groupBy("k")
        .count()
        .collect()
    )
    assert set(observed_counts) <= set(range(2, 8))
    for k in range(2, 8):
        probability = math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        assert observed_counts.get(k, 0) / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_mix_is_invariant_to_partitioning_duplicate_rows_and_extra_columns(spark):
    rows = [
        (n if n else None, generate_text(n, 10), None, "ab"[n % 4 == 0])
        for n in range(80)
    ]
    rows.append((99, "never taken", None, "unweighted"))
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", 1.0)], "source string, weight double"
    )

    def collect_mix(docs_df):
        mix = mixing.plan_mix(docs_df, weights_df, block_words=20, shard_blocks=11)
        return mixing.get_mixed_documents(docs_df, mix).collect()

    baseline = collect_mix(documents(spark, rows))
    perturbed = collect_mix(
        with_conflicting_columns(
            documents(spark, rows[::-1] + rows[:9]).repartition(5), "shard"
        )
    )
    assert len(baseline) == len(perturbed)
    assert {(*row[:2], row.document[:4]) for row in baseline} == {
        (*row[:2], row.document[:4]) for row in perturbed
    }
    assert Counter(row.document.source for row in baseline) == {"a": 40, "b": 40}
    positions_by_shard = defaultdict(list)
    for row in baseline:
        positions_by_shard[row.shard].append(row.position)
    assert len(positions_by_shard) == 4
    assert all(
        positions == list(range(1, len(positions) + 1))
        for positions in positions_by_shard.values()
    )


def test_selecting_only_document_columns_preserves_mix_order(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 10), None, "ab"[n % 2]) for n in range(40)]
    )
    mixed_df = mixing.get_mixed_documents(
        docs_df,
        mixing.plan_mix(docs_df, mixing.assign_round_robin_weights(docs_df, [3, 1])),
    )
    expected = [row.document.doc_id for row in sorted(mixed_df.collect())]
    assert [row.doc_id for row in mixed_df.select("document.*").collect()] == expected
