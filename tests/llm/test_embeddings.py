import math
from collections import Counter

import numpy as np
import pytest

from playledger.llm import embeddings, queries
from tests.llm.corpus import read_rows, brute_force_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_groups(rows, min_cosine):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & np.equal.outer(
        labels, labels
    )
    np.fill_diagonal(adjacency, False)
    components = brute_force_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (vec_id, degree, components[vec_id], vec_id == components[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(1))
    )


def make_clustered_embeddings(dim, count):
    """Generate chains with steps around the similarity threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(dim)
    vectors = rng.normal(size=(count, dim))
    for i in range(1, count):
        if i % 6:
            vectors[i] = vectors[i - 1] + rng.normal(size=dim) * rng.uniform(0.1, 0.3)
    dense_cluster = vectors[0] + rng.normal(size=(count // 3, dim)) * 0.13
    all_vectors = np.concatenate(
        [vectors, dense_cluster, vectors[:5] * 3, *[vectors[:3]] * 10]
    )
    return [
        (n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(all_vectors)
    ]


@pytest.mark.parametrize(
    ("length", "cell_rows", "block_size"), [(64, 2048, 8), (21, 24, 3)]
)
def test_counts_each_similar_pair_once(spark, length, cell_rows, block_size):
    rows = make_clustered_embeddings(length, 450)
    groups_df = embeddings.group_similar_vectors(
        spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows, block_size=block_size
    )
    assert sorted(map(tuple, groups_df.collect())) == expected_groups(rows, 0.98)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "embeddings")]
    actual = queries.similar_vectors(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == expected_groups(rows, 0.98)


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1), (23, [1.0], 1)]
    similar_rows = [
        (30, [1e200, 2e200], 1),
        (31, [1e-200, 2e-200], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + similar_rows, SCHEMA), "content", "kept"
    )
    expected = [(row[0], 0, row[0], True) for row in rows]
    expected += [(row[0], 3, 30, row[0] == 30) for row in similar_rows]
    actual = embeddings.group_similar_vectors(vectors_df).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input(spark):
    assert (
        embeddings.group_similar_vectors(spark.createDataFrame([], SCHEMA)).collect()
        == []
    )
