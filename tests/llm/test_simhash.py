import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from playledger.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    get_physical_plan,
    generate_text,
    read_rows,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import settings


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{hash_value:064b}" for hash_value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_near_duplicate_pairs(fingerprints, max_bits):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= max_bits
    ]


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_groups_match_brute_force(spark, sample_dir, tmp_path, corpus):
    texts = EDGE_CASE_TEXTS * 2 if corpus == "odd" else []
    data_dir = sample_dir if corpus == "sample" else write_documents(tmp_path, texts)
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in read_rows(data_dir)
    }
    components = brute_force_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert (
        sorted(map(tuple, queries.near_duplicates(spark, data_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("max_bits", "part_rows"), [(3, 1024), (3, 2), (1, 5), (5, 16)]
)
def test_edges_preserve_connectivity_in_chains_and_dense_clusters(
    spark, max_bits, part_rows
):
    rng = random.Random(max_bits)

    def flip_random_bits(value, count, bit_positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))

    values = [0, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(40):
        values.append(rng.getrandbits(64))
        for _ in range(8):
            values.append(
                flip_random_bits(
                    values[-1], rng.choice([max_bits, max_bits, max_bits + 1])
                )
            )
    values += [
        flip_random_bits(values[9], rng.randint(1, 8), range(48, 64)) for _ in range(80)
    ]
    nodes = {value - 2**63: value - 2**63 for value in values}

    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    edges = simhash.link_fingerprints(nodes_df, max_bits, part_rows).collect()
    expected = brute_force_components(nodes, find_near_duplicate_pairs(nodes, max_bits))
    assert brute_force_components(nodes, edges) == expected


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (None, long_text),
        (7, long_text + " end"),
        (7, long_text + " end"),
        (9, long_text.upper()),
    ]
    rows += [(None, generate_text(2)), (None, generate_text(2)), (7, generate_text(3))]
    docs_df = with_conflicting_columns(documents(spark, rows), "keeper", "fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[4], rows[6]]
    )


def test_shuffles_texts_only_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            simhash.drop_near_duplicates(documents(spark, ["a", "b"]))
        )
    assert plan[: plan.index("LocalTableScan")].count("Exchange") == 1
