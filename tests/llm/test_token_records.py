import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from playledger.llm import queries, token_records
from playledger.llm.byte_bpe import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aé…1!",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def bpe_file():
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module", params=[queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(queries.get_tokenizer_path(request.param)).read_text()
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_batch_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers
    assert batch_tokenizer.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        reference_tokenizer, texts
    )


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_token_files_match_reference_tokenizer(
    spark, sample_dir, tmp_path, bpe_file, corpus
):
    rows = (
        [(50 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
        if corpus == "odd"
        else []
    )
    data_dir = sample_dir if corpus == "sample" else write_documents(tmp_path, rows)
    texts = dict(sorted((row["doc_id"], row["text"]) for row in read_rows(data_dir)))
    token_ids = [
        [*ids, 0]
        for ids in reference_token_ids(Tokenizer.from_file(bpe_file), texts.values())
    ]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, ids, start in zip(
            texts, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert (
        sorted(map(tuple, queries.token_files(spark, data_dir).collect())) == expected
    )


def test_record_format_ordering_and_checksums(spark, tmp_path, bpe_file):
    output_dir = tmp_path / "odd name 100%"
    rows = [
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        *((n, generate_text(n, 9)) for n in range(40)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    token_records.write_token_records(docs, str(output_dir), bpe_file, end_id=70_000)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        token_records.write_token_records(docs, str(output_dir), bpe_file)
    shards = sorted(output_dir.glob("*.rec"))
    # Simulate a partial file left behind by a failed task attempt.
    (output_dir / "part-00000000-999999.rec").write_bytes(b"cut off")

    stream = b"".join(shard.read_bytes() for shard in shards)
    decoded_ids = []
    while stream:
        (length,) = struct.unpack_from("<Q", stream)
        crc = zlib.crc32(stream[12 : 12 + length])
        masked_crc = (((crc >> 15) | (crc << 17)) + 0xA282EAD8) % 2**32
        assert struct.unpack_from("<I", stream, 12 + length) == (masked_crc,)
        decoded_ids.append(np.frombuffer(stream[12 : 12 + length], "<u4").tolist())
        stream = stream[16 + length :]

    index = token_records.read_index(spark, str(output_dir))
    shuffled_rows = token_records.read_records(
        token_records.shuffle_index(index, seed=1)
    ).collect()
    sorted_rows = sorted(shuffled_rows, key=lambda row: row.start)
    assert shuffled_rows != sorted_rows
    assert [row.doc_id for row in sorted_rows] == [0, 1, 2, 3, 3, *range(3, 40), None]
    assert [row.ids for row in sorted_rows] == decoded_ids
    assert {ids[-1] for ids in decoded_ids} == {70_000}

    corrupted = bytearray(shards[0].read_bytes())
    corrupted[14] ^= 1
    shards[0].write_bytes(corrupted)
    with pytest.raises(PythonException, match="is damaged"):
        token_records.read_records(index).collect()
