import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playledger.llm import pieces, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def codecs(model_file):
    model = Path(model_file).read_bytes()
    return (
        pieces.Encoder(model),
        pieces.Decoder(model),
        SentencePieceProcessor(model_proto=model),
    )


def build_unigram_model(scores):
    """Build a synthetic unigram model, serialized as a protocol buffer."""

    def serialize_piece(piece, score, piece_type):
        piece_bytes = piece.encode()
        body = (
            bytes([0x0A, len(piece_bytes)])
            + piece_bytes
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(body)]) + body

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*item, 1) for item in scores.items()
    )


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, sample_dir, tmp_path, codecs, corpus
):
    texts = EDGE_CASE_TEXTS if corpus == "odd" else []
    data_dir = sample_dir if corpus == "sample" else write_documents(tmp_path, texts)
    expected = {
        row["doc_id"]: codecs[2].encode(row["text"] or "")
        for row in read_rows(data_dir)
    }
    rows = queries.piece_ids(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["ids"] for row in rows} == expected
    assert all(row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in rows)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(" ▁\r\nthe.-=é") | st.text(), min_size=1, max_size=8))
def test_arbitrary_texts_match_sentencepiece(codecs, texts):
    encoder, decoder, reference_tokenizer = codecs
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [reference_tokenizer.encode(text) for text in texts]
    assert decoder.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_unigram_model_matches_sentencepiece():
    rng = random.Random(1)
    vocab = {
        *"▁tarenosmiul",
        *generate_text(1, 40).split(),
        *(f"▁{word}" for word in generate_text(2, 20).split()),
    }
    model = build_unigram_model({piece: -rng.uniform(2, 12) for piece in sorted(vocab)})
    texts = [generate_text(seed, 20) for seed in range(30)] + ["  ta??  日本 ren ", ""]
    reference_tokenizer = SentencePieceProcessor(model_proto=model)
    for text, ids in zip(
        texts, pieces.Encoder(model).encode(pa.array(texts)).to_pylist()
    ):
        # Permutations of the same pieces score equally, so floating-point rounding breaks the tie.
        assert sorted(ids) == sorted(reference_tokenizer.encode(text))
        assert ids == reference_tokenizer.encode(text) or "kulkulkul" in text


def test_scores_each_trie_node_once(codecs):
    encoder, text = codecs[0], generate_text(1, 2000)
    initial_count = encoder.nodes_scored
    encoder.encode(pa.array([text, text]))
    prefixes = {word[:end] for word in text.split() for end in range(len(word) + 1)}
    assert encoder.nodes_scored - initial_count == len(prefixes)


def test_handles_invalid_ids_duplicate_rows_and_extra_columns(spark, model_file):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "the")] * 2), "ids", "decoded"
    )
    round_trip_df = pieces.decode_pieces(
        pieces.encode_pieces(docs_df, model_file), model_file
    )
    assert round_trip_df.columns == docs_df.columns
    assert [(row.ids, row.decoded) for row in round_trip_df.collect()] == [
        ([272], "the")
    ] * 2

    id_rows = [(None,), ([],), ([1, 272, 2],), ([272, None, 99_999],), ([258],)]
    decoded_df = pieces.decode_pieces(
        spark.createDataFrame(id_rows, "ids array<int>"), model_file
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "the",
        "the ⁇  ⁇ ",
        "\ufffd",
    ]
