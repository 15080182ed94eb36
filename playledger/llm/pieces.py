"""SentencePiece encoding using a Viterbi search that reuses scores across common prefixes.

Texts are normalised with the model's own rules, which prefix each word with U+2581. The distinct
words of a batch are sorted, which is equivalent to a depth-first traversal of their trie. Forward
scores for the current path are kept on a stack: moving to the next word pops back to the common
prefix, so only the new characters are scored.

For a unigram model, a piece's score is its log probability. BPE scores are only merge ranks, and
summing them would produce id sequences that the language model has never seen. For BPE, a
transition between two pieces is instead valid if applying the merges to their concatenation
reproduces the same two pieces. Exactly one path consists of such pairs, and it is the standard BPE
segmentation (Berglund and van der Merwe, NCMA 2023). The ids therefore match the SentencePiece
library for both model types, unless two paths of a unigram model tie exactly.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from playledger.llm.batches import (
    split_at_word_starts,
    lists_from_offsets,
    get_bytes_and_offsets,
    with_arrow_column,
)
from playledger.llm.documents import valid_utf8_text

SPACE_MARKER = "▁"

# SentencePiece's surface form for an unknown piece, and its score penalty below the rarest piece.
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_PAIR_CACHE_SIZE = 1 << 18
_NUM_SLICES = 8


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``ids`` column with the piece ids of each full text, without BOS or EOS ids.

    Requires no shuffle. A null or empty text yields no ids. Unknown characters fall back to byte
    pieces, or to the unknown id if the model has none. Models with user-defined symbols or with
    pieces that span words are not supported.
    """
    model = Path(model_file).read_bytes()
    return with_arrow_column(
        docs, "ids", "array<int>", valid_utf8_text(), lambda: Encoder(model).encode
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``decoded`` column with the normalised text that ``ids`` was encoded from.

    A space marker in the original text decodes to a space. A null array decodes to an empty string,
    control ids are dropped, null or out-of-vocabulary ids are treated as unknown, and invalid UTF-8
    bytes become U+FFFD.
    """
    model = Path(model_file).read_bytes()
    ids = coalesce("ids", F.array())
    decoded = with_arrow_column(
        df, "decoded", "binary", ids, lambda: Decoder(model).decode
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def encode_and_verify(docs: DataFrame, model_file: str) -> DataFrame:
    """Add an ``encoded`` struct with the ``ids`` and whether they ``round_trip`` to the input text.

    Encoding and decoding share one Python worker per task; chaining two operators would need two.
    """
    model = Path(model_file).read_bytes()

    def check_round_trip(
        encoder: Encoder, decoder: Decoder, texts: pa.Array
    ) -> pa.StructArray:
        ids = encoder.encode(texts)
        matches_input = pc.equal(decoder.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, matches_input], ["ids", "round_trip"])

    return with_arrow_column(
        docs,
        "encoded",
        "struct<ids: array<int>, round_trip: boolean>",
        valid_utf8_text(),
        lambda: partial(check_round_trip, Encoder(model), Decoder(model)),
    )


class Encoder:
    """Batch encoder for a serialized model. ``nodes_scored`` counts the trie nodes evaluated."""

    def __init__(self, model: bytes):
        self.model = model = SentencePieceProcessor(model_proto=model)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        )
        self.ids = {model.id_to_piece(n): n for n in regular_ids}
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.ids):
            raise ValueError("The model has pieces that span words.")
        self.scores = {piece: model.get_score(n) for piece, n in self.ids.items()}
        self.openings = {
            piece[: end + 1] for piece in self.ids for end in range(len(piece))
        }
        self.byte_ids = [n for n in range(len(model)) if model.is_byte(n)]
        is_bpe = all(score.is_integer() for score in self.scores.values())
        self.never_joined = _build_boundary_table(self.ids) & bool(self.byte_ids)
        unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        unigram_step = partial(_unigram_step_score, self.scores, unknown_score)
        bpe_step = lru_cache(_PAIR_CACHE_SIZE)(partial(_bpe_step_score, self.scores))
        self.step_score = bpe_step if is_bpe else unigram_step
        self.best_possible = 0.0 if is_bpe else math.inf
        self.nodes_scored = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of each text. Words are split one slice at a time to keep copies small."""
        slices = [self._words(chunk) for chunk in _slice_batch(texts)]
        dict_encoded = pa.chunked_array(
            [words for _, words in slices]
        ).unify_dictionaries()
        ids = self._encode_words(dict_encoded.chunk(0).dictionary)
        encoded = []
        for (offsets, _), words in zip(slices, dict_encoded.chunks):
            ids_by_word = ids.take(words.indices)
            encoded.append(
                pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(offsets), ids_by_word.values
                )
            )
        return pa.concat_arrays(encoded)

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the ids of each word's best segmentation. Sorted input maximises prefix reuse.

        For each depth of the current trie ``path``, the stack holds the best score, the piece that
        ends there, its id, and the earliest start of any piece that may still be extended.
        """
        prefixes = self.openings
        vocab = self.ids
        step_score = self.step_score
        stack = [(0.0, "", None, 0)]
        path = ""
        max_score = self.best_possible
        for word in words:
            depth = 0
            for word_char, path_char in zip(word, path):
                if word_char != path_char:
                    break
                depth += 1
            del stack[depth + 1 :]
            self.nodes_scored += len(word) - depth

            min_start = stack[-1][-1]
            for end in range(depth + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                best_score = -math.inf
                for start in range(min_start, end):
                    piece = word[start:end]
                    if piece in vocab or start == end - 1:
                        prev_state = stack[start]
                        score = prev_state[0] + step_score(prev_state[1], piece)
                        if score > best_score:
                            best_score, best_piece = score, piece
                            if best_score == max_score:
                                break
                stack.append((best_score, best_piece, vocab.get(best_piece), min_start))

            steps, end, path = [], len(word), word
            while end:
                steps.append(stack[end])
                end -= len(stack[end][1])
            ids = [step[2] for step in reversed(steps)]
            yield (
                self._with_unknowns(step[1] for step in reversed(steps))
                if None in ids
                else ids
            )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, pa.DictionaryArray]:
        """Split texts into words and return per-text offsets and the dictionary-encoded words.

        A word starts at a run of space markers. Words are also split at boundaries that no piece
        can span, such as line breaks, unless the model has no byte fallback and therefore merges
        consecutive unknown characters.
        """
        normalized = pa.array(
            map(self.model.normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = get_bytes_and_offsets(normalized)
        first, second, third = SPACE_MARKER.encode()
        is_start = np.zeros(len(data), bool)
        is_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_start[3:] &= ~is_start[:-3]
        is_start[1:] |= self.never_joined[data[:-1], data[1:]]
        words = split_at_word_starts(data, offsets, is_start)
        return words.offsets, words.values.dictionary_encode()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids, offsets = array("i"), array("i", [0])
        sorted_words = chain.from_iterable(
            chunk.to_pylist() for chunk in _slice_batch(words.take(order))
        )
        for word_ids in self.segment(sorted_words):
            ids.extend(word_ids)
            offsets.append(len(ids))
        return lists_from_offsets(np.asarray(ids), np.asarray(offsets)).take(
            np.argsort(order)
        )

    def _with_unknowns(self, pieces: Iterable[str]) -> list[int]:
        ids = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [self.model.unk_id()]:
                ids.append(self.model.unk_id())
        return ids


class Decoder:
    """Batch decoder for a serialized model."""

    def __init__(self, model: bytes):
        model = SentencePieceProcessor(model_proto=model)

        def get_surface_form(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                return bytes([int(piece.strip("<>"), 16)])
            if model.is_unknown(piece_id):
                return _UNKNOWN_TEXT.encode()
            return (
                b""
                if model.is_control(piece_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        self.surfaces = pa.array(map(get_surface_form, range(len(model))), pa.binary())
        self.unknown_id = model.unk_id()
        self.marks_first_word = model.normalize("a").startswith(SPACE_MARKER)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [self._decode_slice(chunk) for chunk in _slice_batch(id_lists)]
        )

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        texts = pc.binary_join(
            lists_from_offsets(self.surfaces.take(ids), offsets - offsets[0]), b""
        )
        has_dummy_prefix = pc.and_(pc.starts_with(texts, " "), self.marks_first_word)
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


def _slice_batch(batch: pa.Array) -> list[pa.Array]:
    slice_size = len(batch) // _NUM_SLICES + 1
    return [
        batch.slice(start, slice_size)
        for start in range(0, max(1, len(batch)), slice_size)
    ]


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that are safe to split.

    A pair qualifies if its second byte starts a UTF-8 character and no piece contains the pair.
    """
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


def _unigram_step_score(
    scores: dict[str, float], unknown: float, before: str, piece: str
) -> float:
    return scores.get(piece, unknown)


def _bpe_step_score(scores: dict[str, float], before: str, piece: str) -> float:
    """Return 0 if BPE merges on ``before + piece`` reproduce the same pieces, otherwise -inf."""
    symbols = list(before + piece)
    while ranks := [
        scores.get(left + right, -math.inf) for left, right in zip(symbols, symbols[1:])
    ]:
        if (best_rank := max(ranks)) == -math.inf:
            break
        pos = ranks.index(best_rank)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return 0.0 if symbols == ([before, piece] if before else [piece]) else -math.inf
