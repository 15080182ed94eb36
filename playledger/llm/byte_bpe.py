"""Batch text encoding with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from collections.abc import Container
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playledger.llm.batches import (
    split_at_word_starts,
    flat_map_distinct,
    lists_from_offsets,
    get_bytes_and_offsets,
)

# Mask of the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

_WORDS_PER_BATCH = 128
_WORD_CACHE_SIZE = 1 << 18


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Byte-level BPE never merges whitespace with the preceding character, or punctuation with the
    preceding letter, except inside an added token. Texts are split at these boundaries, so each
    distinct word is encoded at most once per batch. Other tokenizers receive the full texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _is_plain_byte_level(json.loads(definition))
        added_token_chars = "".join(
            map(str, self.tokenizer.get_added_tokens_decoder().values())
        )
        self.punctuation = _build_byte_mask(
            set(string.punctuation) - set(added_token_chars)
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_words:
            return self._encode_each(texts)
        data, offsets = get_bytes_and_offsets(texts)
        words = split_at_word_starts(
            data, offsets, _find_word_starts(data, self.punctuation)
        )
        return flat_map_distinct(words, self._recall)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Encode words, caching the first ones seen across batches as they include common words."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy()
        uncached = words.filter(indices < 0)
        indices = np.where(
            indices < 0, len(self._words) + np.cumsum(indices < 0) - 1, indices
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached)])
        self._words = pa.concat_arrays([self._words, uncached])[:_WORD_CACHE_SIZE]
        self._ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated chunks, splitting wherever adjacent words could merge."""
        data, offsets = get_bytes_and_offsets(words)
        starts = offsets[:-1]
        is_chunk_start = np.zeros(len(data), bool)
        is_chunk_start[starts] = ~_find_word_starts(data, self.punctuation)[starts]
        is_chunk_start[starts[::_WORDS_PER_BATCH]] = True
        ids = self._encode_each(
            split_at_word_starts(data, offsets[[0, -1]], is_chunk_start).values
        ).values
        token_ends = np.cumsum(self.token_bytes[ids])
        return lists_from_offsets(
            ids, np.searchsorted(token_ends, offsets, side="right")
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self.tokenizer.encode_batch_fast
        id_lists = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return lists_from_offsets(ids, np.cumsum([0, *map(len, id_lists)]))


def _build_byte_mask(chars: Container[str]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``chars`` to 1 and all other bytes to 0."""
    return bytes(chr(byte) in chars for byte in range(256))


def _find_word_starts(data: np.ndarray, punctuation_mask: bytes) -> np.ndarray:
    """Flag whitespace known to follow non-whitespace, and punctuation that follows a letter."""
    is_space, is_letter, is_punctuation = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (
            _build_byte_mask(" \t\n\r"),
            _build_byte_mask(string.ascii_letters),
            punctuation_mask,
        )
    )
    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_punctuation[1:] & is_letter[:-1]
    space_idx = np.flatnonzero(is_space[1:]) + 1
    prev_bytes = data[space_idx - 1]
    is_start[space_idx] = np.where(
        prev_bytes < 0x80,
        prev_bytes > 0x20,
        ~_MAY_END_MULTIBYTE_SPACE[data[space_idx - 2]],
    )
    return is_start


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )
