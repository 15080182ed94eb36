"""Language identification by words first, and by character n-grams where a word is unknown.

A word that any language has shown scores its log relative frequency in each language, and a fixed
penalty in those that have not shown it. An unknown word scores the mean of its known n-grams, of
the greatest length at which it has any. A text belongs to the language with the best total
(Jauhiainen, Lindén and Jauhiainen, VarDial 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct
from xxhash import xxh64_intdigest

from playledger.llm.batches import (
    limit_arrow_batch_size,
    extract_words,
    get_parent_indices,
    with_arrow_column,
)
from playledger.llm.documents import valid_utf8_text
from playledger.llm.sampling import balanced_sample

UNDETERMINED = "und"

_WHOLE_WORD_TABLE = 0
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SCORES_PER_BATCH = 1 << 24


@dataclass(frozen=True)
class FrequencyTable:
    """The words, or the n-grams of one length, as 64-bit ``keys``.

    From ``starts[k]`` up to ``starts[k + 1]`` stand the ``languages`` that have shown key ``k``,
    and the ``gains`` of its log frequency there over the penalty.
    """

    keys: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``tables[0]`` holds the words and ``tables[n]`` the n-grams."""

    languages: list[str]
    tables: list[FrequencyTable]


def train_language_model(
    docs: DataFrame,
    sample_bytes: int = 16 << 20,
    longest_gram: int = 4,
    penalty: float = 17.0,
) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``.

    The model is fitted on a sample of whole texts, ``sample_bytes`` at most, which the languages
    share equally. It keeps every word and n-gram of the sample, so this also bounds its size.
    Copies of a text count once. ``-penalty`` is the natural log frequency of anything unseen.
    """
    usable = docs.where("lang IS NOT NULL AND text <> ''")
    labelled = usable.select("lang", valid_utf8_text().alias("text"))
    sample = balanced_sample(labelled, col("lang"), octet_length("text"), sample_bytes)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                yield from _count_features(texts, lang, longest_gram)

    limit_arrow_batch_size(docs.sparkSession)
    counts = (
        sample.mapInArrow(
            count_features, "length bigint, key bigint, lang string, count bigint"
        )
        .groupBy("length", "key", "lang")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    of_length = (
        counts.filter(pc.field("length") == n) for n in range(longest_gram + 1)
    )
    tables = [_build_frequency_table(some, languages, penalty) for some in of_length]
    return LanguageModel(languages.to_pylist(), tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, a struct of ``lang`` and its probability ``score``, from the text alone.

    Ties go to the first language by name. A text that is null or has no letter is ``und`` with a
    score of 0, and so is every text if the model knows no language. Nothing is shuffled.
    """
    kind = "struct<lang: string, score: double>"
    return with_arrow_column(
        docs,
        "language",
        kind,
        valid_utf8_text(),
        lambda: _LanguageScorer(model).identify,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """The rows, unchanged, whose likeliest language has a probability of at least ``min_score``.

    A model that knows no language can only reject the texts without a letter.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored = identify_languages(
        docs.select("text", struct("*").alias("document")), model
    )
    is_identified = (scored.language.lang != UNDETERMINED) & (
        scored.language.score >= min_score
    )
    return scored.where(is_identified).select("document.*")


class _LanguageScorer:
    """Applies a model in a task. Each distinct word of a batch is scored once."""

    def __init__(self, model: LanguageModel):
        self.tables = model.tables
        self.indexes = [pd.Index(table.keys) for table in model.tables]
        self.width = len(model.languages)
        self.names = pa.array([*model.languages, UNDETERMINED])

    def identify(self, texts: pa.Array) -> pa.StructArray:
        best = np.full(len(texts), self.width)
        score = np.zeros(len(texts))
        if self.width:
            slices = 1 + texts.nbytes // 4 * self.width // _SCORES_PER_BATCH
            for rows in np.array_split(np.arange(len(texts)), slices):
                totals, has_words = self._totals(texts.take(rows))
                totals = totals[:, has_words]
                rows = rows[has_words]
                best[rows] = totals.argmax(axis=0)
                score[rows] = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [self.names.take(best), score], ["lang", "score"]
        )

    def _totals(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The total of each language in each text, and whether the text has any word."""
        tokens = pc.ascii_split_whitespace(texts)
        coded_tokens = tokens.values.dictionary_encode()
        words = extract_words(coded_tokens.dictionary)
        coded_words = words.values.dictionary_encode()
        sums = [
            *self._word_scores(coded_words.dictionary),
            np.ones(len(coded_words.dictionary)),
        ]
        for lists, coded in (words, coded_words), (tokens, coded_tokens):
            owners, codes = get_parent_indices(lists), coded.indices.to_numpy().astype(
                np.intp
            )
            sums = [np.bincount(owners, row[codes], len(lists)) for row in sums]
        return np.array(sums[:-1]), sums[-1] > 0

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((self.width, len(words)))
        unknown = np.arange(len(words))
        for length in _WHOLE_WORD_TABLE, *range(len(self.tables) - 1, 0, -1):
            table = self.tables[length]
            owners, keys = _extract_features(words.take(unknown), length)
            rows = self.indexes[length].get_indexer(keys)
            owners, rows = owners[rows >= 0], rows[rows >= 0]
            known = np.bincount(owners, minlength=len(unknown))

            shown_by = table.starts[rows + 1] - table.starts[rows]
            at = np.repeat(table.starts[rows + 1] - np.cumsum(shown_by), shown_by)
            at = at + np.arange(len(at))
            owners = np.repeat(owners, shown_by)
            cells = table.languages[at].astype(np.intp) * len(words) + unknown[owners]
            np.add.at(scores.reshape(-1), cells, table.gains[at] / known[owners])
            unknown = unknown[known == 0]
        return scores


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of whole words, or of their n-grams between spaces, and the word that each is of."""
    texts = words.to_numpy(zero_copy_only=False)
    if length == _WHOLE_WORD_TABLE:
        keys = np.fromiter(
            map(xxh64_intdigest, map(str.encode, texts)), np.uint64, len(texts)
        )
        return np.arange(len(words)), keys.view(np.int64)
    owners = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2)
    letters = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
    count = max(0, len(owners) - length + 1)
    keys = np.zeros(count, np.uint64)
    for shift in range(length):
        keys = keys * _NGRAM_HASH_MULTIPLIER + letters[shift : shift + count]
    in_one_word = owners[:count] == owners[length - 1 :]
    return owners[:count][in_one_word], keys[in_one_word].view(np.int64)


def _count_features(
    texts: pa.Array, lang: pa.Scalar, longest: int
) -> Iterator[pa.RecordBatch]:
    words, repeats = extract_words(texts).values.value_counts().flatten()
    for length in range(longest + 1):
        owners, keys = _extract_features(words, length)
        codes, keys = pd.factorize(keys)
        yield pa.record_batch(
            {
                "length": np.full(len(keys), length),
                "key": keys,
                "lang": pa.repeat(lang, len(keys)),
                "count": np.bincount(codes, repeats.to_numpy()[owners]).astype(
                    np.int64
                ),
            }
        )


def _build_frequency_table(
    counts: pa.Table, languages: pa.Array, penalty: float
) -> FrequencyTable:
    counts = counts.sort_by([("key", "ascending"), ("lang", "ascending")])
    shown_by = pc.index_in(counts["lang"], languages).to_numpy()
    seen = counts["count"].to_numpy()
    gains = np.maximum(
        0, np.log(seen / np.bincount(shown_by, seen)[shown_by]) + penalty
    )
    keys, starts = np.unique(counts["key"].to_numpy(), return_index=True)
    return FrequencyTable(
        keys, np.append(starts, len(counts)), shown_by, gains.astype(np.float32)
    )
