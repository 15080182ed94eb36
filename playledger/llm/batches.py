"""Helpers for processing batches of text as Arrow arrays on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

ArrayFunction = Callable[[pa.Array], pa.Array]
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a limit.

    Processing a batch needs about ten times its size in memory, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def with_arrow_column(
    df: DataFrame,
    name: str,
    return_type: str,
    input_col: Column,
    func_factory: Callable[[], ArrayFunction],
) -> DataFrame:
    """Add a column computed from ``input_col`` by a function that ``func_factory`` builds per task.

    Only ``input_col`` is sent to Python. The function must be deterministic. The UDF is marked
    nondeterministic so that the optimizer does not inline it into filters and evaluate it twice.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func_factory(), iter_releasing_memory(batches))

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(
        name, arrow_udf(map_batches, return_type).asNondeterministic()(input_col)
    )


def iter_releasing_memory(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield each batch, then release unused memory that Arrow's pool would hold until exit."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_word_starts(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> pa.ListArray:
    """Split texts from :func:`get_bytes_and_offsets` into words before each ``is_start`` byte."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
    )
    return lists_from_offsets(words, np.searchsorted(boundaries, offsets))


def lists_from_offsets(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_from_parent_indices(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists according to ``parent_indices``."""
    offsets = np.append(0, np.cumsum(np.bincount(parent_indices, minlength=num_lists)))
    return lists_from_offsets(
        values.take(np.argsort(parent_indices, kind="stable")), offsets
    )


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return, for each value, the index of the list that contains it."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets))


def flat_map_distinct(words: pa.ListArray, func: ArrayFunction) -> pa.ListArray:
    """Flat-map ``func`` over each list of words, evaluating it once per distinct word."""
    encoded = words.values.dictionary_encode()
    expanded = func(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(words.offsets), expanded.values
    )


def extract_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words: runs of letters with their combining marks."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    is_word = pc.match_substring_regex(tokens.values, r"\pL")
    cumulative_words = np.append(0, np.cumsum(is_word.to_numpy(zero_copy_only=False)))
    return lists_from_offsets(
        tokens.values.filter(is_word), cumulative_words[tokens.offsets]
    )
