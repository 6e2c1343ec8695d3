"""Helpers for running Python UDFs over text columns in size-bounded slices."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4_400_000


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF.

    ``func`` receives about ``SLICE_BYTES`` of complete texts per call and must return an array of
    the same length. Nulls are passed as empty strings, and invalid UTF-8 bytes as U+FFFD.
    """

    def map_slices(texts: pa.Array) -> pa.Array:
        results = pa.chunked_array(
            map(func, iter_slices(texts)), return_type
        ).combine_chunks()
        # Otherwise Arrow's memory pool retains its peak allocation while the worker is idle.
        pa.default_memory_pool().release_unused()
        return results

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for filters on its result.
    udf = arrow_udf(map_slices, from_arrow_type(return_type)).asNondeterministic()
    return udf(sanitize_text(text))


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8 so Python can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, each at most ``SLICE_BYTES`` plus the size of its first text."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in itertools.pairwise([*starts, len(texts)]):
        yield texts[start:end]


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package. Workers deserialize it once for all their tasks."""
    return spark.sparkContext.broadcast(_BroadcastPayload(cloudpickle.dumps(value)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


class _BroadcastPayload:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
