"""Pack documents into training sequences along a space-filling curve.

Documents are concatenated in Hilbert key order, and the resulting token stream is split into
sequences. Adjacent documents are therefore similar, and only the last sequence can be incomplete.
Texts are tokenised once, and the token ids are shuffled once, into range partitions of the curve.
Each partition's start offset is the total token count of the preceding partitions.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from hazeline.llm import curve
from hazeline.llm.documents import bounded_sample
from hazeline.llm.tokens import Encoder, default_vocabulary_path
from hazeline.llm.workers import map_texts, broadcast_object
from hazeline.session import materialize

SEQUENCE_TOKENS = 4096
END_ID = 2
SAMPLES_PER_RANGE = 64

# Document sort key. "lot" only breaks ties between duplicate rows, which are interchangeable.
_RANK_COLUMNS = ("curve_key", "identity", "lot")
_ENCODED = pa.struct(
    {"curve_key": pa.int64(), "doc_tokens": pa.int64(), "packed": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and split them into pieces at sequence boundaries.

    A document is encoded as the token ids of its full text followed by ``eos_id``, ``doc_tokens``
    in total. Each token belongs to exactly one piece. A piece has its ``ids``, their ``start`` in
    the document and ``length``, its ``sequence_id`` and ``offset`` in that sequence, and the
    document's ``doc_id`` and ``curve_key``. Sequences are numbered from 0 and filled without gaps.

    Documents with the same key are ordered by a hash of their id and text. Large groups of
    duplicates are spread across range partitions, even if they share an id, and the result doesn't
    depend on input partitioning. A null or empty text is encoded as just ``eos_id``. Duplicate rows
    are each packed, and null ids are preserved. Empty input produces empty output.

    A long text spans as many sequences as it needs. Other columns are ignored, regardless of
    their names.
    """
    encoder = Encoder(vocabulary_path or default_vocabulary_path())
    id_dtype = np.dtype("<u2" if max(encoder.size - 1, eos_id) < 2**16 else "<u4")
    positioned_docs = _with_position(_encode_documents(docs, encoder, eos_id, id_dtype))

    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_id_bounds = (
        call_function("div", pos, lit(sequence_tokens))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_start = col("sequence_id") * sequence_tokens
    piece_start = greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_tokens) - piece_start
    piece_bytes = substring(
        "packed", start * id_dtype.itemsize + 1, length * id_dtype.itemsize
    )
    pieces = positioned_docs.withColumn(
        "sequence_id", explode(sequence(*sequence_id_bounds))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "curve_key",
        # Force a separate plan step, or each piece would send its whole document to the Python UDF.
        explode(array(piece_bytes)).alias("ids"),
    )
    return pieces.withColumn("ids", _unpack_token_ids("ids", id_dtype))


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``input_ids`` and the unpadded length ``n_tokens``.

    ``doc_ids`` and ``offsets`` mark where each document starts, for attention masks. A sequence is
    padded to ``sequence_tokens`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = array_repeat(lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("input_ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode_documents(
    docs: DataFrame, encoder: Encoder, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return each document's token ids packed as bytes, along with its sort key columns."""
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = broadcast_encoder.value.encode(texts)
        ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
        bounds = offsets + np.arange(len(offsets))
        packed = [
            ids_with_eos[start:end].tobytes()
            for start, end in itertools.pairwise(bounds)
        ]
        columns = [
            curve.curve_keys(ids, offsets),
            np.diff(bounds),
            pa.array(packed, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODED))

    doc_hash = xxhash64("doc_id", "text").alias("identity")
    encoded = docs.select(
        "doc_id", doc_hash, map_texts(encode, _ENCODED, "text").alias("encoded")
    )
    # Materialising keeps each row's tiebreaker stable when downstream tasks are retried.
    tiebreaker = xxhash64(monotonically_increasing_id()).alias("lot")
    return materialize(encoded.select("doc_id", "identity", "encoded.*", tiebreaker))


def _with_position(encoded: DataFrame) -> DataFrame:
    """Add ``position``, the total token count of all preceding documents in sort order.

    Uses one range per shuffle partition. Range boundaries are estimated from a sample and only
    affect load balancing: any boundaries produce the same positions.
    """
    num_partitions = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = bounded_sample(
        encoded.select(*_RANK_COLUMNS, "doc_tokens"),
        "lot",
        SAMPLES_PER_RANGE * num_partitions,
    )
    sample = sizes.toArrow().sort_by([(name, "ascending") for name in _RANK_COLUMNS])
    token_counts = sample["doc_tokens"].to_numpy()
    range_ids = (
        (np.cumsum(token_counts) - token_counts)
        * num_partitions
        // max(token_counts.sum(), 1)
    )
    boundaries = sample.filter(np.diff(range_ids, prepend=0) > 0)
    with_range = encoded.withColumn("range", _range_index(boundaries))

    tokens_by_range = dict(with_range.groupBy("range").sum("doc_tokens").collect())
    range_offsets = itertools.accumulate(
        (tokens_by_range.get(i, 0) for i in range(len(boundaries))), initial=0
    )
    window = Window.partitionBy("range").orderBy(*_RANK_COLUMNS)
    running_total = F.sum("doc_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        _long_array_literal(list(range_offsets))[col("range")]
        + running_total
        - col("doc_tokens")
    )
    return with_range.repartitionById(len(boundaries) + 1, "range").withColumn(
        "position", position
    )


def _range_index(boundaries: pa.Table) -> Column:
    """Count the ascending ``boundaries`` at or below a document's sort key, by binary search."""
    keys = arrays_zip(
        *(
            _long_array_literal(boundaries[name].to_pylist()).alias(name)
            for name in _RANK_COLUMNS
        )
    )
    sort_key = struct(*_RANK_COLUMNS)
    strides = lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(keys, count + stride - 1) <= sort_key, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array, passing all values to Spark in one call regardless of length."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _unpack_token_ids(packed_col: str, id_dtype: np.dtype) -> Column:
    @arrow_udf("array<int>")
    def unpack(rows: pa.Array) -> pa.Array:
        ids = np.frombuffer(b"".join(rows.to_pylist()), id_dtype).astype(np.int32)
        ends = np.cumsum(pc.binary_length(rows).to_numpy() // id_dtype.itemsize)
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)

    return unpack(packed_col)
