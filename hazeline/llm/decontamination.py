"""Find benchmark items that have leaked into training documents, verbatim or lightly edited.

The benchmark is indexed and broadcast, and each task searches its own partition, so no text is
shuffled. Edit distance is measured in words (lowercased runs of letters and digits), so case,
punctuation and whitespace are ignored.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hazeline.llm import cgk
from hazeline.llm.documents import document_key, unused_column_name, join_findings
from hazeline.llm.words import (
    normalized_word_spans,
    split_normalized_words,
    lookup_word_indices,
)
from hazeline.llm.workers import map_texts, broadcast_object, sanitize_text
from hazeline.session import materialize

# Items are bucketed by length in powers of this factor; each bucket shares a window index.
LENGTH_FACTOR = 1.3

_LEAK = pa.struct(
    {"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int32()}
)


@dataclass(frozen=True)
class LeakSearch:
    """Match thresholds and index settings for leak detection.

    A passage is a leak if its word-level edit distance to an item is at most ``edit_rate`` times
    the item's length. Exact matches are always found, and matches at the edit limit are found at a
    rate of at least ``recall``. Items shorter than ``min_words`` words are skipped as common
    phrases. About ``index_bytes`` of items are indexed at a time; each additional block requires
    another pass over the documents.
    """

    edit_rate: float = 0.2
    recall: float = 0.95
    min_words: int = 4
    index_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "needs an edit rate up to 0.3, a recall below 1 and items with words"
            )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearch = LeakSearch()
) -> DataFrame:
    """Add a ``leaks`` column to ``docs``, listing the ``benchmark`` items found in ``text``.

    The benchmark has ``item_id`` and ``text``. Each leak has the ``item_id``, the passage's
    ``start`` and ``end`` in code points, and its ``edits``, all verified exactly. If several
    passages match an item, the one with the fewest edits is reported, with ties going to the
    earliest. Leaks are sorted by item id.

    Null or empty texts have no leaks, and null or empty items match nothing. Items are
    deduplicated, and duplicate rows get identical leaks. Null ids are preserved. An empty benchmark
    produces no leaks, and empty ``docs`` produces no rows.

    Texts and items are never truncated. Other columns pass through regardless of their names,
    except that an existing ``leaks`` column is replaced.
    """
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    (total_bytes,) = items.agg(F.sum(octet_length("text") + 8)).first()
    num_blocks = max(1, math.ceil((total_bytes or 0) / config.index_bytes))

    def broadcast_index(block: int) -> Broadcast:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).collect()
        return broadcast_object(
            docs.sparkSession,
            BenchmarkIndex(sorted(set(block_items), key=repr), config),
        )

    annotated = docs.withColumn("leaks", _leaks_column(broadcast_index(0)))
    if num_blocks == 1:
        return annotated
    extra_leaks_col = unused_column_name(annotated, "more")
    block_leaks = (
        _materialize_leaks(docs, broadcast_index(block))
        for block in range(1, num_blocks)
    )
    extra_leaks = functools.reduce(DataFrame.union, block_leaks)
    findings = extra_leaks.groupBy("document").agg(collect_set("leak").alias("finding"))
    annotated = join_findings(annotated, findings, extra_leaks_col, document_key())
    all_leaks = sort_array(concat("leaks", coalesce(extra_leaks_col, array())))
    return annotated.withColumn("leaks", all_leaks).drop(extra_leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearch = LeakSearch()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`with_leaks` finds no leaks."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        with_leaks(packed, benchmark, config).filter(size("leaks") == 0).select("row.*")
    )


class BenchmarkIndex:
    """Search index over one block of benchmark items, given as ``(id, text)`` pairs."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], config: LeakSearch
    ) -> None:
        words = split_normalized_words(
            pa.array([text for _, text in items], pa.string())
        )
        sequences = np.split(words.ids + cgk.FIRST_SYMBOL, words.offsets[1:-1])
        length_buckets = defaultdict(list)
        for (item_id, _), sequence in zip(items, sequences):
            if len(sequence) >= config.min_words:
                length_buckets[int(math.log(len(sequence), LENGTH_FACTOR))].append(
                    (item_id, sequence)
                )

        self.vocabulary = words.vocabulary
        alphabet_size = len(self.vocabulary) + cgk.FIRST_SYMBOL
        self.classes = [
            (
                item_ids,
                cgk.WindowIndex(
                    bucket_sequences, alphabet_size, config.edit_rate, config.recall
                ),
            )
            for item_ids, bucket_sequences in (
                zip(*bucket) for bucket in length_buckets.values()
            )
        ]

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks in each text."""
        words = split_normalized_words(texts)
        # Words missing from the benchmark vocabulary have index -1, which maps to ``cgk.FOREIGN``.
        word_symbols = (
            lookup_word_indices(self.vocabulary, words.vocabulary).astype(np.intp)
            + cgk.FIRST_SYMBOL
        )
        symbols = np.insert(word_symbols[words.ids], words.offsets[1:], cgk.END)
        starts = words.offsets[:-1] + np.arange(len(texts))

        best_matches: dict[int, dict[tuple, cgk.Match]] = defaultdict(dict)
        for item_ids, index in self.classes:
            for match in index.search(symbols):
                row_matches = best_matches[
                    int(starts.searchsorted(match.start, "right")) - 1
                ]
                item_key = (item_ids[match.item], index.window, match.item)
                row_matches[item_key] = min(match, row_matches.get(item_key, match))

        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, matches in best_matches.items():
            spans = normalized_word_spans(texts, words, row)
            for (item_id, *_), match in matches.items():
                first = spans[match.start - starts[row]]
                last = spans[match.end - starts[row] - 1]
                leaks[row].append((item_id, first[0], last[1], match.edits))
        return pa.array(leaks, pa.list_(_LEAK))


def _leaks_column(index: Broadcast) -> Column:
    return sort_array(
        map_texts(lambda texts: index.value.leaks(texts), pa.list_(_LEAK), "text")
    )


def _materialize_leaks(docs: DataFrame, index: Broadcast) -> DataFrame:
    """Eagerly compute one block's leaks so that executors can release its broadcast index."""
    annotated = docs.select(
        document_key().alias("document"), _leaks_column(index).alias("leaks")
    )
    leaks = materialize(annotated.select("document", explode("leaks").alias("leak")))
    index.unpersist()
    return leaks
