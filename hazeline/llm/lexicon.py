"""Learn which words and stems indicate toxicity, using log-odds with a Dirichlet prior.

The statistics follow Monroe, Colaresi and Quinn (2008). Training examples have ``text``, ``toxic``
and a ``fold`` below ``FOLDS``. Each task counts terms locally, then Spark aggregates and scores the
counts. Only significant terms are collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, log, sqrt, struct, when

from hazeline.llm.segments import Segment, find_maximal_segments
from hazeline.llm.words import Words, split_normalized_words, lookup_word_indices
from hazeline.llm.workers import iter_slices
from hazeline.session import materialize

FOLDS = 4
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-odds and z-score for a term to be significant, and the weight of the prior.
MIN_LOG_ODDS = 2.0
MIN_Z = 3.5
PRIOR_WEIGHT = 1.0

# Sentinel term that holds the total count over all words.
_ALL_WORDS = ""


@dataclass(frozen=True)
class Lexicon:
    """Significant ``terms``, their ``log_odds``, and the penalty (``loss``) for unmatched tokens.

    A term is a word, or a stem followed by ``*``. A token gets the highest score among its terms.
    """

    terms: pa.Array
    log_odds: np.ndarray
    loss: float

    def segments(self, words: Words) -> list[list[Segment]]:
        """Return the maximal scoring segments of each text, as word positions."""
        score_lookup = np.append(self.log_odds, 0.0)
        term_scores = [
            score_lookup[lookup_word_indices(self.terms, terms)]
            for terms in _iter_terms(words.vocabulary)
        ]
        scores = np.max(term_scores, axis=0)[words.ids]
        match_indices = np.flatnonzero(scores)
        indices_by_text = np.split(
            match_indices, np.searchsorted(match_indices, words.offsets[1:-1])
        )
        return [
            find_maximal_segments(
                zip((indices - start).tolist(), scores[indices].tolist()), self.loss
            )
            for indices, start in zip(indices_by_text, words.offsets)
        ]


def learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per fold, trained on the other folds, then one trained on all examples."""
    counts = _term_counts(examples)
    folds = range(FOLDS + 1)
    totals = np.zeros((len(folds), 2))
    for row in counts.filter(col("term") == _ALL_WORDS).collect():
        totals[row.left_out] = row.toxic, row.clean

    # The prior assumes that a term has the same relative frequency in toxic and clean text.
    toxic_ratio = lit(((totals[:, 0] + 1) / (totals.sum(axis=1) + 2)).tolist())[
        col("left_out")
    ]
    toxic = col("toxic") + PRIOR_WEIGHT * toxic_ratio
    clean = col("clean") + PRIOR_WEIGHT * (1 - toxic_ratio)
    log_odds = log(toxic / toxic_ratio) - log(clean / (1 - toxic_ratio))
    is_significant = (log_odds >= MIN_LOG_ODDS) & (
        log_odds >= MIN_Z * sqrt(1 / toxic + 1 / clean)
    )
    significant_terms = (
        counts.filter(is_significant)
        .withColumn("log_odds", log_odds)
        .toArrow()
        .sort_by("term")
    )
    return [
        _build_lexicon(
            significant_terms.filter(pc.field("left_out") == f), totals[f, 0]
        )
        for f in folds
    ]


def iter_words_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, Words]]:
    """Split each batch of examples by fold and label, and yield tokenised slices of each group."""
    for batch in batches:
        for fold, toxic in itertools.product(range(FOLDS), (False, True)):
            mask = pc.and_(
                pc.equal(batch["fold"], fold), pc.equal(batch["toxic"], toxic)
            )
            for texts in iter_slices(batch["text"].filter(mask)):
                yield fold, toxic, split_normalized_words(texts)


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return ``toxic`` and ``clean`` counts per term, for each ``left_out`` fold and overall."""

    def counts_excluding_fold(fold: int) -> Column:
        def sum_counts(class_filter: Column) -> Column:
            return F.sum(
                when(class_filter & (col("fold") != fold), col("uses")).otherwise(0)
            )

        sums = sum_counts(col("is_toxic")).alias("toxic"), sum_counts(
            ~col("is_toxic")
        ).alias("clean")
        return struct(lit(fold).alias("left_out"), *sums)

    partial_counts = examples.mapInArrow(
        _count_batch_terms, "term string, uses bigint, fold bigint, is_toxic boolean"
    )
    totals = partial_counts.groupBy("term").agg(
        array(*map(counts_excluding_fold, range(FOLDS + 1))).alias("sums")
    )
    # A term that appears in no toxic document cannot be significant, regardless of the totals.
    candidates = totals.filter(
        (col("sums")[FOLDS]["toxic"] > 0) | (col("term") == _ALL_WORDS)
    )
    return materialize(candidates).select("term", inline("sums"))


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts, counting each word at most once per document."""
    for fold, toxic, words in iter_words_by_fold(batches):
        vocab_size = max(len(words.vocabulary), 1)
        doc_word_keys = np.sort(words.owners * vocab_size + words.ids)
        counts = np.bincount(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] % vocab_size
        )
        tables = [
            pa.table({"term": terms, "n": counts})
            for terms in _iter_terms(words.vocabulary)
        ]
        tables.append(
            pa.table({"term": [_ALL_WORDS], "n": [counts.sum()]}, tables[0].schema)
        )
        by_term = (
            pa.concat_tables(tables).drop_null().group_by("term", use_threads=False)
        )
        totals = by_term.aggregate([("n", "sum")])
        group_columns = {
            "fold": pa.repeat(fold, len(totals)),
            "is_toxic": pa.repeat(toxic, len(totals)),
        }
        partial_counts = pa.table(
            {"term": totals["term"], "uses": totals["n_sum"], **group_columns}
        )
        yield from partial_counts.to_batches()


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the vocabulary, then its stems of each length, with null where a word is too short."""
    yield vocabulary
    wildcard, separator = (pa.scalar(text, vocabulary.type) for text in ("*", ""))
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        stem_terms = pc.binary_join_element_wise(stems, wildcard, separator)
        yield pc.if_else(pc.greater_equal(lengths, length), stem_terms, None)


def _build_lexicon(significant_terms: pa.Table, toxic_word_count: float) -> Lexicon:
    counts = dict(
        zip(
            significant_terms["term"].to_pylist(),
            significant_terms["toxic"].to_pylist(),
        )
    )

    def has_shorter_stem(term: str) -> bool:
        return any(
            stem in counts for stem in {f"{term[:n]}*" for n in STEM_LENGTHS} - {term}
        )

    # The remaining words have negative combined log-odds, as they make up less of the toxic text.
    covered_count = sum(
        count for term, count in counts.items() if not has_shorter_stem(term)
    )
    penalty = -math.log1p(-covered_count / (toxic_word_count + 1))
    return Lexicon(
        significant_terms["term"].combine_chunks(),
        significant_terms["log_odds"].to_numpy(),
        penalty,
    )
