"""Detect toxic passages as maximal scoring segments of token log-odds.

A lexicon assigns log-odds to terms that indicate toxicity; all other tokens get a small penalty.
An extreme value distribution identifies segments that are significant for the text's length, and
logistic regression calibrates their combined surprise (negative log E-value) into a probability.
Both the distribution and the regression are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.documents import bounded_sample, unused_column_name
from hazeline.llm.lexicon import (
    FOLDS,
    MIN_LOG_ODDS,
    Lexicon,
    learn_lexicons,
    iter_words_by_fold,
)
from hazeline.llm.segments import ExtremeValueDistribution
from hazeline.llm.words import normalized_word_spans, split_normalized_words
from hazeline.llm.workers import map_texts, broadcast_object, sanitize_text
from hazeline.operators.keyed import keep_lowest
from hazeline.session import materialize

MAX_TRAINING_DOCUMENTS = 50_000

# P-value threshold: at most this fraction of clean texts of a given length should be flagged.
SIGNIFICANCE = 0.05

# A small L2 penalty keeps the coefficients finite when the classes are perfectly separable.
_RIDGE = 0.05

_PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_RATING = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE)})
_TRIALS = pa.schema(
    {"toxic": pa.bool_(), "tokens": pa.int64(), "scores": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its score distribution on clean text, and logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def rate(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and significant passages for each text."""
        words, ratings = split_normalized_words(texts), []
        for row, (segments, num_tokens) in enumerate(
            zip(self.lexicon.segments(words), words.counts)
        ):
            tested = (
                (segment, self.law.p_value(segment.score, num_tokens))
                for segment in segments
            )
            significant = [(segment, p) for segment, p in tested if p <= SIGNIFICANCE]
            spans = normalized_word_spans(texts, words, row) if significant else []
            passages = [
                (spans[s.first][0], spans[s.last][1], s.score, p)
                for s, p in significant
            ]
            evidence = _evidence(
                self.law, [segment.score for segment in segments], num_tokens
            )
            ratings.append(
                (float(_logistic(self.intercept + self.slope * evidence)), passages)
            )
        return pa.array(ratings, _RATING)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Train on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_documents`` labels are sampled, which bounds the model size and the data that is
    broadcast or collected. Null labels and null ids are ignored, and an id with conflicting labels
    is treated as toxic. Duplicate rows and most near-duplicates count once. Unless both classes
    are present, no term is predictive and every text gets the same score.
    """
    examples = _sample_training_examples(docs, labels, max_documents)
    *fold_lexicons, lexicon = learn_lexicons(examples)
    scored_rows = _score_out_of_fold(examples, fold_lexicons).collect()

    clean = [row for row in scored_rows if not row.toxic]
    clean_scores = np.sort([score for row in clean for score in row.scores])
    dist = ExtremeValueDistribution.fit(
        clean_scores, sum(row.tokens for row in clean), MIN_LOG_ODDS
    )
    points = sorted(
        (_evidence(dist, row.scores, row.tokens), row.toxic) for row in scored_rows
    )
    return ToxicityModel(
        lexicon, dist, *_fit_logistic_regression(np.reshape(points, (-1, 2)))
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the toxic ``passages`` of each row's full ``text``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``.
    Ties between segments go to the shortest. Scores depend only on the text, so duplicate rows get
    the same score. A null or empty text gets no passages and the minimum score. Empty input
    produces empty output.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    rating_col = unused_column_name(docs, "rating")
    scored = docs.withColumn(
        rating_col,
        map_texts(lambda texts: broadcast_model.value.rate(texts), _RATING, "text"),
    )
    return scored.withColumns(
        {name: col(rating_col)[name] for name in _RATING.names}
    ).drop(rating_col)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labeled texts, deduplicate by MinHash and ``toxic`` label, and assign a ``fold``."""
    valid_labels = labels.where(col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("toxic")
    )
    sample = broadcast(bounded_sample(doc_labels, "doc_id", max_documents))
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sample, "doc_id"
    )
    minhash = map_texts(_minhash_texts, pa.int64(), "text").alias("family")
    examples = texts.select("text", "toxic", minhash)
    deduplicated = materialize(keep_lowest(examples, ["family", "toxic"], ["text"]))
    return deduplicated.select(
        "text", "toxic", pmod(F.hash("family"), FOLDS).alias("fold")
    )


def _minhash_texts(texts: pa.Array) -> pa.Array:
    """Compute a MinHash over five-word shingles, which near-duplicates are likely to share."""
    words = split_normalized_words(texts)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64).view(
        np.int64
    )
    kernel = np.array([1, 3, 9, 27, 81])
    hashes_by_text = np.split(hashes[words.ids], words.offsets[1:-1])
    minhashes = [
        np.convolve(h, kernel, "valid").min() if len(h) else 0 for h in hashes_by_text
    ]
    return pa.array(minhashes, pa.int64())


def _score_out_of_fold(examples: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Return each example's label, token count and out-of-fold segment scores."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, toxic, words in iter_words_by_fold(batches):
            scores = [
                [s.score for s in segments]
                for segments in lexicons[fold].segments(words)
            ]
            yield pa.record_batch(
                [[toxic] * len(scores), words.counts, scores], schema=_TRIALS
            )

    return examples.mapInArrow(score_batches, from_arrow_schema(_TRIALS))


def _evidence(
    dist: ExtremeValueDistribution, scores: Sequence[float], num_tokens: int
) -> float:
    """Return ``log1p`` of the total surprise of the segments with an E-value below 1."""
    return math.log1p(
        sum(max(0.0, dist.surprise(score, num_tokens)) for score in scores)
    )


def _fit_logistic_regression(points: np.ndarray) -> tuple[float, float]:
    """Fit ``(evidence, label)`` points with Newton's method and return the intercept and slope."""
    evidence, labels = points.T
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(30):
        predicted = _logistic(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _RIDGE * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - predicted) - _RIDGE * weights
        )
    return float(weights[0]), max(0.0, float(weights[1]))


def _logistic(value: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(value / 2)
