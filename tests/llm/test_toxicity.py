"""Tests for toxicity scoring. Nonsense words stand in for real insults."""

import itertools
import random

import numpy as np
import pytest

from hazeline.llm import queries
from hazeline.llm.corpus import DOCUMENTS, LABELS
from hazeline.llm.segments import ExtremeValueDistribution, find_maximal_segments
from hazeline.llm.toxicity import train_toxicity, with_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import write_stream_file, make_df, collect_dicts, collect_tuples


def compute_reference_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on either side of it."""
    spans = itertools.combinations(range(len(scores) + 1), 2)
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    best_segment = (offset + start, offset + end - 1, total)
    return [
        *compute_reference_segments(scores[:start], offset),
        best_segment,
        *compute_reference_segments(scores[end:], offset + end),
    ]


def find_segments(scores, penalty):
    return find_maximal_segments(
        ((i, score) for i, score in enumerate(scores) if score > 0), penalty
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train on texts where every fifth has insults sharing a stem, plus 50 toxic duplicates."""
    rng = random.Random(1)
    insults = [
        " ".join(f"grumbl{rng.randrange(500)}" for _ in range(3)) for _ in range(400)
    ]
    texts = [
        f"{generate_text(rng, 40)} {insults[n] * (n % 5 == 0)} {generate_text(rng, 40)}"
        for n in range(400)
    ]
    texts += [f"{generate_text(rng, 200)} {insults[0]} marmalade"] * 50
    labels = [(n, 1, int(n % 5 == 0 or n >= 400)) for n in range(450)]
    labels += [
        *labels[:9],
        (None, 1, 1),
        (1, 1, None),
        (450, 1, 1),
        (451, 1, 0),
        (9999, 1, 1),
    ]
    input_dfs = documents(spark, texts + EDGE_CASE_TEXTS), make_df(
        spark, LABELS, labels
    )
    return train_toxicity(*map(with_clashing_columns, input_dfs))


def test_scan_finds_all_maximal_segments():
    rng = random.Random(2)
    for _ in range(500):
        scores = rng.choices([-1, -1, -1, 1, 2, 5], k=rng.randrange(25))
        assert [
            (s.first, s.last, s.score) for s in find_segments(scores, 1)
        ] == compute_reference_segments(scores)


def test_scan_runs_in_linear_time_on_long_sequence_with_negative_drift():
    assert len(find_segments([1, -2] * 300_000, 2)) == 300_000


def test_fitted_distribution_predicts_false_positive_rate():
    rng = np.random.default_rng(3)
    token_scores = rng.exponential(1.5, (4000, 300)) * (rng.random((4000, 300)) < 0.02)
    segment_scores = [
        [segment.score for segment in find_segments(row.tolist(), 0.2)]
        for row in token_scores
    ]
    training_scores = np.array(
        [
            score
            for doc_scores in segment_scores[:2000]
            for score in doc_scores
            if score >= 2
        ]
    )
    distribution = ExtremeValueDistribution.fit(training_scores, 2000 * 300, 2)
    false_positives = [
        distribution.p_value(max(doc_scores, default=0), 300) <= 0.05
        for doc_scores in segment_scores[2000:]
    ]
    assert np.mean(false_positives) == pytest.approx(0.05, abs=0.02)


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(4)
    insult = "Grumbler, you GRUMBLING grumbles"
    text = f"İ {generate_text(rng, 300_000)} {insult}! {generate_text(rng, 300_000)} {insult}"
    (row,) = collect_dicts(with_toxicity(documents(spark, [text]), model))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        insult
    ] * 2
    assert row["score"] > 0.7


def test_clean_texts_edge_cases_and_benign_words_from_toxic_duplicates_score_low(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, "marmalade " * 5, generate_text(random.Random(5), 500)]
    scored_df = with_toxicity(with_clashing_columns(documents(spark, texts * 2)), model)
    scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    assert (
        scores == scores[: len(texts)] * 2
        and 0 <= min(scores) == scores[0]
        and max(scores) < 0.1
    )
    assert_columns_preserved(scored_df, "score", "passages")


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 1)], [(0, 1, 0)]], ids=["none", "toxic", "clean"]
)
def test_scores_are_constant_when_a_training_class_is_missing(spark, labels):
    docs_df = documents(spark, ["grumbler " * 50, "hello", None])
    model = train_toxicity(docs_df, make_df(spark, LABELS, labels))
    ((score,),) = set(collect_tuples(with_toxicity(docs_df, model), "score"))
    assert 0 <= score <= 1 and with_toxicity(docs_df.limit(0), model).count() == 0


def test_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    held_out = collect_tuples(
        queries.toxicity_scores(spark, str(data_dir)).filter("held_out"),
        "doc_id",
        "predicted",
    )
    outcomes = [
        (true_labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in true_labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.9 * (tp + fn) and tp >= 0.95 * (tp + fp)


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    scored_df = queries.toxicity_scores(spark, str(sample))
    held_out = dict(collect_tuples(scored_df, "doc_id", "held_out"))
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ held_out[row["doc_id"]]}
        for row in read_sample_rows(sample, "labels")
    ]
    write_stream_file(tmp_path / "labels.parquet", LABELS, flipped_labels)
    write_stream_file(
        tmp_path / "documents.parquet", DOCUMENTS, read_sample_rows(sample, "documents")
    )
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_tuples(rescored_df, "doc_id", "score") == collect_tuples(
        scored_df, "doc_id", "score"
    )
