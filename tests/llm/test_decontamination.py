"""Tests for benchmark decontamination. All benchmark items and their edits are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import cgk, queries
from hazeline.llm.corpus import BENCHMARK, DOCUMENTS
from hazeline.llm.decontamination import (
    BenchmarkIndex,
    LeakSearch,
    drop_contaminated,
    with_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_dicts, collect_tuples

QUESTION = "Which of the seven moons rises first over the salt marsh?"


def edit_distance(item, words, anywhere=False):
    row = [0] * (len(words) + 1) if anywhere else list(range(len(words) + 1))
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(prev_row[i] + (word != item_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[pos : pos + removed] = generate_text(rng, added).split()
    return " ".join(words)


def find_leaks(texts, items, search=LeakSearch()):
    return (
        BenchmarkIndex(list(enumerate(items)), search)
        .leaks(pa.array(texts))
        .to_pylist()
    )


def test_finds_exact_matches_of_any_length_at_any_offset():
    rng = random.Random(1)
    items = [generate_text(rng, length) for length in [*range(4, 80), 700]] + [
        "la " * 30
    ]
    for before, after in [(0, 0), (1, 0), (2, 9), (3, 1), (50, 50)]:
        texts = [
            f"{generate_text(rng, before)} {item} {generate_text(rng, after)}"
            for item in items
        ]
        for item_id, leaks in enumerate(find_leaks(texts, items)):
            assert (item_id, 0) in [(leak["item_id"], leak["edits"]) for leak in leaks]


def test_fuzzy_matching_meets_target_recall_without_false_positives():
    rng = random.Random(2)
    items = [generate_text(rng, rng.randint(10, 60)) for _ in range(150)]
    injected = [
        (i, len(item.split()) // 5 + extra_edits)
        for i, item in enumerate(items)
        for extra_edits in (0, 0, 0, 4)
    ]
    texts = [
        f"{generate_text(rng, i % 20)} {apply_random_edits(rng, items[i], n_edits)} {generate_text(rng, 9)}"
        for i, n_edits in injected
    ]

    n_found = n_expected = 0
    for (item_id, _), text, leaks in zip(injected, texts, find_leaks(texts, items)):
        for leak in leaks:
            item, passage = (
                items[leak["item_id"]].split(),
                text[leak["start"] : leak["end"]].split(),
            )
            assert edit_distance(item, passage) == leak["edits"] <= len(item) // 5
        item = items[item_id].split()
        n_expected += edit_distance(item, text.split(), anywhere=True) <= len(item) // 5
        n_found += item_id in [leak["item_id"] for leak in leaks]
    assert n_expected >= 450 and n_found >= 0.95 * n_expected


def test_embeds_few_windows_despite_full_vocabulary_overlap(monkeypatch):
    rng, embedded_starts = random.Random(4), []
    vocabulary = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(200)]
    index = BenchmarkIndex(list(enumerate(items)), LeakSearch())
    original_collisions = cgk.Walk.collisions

    def collisions_spy(walk, symbols, starts, ends):
        embedded_starts.extend(starts)
        return original_collisions(walk, symbols, starts, ends)

    monkeypatch.setattr(cgk.Walk, "collisions", collisions_spy)
    text = " ".join(
        [*rng.choices(vocabulary, k=20_000), apply_random_edits(rng, items[7], 3)]
    )
    (leaks,) = index.leaks(pa.array([text])).to_pylist()
    assert [leak["item_id"] for leak in leaks] == [7] and len(set(embedded_starts)) < 20


@pytest.mark.parametrize(("removed", "added"), [(1, 1), (1, 0), (0, 1)])
def test_evenly_spaced_edits_leave_a_candidate_window(removed, added):
    for length in (5, 10, 16, 33, 64, 200):
        item = list(range(cgk.FIRST_SYMBOL, cgk.FIRST_SYMBOL + length))
        index = cgk.WindowIndex([np.array(item)], cgk.FIRST_SYMBOL + length, 0.2, 0.95)
        for pos in reversed(range(2, length - 2, 5)):
            item[pos : pos + removed] = [cgk.FOREIGN] * added
        for padding in range(cgk.MAX_STRIDE):
            symbols, offsets = cgk.concat_sequences([[cgk.FOREIGN] * padding + item])
            assert len(
                index._possible_starts(symbols, offsets, np.array([len(symbols) - 1]))
            )


def test_finds_shortest_items_at_max_edit_rate():
    search = LeakSearch(edit_rate=0.3, recall=0.999, min_words=1)
    leaks = find_leaks(["so a b x d", "a b x y", "so z"], ["a b c d", "z"], search)
    assert [[leak["edits"] for leak in doc_leaks] for doc_leaks in leaks] == [
        [1],
        [],
        [0],
    ]


def test_matching_ignores_case_and_punctuation_across_scripts():
    variant = "WHICH of the “seven” moons\nrises—first, over the SALT-marsh"
    latin_leaks, cjk_leaks = find_leaks(
        [f"İ \U0001f32b: {variant}!", "他问:七个月亮哪个先升起"],
        [QUESTION, "七个月亮,哪个先升起?"],
    )
    assert latin_leaks == [
        {"item_id": 0, "start": 5, "end": 5 + len(variant), "edits": 0}
    ]
    assert cjk_leaks == [{"item_id": 1, "start": 3, "end": 12, "edits": 0}]


def test_matches_do_not_cross_document_boundaries():
    assert find_leaks([QUESTION[:30], QUESTION[30:]], [QUESTION]) == [[], []]


@pytest.mark.parametrize(
    "search", [LeakSearch(), LeakSearch(index_bytes=100)], ids=["whole", "in blocks"]
)
def test_handles_edge_cases_and_duplicates_in_documents_and_benchmark(spark, search):
    other = "name the river that runs uphill in winter"
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, other),
        (3, other),
        (4, None),
        (5, ""),
        (6, "one"),
    ]
    long_text = f"{generate_text(random.Random(3), 1_000_000)} {QUESTION}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        *[(None, f"{QUESTION} {other} {QUESTION}")] * 2,
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS, rows))
    benchmark = make_df(spark, BENCHMARK, items)

    annotated = with_leaks(docs, benchmark, search)
    contaminated = annotated.filter("size(leaks) > 0").select(
        "doc_id", "leaks.item_id", "leaks.start"
    )
    assert [
        tuple(row.values()) for row in collect_dicts(contaminated.orderBy("doc_id"))
    ] == [
        *[(None, [None, 1, 3], [58, 0, 58])] * 2,
        (20, [1], [len(long_text) - len(QUESTION)]),
    ]
    assert_columns_preserved(annotated, "leaks")
    clean = drop_contaminated(docs, benchmark, search)
    assert collect_tuples(clean, "doc_id", "text") == list(enumerate(EDGE_CASE_TEXTS))
    assert_columns_preserved(clean)


def test_searches_sample_corpus_without_shuffle(spark, sample):
    items = [row["text"].lower() for row in read_sample_rows(sample, "benchmark")]
    expected = [
        (row["doc_id"], any(item in row["text"].lower() for item in items))
        for row in read_sample_rows(sample, "documents")
    ]
    result = queries.benchmark_leaks(spark, str(sample))
    assert collect_tuples(result, "doc_id", "contaminated") == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), make_df(spark, BENCHMARK, [])
        ).count()
        == 1
    )
    assert (
        with_leaks(
            documents(spark, []), make_df(spark, BENCHMARK, [(1, QUESTION)])
        ).count()
        == 0
    )
