import random
from collections import Counter

from hazeline.llm import queries
from hazeline.llm.corpus import DOCUMENTS
from hazeline.llm.quality import (
    STATISTICS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
    split_words,
)
from tests.metering import metered
from tests.support import make_df, group_rows, settings, collect_tuples


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_unique_words(prefix, count):
    return " ".join(f"{prefix}.{i}" for i in range(count))


def test_statistics_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    long_text = "\n".join(generate_text(rng, 4, vocabulary=6) for _ in range(50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx \nx\n \n \n<#*$%&|>",
        long_text,
    ]
    results = collect_tuples(
        evaluate_quality(documents(spark, texts)), "doc_id", *STATISTICS
    )
    assert [row[1:] for row in results] == list(map(plain_statistics, texts))


def test_base_rules_at_threshold_boundaries(spark):
    passage = make_unique_words("p", 15)
    texts = [make_unique_words("a", 19), make_unique_words("b", 20)]
    texts += [
        f"{passage} {make_unique_words('c', n_filler)} {passage}"
        for n_filler in (70, 69)
    ]
    results = collect_tuples(
        evaluate_quality(documents(spark, texts)), "doc_id", "base_failed", "kept"
    )
    assert results == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_removes_boilerplate_line_only_from_host_that_repeats_it(spark):
    footer = make_unique_words("f", 20)
    rules = QualityRules(max_line_documents=2, max_line_percent=50)

    def make_host_rows(source, first_id, *word_counts):
        return [
            (
                first_id + i,
                f"{make_unique_words(first_id + i, count)}\n{footer}",
                "en",
                source,
            )
            for i, count in enumerate(word_counts)
        ]

    affected = [
        *make_host_rows(None, 0, 20, 19),
        (2, f" {footer.upper()}\r\n\n{make_unique_words(2, 40)}\n{footer}"),
    ]
    too_few = make_host_rows("small", 10, 1, 1)
    too_rare = make_host_rows("large", 20, 1, 1, 1)
    too_rare += [
        (30 + i, make_unique_words(30 + i, 20), "en", "large") for i in range(3)
    ]
    duplicates = [(40 + i, footer, "en", "mirror") for i in range(5)]
    unaffected = [*too_few, *too_rare, *duplicates, (None, footer, "en", "mirror")]
    docs = with_clashing_columns(
        make_df(
            spark,
            DOCUMENTS,
            [*affected, affected[0], *unaffected, (50, None, "en", "x")],
        )
    )

    filtered = filter_by_quality(docs, rules)
    cleaned = [(0, make_unique_words(0, 20))] * 2 + [
        (2, f"\n{make_unique_words(2, 40)}")
    ]
    assert Counter(collect_tuples(filtered, "doc_id", "text")) == Counter(
        cleaned + [row[:2] for row in unaffected]
    )
    assert filtered.columns == docs.columns
    assert_columns_preserved(filtered)


def test_sample_corpus_results_match_brute_force_without_shuffling_text(spark, sample):
    def normalize_lines(text):
        return [" ".join(split_words(line)).lower() for line in text.split("\n")]

    expected = []
    rows = read_sample_rows(sample, "documents")
    for host_rows in group_rows(rows, "source").values():
        texts = {row["text"] for row in host_rows}
        counts = Counter(line for text in texts for line in set(normalize_lines(text)))
        for row in host_rows:
            stats = plain_statistics(row["text"])
            n_removed = sum(
                len(split_words(line))
                for line in normalize_lines(row["text"])
                if counts[line] > max(10, len(texts) / 100)
            )
            failed = stats[0] < 20 or 100 * stats[4] > 30 * stats[0]
            expected.append(
                (
                    row["doc_id"],
                    *stats,
                    failed,
                    not failed and 2 * n_removed <= stats[0],
                    n_removed,
                )
            )
    with metered(spark) as metrics:
        assert collect_tuples(queries.quality_verdicts(spark, str(sample))) == sorted(
            expected
        )
    assert metrics.bytes_shuffled < sum(row["n_chars"] for row in rows) / 5


def test_hot_host_and_shared_footer_do_not_cause_task_skew(spark):
    docs = documents(spark, [f"page {i}\nthe footer" for i in range(12_000)])
    no_aqe_or_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_aqe_or_broadcast_conf), metered(spark) as metrics:
        assert set(collect_tuples(evaluate_quality(docs), "n_boilerplate_words")) == {
            (2,)
        }
    assert metrics.largest_task < 2000


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
