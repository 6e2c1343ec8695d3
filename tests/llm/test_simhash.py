import itertools
import random
import re

import pytest
import xxhash

from hazeline.llm import bk_tree, queries
from hazeline.llm.corpus import DOCUMENTS
from hazeline.llm.hamming_search import find_near_duplicate_edges
from hazeline.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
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
from tests.support import find_connected_components, make_df, settings, collect_tuples


def plain_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, radius):
    return [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if bk_tree.distance(*pair) <= radius
    ]


def generate_clustered_fingerprints():
    """Generate a dense cluster, a chain of near duplicates, and unrelated fingerprints."""
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    cluster = [flip_random_bits(centre, rng.randint(2, 5)) for _ in range(600)]
    chain = itertools.accumulate([2] * 40, flip_random_bits, initial=0)
    unrelated = [rng.getrandbits(64) for _ in range(200)]
    return list(
        dict.fromkeys(value - 2**63 for value in (*cluster, *chain, *unrelated))
    )


def test_simhash_matches_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        "a b c " * 50,
        generate_text(random.Random(2), 70_000),
    ]
    fingerprints_df = documents(spark, texts).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    assert [value % 2**64 for _, value in collect_tuples(fingerprints_df)] == list(
        map(plain_fingerprint, texts)
    )


def test_bk_tree_finds_all_nodes_within_radius_and_prunes_search(monkeypatch):
    rng = random.Random(3)
    nodes = generate_clustered_fingerprints() + [
        rng.getrandbits(63) for _ in range(3000)
    ]
    tree = bk_tree.BkTree(nodes, bk_tree.build_tree(nodes))
    for probe, radius in itertools.product(nodes[:900:30], (0, 2, 5)):
        expected = [node for node in nodes if bk_tree.distance(probe, node) <= radius]
        assert sorted(tree.within(probe, radius)) == sorted(expected)

    compared_nodes = []
    original_distance = bk_tree.distance
    monkeypatch.setattr(
        bk_tree,
        "distance",
        lambda a, b: compared_nodes.append(b) or original_distance(a, b),
    )
    assert list(tree.within(nodes[-1], 2)) == [nodes[-1]]
    assert len(compared_nodes) < len(nodes) / 5


@pytest.mark.parametrize(
    ("radius", "limits"),
    [(2, {}), (2, {"tree_nodes": 40, "broadcast_nodes": 0}), (3, {"tree_nodes": 100})],
    ids=["broadcast", "cut and shuffled", "wider"],
)
def test_edges_form_same_connected_components_as_brute_force(spark, radius, limits):
    fingerprints = generate_clustered_fingerprints()
    edges_df = find_near_duplicate_edges(
        make_df(spark, {"fingerprint": "bigint"}, zip(fingerprints)), radius, **limits
    )
    assert find_connected_components(
        fingerprints, collect_tuples(edges_df)
    ) == find_connected_components(fingerprints, find_near_pairs(fingerprints, radius))


def test_sample_corpus_groups_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    expected = []
    for component in find_connected_components(
        fingerprints.values(), find_near_pairs(set(fingerprints.values()), 2)
    ):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert collect_tuples(queries.simhash_groups(spark, str(sample))) == sorted(
        expected
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  B\nC"),
        (None, "a b c"),
        (None, "x"),
        (9, None),
        (8, " "),
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS, rows))
    expected_groups = [(None, None), (None, 5), (5, 5), (5, 5), (7, 5), (8, 8), (9, 8)]
    assert (
        collect_tuples(near_duplicate_groups(docs_df), "doc_id", "component_id")
        == expected_groups
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (5, "a b c"),
        (8, " "),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_columns_preserved(deduplicated_df)


def test_identical_texts_do_not_cause_partition_skew(spark):
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf), metered(spark) as metrics:
        groups_df = near_duplicate_groups(documents(spark, ["a copy"] * 12_000))
        assert collect_tuples(groups_df, "component_id") == [(0,)] * 12_000
    assert metrics.largest_task < 100


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    docs_df = make_df(spark, DOCUMENTS, [(1, "the same row again")] * 1000)
    with metered(spark) as metrics:
        assert collect_tuples(drop_near_duplicates(docs_df), "doc_id") == [(1,)]
    assert metrics.largest_step <= 1000


def test_texts_are_shuffled_only_once(spark):
    rng = random.Random(4)
    docs_df = documents(spark, [rng.randbytes(5000).hex() for _ in range(100)])
    with metered(spark) as metrics:
        assert drop_near_duplicates(docs_df).toArrow().num_rows == 100
    assert metrics.bytes_shuffled < 1.2 * 100 * 10_000


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
