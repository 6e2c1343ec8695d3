import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hazeline.llm import queries, tokens
from hazeline.llm.corpus import DOCUMENTS
from hazeline.llm.curve import hilbert_keys
from hazeline.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.metering import metered
from tests.support import make_df, group_rows, collect_dicts, settings, collect_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def in_order(pieces):
    return sorted(
        collect_dicts(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )


def assert_contiguous_packing(pieces, sequence_length):
    position = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    assert all(a["curve_key"] <= b["curve_key"] for a, b in itertools.pairwise(pieces))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_is_full(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 1500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(1)
    fragments = [
        *"aBé9'.,Σİ漢 \n\t\v\x1c\x85\u00a0\u0301\u2028\x00",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
        "\U0001f32b",
    ]
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(200)
        ]
        texts += [
            f"{chr(n)} A{chr(n)}. {chr(n)}, <|ENDOFTEXT|>"
            for n in rng.sample(range(400), 200)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark, ids_of):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copy"] * 200,
        generate_text(rng, 60_000),
        *(generate_text(rng, 30) for _ in range(50)),
    ]
    pieces = in_order(pack_documents(documents(spark, texts), sequence_tokens=100))
    assert_contiguous_packing(pieces, 100)
    pieces_by_doc = group_rows(pieces, "doc_id")
    for doc_id, ids in enumerate(map(ids_of, texts)):
        doc_pieces = pieces_by_doc[doc_id,]
        assert [token for piece in doc_pieces for token in piece["ids"]] == ids
        assert all(
            p["ids"] == ids[p["start"] : p["start"] + p["length"]] for p in doc_pieces
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            in_order(
                pack_documents(
                    documents(spark, texts).repartition(3), sequence_tokens=100
                )
            )
            == pieces
        )


def test_duplicate_texts_are_shuffled_once_without_skew(spark):
    pieces = pack_documents(documents(spark, ["a copy"] * 8000))
    with metered(spark) as metrics:
        assert_contiguous_packing(in_order(pieces), 4096)
    assert metrics.rows_shuffled == 8000 and metrics.largest_task < 1500


def test_packs_duplicate_rows_deterministically(spark):
    rows = [
        *[(1, "cat")] * 300,
        *[(None, "cat")] * 300,
        *[(None, "cat cat")] * 300,
        (2, "cat"),
    ]
    docs = make_df(spark, DOCUMENTS, rows)
    pieces = in_order(pack_documents(docs, sequence_tokens=7))
    assert_contiguous_packing(pieces, 7)
    assert in_order(pack_documents(docs.repartition(3), sequence_tokens=7)) == pieces


def test_clusters_documents_by_topic(spark):
    rng = random.Random(3)
    topics = [
        "cat dog bird fish",
        "red green blue pink",
        "rain snow wind sun",
        "bread milk egg tea",
    ]
    texts = [" ".join(rng.choices(topics[i % 4].split(), k=200)) for i in range(200)]
    order = [
        piece["doc_id"] % 4
        for piece in in_order(pack_documents(documents(spark, texts)))
    ]
    assert sum(a != b for a, b in itertools.pairwise(order)) < 20


@pytest.mark.parametrize(("words", "last"), [(11, 4), (12, 8)])
def test_pads_short_sequence_unless_length_is_power_of_two(spark, ids_of, words, last):
    pieces = pack_documents(documents(spark, ["cat " * words]), sequence_tokens=8)
    full, short = collect_tuples(
        assemble_sequences(pieces, 8), "sequence_id", "input_ids"
    )
    assert full[1] + short[1] == (ids_of("cat " * words) + [0] * 8)[: 8 + last]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS, [(1, "cat"), (1, "cat"), (None, None)])
    )
    pieces = pack_documents(docs)
    assert collect_tuples(pieces, "doc_id", "start", "length") == [
        (None, 0, 1),
        (1, 0, 2),
        (1, 0, 2),
    ]
    assert_contiguous_packing(in_order(pieces), 4096)


def test_packs_sample_corpus_with_correct_checksums(spark, sample, ids_of):
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_sample_rows(sample, "documents")
    }
    pieces = in_order(queries.packed_pieces(spark, str(sample)))
    assert_contiguous_packing(pieces, 4096)
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
        assert piece["doc_tokens"] == len(token_ids)


def test_empty_input_returns_no_rows(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).count() == 0
