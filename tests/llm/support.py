"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.llm.corpus import DOCUMENTS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "one",
    "\x00",
    "İstanbul ÉTÉ\u00a0a\x1cb\x85c\vd\fe \U0001f32b",
    "\n\nline\r\n\n",
]

# The operators' intermediate and output column names, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "document Finding spans spans_ spans_key firsts firsts_key host profile fingerprint component"
    " rank range position packed encoded rating score passages leaks more row secrets digest prefix"
    " rules number part step head turns removed_lines a.b `c"
).split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "site"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_df(
        spark, DOCUMENTS, [(i, text, "en", source) for i, text in enumerate(texts)]
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        *(lit("theirs").alias(c) for c in CONFLICTING_COLUMNS if c not in rows.columns),
    )


def assert_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that all conflicting columns exist and exactly those in ``replaced`` have changed."""
    table = result.toArrow()
    for name in CONFLICTING_COLUMNS:
        assert (set(map(str, table[name].to_pylist())) == {"theirs"}) != (
            name in replaced
        ), name


def generate_text(rng: random.Random, word_count: int, vocabulary: int = 5000) -> str:
    """Generate ``word_count`` random words with a long-tailed frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(word_count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def read_sample_rows(corpus_dir: Path, table: str) -> list[dict]:
    return pq.read_table(corpus_dir / f"{table}.parquet").to_pylist()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_no_python_execution(rows: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(rows))
