"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

The CRF labels each block as article content or boilerplate, based on its ancestors' tags and names,
its text, and the labels of adjacent blocks. It is trained on pages whose main text is known.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from hazeline.llm.crf import ChainModel, fit_chain_model
from hazeline.llm.documents import bounded_sample
from hazeline.llm.html_blocks import extract_leaf_blocks
from hazeline.llm.workers import map_texts, sanitize_text

MAX_TRAINING_PAGES = 2_000

_CHAIN = pa.list_(pa.struct({"features": pa.string(), "main": pa.bool_()}))


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainModel:
    """Train the CRF on pages with ``html`` and ``main_text`` (one block per line).

    Spark parses a sample of at most ``max_pages`` pages, and only block features and labels are
    collected to the driver. Pages with a null in either column are skipped, and duplicates are not
    removed. With no training pages, the model rejects every block.
    """

    @arrow_udf("array<struct<features: string, main: boolean>>")
    def label_pages(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_label_blocks, pages.to_pylist(), main_texts.to_pylist()), _CHAIN
        )

    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), "html", max_pages
    )
    (pages,) = sample.select(
        label_pages(sanitize_text("html"), sanitize_text("main_text"))
    ).toArrow()
    chains = [
        [(block["features"].split(" "), block["main"]) for block in page.as_py()]
        for page in pages
    ]
    return fit_chain_model(sorted(chains))


def with_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the article blocks extracted from ``html``, one per line.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to one space. The text is empty if the HTML is null, empty or has no article; blocks
    with tied scores are excluded. Duplicate rows get the same text, and empty input produces empty
    output.

    Pages are decoded in full at any length or depth. Other columns pass through regardless of their
    names, except that an existing ``text`` column is replaced.
    """
    known_features = frozenset(model.weights)

    def extract_main_text(page: str) -> str:
        blocks = extract_leaf_blocks(page, known_features)
        labels = model.decode([block.features for block in blocks])
        return "\n".join(
            [block.text for block, is_main in zip(blocks, labels) if is_main]
        )

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts(extract_batch, pa.string(), "html"))


def _label_blocks(page: str, main_text: str) -> list[tuple[str, bool]]:
    """Return each block's features and whether it aligns with a line of the main text."""
    blocks = extract_leaf_blocks(page)
    lines = (" ".join(line.split()) for line in main_text.split("\n"))
    main_indices = _align_lines([block.text for block in blocks], lines)
    return [
        (" ".join(sorted(block.features)), i in main_indices)
        for i, block in enumerate(blocks)
    ]


def _align_lines(texts: Sequence[str], lines: Iterable[str]) -> set[int]:
    """Return the indices of the texts matching ``lines``, in order and as compactly as possible.

    A forward pass matches each line to its earliest position after the previous match. A backward
    pass then moves each match towards the next, which skips menu entries that duplicate a heading.
    """
    positions_by_text = defaultdict(list)
    for position, text in enumerate(texts):
        positions_by_text[text].append(position)
    matches = [-1]
    for candidates in (positions_by_text[line] for line in lines):
        if candidates and candidates[-1] > matches[-1]:
            matches.append(candidates[bisect.bisect(candidates, matches[-1])])
    for i in range(len(matches) - 2, 0, -1):
        candidates = positions_by_text[texts[matches[i]]]
        matches[i] = candidates[bisect.bisect_left(candidates, matches[i + 1]) - 1]
    return set(matches[1:])
