"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return the ``documents`` schema, recomputing ``n_chars`` if they modify the text. Every
stage ignores extra input columns regardless of name, passes through a null id, language or source,
never truncates its input text, breaks ties by id and text rather than row order, and returns no
rows for empty input.

Run ``corpus_pipeline.py FOLDER OUTPUT`` to write the sequences to a new Parquet table.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hazeline.llm.corpus import DOCUMENTS, Corpus
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.line_dedup import remove_repeated_lines
from hazeline.llm.packing import assemble_sequences, pack_documents
from hazeline.llm.quality import filter_by_quality
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.session import apply_defaults, build_session, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _recompute_n_chars(filter_by_quality(_prepare_stage_input(spark, docs)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three or more lines that occur earlier in the corpus.

    All rows are kept, even if their text becomes empty. Null text stays null.
    """
    return _recompute_n_chars(remove_repeated_lines(_prepare_stage_input(spark, docs)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id.

    Texts that are null or have no words, such as those emptied by line dedup, form one cluster.
    """
    return drop_near_duplicates(
        _prepare_stage_input(spark, docs), shingle_words=3, max_distance=2
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        _prepare_stage_input(spark, docs), Corpus(spark, sf_dir).benchmark()
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into chunks packed into 4096-token sequences. Null text counts as empty."""
    return pack_documents(_prepare_stage_input(spark, docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Intermediate results are materialized as Parquet in the shared directory.
    """
    docs = Corpus(spark, sf_dir).documents()
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    packed_df = run(build_session("corpus pipeline"), args.folder)
    assemble_sequences(packed_df).write.parquet(args.output)


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Apply session defaults, since a stage may run standalone, and select the document columns."""
    apply_defaults(spark)
    return docs.select(*DOCUMENTS)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(*DOCUMENTS)


if __name__ == "__main__":
    main()
