"""Read and parse the archive of daily CSV files, one per station and local day.

Files are represented as rows of ``file_path`` and ``body``, whether read from a table or a
directory. A large file read from a directory is split into several rows, each with a copy of the
header and its line offset in ``lines_skipped``.
"""

from __future__ import annotations

import collections
import datetime as dt
import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    format_string,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from hazeline import schemas
from hazeline.functions import text
from hazeline.session import is_small
from hazeline.sources.parsing import with_pushdown_barrier

DEFAULT_LOOKBACK_DAYS = 7

# Large files are split into chunks of this many lines, which are parsed in parallel.
LINES_PER_CHUNK = 2000

# Size threshold for large files. Smaller files are parsed by the task that reads them.
LARGE_FILE_BYTES = 2**20

# Approximate number of characters to decompress from a gzip file at a time.
MAX_DECOMPRESSED_CHARS = 4 * 2**20

_PATH_FORMAT = "locationid=%s/year=%s/month=%s/location-%s-%s.csv.gz"
_RELATIVE_PATH_PATTERN = r"locationid=[^/]*/year=[^/]*/month=[^/]*/[^/]*$"


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: dt.date
    last: dt.date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @classmethod
    def looking_back(
        cls, end: dt.date, lookback_days: int = DEFAULT_LOOKBACK_DAYS
    ) -> DayRange:
        """Return ``end`` plus the preceding ``lookback_days``; a lookback of 7 spans eight days."""
        return cls(end - dt.timedelta(days=lookback_days), end)

    @classmethod
    def parse(cls, value: str) -> DayRange:
        """Parse a range such as ``2025-03-01..2025-03-07``."""
        first, last = value.split("..")
        return cls(dt.date.fromisoformat(first), dt.date.fromisoformat(last))

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` is in the range; false for a null date."""
        return day.isNotNull() & day.between(self.first, self.last)

    def days(self) -> list[dt.date]:
        """Return every date in the range in ascending order."""
        return [
            self.first + dt.timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]


def read_archive_folder(
    spark: SparkSession, root: str, day_range: DayRange | None = None
) -> DataFrame:
    """Read the gzip files under ``root``; corrupt, truncated or non-UTF-8 files get a null body.

    Tasks hold the compressed file in memory but decompress it in bounded chunks.

    With ``day_range``, only matching month partitions are listed and only matching files are read.
    It is an error if no partition matches, so a wrong path can't make a reload erase its window.
    """
    max_chars = MAX_DECOMPRESSED_CHARS
    schema = pa.schema(
        {"file_path": pa.string(), "body": pa.string(), "lines_skipped": pa.int64()}
    )

    # These functions are nested so they are pickled by value and shipped to the executors.
    def read_chunks(compressed: pa.Buffer) -> Iterator[tuple[str, int]]:
        with io.TextIOWrapper(
            gzip.open(pa.BufferReader(compressed)), "utf-8", newline="\n"
        ) as file:
            header, line_offset = file.readline(), 0
            while (lines := file.readlines(max_chars)) or not line_offset:
                yield "".join([header, *lines]), line_offset
                line_offset += max(len(lines), 1)

    def read_validated_chunks(
        compressed: pa.Buffer,
    ) -> Iterator[tuple[str | None, int]]:
        # Spark's built-in readers can't skip corrupt files without also ignoring transient I/O
        # errors. Decompressing here lets an I/O error fail the task so that it is retried.
        try:
            ((last_chunk, line_offset),) = collections.deque(
                read_chunks(compressed), maxlen=1
            )
        except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
            last_chunk, line_offset = None, 0
        yield from read_chunks(compressed) if line_offset else [(last_chunk, 0)]

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_chars = [], 0
        for path, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for body, line_offset in read_validated_chunks(content.as_buffer()):
                rows.append(dict(zip(schema.names, (path.as_py(), body, line_offset))))
                if (buffered_chars := buffered_chars + len(body or "")) >= max_chars:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    month_glob, date_glob = (
        _build_date_glob(day_range, fmt) for fmt in ("year=%Y/month=%m", "%Y%m%d")
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*{date_glob}.csv.gz",
        ignoreMissingFiles=True,
    )
    compressed_files = reader.load(f"{root}/locationid=*/{month_glob}").select(
        regexp_extract("path", _RELATIVE_PATH_PATTERN, 0).alias("file_path"), "content"
    )
    return compressed_files.mapInArrow(
        decompress_batches, "file_path string, body string, lines_skipped bigint"
    )


def archive_path(location_id: Column, day: Column) -> Column:
    """Build the relative archive file path for a station and day."""
    year, month, date_str = (
        F.date_format(day, fmt) for fmt in ("yyyy", "MM", "yyyyMMdd")
    )
    return format_string(_PATH_FORMAT, location_id, year, month, location_id, date_str)


def filter_files_by_station(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep files whose ``locationid`` partition matches one of the given stations."""
    path_location_id = regexp_extract("file_path", r"^locationid=([^/]*)/", 1)
    station_ids = stations.select(col("location_id").cast("string").alias("known_id"))
    return files.join(station_ids, path_location_id == col("known_id"), "left_semi")


def filter_files_by_day(files: DataFrame, day_range: DayRange) -> DataFrame:
    """Keep files whose name ends with a date in ``day_range``."""
    date_str = regexp_extract("file_path", r"(\d{8})\.csv\.gz\z", 1)
    file_date = regexp_replace(date_str, r"(\d{4})(\d\d)", "$1-$2-").try_cast("date")
    return files.filter(day_range.holds(file_date))


def parse_files(files: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Parse each non-empty data line into a typed row, mapping columns by its file's header.

    ``outcome`` is ``accepted`` or the rejection reason; rejected lines keep their ``line_text``.
    A file without data lines produces a row with a null outcome, and ``file_problem`` indicates
    whether it was ``unreadable`` or had a ``bad_header``.
    """
    columns = schemas.ARCHIVE_READINGS
    lines = _explode_lines(files, lines_per_chunk).withColumn(
        "fields", text.csv_texts(col("line_text"))
    )
    raw_fields = {
        f"{name}_text": try_element_at("fields", col("places")[name])
        for name in columns
    }
    # Without the barrier, codegen would produce a method too large for the JVM to compile.
    typed_df = with_pushdown_barrier(
        lines.withColumns(raw_fields), *raw_fields
    ).withColumns(
        {
            name: text.parse_as(col(f"{name}_text"), sql_type)
            for name, sql_type in columns.items()
        }
    )
    outcome = (
        when(coalesce(col("line_text") == "", lit(True)), None)
        .when(col("location_id").isNull() | col("sensors_id").isNull(), "bad_id")
        .when(
            _is_unparsed("lat") | _is_unparsed("lon") | _is_unparsed("value"),
            "bad_number",
        )
        .when(_is_unparsed("datetime"), "bad_datetime")
        .otherwise("accepted")
    )
    return with_pushdown_barrier(
        typed_df.withColumn("outcome", outcome), "outcome", *columns
    ).select(
        "file_path",
        "file_problem",
        "line_no",
        "outcome",
        when(~_is_accepted(), col("line_text")).alias("line_text"),
        *columns,
    )


def select_accepted_readings(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the accepted readings and any ``extra_columns`` from :func:`parse_files` output."""
    return lines.filter(_is_accepted()).select(
        *schemas.ARCHIVE_READINGS, *extra_columns
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file path, line number, reason and raw text of each rejected line."""
    rejected_df = lines.filter(~_is_accepted())
    return rejected_df.select(
        "file_path", "line_no", col("outcome").alias("reason"), "line_text"
    )


def summarize_file_outcomes(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with its status and its accepted and rejected line counts."""
    accepted_count = count_if(_is_accepted())
    status = coalesce(
        "file_problem", when(accepted_count > 0, "loaded").otherwise("no_rows")
    )
    outcomes = lines.groupBy("file_path", "file_problem").agg(
        status.alias("status"),
        accepted_count.alias("rows_loaded"),
        count_if(~_is_accepted()).alias("rows_rejected"),
        *extra_aggs,
    )
    return outcomes.drop("file_problem")


def _build_date_glob(day_range: DayRange | None, date_format: str) -> str:
    """Build a glob matching the formatted dates in ``day_range``, or any date if it is None."""
    if day_range is None:
        return re.sub(r"(%.)+", "*", date_format)
    return (
        "{"
        + ",".join(sorted({day.strftime(date_format) for day in day_range.days()}))
        + "}"
    )


def _explode_lines(files: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Explode files with valid headers into numbered lines, with column positions in ``places``."""
    if "lines_skipped" not in files.columns:
        files = files.withColumn("lines_skipped", lit(0))

    def split_and_repartition(df: DataFrame) -> DataFrame:
        return _split_into_chunks(df, lines_per_chunk).repartition(
            "file_path", "first_line"
        )

    if is_small(files):
        # A small input may be read by a single task, and parsing costs more than the shuffle.
        chunks = split_and_repartition(files)
    else:
        is_large = coalesce(octet_length("body") > LARGE_FILE_BYTES, lit(False))
        chunks = _split_into_chunks(files.filter(~is_large), lines_per_chunk).union(
            split_and_repartition(files.filter(is_large))
        )
    lines = chunks.select("*", posexplode_outer("chunk").alias("position", "line_text"))
    numbered_df = lines.withColumn("line_no", col("first_line") + col("position"))
    return numbered_df.drop("chunk", "first_line", "position")


def _split_into_chunks(files: DataFrame, lines_per_chunk: int) -> DataFrame:
    columns = list(schemas.ARCHIVE_READINGS)
    header = transform(text.csv_fields(get("lines", 0)), text.csv_unquote)
    all_lines = split(replace("body", lit("\r\n"), lit("\n")), "\n")
    split_df = files.withColumn("lines", all_lines).withColumn("header", header)
    has_missing_columns = size(array_except(lit(columns), "header")) > 0
    file_problem = when(col("body").isNull(), "unreadable").when(
        has_missing_columns, "bad_header"
    )
    positions = struct(
        *(array_position("header", name).cast("int").alias(name) for name in columns)
    )

    chunk_starts = sequence(lit(2), size("lines"), lit(lines_per_chunk))
    chunks = transform(
        chunk_starts, lambda start: F.slice("lines", start, lines_per_chunk)
    )
    has_data = file_problem.isNull() & (size("lines") > 1)
    chunked_df = split_df.select(
        "file_path",
        "lines_skipped",
        file_problem.alias("file_problem"),
        positions.alias("places"),
        posexplode_outer(when(has_data, chunks)).alias("chunk_no", "chunk"),
    )
    first_line = (
        col("lines_skipped") + col("chunk_no").cast("bigint") * lines_per_chunk + 2
    )
    return chunked_df.withColumn("first_line", first_line).drop(
        "lines_skipped", "chunk_no"
    )


def _is_unparsed(name: str) -> Column:
    return (col(f"{name}_text") != "") & col(name).isNull()


def _is_accepted() -> Column:
    return col("outcome") == "accepted"
