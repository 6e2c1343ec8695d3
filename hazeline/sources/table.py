"""Single-writer, day-partitioned Parquet tables with atomic commits.

Spark's overwrite modes delete before writing, can't read the data they replace, and leave a stale
partition in place when there are no new rows for it. Instead, every change here is a regular
partitioned write to a new directory, followed by a commit that lists the active directories::

    data/write=<id>/measurement_date=2025-03-01/part-*.parquet

A job that stops before committing leaves the table unchanged, and a commit fails if another job
has committed first. Data is never deleted, so readers get snapshot isolation.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from hazeline.functions.clock import utc_date
from hazeline.operators.sizing import reorder_for_compression
from hazeline.schemas import Columns, to_ddl
from hazeline.sources.folder import Folder
from hazeline.sources.pointer import VersionPointer

Day = dt.date | str | None
# A day partition, or a (day, slice) subpartition.
PartitionKey = Day | tuple[Day, int]
Marks = Mapping[str, object]

NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DAY_MARK_PREFIX = "day "

_ROWS_APPENDED = "rows_appended"


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    ``day_column`` partitions the table, and ``slice_column`` subpartitions each day. If ``day_of``
    names a timestamp column, the day column is derived from its UTC date on write. Within a file,
    rows are sorted by ``cluster_by``. Rows are shuffled before writing unless ``prearranged`` is
    set, meaning that the input already has few days and slices per task.
    """

    columns: Columns
    day_column: str | None = None
    day_of: str | None = None
    slice_column: str | None = None
    cluster_by: tuple[str, ...] = ()
    prearranged: bool = False

    @property
    def stored_columns(self) -> Columns:
        """The declared columns plus the day partition column."""
        return (
            {**self.columns, self.day_column: "date"}
            if self.day_column
            else self.columns
        )

    @property
    def partitioning(self) -> list[str]:
        """The partition column names."""
        return [name for name in (self.day_column, self.slice_column) if name]

    def day(self) -> Column:
        """Return the expression for a row's partition date."""
        return utc_date(self.day_of) if self.day_of else col(self.day_column)

    def write(self, df: DataFrame, path: str) -> int:
        """Write ``df`` to a new directory using this layout and return the row count."""
        df = df.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.columns.items())
        )
        if self.day_of:
            df = reorder_for_compression(
                df.withColumn(self.day_column, self.day()), self.day_of
            )
        sort_columns = [*self.partitioning, *self.cluster_by]
        observation = Observation()
        if not self.prearranged:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df = df.hint("rebalance", *self.partitioning)
        df = df.observe(observation, count("*").alias("rows"))
        if sort_columns:
            df = df.sortWithinPartitions(*sort_columns)
        df.write.partitionBy(*self.partitioning).parquet(path)
        return observation.get["rows"]


class Table:
    """A versioned Parquet table. Write methods return the number of rows written.

    ``marks`` are metadata, such as the last applied batch, committed atomically with the data. A
    mark keyed by ``DAY_MARK_PREFIX`` plus a day is invalidated by the next write to that day. A
    ``label`` is included in a write's directory name so that the write can be looked up later.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self._data = Folder(spark, f"{path}/data")
        self._pointer = VersionPointer(Folder(spark, path))

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._pointer.read()[0] > 0

    def marks(self) -> Marks:
        """Return the marks as of the latest commit."""
        return self._pointer.read()[1].get("marks", {})

    def rows_appended(self) -> int:
        """Return the row count written by :meth:`append` since table creation or replacement."""
        return self.marks().get(_ROWS_APPENDED, 0)

    def folders(
        self, partitions: Iterable[PartitionKey] | None = None, label: str = ""
    ) -> list[str]:
        """List active directories matching ``partitions`` or ``label``.

        All active directories are returned if ``partitions`` is None.
        """
        return _filter_partitions(
            self._pointer.read()[1].get("folders", []), partitions, label
        )

    def days(self) -> set[str]:
        """Return the non-empty day partitions, including ``NULL_DAY_PARTITION``."""
        return set(map(day_of_folder, self.folders()))

    def superseded_folders(self) -> list[str]:
        """List inactive directories, which a retention policy may delete while no job runs."""
        inactive_folders = set(self._folders_of("*")).difference(self.folders())
        return sorted(f"{self._data.path}/{folder}" for folder in inactive_folders)

    def read(
        self, partitions: Iterable[PartitionKey] | None = None, label: str = ""
    ) -> DataFrame:
        """Read a snapshot of the matching :meth:`folders`. A missing table reads as empty."""
        return self.scan(self.folders(partitions, label))

    def days_of(self, df: DataFrame) -> list[Day]:
        """Collect the distinct partition dates in ``df``. One value per day keeps this small."""
        days = df.select(self.layout.day()).distinct()
        return [row[0] for row in days.select(days[0].cast("string")).collect()]

    def replace(self, df: DataFrame, marks: Marks | None = None) -> int:
        """Overwrite the whole table with ``df``, discarding its existing marks."""
        version, _ = self._pointer.read()
        added, row_count = self._write(df)
        self._advance(version, {}, [], added, marks)
        return row_count

    def append(self, df: DataFrame, marks: Marks | None = None, label: str = "") -> int:
        """Append ``df``, creating the table if it doesn't exist."""
        version, state = self._pointer.read()
        added, row_count = self._write(df, label)
        count_mark = {
            _ROWS_APPENDED: state.get("marks", {}).get(_ROWS_APPENDED, 0) + row_count
        }
        self._advance(version, state, [], added, {**count_mark, **(marks or {})})
        return row_count

    def replace_days(
        self,
        days: Collection[Day],
        df: DataFrame,
        marks: Marks | None = None,
        label: str = "",
    ) -> int:
        """Replace ``days`` and earlier ``label`` writes with ``df``, which may span any days."""
        version, state = self._pointer.read()
        added, row_count = self._write(df, label)
        self._advance(
            version,
            state,
            _filter_partitions(state.get("folders", []), days, label),
            added,
            marks,
        )
        return row_count

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[PartitionKey] | None = None,
        marks: Marks | None = None,
        label: str = "",
    ) -> int:
        """Replace the rows selected by :meth:`read` with the result of applying ``transform``."""
        version, state = self._pointer.read()
        removed = _filter_partitions(state.get("folders", []), partitions, label)
        added, row_count = self._write(transform(self.scan(removed)))
        self._advance(version, state, removed, added, marks)
        return row_count

    def scan(self, folders: Collection[str]) -> DataFrame:
        """Read the given subset of :meth:`folders`."""
        columns = self.layout.stored_columns
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self._data.path
        )
        return reader.parquet(
            *(f"{self._data.path}/{name}" for name in folders)
        ).select(*columns)

    def _write(self, df: DataFrame, label: str = "") -> tuple[list[str], int]:
        write_folder = f"write=w{uuid.uuid4().hex}_{label}"
        row_count = self.layout.write(df, f"{self._data.path}/{write_folder}")
        return self._folders_of(write_folder) if row_count else [], row_count

    def _folders_of(self, write_glob: str) -> list[str]:
        return self._data.matching(
            "/".join([write_glob, *(f"{c}=*" for c in self.layout.partitioning)])
        )

    def _advance(
        self,
        version: int,
        state: dict,
        removed: list[str],
        added: list[str],
        marks: Marks | None,
    ) -> None:
        stale_keys = {
            DAY_MARK_PREFIX + day_of_folder(folder)
            for folder in removed + added
            if "/" in folder
        }
        valid_marks = {
            key: value
            for key, value in state.get("marks", {}).items()
            if key not in stale_keys
        }
        folders = sorted(set(state.get("folders", [])).difference(removed).union(added))
        self._pointer.advance(
            version, {"folders": folders, "marks": {**valid_marks, **(marks or {})}}
        )


def day_of_folder(folder: str) -> str:
    """Extract the day from a partition path; a null day is ``NULL_DAY_PARTITION``."""
    return _parse_partition_values(folder)[1]


def write_of_folder(folder: str) -> str:
    """Extract the write ID from a partition path."""
    return _parse_partition_values(folder)[0]


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(segment.partition("=")[2] for segment in folder.split("/"))


def _filter_partitions(
    folders: list[str], partitions: Iterable[PartitionKey] | None, label: str
) -> list[str]:
    if partitions is None:
        return folders
    key_tuples = (key if isinstance(key, tuple) else (key,) for key in partitions)
    target_keys = {
        tuple(NULL_DAY_PARTITION if part is None else str(part) for part in key)
        for key in key_tuples
    }

    def matches_filter(write_id: str, *key: str) -> bool:
        return (
            key in target_keys
            or key[:1] in target_keys
            or bool(label and write_id.endswith(f"_{label}"))
        )

    return [
        folder for folder in folders if matches_filter(*_parse_partition_values(folder))
    ]
