import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, md5, upper

from hazeline.plans.derived import refresh_derived_table
from hazeline.sources.folder import Folder
from hazeline.sources.pointer import ConcurrentChangeError, VersionPointer
from hazeline.sources.table import Layout, Table
from tests.support import at, day, make_df, settings, collect_tuples

LAYOUT = Layout(
    {"name": "string", "time": "timestamp"}, "day", day_of="time", cluster_by=("name",)
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), LAYOUT)


@pytest.fixture
def rows(spark):
    def make_rows(**day_offsets):
        timestamps = [
            None if offset is None else at(23, offset)
            for offset in day_offsets.values()
        ]
        return make_df(spark, LAYOUT.columns, zip(day_offsets, timestamps))

    return make_rows


def names(df):
    return "".join(name for (name,) in collect_tuples(df, "name"))


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [
        ("name", "string"),
        ("time", "timestamp"),
        ("day", "date"),
    ]
    assert table.read().count() == 0


def test_replace_clears_existing_rows_and_metadata(table, rows):
    table.replace(rows(a=0, b=1), {"note": "kept until replaced"})
    assert table.replace(rows(c=1, d=None)) == 2
    assert collect_tuples(table.read(), "name", "day") == [("c", day(1)), ("d", None)]
    assert table.marks() == {}
    assert table.replace(rows()) == 0
    assert table.exists() and names(table.read()) == ""


def test_read_prunes_partitions_by_day(table, rows):
    table.replace(rows(a=0, b=1, c=None))
    (file,) = table.read([day(1)]).inputFiles()
    assert f"day={day(1)}" in file
    assert names(table.read([None, day(0), day(9)])) == "ac"


def test_replace_days_clears_target_partitions_even_without_new_rows(table, rows):
    table.replace(rows(a=0, b=1, c=2, d=None))
    table.replace_days([day(1), day(2)], rows(e=1, f=0))
    assert names(table.read()) == "adef"


def test_retry_with_same_label_overwrites_previous_attempt(table, rows):
    table.append(rows(a=0))
    table.replace_days([], rows(b=0, c=1), label="load")
    table.replace_days([], rows(d=0), label="load")
    assert names(table.read()) == "ad"


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(a=0), {"loads": 1})
    failing_df = (
        rows(b=0, c=1).repartition(2).filter(assert_true(col("name") == "b").isNull())
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"loads": 2})
    assert (names(table.read()), table.marks()["loads"]) == ("a", 1)


def test_reads_use_snapshot_isolation(table, rows):
    table.replace(rows(a=0))
    snapshot_df = table.read()
    table.replace(rows(b=0))
    assert (names(snapshot_df), names(table.read())) == ("a", "b")
    (superseded_folder,) = table.superseded_folders()
    assert superseded_folder in snapshot_df.inputFiles()[0]


def test_update_fails_without_committing_on_write_conflict(table, rows):
    def transform_with_concurrent_append(df):
        table.append(rows(b=1))
        return df.withColumn("name", upper("name"))

    table.replace(rows(a=0))
    with pytest.raises(ConcurrentChangeError):
        table.update(transform_with_concurrent_append, [day(0)])
    assert names(table.read()) == "ab"


def test_concurrent_writers_do_not_lose_successful_commits(spark, tmp_path):
    pointer = VersionPointer(Folder(spark, str(tmp_path)))
    barrier = threading.Barrier(2, timeout=60)

    def attempt_commits(writer):
        succeeded = []
        for attempt in range(100):
            version, state = pointer.read()
            barrier.wait()
            try:
                pointer.advance(version, state | {f"{writer} {attempt}": True})
                succeeded.append(f"{writer} {attempt}")
            except ConcurrentChangeError:
                pass
            barrier.wait()
        return succeeded

    with ThreadPoolExecutor(2) as executor:
        commits_a, commits_b = executor.map(attempt_commits, "ab")
    assert sorted(pointer.read()[1]) == sorted(commits_a + commits_b)
    assert len(commits_a + commits_b) == 100


def test_update_rewrites_only_target_slice_of_partition(spark, tmp_path):
    schema = {"name": "string", "day": "date", "slice": "int"}
    table = Table(spark, str(tmp_path), Layout(schema, "day", slice_column="slice"))
    table.replace(
        make_df(spark, schema, [("a", day(0), 1), ("b", day(0), -1), ("c", day(1), 1)])
    )
    table.update(lambda df: df.withColumn("name", upper("name")), [(day(0), 1)])
    assert (names(table.read()), names(table.read([day(0)]))) == ("Abc", "Ab")


def test_derived_table_recomputes_only_changed_partitions(spark, tmp_path, table, rows):
    def uppercase_names(df):
        return df.withColumn("name", upper("name"))

    derived_table = Table(spark, str(tmp_path / "derived"), LAYOUT)
    table.replace(rows(a=0, b=1, c=2))
    assert refresh_derived_table(derived_table, table, uppercase_names) == 3
    table.append(rows(d=1))
    table.replace_days([day(2)], rows())
    assert refresh_derived_table(derived_table, table, uppercase_names) == 2
    assert refresh_derived_table(derived_table, table, uppercase_names) == 0
    assert names(derived_table.read()) == "ABD"

    derived_table.append(rows(x=0, y=2, z=7))
    assert refresh_derived_table(derived_table, table, uppercase_names) == 1
    assert names(derived_table.read()) == "ABD"


def test_large_partition_is_split_into_sorted_files(spark, table, tmp_path):
    single_day_df = spark.range(8000).withColumns(
        {"name": md5(F.bin("id")), "time": lit(at())}
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        assert table.replace(single_day_df.repartition(8)) == 8000
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) > 2
    for file in files:
        names_in_file = pq.ParquetFile(file).read()["name"].to_pylist()
        assert names_in_file == sorted(names_in_file)


@pytest.mark.parametrize("has_links", [True, False])
def test_published_file_is_never_overwritten(spark, tmp_path, monkeypatch, has_links):
    if not has_links:
        monkeypatch.setattr(Path, "hardlink_to", mock.Mock(side_effect=PermissionError))
    folder = Folder(spark, str(tmp_path))
    assert folder.publish_text("notes/one.txt", "first µ")
    assert not folder.publish_text("notes/one.txt", "second")
    assert folder.read_text("notes/one.txt") == "first µ"
