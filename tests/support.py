"""Helpers for building small test inputs and comparing results. All rows are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline import schemas
from hazeline.operators.staging import stage_readings
from hazeline.queries.sql import render_statement
from hazeline.sources.folder import Folder
from hazeline.sources.table import Table

MICROGRAMS = "µg/m³"
MONDAY = dt.datetime(2025, 3, 3, tzinfo=dt.UTC)
CSV_HEADER = ",".join(schemas.ARCHIVE_READINGS)

LANDING_SCHEMAS = {
    "raw_measurements": schemas.RAW_READINGS,
    "raw_measurements_stream": schemas.STREAM_READINGS,
    "raw_locations": schemas.STATIONS,
    "sensors": schemas.SENSORS,
    "station_pages": schemas.STATION_PAGES,
    "archive_files": schemas.ARCHIVE_FILES,
    "latest_polls": schemas.POLLS,
    "topic_messages": schemas.MESSAGES,
}

Rows = Iterable[Mapping | tuple]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(hours: float = 0, days: float = 0, seconds: float = 0) -> dt.datetime:
    """Return the timestamp at the given offset from ``MONDAY`` (midnight UTC)."""
    return MONDAY + dt.timedelta(days=days, hours=hours, seconds=seconds)


def day(number: int = 0) -> dt.date:
    return at(days=number).date()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_changing(table: Table) -> Iterator[None]:
    """Fail the enclosed job after it writes files for ``table`` but before it commits them."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> bool:
        if folder.path == table.path:
            raise OSError("stopped by the test")
        return original_publish(folder, name, text)

    publish_patch = mock.patch.object(Folder, "publish_text", publish_or_fail)
    with publish_patch, pytest.raises(Exception, match="stopped by the test"):
        yield


def make_arrow_table(columns: schemas.Columns, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are filled with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, columns: schemas.Columns, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_landing_tables(folder: Path, **tables: Rows) -> str:
    """Write all landing tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in LANDING_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def write_stream_file(folder: Path, columns: schemas.Columns, rows: Rows) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    temp_path = folder.with_suffix(".draft")
    pq.write_table(make_arrow_table(columns, rows), temp_path)
    temp_path.rename(folder / f"{len(list(folder.iterdir())):03}.parquet")


def evaluate_column_function(
    spark: SparkSession, function: Callable[..., Column], arg_types: str, cases
) -> list:
    """Evaluate a column function on each case, given as one argument or a tuple of arguments."""
    columns = {
        f"argument_{index}": sql_type
        for index, sql_type in enumerate(arg_types.split())
    }
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    result_df = make_df(spark, columns, rows).select(
        function(*map(col, columns)).alias("result")
    )
    return result_df.toArrow()["result"].to_pylist()


def make_reading(
    value: float | None = 10.0, time: dt.datetime | None = MONDAY, **changes
) -> dict:
    defaults = {
        "location_id": 1,
        "sensors_id": 100,
        "location": "Plaza",
        "datetime": time,
        "lat": 15.0,
        "lon": -105.0,
        "parameter": "pm25",
        "units": MICROGRAMS,
        "value": value,
        "ingested_at": at(days=40),
    }
    return defaults | changes


def make_invalid_readings() -> list[dict]:
    """Build rows for a dedicated station, none of which is a valid PM2.5 reading."""
    invalid_overrides = [
        {"value": value} for value in (None, math.nan, math.inf, -1.0, 10000.0)
    ]
    invalid_overrides += [
        {"datetime": None},
        {"parameter": None, "units": None},
        {"parameter": "PM25"},
    ]
    return [
        make_reading(location_id=2**40, lat=None, lon=None) | override
        for override in invalid_overrides
    ] * 2


def station(location_id: int = 1, locality: str | None = "Alba", **changes) -> dict:
    defaults = {
        "location_id": location_id,
        "name": f"Station {location_id}",
        "locality": locality,
        "timezone": "UTC",
        "is_mobile": False,
        "is_monitor": True,
        "latitude": 15.0,
        "longitude": -105.0,
        "parameters": '["pm25"]',
        "sensor_count": 1,
    }
    return defaults | changes


def make_fact(
    city: str, number: int, value: float, parameter: str = "pm25", **changes
) -> dict:
    defaults = {
        "city": city,
        "measurement_date": day(number),
        "parameter": parameter,
        "city_avg_value": value,
        "city_max_value": value,
        "exceeds_who_guideline": value
        > {"pm25": 15, "pm10": 45}.get(parameter, math.inf),
    }
    return defaults | changes


def make_page(page_no: int, *entries: object) -> dict:
    return {"page_no": page_no, "body": json.dumps({"meta": {}, "results": entries})}


def make_csv_line(
    value: object = 10, time: dt.datetime = MONDAY, location_id: object = 1
) -> str:
    return (
        f"{location_id},100,Plaza,{time.isoformat()},15,-105,pm25,{MICROGRAMS},{value}"
    )


def make_archive_file(*lines: str, location_id: int = 1, number: int = 0) -> dict:
    date = day(number)
    folder = f"locationid={location_id}/year={date:%Y}/month={date:%m}"
    return {
        "file_path": f"{folder}/location-{location_id}-{date:%Y%m%d}.csv.gz",
        "body": "\n".join([CSV_HEADER, *lines, ""]),
    }


def make_api_record(
    value: object = 10.0, time: dt.datetime = MONDAY, **changes
) -> dict:
    defaults = {
        "datetime": {"utc": time.isoformat(), "local": "local time"},
        "value": value,
        "coordinates": {"latitude": 15.0, "longitude": -105.0},
        "sensorsId": 100,
        "locationsId": 1,
        "parameter": {"name": "pm25"},
    }
    return defaults | changes


def make_poll(poll_id: int, *results: object, **changes) -> dict:
    defaults = {
        "poll_id": poll_id,
        "location_id": 1,
        "polled_at": at(days=2, seconds=300 * poll_id),
        "http_status": 200,
        "body": json.dumps({"meta": {}, "results": results}),
    }
    return defaults | changes


def make_message(offset: int, payload: dict | bytes | None, **changes) -> dict:
    defaults = {
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_key": b"1_pm25",
        "msg_value": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        "appended_at": at(days=2),
    }
    return defaults | changes


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.RAW_READINGS, rows)


def make_staged_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return stage_readings(make_raw_df(spark, rows))


def make_stations_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.STATIONS, rows)


def make_pages_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, schemas.STATION_PAGES, rows)


def make_files_df(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, schemas.ARCHIVE_FILES, rows)


def make_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.CITY_FACTS, rows)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | list[tuple],
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    datasets = [
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    if all(isinstance(rows, pa.Table) for rows in datasets):
        datasets = [_to_epoch_micros_rows(rows) for rows in datasets]
    actual_counts, expected_counts = (
        Counter(rows if isinstance(rows, list) else collect_tuples(rows))
        for rows in datasets
    )
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert actual_counts.total() == expected_counts.total(), (extra[:3], missing[:3])
    for row, expected_row in zip(extra, missing):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)


def group_rows(
    rows: Iterable[Mapping], *key_columns: str
) -> dict[tuple, list[Mapping]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return dict(groups)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def run_sql(folder: Path | str, name: str) -> pa.Table:
    """Run the library's named DuckDB statement against a landing directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        return connection.sql(render_statement(name)).to_arrow_table()


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def _to_epoch_micros_rows(table: pa.Table) -> list[tuple]:
    """Return rows with timestamps as epoch microseconds, much faster to build than datetimes."""
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def to_sortable(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (1, value)

    return [to_sortable(value) for value in row]
