"""Copy a landing directory and inject rows containing synthetic edge-case values."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import LANDING_SCHEMAS, write_landing_tables

EDGE_CASE_ROWS_PER_COLUMN = 30

EDGE_CASE_VALUES = {
    "bigint": [0, -1, 2**63 - 1, -(2**63)],
    "int": [0, 7],
    "double": [math.nan, math.inf, -math.inf, 0.0, 1e-300, 90.0, -180.0, 9999.995, 1e9],
    "string": ["", " ", "null", "{}", "\U0001f32b", "\uffff", 'a,"b"', "pm25", "ppm"],
    "binary": [b"", b"\x00", b"\xff", b"{}"],
    "boolean": [True, False],
    "timestamp": [
        dt.datetime(1582, 10, 10, tzinfo=dt.UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999, dt.UTC),
        dt.datetime(2025, 3, 8, 23, 59, 59, 999999, dt.UTC),
        dt.datetime(2025, 3, 13, tzinfo=dt.UTC),
        dt.datetime(2106, 2, 7, 6, 28, 15, tzinfo=dt.UTC),
    ],
}

# Columns that ingestion always populates. The first entry is the table's unique key, or None.
NON_NULL_COLUMNS = {
    "raw_measurements": [None, "location_id", "sensors_id", "ingested_at"],
    "raw_measurements_stream": [None, "consumed_at"],
    "raw_locations": ["location_id", "parameters", "sensor_count"],
    "sensors": ["sensors_id", "location_id"],
    "station_pages": ["page_no"],
    "archive_files": ["file_path"],
    "latest_polls": ["poll_id", "location_id", "polled_at"],
    "topic_messages": ["msg_offset", "msg_partition", "appended_at"],
}


def inject_edge_cases(source_dir: Path, target_dir: Path) -> str:
    """Copy each table, appending sampled rows with one column set to null or an edge-case value."""
    rng = random.Random(12)
    id_counter = itertools.count(10**12)
    tables = {}
    for table, columns in LANDING_SCHEMAS.items():
        rows = pq.read_table(source_dir / f"{table}.parquet").to_pylist()
        key_column, edge_case_rows = NON_NULL_COLUMNS[table][0], []
        for name in (name for name in columns if name != key_column):
            values = EDGE_CASE_VALUES[columns[name]] + (
                [] if name in NON_NULL_COLUMNS[table] else [None]
            )
            for value in itertools.islice(
                itertools.cycle(values), EDGE_CASE_ROWS_PER_COLUMN
            ):
                row = rng.choice(rows) | {name: value}
                if key_column == "file_path":
                    row[key_column] = row[key_column].replace(
                        "location-", f"copy-{next(id_counter)}-"
                    )
                elif key_column:
                    row[key_column] = next(id_counter)
                edge_case_rows.append(row)
        tables[table] = rows + edge_case_rows
    return write_landing_tables(target_dir, **tables)
