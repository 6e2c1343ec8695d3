"""Warehouse table definitions and data quality checks for the raw, staging and mart layers."""

from __future__ import annotations

import datetime as dt
import functools
import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from hazeline import schemas
from hazeline.operators import quality
from hazeline.operators.city_facts import STATION_DAYS
from hazeline.operators.history import STATION_HISTORY
from hazeline.operators.keyed import keep_highest
from hazeline.operators.quality import (
    accepted_values,
    non_negative,
    not_null,
    positive,
    unique,
)
from hazeline.operators.series import HOURLY_WIDE_SCHEMA
from hazeline.operators.staging import (
    PROVENANCE_SCHEMA,
    SLICE_SCHEMA,
    STAGING_SORT_ORDER,
)
from hazeline.operators.station_dim import RELIABILITY_TIERS
from hazeline.plans.derived import compute_day_digests
from hazeline.session import apply_defaults, new_run_folder
from hazeline.sources.folder import Folder
from hazeline.sources.pointer import VersionPointer
from hazeline.sources.register import LISTING_ORDER, deduplicate_stations
from hazeline.sources.table import NULL_DAY_PARTITION, Layout, Table

CHECKS = {
    "locations": [not_null("location_id"), unique("location_id"), not_null("name")],
    "measurements": [not_null("location_id"), not_null("parameter"), not_null("value")],
    "staging": [
        not_null("location_id"),
        not_null("parameter"),
        not_null("value_normalized"),
        non_negative("value_normalized"),
        not_null("measurement_datetime"),
    ],
    "city_daily": [
        not_null("city"),
        not_null("measurement_date"),
        positive("station_count"),
    ],
    "station_dim": [
        not_null("location_id"),
        unique("location_id"),
        accepted_values("reliability_tier", *RELIABILITY_TIERS),
    ],
}

_LOCATIONS_LAYOUT = Layout(schemas.STATIONS | LISTING_ORDER)

# ``file_path`` is the row's source archive file, or null for imported rows.
_MEASUREMENTS_LAYOUT = Layout(
    schemas.RAW_READINGS | {"file_path": "string"},
    "reading_date",
    day_of="datetime",
    cluster_by=("parameter", "location_id"),
)

# ``copies`` is the number of stored rows that compaction has merged into this one.
_MEASUREMENTS_STREAM_LAYOUT = Layout(
    {
        "msg_partition": "int",
        "msg_offset": "bigint",
        **schemas.STREAM_READINGS,
        "copies": "bigint",
    },
    "reading_date",
    day_of="datetime_utc",
    cluster_by=("location_id", "sensors_id"),
)

_STAGING_LAYOUT = Layout(
    schemas.STAGING | PROVENANCE_SCHEMA | SLICE_SCHEMA,
    "measurement_date",
    slice_column="slice",
    cluster_by=STAGING_SORT_ORDER[2:],
    prearranged=True,
)

_STATION_DAYS_LAYOUT = Layout(
    STATION_DAYS | SLICE_SCHEMA,
    "measurement_date",
    slice_column="slice",
    cluster_by=("location_id",),
)

_FACT_CITIES_LAYOUT = Layout({"location_id": "bigint", "city": "string"})

_CITY_DAILY_LAYOUT = Layout(
    schemas.CITY_FACTS, "measurement_date", cluster_by=("parameter", "city")
)

_STATION_HOURLY_LAYOUT = Layout(
    HOURLY_WIDE_SCHEMA,
    "measurement_date",
    day_of="hour_start",
    cluster_by=("location_id", "hour_start"),
)

_LOADED_FILES_LAYOUT = Layout(
    {
        "load_no": "int",
        "file_path": "string",
        "status": "string",
        "rows_loaded": "bigint",
        "rows_rejected": "bigint",
        "days": "array<date>",
    }
)

_BATCH_LOG_LAYOUT = Layout(
    {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "outcome": "string",
        "batch_no": "bigint",
    }
)

_REJECTED_LINES_LAYOUT = Layout(
    {
        "load_no": "int",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    }
)

_DEAD_LETTERS_LAYOUT = Layout(
    schemas.MESSAGES | {"reason": "string"}, "appended_date", day_of="appended_at"
)


class Warehouse:
    """The tables under one root folder. With ``strict``, a failed quality check stops the job."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False) -> None:
        apply_defaults(spark)
        self.spark = spark
        self.root = root
        self.strict = strict

        self.locations = self.table("raw/locations", _LOCATIONS_LAYOUT)
        self.sensors = self.table("raw/sensors", Layout(schemas.SENSORS))
        self.measurements = self.table("raw/measurements", _MEASUREMENTS_LAYOUT)
        self.measurements_stream = self.table(
            "raw/measurements_stream", _MEASUREMENTS_STREAM_LAYOUT
        )
        self.staging = self.table("staging/measurements", _STAGING_LAYOUT)
        self.station_days = self.table("staging/station_days", _STATION_DAYS_LAYOUT)
        self.fact_cities = self.table("staging/fact_cities", _FACT_CITIES_LAYOUT)
        self.city_daily = self.table("marts/city_daily", _CITY_DAILY_LAYOUT)
        self.station_dim = self.table("marts/station_dim", Layout(schemas.STATION_DIM))
        self.station_hourly = self.table("marts/station_hourly", _STATION_HOURLY_LAYOUT)
        self.station_history = self.table(
            "marts/station_history", Layout(STATION_HISTORY)
        )
        self.loaded_files = self.table("ops/loaded_files", _LOADED_FILES_LAYOUT)
        self.batch_log = self.table("ops/batch_log", _BATCH_LOG_LAYOUT)
        self.unreadable_pages = self.table(
            "quarantine/pages", Layout(schemas.STATION_PAGES)
        )
        self.rejected_lines = self.table("quarantine/lines", _REJECTED_LINES_LAYOUT)
        self.dead_letters = self.table("quarantine/messages", _DEAD_LETTERS_LAYOUT)

        self._check_log = Folder(spark, f"{root}/ops/check_log")
        self.checked_tables = {
            "locations": self.locations,
            "measurements": self.measurements,
            "staging": self.staging,
            "city_daily": self.city_daily,
            "station_dim": self.station_dim,
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        return cls(spark, new_run_folder(spark))

    def table(self, name: str, layout: Layout) -> Table:
        """Return the table at path ``name``, relative to the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", layout)

    def stations(self) -> DataFrame:
        """Read the station registry, deduplicated to one row per station."""
        return deduplicate_stations(self.locations.read())

    def stream_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def verify(self, asset: str) -> None:
        """Run the quality checks on a stored table and log one JSON line per check."""
        violations = self._violations(asset)
        now = dt.datetime.now(dt.UTC)
        check_counts = ((check, violations[check.label]) for check in CHECKS[asset])
        make_row = Row(*quality.CHECK_RESULTS_SCHEMA)
        results = [
            make_row(asset, check.column, check.name, n, n == 0)
            for check, n in check_counts
        ]
        lines = (
            json.dumps(row.asDict() | {"checked_at": now.isoformat()})
            for row in results
        )
        self._check_log.publish_text(
            f"{now:%Y%m%dT%H%M%S.%f}-{asset}.json", "\n".join(lines)
        )
        quality.report_failures(results, self.strict)

    def check_history(self) -> DataFrame:
        """Return all results logged by :meth:`verify`, with their ``checked_at`` timestamps."""
        schema = schemas.to_ddl(
            quality.CHECK_RESULTS_SCHEMA | {"checked_at": "timestamp"}
        )
        return self.spark.read.json(
            self._check_log.path, schema, pathGlobFilter="*.json"
        )

    def check_results(self) -> DataFrame:
        """Return the latest result for each check."""
        key_columns = ["asset", "column_name", "check_name"]
        return keep_highest(self.check_history(), key_columns, ["checked_at"])

    def _violations(self, asset: str) -> Mapping[str, int]:
        """Count violations per check. A day partition's counts are cached until it is rewritten."""
        table = self.checked_tables[asset]
        checks = CHECKS[asset]
        if not (table.layout.day_column and all(check.offends for check in checks)):
            return quality.count_violations(table.read(), checks).collect()[0].asDict()

        cache = VersionPointer(
            Folder(self.spark, f"{self.root}/ops/violations/{asset}")
        )
        (version, cached_counts), labels = cache.read(), [
            check.label for check in checks
        ]
        days_by_key = {
            " ".join([digest, *labels]): day
            for day, digest in compute_day_digests(table).items()
        }
        changed_df = table.read(
            day for key, day in days_by_key.items() if key not in cached_counts
        )
        day_col = coalesce(
            col(table.layout.day_column).cast("string"), lit(NULL_DAY_PARTITION)
        )
        count_rows = quality.count_violations(changed_df, checks, day_col).collect()
        new_counts = {row[0]: row[1:] for row in count_rows}
        counts = {
            key: cached_counts.get(key, new_counts.get(day, ()))
            for key, day in days_by_key.items()
        }
        cache.advance(version, counts)
        return sum(
            (Counter(dict(zip(labels, day_counts))) for day_counts in counts.values()),
            Counter(),
        )


def check_assets(assets: Mapping[str, DataFrame]) -> DataFrame:
    """Run the declared checks on DataFrames keyed by asset name and union the results."""
    results = (
        quality.run_checks(df, asset, CHECKS[asset]) for asset, df in assets.items()
    )
    return functools.reduce(DataFrame.unionByName, results)
