"""Column names and Spark SQL types for the landed inputs and published tables.

All reads use an explicit schema rather than schema inference.
"""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

STATION_PAGES = {"page_no": "bigint", "body": "string"}

ARCHIVE_FILES = {"file_path": "string", "body": "string"}

POLLS = {
    "poll_id": "bigint",
    "location_id": "bigint",
    "polled_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

MESSAGES = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "appended_at": "timestamp",
}

SENSORS = {
    "sensors_id": "bigint",
    "location_id": "bigint",
    "parameter": "string",
    "units": "string",
}

STATIONS = {
    "location_id": "bigint",
    "name": "string",
    "locality": "string",
    "timezone": "string",
    "is_mobile": "boolean",
    "is_monitor": "boolean",
    "latitude": "double",
    "longitude": "double",
    "parameters": "string",
    "sensor_count": "bigint",
}

ARCHIVE_READINGS = {
    "location_id": "bigint",
    "sensors_id": "bigint",
    "location": "string",
    "datetime": "timestamp",
    "lat": "double",
    "lon": "double",
    "parameter": "string",
    "units": "string",
    "value": "double",
}

RAW_READINGS = ARCHIVE_READINGS | {"ingested_at": "timestamp"}

STREAM_READINGS = {
    "location_id": "bigint",
    "sensors_id": "bigint",
    "value": "double",
    "datetime_utc": "timestamp",
    "datetime_local": "string",
    "latitude": "double",
    "longitude": "double",
    "produced_at": "timestamp",
    "consumed_at": "timestamp",
}

STAGING = {
    "location_id": "bigint",
    "sensors_id": "bigint",
    "location": "string",
    "measurement_datetime": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "parameter": "string",
    "units": "string",
    "value": "double",
    "value_normalized": "double",
    "measurement_date": "date",
    "measurement_hour": "bigint",
    "day_of_week": "bigint",
}

CITY_FACTS = {
    "city": "string",
    "measurement_date": "date",
    "parameter": "string",
    "city_avg_value": "double",
    "city_max_value": "double",
    "city_min_value": "double",
    "station_count": "bigint",
    "total_readings": "bigint",
    "avg_coverage_pct": "double",
    "city_latitude": "double",
    "city_longitude": "double",
    "aqi_category": "string",
    "exceeds_who_guideline": "boolean",
}

STATION_DIM = {
    "location_id": "bigint",
    "station_name": "string",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "parameters": "string",
    "sensor_count": "bigint",
    "first_reading_date": "date",
    "last_reading_date": "date",
    "active_days": "bigint",
    "parameters_observed": "bigint",
    "total_readings": "bigint",
    "date_range_days": "bigint",
    "uptime_pct": "double",
    "reliability_tier": "string",
}

SERIES_KEY = ["location_id", "parameter"]
READING_KEY = [*SERIES_KEY, "measurement_datetime"]
CITY_DAY_KEY = ["city", "measurement_date", "parameter"]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
