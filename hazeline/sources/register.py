"""Parse the station register from paginated JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hazeline import schemas
from hazeline.functions import variant
from hazeline.operators.keyed import keep_highest
from hazeline.sources.parsing import explode_results, with_results

# An entry's position in the listing: its page number and 1-based index within the page.
LISTING_ORDER = {"page_no": "bigint", "entry_no": "int"}

# Schema of one station entry. Leaf fields are VARIANT so that their JSON types can be validated.
ENTRY_SCHEMA = """struct<
    id: variant,
    name: variant,
    locality: variant,
    timezone: variant,
    isMobile: variant,
    isMonitor: variant,
    coordinates: struct<latitude: variant, longitude: variant>,
    sensors: array<struct<id: variant, parameter: struct<name: variant, units: variant>>>
>"""

_SENSOR_ORDER = (*LISTING_ORDER, "sensor_no")


def read_page_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one page per JSON file, taking the page number from names like ``page-12.json``."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*[0-9].json")
    page_no = regexp_extract("_metadata.file_name", r"(\d+)\.json$", 1).try_cast(
        "bigint"
    )
    return files.select(page_no.alias("page_no"), col("value").alias("body"))


def parse_station_entries(pages: DataFrame) -> DataFrame:
    """Flatten the pages into one row per station entry, with its position in the listing.

    Duplicates and entries without an ID are kept so that data quality checks can report them.
    """
    entry = col("entry")
    entries = _explode_entries(pages).withColumn("sensors", _entry_sensors())
    return entries.select(
        variant.as_integer(entry["id"]).alias("location_id"),
        *(
            _entry_field_text(name).alias(name)
            for name in ("name", "locality", "timezone")
        ),
        _parse_flag(entry["isMobile"]).alias("is_mobile"),
        _parse_flag(entry["isMonitor"]).alias("is_monitor"),
        variant.as_number(entry["coordinates"]["latitude"]).alias("latitude"),
        variant.as_number(entry["coordinates"]["longitude"]).alias("longitude"),
        _to_json_array(col("sensors.parameter")).alias("parameters"),
        size("sensors").cast("bigint").alias("sensor_count"),
        *LISTING_ORDER,
    )


def parse_sensors(pages: DataFrame) -> DataFrame:
    """Return the last listed record per sensor, ignoring records without a sensor or station ID."""
    exploded_df = _explode_entries(pages).select(
        variant.as_integer(col("entry.id")).alias("location_id"),
        *LISTING_ORDER,
        posexplode_outer(_entry_sensors()).alias("sensor_no", "sensor"),
    )
    flattened_df = exploded_df.select("location_id", "sensor.*", *_SENSOR_ORDER)
    valid_df = flattened_df.dropna(subset=["sensors_id", "location_id"])
    return keep_highest(valid_df, ["sensors_id"], _SENSOR_ORDER).select(
        *schemas.SENSORS
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that are not a JSON object with a ``results`` array."""
    return (
        with_results(pages)
        .filter(col("results").isNull())
        .select(*schemas.STATION_PAGES)
    )


def deduplicate_stations(entries: DataFrame) -> DataFrame:
    """Keep the last listed entry for each non-null station ID."""
    valid_df = entries.filter(col("location_id").isNotNull())
    return keep_highest(valid_df, ["location_id"], list(LISTING_ORDER)).select(
        *schemas.STATIONS
    )


def filter_fixed_stations(stations: DataFrame) -> DataFrame:
    """Keep stations not flagged as mobile, whose listed coordinates are their measurement site."""
    return stations.filter(~col("is_mobile").eqNullSafe(True))


def _explode_entries(pages: DataFrame) -> DataFrame:
    return explode_results(pages, "entry", ENTRY_SCHEMA)


def _entry_field_text(name: str) -> Column:
    return variant.as_text(
        col("entry")[name], variant.get_field_text(col("entry_text"), name)
    )


def _entry_sensors() -> Column:
    """Parse the entry's sensors in listed order, defaulting to an empty array."""

    def parse_sensor(sensor: Column, json_text: Column) -> Column:
        parameter = sensor["parameter"]
        parameter_text = variant.get_field_text(json_text, "parameter")
        name, units = (
            variant.as_text(parameter[key], variant.get_field_text(parameter_text, key))
            for key in ("name", "units")
        )
        sensor_id = variant.as_integer(sensor["id"]).alias("sensors_id")
        return struct(sensor_id, name.alias("parameter"), units.alias("units"))

    json_texts = variant.get_element_texts(
        variant.get_field_text(col("entry_text"), "sensors")
    )
    return coalesce(zip_with("entry.sensors", json_texts, parse_sensor), array())


def _parse_flag(value: Column) -> Column:
    """Parse a boolean flag. A missing field is false, while an explicit JSON null stays null."""
    return when(value.isNull(), False).otherwise(variant.as_boolean(value))


def _to_json_array(values: Column) -> Column:
    """Serialize a string array as JSON, such as ``["pm25", "o3"]``."""
    return concat(
        lit("["), array_join(transform(values, variant.quoted), ", "), lit("]")
    )
