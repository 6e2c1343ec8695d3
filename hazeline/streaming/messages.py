"""Encode poll responses as JSON messages for the topic, and decode messages into readings.

Encoding and decoding work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    decode,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_values,
    octet_length,
    pmod,
    raise_error,
    shiftleft,
    size,
    struct,
    to_json,
    try_validate_utf8,
    try_variant_get,
    when,
    zip_with,
)

from hazeline import schemas
from hazeline.functions import air, text, variant
from hazeline.functions.variant import get_field, get_field_text
from hazeline.operators.keyed import all_of
from hazeline.operators.lookup import join_lookup
from hazeline.operators.staging import build_sensor_lookup, with_derived_columns
from hazeline.sources.parsing import (
    explode_results,
    with_pushdown_barrier,
    with_json,
    with_json_object,
)
from hazeline.sources.topic import TOPIC_PARTITIONS

HTTP_OK = 200

# Sort key for versions of the same reading; the highest is the latest.
MESSAGE_ORDER = ("produced_at", "msg_partition", "msg_offset")

# Fields used by the consumer. Those whose JSON type matters are read as VARIANT. The rest are read
# as strings, which is faster and treats quoted and unquoted numbers the same.
_RECORD_FIELDS = {
    "location_id": "variant",
    "locationsId": "string",
    "sensorsId": "string",
    "value": "string",
    "datetime": "variant",
    "coordinates": "variant",
    "produced_at": "variant",
}

_JSON_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

# In a file-based topic, an offset is the poll ID followed by this many bits of record number.
_RECORD_BITS = 20


def explode_poll_records(polls: DataFrame) -> DataFrame:
    """Explode successful polls into one row per record object, with its 1-based array position.

    ``record`` is the parsed object and ``record_text`` is its JSON text.
    """
    records = explode_results(polls.filter(col("http_status") == HTTP_OK), "record")
    return records.filter(variant.is_object(col("record")))


def encode_messages(
    polls: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Encode each polled record as a message keyed by station and parameter.

    The value is the record with ``produced_at`` set to the time of the poll, and with the poll's
    ``location_id`` unless the record has its own. Equal keys go to the same partition.
    """
    record = col("record")
    parameter_names = (
        variant.as_text(
            get_field(record, path), get_field_text(col("record_text"), path)
        )
        for path in ("parameter.name", "parameter")
    )
    key = concat_ws("_", "location_id", coalesce(*parameter_names, lit("unknown")))
    record_station = get_field(record, "location_id")
    poll_station = when(record_station.isNull(), col("location_id"))
    metadata = struct(
        poll_station.alias("location_id"), col("polled_at").alias("produced_at")
    )
    metadata_fields = variant.strip_brackets(to_json(metadata, _JSON_TIME_OPTIONS))
    fields = concat_ws(",", metadata_fields, _extract_raw_fields())
    return explode_poll_records(polls).select(
        pmod(F.hash(key), lit(num_partitions)).alias("msg_partition"),
        _build_offset().alias("msg_offset"),
        key.cast("binary").alias("msg_key"),
        concat(lit("{"), fields, lit("}")).cast("binary").alias("msg_value"),
        current_timestamp().alias("appended_at"),
        "poll_id",
        "record_no",
        coalesce(poll_station, variant.as_integer(record_station)).alias("location_id"),
        col("polled_at").alias("produced_at"),
    )


def decode_messages(messages: DataFrame, spare_station: bool = False) -> DataFrame:
    """Return every message with its decoded reading or a rejection ``reason``.

    A message is accepted if it is a UTF-8 JSON object and the fields in use parse as their column
    types. Missing and null fields become null, and numbers may be quoted. With ``spare_station``,
    an invalid ``location_id`` falls back to a valid ``locationsId``.
    """
    payload = col("msg_value")
    content = col("content")
    record = col("record")
    parsed = messages.withColumn("content", try_validate_utf8(payload.cast("string")))
    parsed = with_json_object(parsed, "record", content, _RECORD_FIELDS)
    parsed = with_json(parsed, "other_json", when(record.isNull(), content))

    raw_fields = _extract_reading_text(record, spare_station)
    typed = with_pushdown_barrier(
        parsed.withColumn("texts", struct(*raw_fields)), "texts"
    )
    field_names = typed.schema["texts"].dataType.names
    typed = typed.withColumns(
        {
            name: text.parse_as(col("texts")[name], schemas.STREAM_READINGS[name])
            for name in field_names
        }
    )
    fields_valid = all_of(
        isnotnull(name) | isnull(f"texts.{name}") for name in field_names
    )
    reason = (
        when(payload.isNull() | (length(payload) == 0), "empty")
        .when(content.isNull(), "bad_encoding")
        .when(record.isNull() & isnull("other_json"), "bad_json")
        .when(record.isNull(), "not_object")
        .when(~fields_valid, "bad_field")
    )
    local_time = _extract_local_time(record, content).alias("datetime_local")
    decoded = typed.select(
        *messages.columns, *field_names, local_time, reason.alias("reason")
    )
    return with_pushdown_barrier(decoded, *field_names, "reason")


def repair_and_decode_messages(messages: DataFrame) -> DataFrame:
    """Apply only unambiguous repairs, then call :func:`decode_messages`.

    Invalid UTF-8 is decoded as Latin-1, an array holding a single object is unwrapped, and an
    invalid ``location_id`` falls back to ``locationsId``.
    """
    payload = col("msg_value")
    content = col("content")
    payload_text = coalesce(
        try_validate_utf8(payload.cast("string")), decode(payload, "ISO-8859-1")
    )
    parsed = with_json(messages.withColumn("content", payload_text), "json", content)
    elements = variant.as_list(col("json"))
    is_wrapped = (size(elements) == 1) & variant.is_object(get(elements, 0))
    unwrapped = variant.strip_brackets(btrim(content, lit(" \t\r\n")))
    repaired = parsed.withColumn(
        "msg_value", when(is_wrapped, unwrapped).otherwise(content).cast("binary")
    )
    return decode_messages(repaired.select(*messages.columns), spare_station=True)


def get_accepted_readings(decoded: DataFrame) -> DataFrame:
    """Return readings from accepted messages, with their partition, offset and processing time."""
    readings = decoded.filter(isnull("reason")).withColumn(
        "consumed_at", current_timestamp()
    )
    return readings.select("msg_partition", "msg_offset", *schemas.STREAM_READINGS)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original bytes and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).select(*schemas.MESSAGES, "reason")


def filter_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return accepted readings that have a station, a sensor, a timestamp and a plausible value."""
    complete = get_accepted_readings(decoded).dropna(
        subset=["location_id", "sensors_id", "datetime_utc"]
    )
    plausible = complete.filter(air.is_plausible(col("value"))).drop("datetime_local")
    return plausible.withColumnRenamed("datetime_utc", "measurement_datetime")


def clean_readings(valid_readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Keep readings from known sensors and add parameter, normalized units and time dimensions.

    Parameter and units come from the sensor lookup, never from the message. Duplicates are kept;
    order by the ``message`` column to find the latest.
    """
    enriched = join_lookup(valid_readings, build_sensor_lookup(sensors), ["sensors_id"])
    return with_derived_columns(enriched.withColumn("message", struct(*MESSAGE_ORDER)))


def _build_offset() -> Column:
    """Pack the poll ID and record number into one offset, raising an error on overflow."""
    poll_id = col("poll_id")
    record_no = col("record_no")
    limit = 2 ** (63 - _RECORD_BITS)
    in_range = poll_id.between(-limit, limit - 1) & (record_no < 2**_RECORD_BITS)
    error_msg = format_string(
        "record %s of poll %s doesn't fit an offset", record_no, poll_id
    )
    packed = shiftleft(poll_id, _RECORD_BITS).bitwiseOR(record_no)
    return when(in_range, packed).otherwise(raise_error(error_msg))


def _extract_raw_fields() -> Column:
    """Return the record's fields, except ``produced_at``, as JSON fragments.

    Fields are copied from the raw text because VARIANT would serialize 26.0 as 26. Parsing the text
    into a map loses only the quotes around strings, which are restored using the VARIANT values.
    """
    entries = map_entries(from_json("record_text", "map<string, string>"))
    values = map_values(from_json("record_text", "map<string, variant>"))

    def serialize_field(entry: Column, value: Column) -> Column:
        name, content = entry["key"], entry["value"]
        is_verbatim = content.isNotNull() & ~variant.is_text(value)
        json_value = when(is_verbatim, content).otherwise(variant.quoted(content))
        return when(
            name != "produced_at", concat(variant.quoted(name), lit(":"), json_value)
        )

    raw_json = col("record_text")
    has_produced_at = get_field(col("record"), "produced_at").isNotNull()
    all_fields = when(raw_json != "{}", variant.strip_brackets(raw_json))
    return when(has_produced_at, zip_with(entries, values, serialize_field)).otherwise(
        array(all_fields)
    )


def _extract_local_time(record: Column, json_text: Column) -> Column:
    # VARIANT may corrupt non-ASCII text, so only those values need a second parse.
    local_time = try_variant_get(record["datetime"], "$.local", "string")
    is_non_ascii = octet_length(local_time) > length(local_time)
    return when(is_non_ascii, get_field_text(json_text, "datetime.local")).otherwise(
        local_time
    )


def _extract_time_text(time: Column) -> Column:
    """Return a JSON string's text. Other types get a suffix so 20250315 won't parse as a date."""
    content = time.try_cast("string")
    return when(variant.is_text(time), content).otherwise(
        concat(content, lit(" unquoted"))
    )


def _extract_reading_text(record: Column, spare_station: bool) -> list[Column]:
    """Extract a reading's numeric and timestamp fields as text; missing or null fields are null."""
    station = record["location_id"]
    time = record["datetime"]
    coordinates = record["coordinates"]
    primary_id = variant.as_numeric_text(station)
    fallback_id = record["locationsId"]
    use_primary_id = ~to_json(station).isin("null", "0", '""')
    if spare_station:
        use_primary_id &= (
            text.parse_integer(primary_id).isNotNull()
            | text.parse_integer(fallback_id).isNull()
        )
    utc = when(variant.is_object(time), get_field(time, "utc")).otherwise(time)
    return [
        when(use_primary_id, primary_id).otherwise(fallback_id).alias("location_id"),
        record["sensorsId"].alias("sensors_id"),
        record["value"].alias("value"),
        _extract_time_text(utc).alias("datetime_utc"),
        try_variant_get(coordinates, "$.latitude", "string").alias("latitude"),
        try_variant_get(coordinates, "$.longitude", "string").alias("longitude"),
        _extract_time_text(record["produced_at"]).alias("produced_at"),
    ]
