"""Data quality audits and cleanup for the station register."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    forall,
    lit,
    nullif,
    struct,
    udf,
    when,
    zeroifnull,
)

from hazeline.functions import geo, variant
from hazeline.operators.lookup import join_lookup
from hazeline.reports.maps import nearest_cities
from hazeline.schemas import SERIES_KEY
from hazeline.session import checkpoint
from hazeline.sources.parsing import with_json

# Readings farther than this from the station's registered position count as position mismatches.
POSITION_TOLERANCE_KM = 0.25


def audit_declared_parameters(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station's declared parameters with those observed in its readings."""
    all_strings = forall(variant.as_list(col("declared")), variant.is_text)
    names = when(all_strings, variant.get_element_texts(col("parameters")))
    exploded = with_json(stations, "declared", col("parameters")).select(
        "location_id", explode(names).alias("parameter")
    )
    declared = exploded.groupBy(*SERIES_KEY).agg(count("*").alias("declared_sensors"))
    with_parameter = staged.filter(col("parameter").isNotNull())
    observed = with_parameter.groupBy(*SERIES_KEY).agg(
        count("*").alias("readings"),
        F.max("measurement_datetime").alias("last_reading_at"),
    )
    register = stations.select("location_id", lit(True).alias("is_listed"))
    joined = declared.join(observed, SERIES_KEY, "full").join(
        register, "location_id", "left"
    )
    status = (
        when(col("is_listed").isNull(), "unlisted_station")
        .when(col("declared_sensors").isNull(), "undeclared")
        .when(col("readings").isNull(), "silent")
        .otherwise("ok")
    )
    counts = (zeroifnull(name).alias(name) for name in ("declared_sensors", "readings"))
    return joined.select(
        *SERIES_KEY, status.alias("status"), *counts, "last_reading_at"
    )


def city_name_variants(stations: DataFrame) -> DataFrame:
    """Map city names differing only in case, accents or padding to their most common spelling."""
    with_locality = stations.filter(col("locality").isNotNull())
    spellings = with_locality.groupBy("locality").agg(count("*").alias("stations"))
    by_city = Window.partitionBy("folded_name")
    most_common = F.min(struct(-col("stations"), "locality")).over(by_city)
    grouped = spellings.withColumn(
        "folded_name", _normalize_name("locality")
    ).withColumns(
        {
            "spellings": count("*").over(by_city),
            "preferred_name": most_common["locality"],
        }
    )
    variants = grouped.filter((col("spellings") > 1) & (col("folded_name") != ""))
    return variants.select("locality", "folded_name", "stations", "preferred_name")


def audit_station_positions(
    staged: DataFrame, stations: DataFrame, tolerance_km: float = POSITION_TOLERANCE_KM
) -> DataFrame:
    """Compare each station's registered position with the coordinates of its readings.

    Maps and neighbour searches rely on the registered position of any station not marked as mobile.
    Its status is ``wanders`` if some readings are beyond ``tolerance_km``, ``misplaced`` if all
    are, and ``unverifiable`` if either the register or the readings lack valid coordinates.
    """
    register = stations.selectExpr(
        "location_id", "is_mobile", "latitude AS lat", "longitude AS lon"
    )
    reading_coords = (col("latitude"), col("longitude"))
    station_coords = (col("lat"), col("lon"))
    is_comparable = geo.has_valid_coordinates(
        *reading_coords
    ) & geo.has_valid_coordinates(*station_coords)
    distance = when(
        is_comparable, geo.great_circle_km(*reading_coords, *station_coords)
    )

    def count_readings(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    sites = join_lookup(
        staged.groupBy("location_id", *reading_coords).count(),
        register,
        ["location_id"],
    )
    compared = count_readings(is_comparable)
    mismatched = count_readings(distance > tolerance_km)
    status = (
        when(col("is_mobile"), "mobile")
        .when(compared == 0, "unverifiable")
        .when(mismatched == 0, "in_place")
        .when(mismatched == compared, "misplaced")
        .otherwise("wanders")
    )
    audit = sites.groupBy("location_id", "is_mobile").agg(
        status.alias("status"),
        compared.alias("readings_compared"),
        mismatched.alias("readings_elsewhere"),
        F.max(distance).alias("farthest_km"),
    )
    return audit.drop("is_mobile")


def clean_station_cities(stations: DataFrame) -> DataFrame:
    """Standardize city names to their most common spelling and fill in missing cities.

    A missing city is taken from the nearest station within the search radius that has one. If there
    is no match, the city is null so that such stations aren't grouped under an empty string.
    """
    preferred_names = city_name_variants(stations).select("locality", "preferred_name")
    spelling = coalesce("preferred_name", nullif("locality", lit("")))
    joined = stations.join(preferred_names, "locality", "left")
    standardized = checkpoint(joined.withColumn("locality", spelling))
    suggestions = nearest_cities(standardized).select("location_id", "suggested_city")
    enriched = standardized.join(suggestions, "location_id", "left")
    city = coalesce("locality", "suggested_city")
    return enriched.withColumn("locality", city).select(*stations.columns)


def _normalize_name(column: str) -> Column:
    """Strip accents, lowercase and trim surrounding spaces.

    Spark has no Unicode normalization, so this uses a Python UDF, run once per distinct spelling.
    """

    @udf("string", useArrow=True)
    def normalize(spelling: str) -> str:
        decomposed = unicodedata.normalize("NFD", spelling)
        return (
            "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
            .lower()
            .strip(" ")
        )

    return normalize.asNondeterministic()(column)
