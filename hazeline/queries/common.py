"""Default dates and data layer access for reports, backed by a warehouse or a landing folder."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.city_facts import (
    city_facts,
    facts_from_totals,
    station_day_totals,
)
from hazeline.operators.quality import aggregate_check_results
from hazeline.operators.staging import (
    LEVEL_COLUMNS,
    LEVEL_AND_POSITION_COLUMNS,
    build_staging_view,
)
from hazeline.operators.station_dim import daily_activity, station_dim
from hazeline.plans.warehouse import CHECKS, Warehouse, check_assets
from hazeline.session import materialize
from hazeline.sources.landing import Landing

# The registry was last loaded on the 15th. The current run, on the 17th, reloads through the 16th.
PREVIOUS_LISTING_DATE = dt.date(2025, 3, 15)
END_DATE = dt.date(2025, 3, 16)
RUN_TIME = dt.datetime(2025, 3, 17, 12, tzinfo=dt.UTC)


class WarehouseLayers:
    """Data layers backed by persisted warehouse tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.stations = warehouse.stations
        self.raw_readings = warehouse.measurements.read
        self.stream_readings = warehouse.measurements_stream.read
        self.staging = warehouse.staging.read
        self.staged_levels = warehouse.staging.read
        self.stored_staging = warehouse.staging.read
        self.city_facts = warehouse.city_daily.read
        self.station_dim = warehouse.station_dim.read

    def check_results(self) -> DataFrame:
        """Run all declared quality checks and return the results."""
        tables = self.warehouse.checked_tables
        return check_assets({asset: table.read() for asset, table in tables.items()})


class LandingLayers(Landing):
    """Data layers as lazy views over a landing folder, optimized with the downstream query.

    A report that filters on one parameter therefore stages only that parameter's readings, and
    one that only counts readings skips choosing which duplicate to keep.
    """

    @cached_property
    def warehouse(self) -> Warehouse:
        """A scratch warehouse for any tables that a query needs to persist."""
        return Warehouse.scratch(self.spark)

    def staging(self) -> DataFrame:
        """Return staged readings without the station name, a wide column that no report needs."""
        return build_staging_view(self.raw_readings(), LEVEL_AND_POSITION_COLUMNS)

    def staged_levels(self) -> DataFrame:
        """Return staged readings without the station name or coordinates."""
        return build_staging_view(self.raw_readings(), LEVEL_COLUMNS)

    def stored_staging(self) -> DataFrame:
        """Materialize the staged readings for jobs that read them multiple times."""
        return materialize(self.staging())

    def city_facts(self) -> DataFrame:
        """Compute the city facts from the staged readings."""
        return city_facts(self.staging(), self.stations())

    def station_dim(self) -> DataFrame:
        """Compute the station dimension from the staged readings."""
        return station_dim(daily_activity(self.staged_levels()), self.stations())

    def check_results(self) -> DataFrame:
        """Run all declared quality checks and return the results.

        Readings are staged only once: staging violations are counted in the same aggregation as
        the station-day totals, and both marts are derived from those totals.
        """
        checks = CHECKS["staging"]
        stations = self.stations()
        violation_exprs = {check.label: check.violations() for check in checks}
        totals = materialize(station_day_totals(self.staging(), violation_exprs))
        other_assets = {
            "locations": stations,
            "measurements": self.raw_readings(),
            "city_daily": facts_from_totals(totals, stations),
            "station_dim": station_dim(totals, stations),
        }
        return check_assets(other_assets).unionByName(
            aggregate_check_results(totals, "staging", checks)
        )


def open_layers(spark: SparkSession, folder: str) -> WarehouseLayers | LandingLayers:
    """Return the data layers for ``folder``, which can be a warehouse root or a landing folder."""
    warehouse = Warehouse(spark, folder)
    return (
        WarehouseLayers(warehouse)
        if warehouse.locations.exists()
        else LandingLayers(spark, folder)
    )
