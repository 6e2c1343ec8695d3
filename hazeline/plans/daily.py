"""The daily batch: load stations, reload recent readings, then build staging and both marts."""

from __future__ import annotations

import datetime as dt
import enum
import itertools
import json
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazeline.functions.clock import utc_date
from hazeline.operators.city_facts import city_facts
from hazeline.operators.staging import LEVEL_AND_POSITION_COLUMNS, build_staging_view
from hazeline.plans import incremental, ingest, transform
from hazeline.plans.warehouse import Warehouse
from hazeline.sources import archive, register
from hazeline.sources.archive import DayRange
from hazeline.sources.folder import Folder

log = logging.getLogger(__name__)


class Mode(enum.StrEnum):
    """The strategy the daily batch uses to build the marts from the raw readings.

    ``full`` restages all batch readings. ``incremental`` produces the same tables, but reads,
    writes and validates changed days only. ``with-stream`` also stages the streamed readings.
    """

    FULL = "full"
    INCREMENTAL = "incremental"
    WITH_STREAM = "with-stream"


@dataclass(frozen=True)
class StepOutcome:
    """The result of a batch step: ``built`` in this attempt, or ``kept`` from an interrupted one."""

    step: str
    outcome: str
    rows: int


def run_daily(
    warehouse: Warehouse,
    pages: DataFrame,
    files: DataFrame,
    window: DayRange,
    ingested_at: dt.datetime | None = None,
    mode: Mode = Mode.FULL,
    lossless: bool = False,
) -> list[StepOutcome]:
    """Update the warehouse from a register snapshot and the archive files.

    Each step reads its upstream tables, then writes and validates its own. Staging is scanned only
    once, to compute the daily totals that feed both marts. A ``lossless`` run reloads the window
    file by file instead of overwriting its day partitions.

    A failed step aborts the run. The next call for the same window and mode resumes at that step;
    once a run is complete, the next call starts over.
    """
    get_stations = warehouse.stations

    def reload_measurements() -> int:
        load_fn = ingest.reload_files if lossless else ingest.reload_window
        return load_fn(
            warehouse, files, get_stations(), window, ingested_at
        ).rows_loaded

    def run_mart_step(
        build_fn: Callable[..., int], refresh_fn: Callable[..., int]
    ) -> int:
        if mode == Mode.INCREMENTAL:
            return refresh_fn(warehouse, get_stations())
        return build_fn(
            warehouse, get_stations(), incremental.refresh_station_days(warehouse)
        )

    steps = {
        "locations": lambda: ingest.load_stations(warehouse, pages).stations_loaded,
        "measurements": reload_measurements,
        "staging": lambda: _run_staging_step(warehouse, pages, mode),
        "city_daily": lambda: run_mart_step(
            transform.build_city_facts, incremental.refresh_city_facts
        ),
        "station_dim": lambda: run_mart_step(
            transform.build_station_dim, incremental.refresh_station_dim
        ),
    }

    journal = _open_journal(warehouse, f"{window}/{mode}", steps)
    outcomes = []
    for step, run_step in steps.items():
        checkpoint_file = f"{step}.json"
        if journal.has(checkpoint_file):
            outcome = StepOutcome(
                step, "kept", json.loads(journal.read_text(checkpoint_file))["rows"]
            )
        else:
            try:
                outcome = StepOutcome(step, "built", run_step())
            except Exception:
                log.error("step %s failed; the steps after it were not started", step)
                raise
            journal.publish_text(checkpoint_file, json.dumps({"rows": outcome.rows}))
        log.info("%s", outcome)
        outcomes.append(outcome)
    return outcomes


def preview_city_facts(
    raw: DataFrame,
    pages: DataFrame,
    files: DataFrame,
    window: DayRange,
    ingested_at: dt.datetime,
) -> DataFrame:
    """Return the city facts a full run on top of ``raw`` would publish, without writing anything."""
    stations = register.deduplicate_stations(register.parse_station_entries(pages))
    lines = archive.parse_files(
        archive.filter_files_by_station(
            archive.filter_files_by_day(files, window), stations
        )
    )
    reloaded = archive.select_accepted_readings(lines).withColumn(
        "ingested_at", lit(ingested_at)
    )
    outside_window = raw.filter(~window.holds(utc_date("datetime"))).select(
        *reloaded.columns
    )
    return city_facts(
        build_staging_view(
            outside_window.unionByName(reloaded), LEVEL_AND_POSITION_COLUMNS
        ),
        stations,
    )


def _run_staging_step(warehouse: Warehouse, pages: DataFrame, mode: Mode) -> int:
    if mode == Mode.INCREMENTAL:
        return incremental.restage_changed_days(warehouse)
    if mode == Mode.FULL:
        return transform.build_staging(warehouse)
    ingest.load_sensors(warehouse, pages)
    raw = warehouse.measurements.read()
    streamed = warehouse.measurements_stream.read()
    sensors = warehouse.sensors.read()
    return transform.build_staging_with_stream(
        warehouse, raw, streamed, sensors
    ).rows_staged


def _open_journal(
    warehouse: Warehouse, run_name: str, steps: Collection[str]
) -> Folder:
    """Return the checkpoint folder of the first incomplete run with this name."""
    runs = (
        Folder(
            warehouse.spark, f"{warehouse.root}/ops/daily_runs/{run_name}/{run_number}"
        )
        for run_number in itertools.count(1)
    )
    return next(
        run for run in runs if not all(run.has(f"{step}.json") for step in steps)
    )
