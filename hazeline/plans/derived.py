"""Detect which day partitions of a derived table are stale relative to its source table.

Every write creates new folders, so a day's folder names identify its content. A job marks each
day it computes with a digest of the source folder names it read. The mark stops matching when rows
for that day are added or removed in the source, and is cleared when any other job writes the day.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazeline.sources.table import (
    DAY_MARK_PREFIX,
    Marks,
    Table,
    day_of_folder,
    write_of_folder,
)

_SOURCE_WRITES_MARK = "writes_read"


@dataclass(frozen=True)
class Backlog:
    """The ``days`` that a table must recompute, and the ``marks`` to commit afterwards.

    For days with append-only changes, ``added`` lists the source folders holding the new rows.
    """

    days: list[str]
    marks: Marks
    added: list[str]

    def marks_after(self, days: Iterable[str]) -> Marks:
        """Return the marks to commit after recomputing only ``days``."""
        mark_names = [_SOURCE_WRITES_MARK, *(DAY_MARK_PREFIX + day for day in days)]
        return {name: self.marks[name] for name in mark_names}


def compute_day_digests(table: Table) -> dict[str, str]:
    """Return a digest for each non-empty day, which changes whenever the day is written."""
    return _hash_day_folders(table.folders())


def get_backlog(target: Table, source: Table) -> Backlog:
    """Return the backlog of ``target``. Call before reading ``source``, so no change is missed."""
    source_folders = source.folders()
    target_marks = target.marks()
    current_digests = _hash_day_folders(source_folders)
    mark_items = target_marks.items()
    stored_digests = {
        name.removeprefix(DAY_MARK_PREFIX): digest
        for name, digest in mark_items
        if name.startswith(DAY_MARK_PREFIX)
    }
    untracked_days = (
        compute_day_digests(target).keys() - stored_digests.keys()
        if target.layout.day_column
        else set()
    )
    all_days = current_digests.keys() | stored_digests.keys() | untracked_days
    stale_days = sorted(
        day
        for day in all_days
        if day in untracked_days or stored_digests.get(day) != current_digests.get(day)
    )

    processed_writes = set(target_marks.get(_SOURCE_WRITES_MARK, []))
    processed_folders = [
        folder
        for folder in source_folders
        if write_of_folder(folder) in processed_writes
    ]
    append_only_days = {
        day
        for day, digest in _hash_day_folders(processed_folders).items()
        if stored_digests.get(day) == digest
    }
    added_folders = [
        folder
        for folder in sorted({*source_folders} - {*processed_folders})
        if day_of_folder(folder) in append_only_days
    ]
    writes_mark = {
        _SOURCE_WRITES_MARK: sorted(set(map(write_of_folder, source_folders)))
    }
    return Backlog(
        stale_days,
        {DAY_MARK_PREFIX + day: current_digests.get(day) for day in all_days}
        | writes_mark,
        added_folders,
    )


def refresh_derived_table(
    target: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
) -> int:
    """Recompute stale ``target`` days from ``source``. ``transform`` must treat days independently."""
    backlog = get_backlog(target, source)
    if target.exists() and not backlog.days:
        return 0
    return target.replace_days(
        backlog.days, transform(source.read(backlog.days)), backlog.marks
    )


def _hash_day_folders(folders: list[str]) -> dict[str, str]:
    folders_by_day = itertools.groupby(
        sorted(folders, key=day_of_folder), day_of_folder
    )
    return {
        day: hashlib.sha256(" ".join(day_folders).encode()).hexdigest()[:16]
        for day, day_folders in folders_by_day
    }
