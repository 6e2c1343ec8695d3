"""Versioned JSON state with atomic commits and optimistic concurrency control."""

from __future__ import annotations

import bisect
import json

from hazeline.sources.folder import Folder


class ConcurrentChangeError(RuntimeError):
    """A concurrent job committed first. Nothing was committed; retry after that job finishes."""


class VersionPointer:
    """State stored as ``versions/1.json``, ``versions/2.json``, etc. The highest is current."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def read(self) -> tuple[int, dict]:
        """Return the current version and state, or ``(0, {})`` before the first commit."""
        # Versions are contiguous, so exponential search finds the latest without listing files.
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        latest = bisect.bisect(
            range(1, upper_bound), False, key=lambda version: not self._exists(version)
        )
        return latest, (
            json.loads(self._folder.read_text(_version_path(latest))) if latest else {}
        )

    def advance(self, version: int, state: dict) -> None:
        """Commit ``state`` as ``version + 1``, failing if another writer committed it first."""
        if not self._folder.publish_text(_version_path(version + 1), json.dumps(state)):
            raise ConcurrentChangeError(f"another job has changed {self._folder.path}")

    def _exists(self, version: int) -> bool:
        return self._folder.has(_version_path(version))


def _version_path(version: int) -> str:
    return f"versions/{version}.json"
