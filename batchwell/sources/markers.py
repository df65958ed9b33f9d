"""Commit markers that record which of a table's data directories are committed.

A job writes to a new, uniquely named directory and then creates an empty marker file. Readers rely only on the
markers, so they never see a partial write, and a job that fails before committing leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple

from batchwell.folders import StoragePath

_SNAPSHOT = "live"


class WriteAction(IntEnum):
    """How a write affects existing rows.

    Concurrent writers can pick the same sequence number. Ties are applied in the order below, so a rewrite of
    existing rows never supersedes a concurrent load, and nothing supersedes a concurrent append.
    """

    REWRITE = 0
    DELETE = 1
    REPLACE = 2
    APPEND = 3


class CommitMarker(NamedTuple):
    """A committed write.

    ``label`` identifies the run or micro-batch. For a rewrite, it is the sequence number of the first write it read.
    """

    number: int
    action: WriteAction
    write_id: str
    label: str

    @classmethod
    def from_name(cls, name: str) -> CommitMarker:
        """Parse a marker from its file name."""
        number, action, write_id, label = name.split(".", 3)
        return cls(int(number), WriteAction[action.upper()], write_id, label)

    @property
    def name(self) -> str:
        """The file name, which encodes every field so that one directory listing loads all markers."""
        return f"{self.number:010d}.{self.action.name.lower()}.{self.write_id}.{self.label}"


class CommitLog:
    """The log of commit markers for one table.

    A stream adds one marker per trigger indefinitely, so it periodically starts a new generation: a directory that
    holds a snapshot of the active markers and receives all later ones. Readers need only the latest generation.
    """

    def __init__(self, table: StoragePath):
        self._first = table.child("markers")
        self._later = table.child("generations")

    def current(self) -> list[CommitMarker]:
        """Return the latest generation's markers, including its snapshot. These determine the table's contents."""
        folder, snapshot_names = self._newest()
        return [
            CommitMarker.from_name(name)
            for name in (*snapshot_names, *folder.names())
            if name[0].isdigit()
        ]

    def history(self) -> dict[CommitMarker, str]:
        """Return the markers of all generations, mapped to their file paths."""
        folders = [self._first, *map(self._later.child, self._later.names())]
        marker_files = (
            (folder.path, name)
            for folder in folders
            for name in folder.names()
            if name[0].isdigit()
        )
        return {
            CommitMarker.from_name(name): f"{path}/{name}"
            for path, name in marker_files
        }

    def add(self, markers: Iterable[CommitMarker]) -> None:
        """Commit completed writes by creating their marker files."""
        folder, _ = self._newest()
        for marker in markers:
            folder.touch(marker.name)

    def start_generation(self, active: list[CommitMarker]) -> None:
        """Start a new generation with a snapshot of the active markers. The caller must be the table's only writer."""
        self._later.child(f"{next_sequence_number(active):010d}").write_text(
            _SNAPSHOT, "\n".join(m.name for m in active)
        )

    def _newest(self) -> tuple[StoragePath, list[str]]:
        for folder in map(self._later.child, sorted(self._later.names(), reverse=True)):
            if (snapshot := folder.read_text(_SNAPSHOT)) is not None:
                return folder, snapshot.splitlines()
        return self._first, []


def next_sequence_number(markers: Iterable[CommitMarker]) -> int:
    """Return the sequence number that orders a new write after all of ``markers``."""
    return max((marker.number for marker in markers), default=0) + 1


def get_active_markers(markers: Iterable[CommitMarker]) -> list[CommitMarker]:
    """Return the markers whose data has not been replaced, deleted or rewritten by a later write."""
    active: list[CommitMarker] = []
    for marker in sorted(markers):
        if marker.action == WriteAction.REWRITE:
            active = [
                previous for previous in active if previous.number < int(marker.label)
            ]
        elif marker.action != WriteAction.APPEND:
            active = []
        if marker.action != WriteAction.DELETE:
            active.append(marker)
    return active
