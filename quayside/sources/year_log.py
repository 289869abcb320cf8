"""Source of truth for the publication loaded into each Silver year. Every Silver writer reads and updates it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from quayside.sources.tables import Table, create_local_df

# Source types for a year: the initial publication, a revision, a landed download, or a file from any folder.
RECORDS = "records"
REVISION = "revision"
FILE = "file"
PLAIN_FILE = "plain file"


class YearLogEntry(NamedTuple):
    """``version`` is the revision or file ID. A ``streamed`` year is appended to in micro-batches.
    ``settled`` is false if a load started overwriting the year and didn't finish."""

    source: str
    version: int | None = None
    streamed: bool = False
    settled: bool = True

    def replaces(self, existing: YearLogEntry) -> bool:
        """Return whether this entry supersedes ``existing``.

        Initial publications have the lowest precedence, and within a source the higher version wins.
        File and revision IDs aren't comparable, so between those sources the latest load wins.
        """
        if self.continues(existing):
            return False
        if self.source == RECORDS:
            return existing.source == RECORDS and not existing.streamed
        return self.source != existing.source or (self.version, True) > (
            existing.version,
            existing.settled,
        )

    def continues(self, existing: YearLogEntry | None) -> bool:
        """Return whether this entry is another batch of the same streaming load as ``existing``."""
        return (
            existing is not None
            and self.streamed
            and self == existing._replace(settled=True)
        )


@dataclass(frozen=True)
class YearLog:
    table: Table

    def read(self) -> dict[int, YearLogEntry]:
        return {year: YearLogEntry(*fields) for year, *fields in self.table.collect()}

    def versions(self, source: str) -> dict[int, int]:
        """Return the version of each year loaded from ``source``."""
        return {
            year: entry.version
            for year, entry in self.read().items()
            if entry.source == source
        }

    @contextmanager
    def replacing(
        self, candidates: Mapping[int, YearLogEntry]
    ) -> Iterator[dict[int, int | None]]:
        """Yield the years and versions in ``candidates`` that need loading, and commit them if the block succeeds.

        If the block fails, those years stay uncommitted, so that the next load from any source rewrites them.
        """
        entries = self.read() if candidates else {}
        pending = {
            year: new
            for year, new in candidates.items()
            if year not in entries or new.replaces(entries[year])
        }
        if in_progress := {
            year: entries[year]._replace(settled=False)
            for year in pending
            if year in entries
        }:
            self._write(entries | in_progress)
        yield {year: new.version for year, new in pending.items()}
        if pending:
            self._write(entries | pending)

    def _write(self, entries: Mapping[int, YearLogEntry]) -> None:
        rows = [(year, *entry) for year, entry in entries.items()]
        self.table.replace(create_local_df(self.table.spark, rows, self.table.schema))
