"""Detect which date partitions have changed since a job last processed them, using file metadata."""

from collections.abc import Callable, Collection
from datetime import date

from tickloom.sources.files import Folder
from tickloom.sources.tables import DatePartitionedTable

_DELIVERY = "delivery"
_NO_FILES = "0-0"
_UNKNOWN = "unknown"


def get_progress_folder(table: DatePartitionedTable, job: str) -> Folder:
    """Return the checkpoint folder for ``job`` and ``table``. Checkpoints are encoded in empty marker files' names."""
    return Folder(table.spark, f"{table.path}.progress/{job}")


class PartitionChangeTracker:
    """Compares each date partition of ``table`` with the checkpoints recorded by ``job``.

    Rows are only appended as new files, so a partition's file count and total size fingerprint its contents. The
    table is scanned once, at construction; data that arrives later is detected on the next run. Checkpoints have
    sequence numbers, and the latest one for a partition takes precedence.
    """

    def __init__(self, table: DatePartitionedTable, job: str):
        self._table = table
        self._records = get_progress_folder(table, job)
        self._stamps = {day: self._folder(day).stamp() for day in table.dates()}
        self._forgotten = set()
        self._delivery = (
            table.delivered and Folder(table.spark, table.delivered).delivery_stamp()
        )
        checkpoints = [name.split("_") for name in self._records.names() if "_" in name]
        self._note_count = len(checkpoints)
        self._noted = {key: fingerprint for _, key, fingerprint in checkpoints}
        self.written_dates = {
            day
            for day, fingerprint in self._stamps.items()
            if fingerprint != self._noted.get(str(day))
        }
        self.new_delivery = (
            self._delivery is not None and self._delivery != self._noted.get(_DELIVERY)
        )

    def dates(self, before: date = date.max) -> set[date]:
        """Return the dates of changed partitions earlier than ``before``, plus all dates in a changed delivery.

        Delivered files are not partitioned by date, so any change to them marks all their dates as changed.
        """
        changed_dates = {day for day in self.written_dates if day < before}
        return (
            changed_dates | self._table.dates_of(self._table.read_delivered())
            if self.new_delivery
            else changed_dates
        )

    def work_off(
        self, process_dates: Callable[[set[date]], object], before: date = date.max
    ) -> set[date]:
        """Call ``process_dates`` with the changed `dates`, if any, then checkpoint and return them."""
        changed_dates = self.dates(before)
        if changed_dates:
            process_dates(changed_dates)
        self.record(changed_dates, delivery=self.new_delivery)
        return changed_dates

    def added_files(self, day: date) -> list[str] | None:
        """Return a changed partition's unprocessed files, or None if the whole partition must be reprocessed."""
        last_fingerprint = self._noted.get(
            str(day), _NO_FILES if self._delivery else _UNKNOWN
        )
        return (
            None
            if self.new_delivery or last_fingerprint == _UNKNOWN
            else self._folder(day).added_since(last_fingerprint)
        )

    def forget(self, days: Collection[date]) -> None:
        """Invalidate the checkpoints for ``days``.

        Call this before modifying their output so that an interrupted job reprocesses them in full.
        """
        for day in days:
            self._note(day, _UNKNOWN)
        self._forgotten.update(days)

    def overtaken(self, days: Collection[date]) -> set[date]:
        """Return the dates in ``days`` that have changed since the initial scan, plus any new partition dates."""
        candidate_dates = (
            day for day in self._table.dates() if day in days or day not in self._stamps
        )
        return {
            day
            for day in candidate_dates
            if self._folder(day).stamp() != self._stamps.get(day)
        }

    def record(self, days: Collection[date], delivery: bool = False) -> None:
        """Checkpoint the partitions for ``days`` as processed, and the delivered files too if ``delivery`` is set."""
        for day in (self.written_dates | self._forgotten).intersection(days):
            self._note(day, self._stamps.get(day, _NO_FILES))
        if delivery and self.new_delivery:
            self._note(_DELIVERY, self._delivery)

    def _folder(self, day: date) -> Folder:
        return Folder(self._table.spark, self._table.date_path(day), self._table.folder)

    def _note(self, key: date | str, fingerprint: str) -> None:
        self._note_count += 1
        self._records.mark(f"{self._note_count:09d}_{key}_{fingerprint}")
