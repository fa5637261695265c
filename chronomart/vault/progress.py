"""Track which extracts are loaded. Progress is saved with each commit, so it always matches the tables."""

from collections.abc import Iterable
from datetime import datetime

from chronomart.model import Entity
from chronomart.storage.store import Snapshot, Table


class OutOfOrderExtract(ValueError):
    """An extract is older than one already loaded; roll back to before it and reload both."""


class Progress:
    """Track the extracts loaded into each table of a snapshot or transaction."""

    def __init__(self, snapshot: Snapshot):
        self._loaded: dict[str, list[str]] = snapshot.properties.setdefault(
            "loaded_extracts", {}
        )

    def loaded(self, table: Table) -> list[datetime]:
        return [
            datetime.fromisoformat(time) for time in self._loaded.get(table.name, [])
        ]

    def pending(
        self, table: Table, extract_times: Iterable[datetime]
    ) -> list[datetime]:
        """Return the `extract_times` not yet loaded into the table, in chronological order."""
        loaded = self.loaded(table)
        pending = sorted(set(extract_times) - set(loaded))
        if pending and loaded and pending[0] < loaded[-1]:
            raise OutOfOrderExtract(
                f"{table.name} is loaded up to {loaded[-1]}, which is after {pending[0]}"
            )
        return pending

    def record(self, table: Table, extract_times: Iterable[datetime]) -> None:
        self._loaded[table.name] = [
            time.isoformat() for time in sorted({*self.loaded(table), *extract_times})
        ]

    def unclosed(self, entity: Entity) -> list[datetime]:
        """Return the extract times whose versions are stored but whose preceding versions are not yet end-dated."""
        closed_times = set(self._loaded.get(_get_end_date_progress_key(entity), []))
        return [
            time
            for time in self.loaded(entity.details_table)
            if time.isoformat() not in closed_times
        ]

    def record_closed(self, entity: Entity) -> None:
        self._loaded[_get_end_date_progress_key(entity)] = list(
            self._loaded.get(entity.details_table.name, [])
        )

    def forget_after(self, cutoff: datetime) -> None:
        for name, extract_times in self._loaded.items():
            self._loaded[name] = [
                time for time in extract_times if datetime.fromisoformat(time) <= cutoff
            ]


def _get_end_date_progress_key(entity: Entity) -> str:
    return f"{entity.details_table.name}.load_end_date"
