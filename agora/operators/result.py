"""The value a write operator returns."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from agora.sources.tables import Tables


@dataclass(frozen=True)
class Change:
    """What happens to one table: ``added`` rows, and the primary keys of ``removed`` ones.

    With ``replaces``, each added row takes the place of the stored row with its key.
    """

    added: DataFrame | None = None
    removed: DataFrame | None = None
    replaces: bool = False


@dataclass(frozen=True)
class Result:
    """The next state of the tables, one outcome row per request, and what changed.

    ``tables`` are the whole tables after the change, for jobs that write them anew;
    ``changes`` hold only the rows concerned, for jobs that store those beside the rest.
    """

    tables: Tables
    outcomes: DataFrame
    changes: dict[str, Change] = field(default_factory=dict)

    @property
    def changed(self) -> tuple[str, ...]:
        return tuple(self.changes)
