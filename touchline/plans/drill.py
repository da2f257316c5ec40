"""Fault injection for testing recovery from a partially completed load."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from touchline.storage.audit import RowCounts
from touchline.storage.table import Table, TableSpec
from touchline.storage.warehouse import Run


class InjectedFault(OSError):
    """Simulated storage failure raised during a fault injection run."""


class _PublishFailingTable(Table):
    """A table that writes its new data files but fails before publishing them."""

    def publish(self, *args, **kwargs) -> None:
        raise InjectedFault(
            f"Storage went away while {self.spec.name} was being written"
        )


@dataclass(frozen=True, kw_only=True)
class FaultInjectionRun(Run):
    """A run that always fails at the ``fails_at`` table, even if there is nothing to publish to it."""

    fails_at: TableSpec

    def table(self, spec: TableSpec) -> Table:
        if spec != self.fails_at:
            return super().table(spec)
        return _PublishFailingTable(
            self.spark, f"{self.warehouse.root}/{spec.layer}/{spec.name}", spec
        )

    @contextmanager
    def step(self, layer: str, table_name: str) -> Iterator[RowCounts]:
        with super().step(layer, table_name) as counts:
            yield counts
            if (layer, table_name) == (self.fails_at.layer, self.fails_at.name):
                raise InjectedFault(
                    f"Storage went away before {table_name} was confirmed"
                )
