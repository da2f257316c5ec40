"""The warehouse, stored as one directory per layer and table, and the audited pipeline runs against it."""

import re
import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import SparkSession

from touchline.storage.audit import OK, AuditTrail, RowCounts
from touchline.storage.scratch import new_scratch_path
from touchline.storage.table import Table, TableSpec


def validate_partition_value(value: str, label: str) -> str:
    """Check that a user-supplied string is a valid partition value and return it."""
    if not re.fullmatch(r"[A-Za-z0-9._-]+", value):
        raise ValueError(
            f"A {label} names folders, so it takes only letters, digits and '._-': {value!r}"
        )
    return value


class Warehouse:
    """The tables under one root directory. All state is persisted, so a warehouse can be reopened at any time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit = AuditTrail(spark, f"{self.root}/meta/audit")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table, whether or not it has been written yet."""
        path = f"{self.root}/{spec.layer}/{spec.name}"
        return self._tables.get(path) or self._tables.setdefault(
            path, Table(self.spark, path, spec)
        )

    def opened_tables(self) -> list[Table]:
        """Return the tables opened through this instance."""
        return list(self._tables.values())

    def start_run(self, run_id: str | None = None) -> "Run":
        """Start a run with the given ID, or generate one if omitted."""
        return Run(
            self,
            (
                str(uuid.uuid4())
                if run_id is None
                else validate_partition_value(run_id, "run id")
            ),
        )

    def resume_run(self, run_id: str) -> "Run":
        """Resume an interrupted run on the same input. Loads skip tables that its audit trail marks as completed."""
        completed_df = (
            self.audit.latest_steps(run_id)
            .where(f"status = '{OK}'")
            .select("layer", "table_name")
        )
        return replace(
            self.start_run(run_id),
            finished=frozenset(map(tuple, completed_df.collect())),
        )


@dataclass(frozen=True)
class Run:
    """A pipeline run that groups the audit records and rejected rows of its steps under one ID."""

    warehouse: Warehouse
    run_id: str
    finished: frozenset[tuple[str, str]] = frozenset()

    @property
    def spark(self) -> SparkSession:
        """The warehouse's Spark session."""
        return self.warehouse.spark

    def table(self, spec: TableSpec) -> Table:
        """Open a warehouse table."""
        return self.warehouse.table(spec)

    def has_finished(self, layer: str, table_name: str) -> bool:
        """Return whether an earlier attempt of this run already loaded the table."""
        return (layer, table_name) in self.finished

    def step(self, layer: str, table_name: str) -> AbstractContextManager[RowCounts]:
        """Return a context manager that records a step in the audit trail under this run's ID."""
        return self.warehouse.audit.step(self.run_id, layer, table_name)
