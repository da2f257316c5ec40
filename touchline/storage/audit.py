"""The audit trail: status and row counts for each run and table."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import to_ddl, create_empty_df
from touchline.functions import literal
from touchline.operators.dedup import keep_latest
from touchline.storage.folder import Folder

logger = logging.getLogger(__name__)

RUNNING, OK, ERROR = "RUNNING", "OK", "ERROR"


@dataclass
class RowCounts:
    """The status and row counts reported by a step. A count that does not apply stays None."""

    status: str = OK
    rows_read: int | None = None
    rows_transformed: int | None = None
    rows_discarded: int | None = None
    rows_inserted: int | None = None
    rows_updated: int | None = None
    rows_unchanged: int | None = None
    rows_deleted: int | None = None

    @property
    def rows_affected(self) -> int:
        """The number of rows inserted, updated or deleted."""
        return sum(
            count or 0
            for count in (self.rows_inserted, self.rows_updated, self.rows_deleted)
        )


RECORD_COLUMNS = {
    **dict.fromkeys(
        ("step_id", "run_id", "layer", "table_name", "status", "error"), "string"
    ),
    **dict.fromkeys(("started_at", "finished_at"), "timestamp"),
    **dict.fromkeys(
        (*(field.name for field in fields(RowCounts)[1:]), "rows_affected"), "bigint"
    ),
}


class AuditTrail:
    """An append-only folder of JSON records.

    Records are written without a Spark job, so a step can still be marked as failed after a
    cluster failure. A step whose process was killed stays ``RUNNING``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @contextmanager
    def step(self, run_id: str, layer: str, table_name: str) -> Iterator[RowCounts]:
        """Record a step as ``RUNNING`` on entry, then with its status and counts on exit, or ``ERROR`` if it raises."""
        step = dict(
            step_id=uuid.uuid4().hex,
            run_id=run_id,
            layer=layer,
            table_name=table_name,
            started_at=_now(),
        )
        self._add(step, RUNNING)
        counts = RowCounts()
        try:
            yield counts
        except BaseException as error:
            self._add(
                step,
                ERROR,
                finished_at=_now(),
                error=f"{type(error).__name__}: {error}",
            )
            raise
        self._add(
            step,
            finished_at=_now(),
            rows_affected=counts.rows_affected,
            **asdict(counts),
        )
        metrics = {
            name: value for name, value in asdict(counts).items() if value is not None
        }
        logger.info("%s.%s: %s", layer, table_name, metrics)

    def records(self) -> DataFrame:
        """Return all audit records, including the ``RUNNING`` ones."""
        if not self._folder.has():
            return create_empty_df(self._spark, RECORD_COLUMNS)
        return self._spark.read.schema(to_ddl(RECORD_COLUMNS)).json(self._folder.path)

    def steps(self) -> DataFrame:
        """Return the latest record for each step."""
        return keep_latest(self.records(), ["step_id"], "finished_at IS NOT NULL")

    def latest_steps(self, run_id: str | None = None) -> DataFrame:
        """Return the most recent step for each table, across all runs or within the given run."""
        steps_df = (
            self.steps()
            if run_id is None
            else self.steps().where(f"run_id = {literal(run_id)}")
        )
        return keep_latest(steps_df, ["layer", "table_name"], "started_at")

    def _add(self, step: dict, status: str, **details) -> None:
        record = {**step, "status": status, **details}
        self._folder.create_text(f"{step['step_id']}-{status}.json", json.dumps(record))


def _now() -> str:
    return datetime.now(UTC).isoformat()
