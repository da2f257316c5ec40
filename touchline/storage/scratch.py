"""Materialize intermediate results on shared storage.

A result that several jobs read is written as Parquet under ``spark.checkpoint.dir``. This truncates its
lineage, survives executor loss, and gives downstream plans accurate size statistics and column pruning.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.storage.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}
"""High-compression options for bulk data. Avoid for lookup tables: Spark chooses broadcast joins by file size."""


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Eagerly write the rows to Parquet and read them back. The files are kept, as the caller may read them later."""
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "rows"), partition_by, dense
    )


@contextmanager
def staged(
    rows: DataFrame, partition_by: Sequence[str] = (), dense: bool = False
) -> Iterator[DataFrame]:
    """Materialize the rows for a ``with`` block and delete the files on exit. Set ``dense`` for bulk data."""
    folder = Folder(rows.sparkSession, get_scratch_root(rows.sparkSession))
    name = folder.new_name("staging-")
    try:
        yield _write_and_read(rows, f"{folder.path}/{name}", partition_by, dense)
    finally:
        folder.remove(name)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str], dense: bool = False
) -> DataFrame:
    rows.write.options(**DENSE_PARQUET if dense else {}).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
