"""Helpers for running this package's Arrow functions in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.udf import UserDefinedFunction

import touchline
from touchline.storage.folder import Folder
from touchline.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring this package is available on the executors."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> UserDefinedFunction:
    """Wrap ``func`` in an Arrow UDF, ensuring this package is available on the executors."""
    _ship_package(spark)
    return F.arrow_udf(lambda *columns: func(*columns), return_type)


@lru_cache(maxsize=1)
def _ship_package(spark: SparkSession) -> None:
    """Zip a source checkout and ship it to the executors. No-op for a zip already distributed with ``--py-files``."""
    package_dir = Path(touchline.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder, _, file_name = (
        f"{new_scratch_path(spark, package_dir.name)}.zip".rpartition("/")
    )
    Folder(spark, folder).create_bytes(file_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{file_name}")
