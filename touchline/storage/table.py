"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a concurrent read or a failed job can expose a partial
table. Here every write goes to a new directory and becomes visible only once a manifest lists it::

    <table>/data/write_id=<id>/<partition folders>/*.parquet
    <table>/manifests/0000000007.json

Readers use the latest manifest. Unchanged files are referenced by the new manifest rather than
copied. A table supports one writer at a time; a commit based on a stale version fails.
"""

import json
import time
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import ColumnTypes, cast_to_schema, to_ddl, create_empty_df
from touchline.storage.folder import Folder
from touchline.storage.scratch import DENSE_PARQUET

Partition = Mapping[str, Any]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_PATH_EXPR = "concat('write_id=', substring_index(_metadata.file_path, '/write_id=', -1)) AS _file"


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name, schema, business key and partition columns.

    Files use high compression except for lookup tables (``looked_up``), as Spark chooses broadcast joins by file size.
    """

    layer: str
    name: str
    columns: ColumnTypes
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    looked_up: bool = False


@dataclass(frozen=True)
class Part:
    """The data files that one write added to one partition, visible from table version ``since``.

    If a merge has replaced some of the files, ``files`` lists those that remain. Rows that a merge copied
    unchanged into new files keep their original ``since``.
    """

    folder: str
    partition: Partition
    rows: int
    since: int = 0
    files: Sequence[str] | None = None

    @property
    def paths(self) -> list[str]:
        """The paths to read, relative to the table's data directory."""
        return (
            [self.folder]
            if self.files is None
            else [f"{self.folder}/{name}" for name in self.files]
        )

    def lies_in(self, partitions: Sequence[Partition]) -> bool:
        """Return whether this part matches any of the given full or partial partition specs."""
        return any(
            partition_spec.items() <= self.partition.items()
            for partition_spec in partitions
        )


@dataclass(frozen=True)
class Manifest:
    """A committed table snapshot. ``notes`` holds metadata that must be committed atomically with the data."""

    version: int = 0
    parts: Sequence[Part] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)
    published_at: float = 0.0


WHOLE_TABLE: Sequence[Partition] = ({},)


class Table:
    """A versioned Parquet table. Reading it before the first write returns an empty DataFrame."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.data = Folder(spark, f"{path}/data")
        self.manifests = Folder(spark, f"{path}/manifests")
        self._last_seen = 0
        # Cache file listings: data files are immutable, and listing more than a few paths triggers a Spark job.
        self._listed = lru_cache(maxsize=8)(self._list)

    def manifest(self) -> Manifest:
        """Return the latest manifest. After the initial directory listing, only newer versions are probed."""
        version = self._last_seen
        if not self.manifests.has(_manifest_name(version)):
            version = int(
                (self.manifests.last_name("*.json") or "0").removesuffix(".json")
            )
        while self.manifests.has(_manifest_name(version + 1)):
            version += 1
        self._last_seen = version
        return self.stored_manifest(_manifest_name(version)) if version else Manifest()

    def stored_manifest(self, name: str) -> Manifest:
        """Load a manifest from the named JSON file."""
        payload = json.loads(self.manifests.read_text(name))
        return Manifest(
            **payload | {"parts": [Part(**part) for part in payload["parts"]]}
        )

    def read(self, partitions: Sequence[Partition] = WHOLE_TABLE) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_parts(
            [part for part in self.manifest().parts if part.lies_in(partitions)]
        )

    def read_parts(self, parts: Sequence[Part], with_file: bool = False) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        return self.scan([path for part in parts for path in part.paths], with_file)

    def scan(self, paths: Collection[str], with_file: bool = False) -> DataFrame:
        """Read paths under the data directory, optionally adding each row's source path as ``_file``."""
        if not paths:
            return create_empty_df(
                self.spark,
                {**self.spec.columns, **({"_file": "string"} if with_file else {})},
            )
        return self._listed(tuple(paths)).selectExpr(
            *self.spec.columns, *([_FILE_PATH_EXPR] if with_file else [])
        )

    def _list(self, paths: tuple[str, ...]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.spec.columns)).option(
            "basePath", self.data.path
        )
        return reader.parquet(*(f"{self.data.path}/{path}" for path in paths))

    def row_count(self, **partition: Any) -> int:
        """Return the row count recorded in the manifest, optionally filtered by partition values."""
        return sum(
            part.rows for part in self.manifest().parts if part.lies_in([partition])
        )

    def overwrite(self, df: DataFrame, **notes: Any) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return self.write(df, replacing=WHOLE_TABLE, notes=notes)

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append to the table and return the number of rows written."""
        return self.write(df, notes=notes)

    def write(
        self,
        df: DataFrame,
        replacing: Sequence[Partition] = (),
        notes: Mapping[str, Any] | None = None,
        base: Manifest | None = None,
    ) -> int:
        """Atomically add rows and drop the ``replacing`` partitions. Return the number of rows written.

        ``base`` is the snapshot that ``df`` was derived from. The write fails if that snapshot is stale.
        """
        base = base or self.manifest()
        parts = self.prepare(df)
        self.publish(base, parts, replacing, notes)
        return sum(part.rows for part in parts)

    def drop_partition(self, **partition: Any) -> int:
        """Drop matching partitions as a metadata-only operation and return the number of rows deleted."""
        base = self.manifest()
        deleted_count = sum(
            part.rows for part in base.parts if part.lies_in([partition])
        )
        if deleted_count:
            self.publish(base, replacing=[partition])
        return deleted_count

    def without_files(self, base: Manifest, files: Collection[str]) -> Manifest:
        """Return a snapshot excluding the given files, to use as the base of the write that replaces them."""
        removed_by_folder = defaultdict(dict)
        for file_path, row_count in (
            self.scan(files, with_file=True).groupBy("_file").count().collect()
        ):
            folder, _, name = file_path.rpartition("/")
            removed_by_folder[folder][name] = row_count

        def exclude_files(part: Part, removed_counts: Mapping[str, int]) -> Part:
            remaining = [
                name
                for name in part.files or self.data.names(part.folder)
                if name not in removed_counts
            ]
            return replace(
                part, rows=part.rows - sum(removed_counts.values()), files=remaining
            )

        parts = [
            (
                exclude_files(part, removed_by_folder[part.folder])
                if part.folder in removed_by_folder
                else part
            )
            for part in base.parts
        ]
        return replace(base, parts=[part for part in parts if part.rows])

    def prepare(self, df: DataFrame) -> list[Part]:
        """Write uncommitted data files and return a part, with its row count, for each non-empty partition."""
        folder = self.data.new_name("write_id=w")
        partition_by = list(self.spec.partition_by)
        writer = cast_to_schema(df, self.spec.columns).write.options(
            **{} if self.spec.looked_up else DENSE_PARQUET
        )
        writer.parquet(f"{self.data.path}/{folder}", partitionBy=partition_by or None)
        parts = []
        for *values, row_count in (
            self.scan([folder]).groupBy(*partition_by).count().collect()
        ):
            partition = dict(zip(partition_by, values))
            partition_dirs = [
                f"{column}={_format_partition_value(value)}"
                for column, value in partition.items()
            ]
            parts.append(
                Part("/".join([folder, *partition_dirs]), partition, row_count)
            )
        return [part for part in parts if part.rows]

    def publish(
        self,
        base: Manifest,
        parts: Sequence[Part] = (),
        replacing: Sequence[Partition] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit prepared parts as the next version after ``base``."""
        version = base.version + 1
        # A file name collision alone would not catch a stale writer once old manifests have been cleaned up.
        if self.manifest().version != base.version:
            raise FileExistsError(
                f"{self.manifests.path}/{_manifest_name(version)} was written by another job"
            )
        retained_parts = [part for part in base.parts if not part.lies_in(replacing)]
        added_parts = [replace(part, since=part.since or version) for part in parts]
        manifest = Manifest(
            version,
            [*retained_parts, *added_parts],
            {**base.notes, **(notes or {})},
            time.time(),
        )
        self.manifests.create_text(
            _manifest_name(version), json.dumps(asdict(manifest))
        )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _format_partition_value(value: Any) -> str:
    """Format a value as Spark does in partition paths. Assumes numbers, booleans or strings that need no escaping."""
    if value is None:
        return _NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)
