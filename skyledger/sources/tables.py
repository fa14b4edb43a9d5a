"""Parquet tables with atomic, idempotent writes.

Every write is a *load* with an id. Its files are staged in a folder that Spark's readers ignore, then
committed with a single rename. A load whose id already exists is skipped, so a batch retried after a
failure is written once, and streaming and batch jobs can share a table. Like Spark's streaming
checkpoints, this requires a file system with atomic folder renames. Files are never deleted.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import BOOLEAN, LONG, build_schema
from skyledger.sources.folders import Folder

Audit = Callable[[DataFrame], None]

_LOAD_ID_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(\d{{10}})-(snapshot|changes)-({_LOAD_ID_PATTERN})"
)
_DAY_FOLDER_PATTERN = re.compile(r"day-\d{4}-\d\d-\d\d")

# Number of superseded keyed-table versions retained in place for long-running readers.
_SUPERSEDED_IN_PLACE = 64


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(_LOAD_ID_PATTERN, load_id):
        raise ValueError(f"a load id must match {_LOAD_ID_PATTERN}, but is {load_id!r}")
    return load_id


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _publish(
    rows: DataFrame, table_folder: Folder, folder_name: str, audit: Audit | None = None
) -> None:
    staging_folder = table_folder.new_staging_folder()
    # The rename commits the load, so a _SUCCESS marker would only add another small file.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(staging_folder.path)
    if audit:
        audit(
            rows.sparkSession.read.schema(rows.schema).parquet(
                f"{staging_folder.path}/*.parquet"
            )
        )
    staging_folder.rename_to(table_folder / folder_name)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table.

    ``audit`` validates each load's staged rows before they are published and rejects the load by raising.
    If ``catalog_name`` is set, SQL queries in this session see each load as soon as it is committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    audit: Audit | None = None
    catalog_name: str | None = None

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def loads(self) -> list[str]:
        """List the committed load ids. Each day partition appears as a single entry in place of its loads."""
        return self._folder.names()

    def has(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return (self._folder / _validate_load_id(load_id)).exists()

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append ``rows``, matching columns by name. Return False without writing if the load already exists."""
        folder_name = load_id or f"load-{uuid.uuid4().hex}"
        if self.has(folder_name):
            return False
        _publish(
            _cast_to_schema(rows, self.schema), self._folder, folder_name, self.audit
        )
        self.refresh()
        return True

    def refresh(self) -> None:
        """Refresh this session's cached metadata for the table, if it is registered in the catalog."""
        if self.catalog_name:
            self.spark.catalog.refreshTable(self.catalog_name)

    def of_day(self, day: date) -> "AppendTable":
        """Return the partition for loads that fall entirely within ``day``. Load ids are unique per partition."""
        return replace(self, path=f"{self.path}/day-{day.isoformat()}")

    def read(self) -> DataFrame:
        """Read the current contents. Later loads are not visible in the result unless it is refreshed."""
        self._folder.create()
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_day(self, day: date) -> DataFrame:
        """Read the partition for ``day`` plus all unpartitioned loads, without listing files in other partitions."""
        folder_names = [
            name
            for name in self.loads()
            if name == f"day-{day.isoformat()}"
            or not _DAY_FOLDER_PATTERN.fullmatch(name)
        ]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(
            *(f"{self.path}/{name}" for name in folder_names), recursiveFileLookup=True
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by a single load."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{load_id}")


class _Version(NamedTuple):
    number: int
    is_snapshot: bool
    load_id: str
    name: str


def _latest_snapshot_index(versions: list[_Version]) -> int:
    return max(
        (index for index, version in enumerate(versions) if version.is_snapshot),
        default=0,
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Null is a valid key value.

    Upserts write only the changed rows, and reads return the latest row per key. Every
    ``compact_every`` upserts, the changes are compacted into a new snapshot if they are at least as large
    as the previous one, which keeps read and write costs proportional to the data size. Versions older than
    the latest snapshot are no longer read and are eventually archived in ``_superseded``, which keeps them
    out of folder listings. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int | None = 16

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def has(self, load_id: str) -> bool:
        """Return whether the load has been applied."""
        return self._is_among(load_id, self._versions())

    def last_load(self) -> str | None:
        """Return the latest load id, or None if there are no loads."""
        return next((version.load_id for version in reversed(self._versions())), None)

    def upsert(
        self, rows: DataFrame, load_id: str, remove_where: Column | None = None
    ) -> bool:
        """Upsert ``rows``, which must be unique by key. Return False if the load was already applied.

        Rows matching ``remove_where`` are written as tombstones that delete their keys.
        """
        if not self._write(rows, "changes", load_id, remove_where):
            return False
        if self.compact_every and self._is_due_for_compaction():
            self.compact()
        return True

    def remove(self, rows: DataFrame, load_id: str) -> bool:
        """Delete the keys in ``rows``. Return False if the load was already applied."""
        null_columns = {
            name: F.lit(None) for name in self.schema.names if name not in self.keys
        }
        return self.upsert(
            rows.select(*self.keys).withColumns(null_columns),
            load_id,
            remove_where=F.lit(True),
        )

    def replace(self, rows: DataFrame, load_id: str) -> bool:
        """Overwrite the table with ``rows``. Return False if the load was already applied."""
        return self._write(rows, "snapshot", load_id)

    def compact(self) -> None:
        """Compact all changes into a single snapshot."""
        self.replace(self.read(), f"compaction-{uuid.uuid4().hex}")

    def read(self, lasting: Column | None = None) -> DataFrame:
        """Read the current contents. Filters on key columns are pushed down to the file scan.

        The ``lasting`` predicate is also pushed down. Once true for a key, it must be true for all its later versions.
        """
        live_versions = self._live_versions()
        if not live_versions:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        stored_schema = build_schema(self.schema, _version=LONG, _removed=BOOLEAN)
        df = self.spark.read.schema(stored_schema).parquet(
            *(f"{self.path}/{version.name}" for version in live_versions)
        )
        if lasting is not None:
            df = df.filter(lasting)
        if len(live_versions) > 1:
            version_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.row_number().over(version_window)).filter(
                F.col("_age") == 1
            )
        return df.filter(~F.col("_removed")).select(*self.schema.names)

    def _write(
        self,
        rows: DataFrame,
        version_type: str,
        load_id: str,
        remove_where: Column | None = None,
    ) -> bool:
        versions = self._versions()
        if self._is_among(load_id, versions):
            return False
        next_version = versions[-1].number + 1 if versions else 1
        metadata_columns = {
            "_version": F.lit(next_version),
            "_removed": F.lit(remove_where).eqNullSafe(True),
        }
        versioned_df = _cast_to_schema(
            rows.withColumns(metadata_columns),
            build_schema(self.schema, _version=LONG, _removed=BOOLEAN),
        )
        _publish(
            versioned_df, self._folder, f"{next_version:010d}-{version_type}-{load_id}"
        )
        for version in versions[: _latest_snapshot_index(versions)][
            :-_SUPERSEDED_IN_PLACE
        ]:
            self._shelf.create()
            (self._folder / version.name).rename_to(self._shelf / version.load_id)
        return True

    @property
    def _shelf(self) -> Folder:
        return self._folder / "_superseded"

    def _is_among(self, load_id: str, versions: list[_Version]) -> bool:
        return (
            any(version.load_id == load_id for version in versions)
            or (self._shelf / _validate_load_id(load_id)).exists()
        )

    def _versions(self) -> list[_Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            _Version(int(match[1]), match[2] == "snapshot", match[3], match[0])
            for match in matches
        ]

    def _live_versions(self) -> list[_Version]:
        versions = self._versions()
        return versions[_latest_snapshot_index(versions) :]

    def _is_due_for_compaction(self) -> bool:
        base, *changes = self._live_versions()
        is_check_due = changes and len(changes) % self.compact_every == 0
        return bool(is_check_due) and sum(map(self._size, changes)) >= self._size(base)

    def _size(self, version: _Version) -> int:
        return (self._folder / version.name).size_in_bytes()
