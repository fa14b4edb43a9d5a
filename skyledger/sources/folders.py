"""Directory operations on any file system supported by the Hadoop FileSystem API.

Output is written to a staging directory and renamed into place when it is complete, so readers never
see a partial write. Spark's readers ignore the ``_staged-*`` directories of unfinished writes and the
``_replaced-*`` backups of previous output. Nothing is deleted here; cleanup is left to a retention policy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/") or "/"
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = unqualified_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._hadoop_path = self._file_system.makeQualified(unqualified_path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path.rstrip('/')}/{name}")

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Folder) and self._hadoop_path.equals(
            other._hadoop_path
        )

    def parent(self) -> "Folder":
        return Folder(self._spark, self._hadoop_path.getParent().toString())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def create(self) -> None:
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark's readers."""
        if not self.exists():
            return []
        # Fetch all paths as one string, like {a/x,a/y}, because a JVM round trip per name is slow.
        apache = self._spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        if not paths:
            return []
        prefix = f"{paths[0].getParent().toString()}/"
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        names = listing.removeprefix(prefix).split(f",{prefix}")
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_in_bytes(self) -> int:
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def new_staging_folder(self) -> "Folder":
        """Return a handle to a unique staging subdirectory that readers ignore."""
        return self / f"_staged-{uuid.uuid4().hex}"

    def rename_to(self, target: "Folder") -> None:
        # Hadoop would nest this directory inside an existing target, duplicating another writer's data.
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def replace_with(self, staging_dir: "Folder") -> None:
        """Replace this directory with ``staging_dir``, backing up any existing data to a ``_replaced-*`` sibling."""
        if self.exists():
            backup_dir = self.parent() / f"_replaced-{uuid.uuid4().hex}"
            backup_dir.create()
            self.rename_to(backup_dir / self._hadoop_path.getName())
        staging_dir.rename_to(self)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the write succeeds.

    A target with subdirectories did not come from such a write, so it is rejected as a likely mistyped path.
    """
    target = Folder(spark, path)
    non_part_entries = (
        target / name for name in target.names() if not name.startswith("part-")
    )
    if target.is_file() or not all(entry.is_file() for entry in non_part_entries):
        raise FileExistsError(f"{path} holds something other than earlier output")
    staging_dir = target.parent().new_staging_folder()
    yield staging_dir.path
    target.replace_with(staging_dir)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
