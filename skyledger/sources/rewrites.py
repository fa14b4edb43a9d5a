"""Copy-on-write updates for append-only tables, rewriting only the loads that contain affected rows."""

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import STRING, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.tables import AppendTable
from skyledger.workspace import materialize


def rewrite_loads(
    table: AppendTable,
    job_name: str,
    filter_affected: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame, str], DataFrame],
) -> None:
    """Replace the loads containing rows matched by ``filter_affected`` with a single new load.

    ``transform`` receives all rows of those loads and the new load id. The plan is persisted first, so rerunning
    ``job_name`` resumes an interrupted rewrite under the same id; other jobs are rejected until it completes.
    The old files are archived in a ``_replaced-*`` folder, and their load ids stay reserved.
    Readers miss these rows during the folder swap, and streaming readers see the new load as new rows.
    """
    spark = table.spark
    root = Folder(table.spark, table.path)
    staging_folder = root / "_rewriting"
    plan_table = AppendTable(
        spark, (staging_folder / "plan").path, build_schema(_folder=STRING)
    )
    if not plan_table.loads():
        with_folder_df = table.read().withColumn(
            "_folder", F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        )
        affected_folders_df = materialize(
            filter_affected(with_folder_df).select("_folder").distinct()
        )
        if affected_folders_df.isEmpty():
            return
        if any(name.endswith(".parquet") for name in root.names()):
            raise ValueError(
                f"{table.path} holds files outside of loads; append them to a new table first"
            )
        plan_table.append(affected_folders_df, f"{job_name}-{uuid.uuid4().hex}")
    [load_id] = plan_table.loads()
    if (pending_job := load_id.rpartition("-")[0]) != job_name:
        raise RuntimeError(
            f"{table.path} is half rewritten by {pending_job}; run that again first"
        )

    if not table.has(load_id):
        paths = sorted(unquote(path) for (path,) in plan_table.read().collect())
        if not (staging_folder / load_id).exists():
            schema = _with_undeclared_columns(
                table.schema, spark.read.parquet(*paths, mergeSchema=True).schema
            )
            rewritten_df = transform(spark.read.schema(schema).parquet(*paths), load_id)
            AppendTable(spark, staging_folder.path, schema, table.audit).append(
                rewritten_df, load_id
            )
        for index, path in enumerate(paths):
            load_folder = Folder(spark, path)
            archive_folder = staging_folder / f"old-{index}"
            if not archive_folder.exists():
                load_folder.rename_to(archive_folder)
            load_folder.create()
        (staging_folder / load_id).rename_to(root / load_id)
    staging_folder.rename_to(root / f"_replaced-{uuid.uuid4().hex}")
    table.refresh()


def _with_undeclared_columns(
    declared_schema: StructType, stored_schema: StructType
) -> StructType:
    """Extend the declared schema with extra stored columns (e.g. from schema evolution) so a rewrite preserves them."""
    return build_schema(
        declared_schema,
        StructType(
            [
                field
                for field in stored_schema
                if field.name not in declared_schema.names
            ]
        ),
    )
