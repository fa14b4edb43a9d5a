"""DataFrame helpers for passing input columns through a transformation and joining results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.workspace import new_scratch_path, write_table


def _passthrough_names(table: DataFrame) -> list[str]:
    return [f"_carried_{position}" for position in range(len(table.columns))]


def select_with_passthrough(table: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Select ``working_cols`` alongside the columns of ``table``, which are renamed by position to avoid collisions."""
    return table.select("*", *working_cols.values()).toDF(
        *_passthrough_names(table), *working_cols
    )


def restore(df: DataFrame, table: DataFrame, /, **new_cols: Column) -> DataFrame:
    """Undo ``select_with_passthrough`` and add ``new_cols``, replacing same-named columns as ``withColumns`` does."""
    names = [
        name.lower() if name.lower() in new_cols else name for name in table.columns
    ]
    restored_cols = [
        new_cols.pop(name, F.col(alias))
        for name, alias in zip(names, _passthrough_names(table))
    ]
    # Rename after the select, since an alias in the same select could be confused with a working column.
    return df.select(*restored_cols, *new_cols.values()).toDF(*names, *new_cols)


def write_and_reload(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and reload it. Unlike a checkpoint, this allows compression and pruning."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def is_sampled(hash_col: Column, fraction: Column | float) -> Column:
    """Return true for roughly ``fraction`` of 64-bit hash values, to downsample rows before a task collects them."""
    return hash_col / 2.0**64 + 0.5 <= fraction


def document_key(*extra_cols: str) -> Column:
    """Build a non-null row key from the id, text hash and ``extra_cols``. Tolerates null and duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"), *extra_cols)


def replicate_documents(
    documents: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Repeat the document for each ``key`` in ``copy_counts`` the number of times given by ``copies``.

    Duplicate rows are dropped map-side before the shuffle, and the join reuses that shuffle.
    """
    deduplicated = select_with_passthrough(documents, key=key).dropDuplicates(["key"])
    selected = deduplicated.join(
        copy_counts.filter(F.col("copies") > 0).hint("merge"), "key"
    )
    return restore(
        selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))),
        documents,
    )
