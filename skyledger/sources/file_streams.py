"""Stream Parquet files and replay stored rows through a streaming job."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from skyledger.functions.times import timestamp_literal
from skyledger.sources.folders import Folder

BATCH_BYTES_PER_CORE = 256 * 2**20

# How long a stream tracks processed files. Files older than this, relative to the latest file, are ignored.
FILE_AGE_SETTING = "spark.skyledger.maxFileAge"
_DEFAULT_FILE_AGE = "90d"


def build_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that streams a directory recursively, oldest file first, and picks up new files.

    Each micro-batch is limited to ``files_per_batch`` files if set, or to ``BATCH_BYTES_PER_CORE`` per core.
    """
    byte_limit = {
        "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
        * BATCH_BYTES_PER_CORE
    }
    trigger_limit = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else byte_limit
    )
    max_age = spark.conf.get(FILE_AGE_SETTING, _DEFAULT_FILE_AGE)
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_age, **trigger_limit
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``. It must exist, so a typo isn't mistaken for an idle source."""
    reader = build_file_stream_reader(spark, schema, files_per_batch)
    source = Folder(spark, path)
    if source.is_file():
        # The file source requires a directory or a glob, so wrap a single file name in a glob that matches only it.
        parent, slash, name = source.path.rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")
    return reader.parquet(source.path)


def replay_in_two_batches(
    df: DataFrame, timestamp_col: str, path: str, cutoff: datetime | None = None
) -> Iterator[int]:
    """Write ``df`` unchanged to ``path`` in two batches, yielding the batch number (1, then 2) after each.

    The first batch holds the rows whose ``timestamp_col`` is before ``cutoff`` (default: the approximate median).
    Running a job to completion after each batch replays history in time order, with a restart in between.
    """
    timestamp_micros = F.unix_micros(timestamp_col)
    if cutoff is None:
        cutoff_micros = F.lit(
            df.agg(F.percentile_approx(timestamp_micros, 0.5, 100)).first()[0]
        )
    else:
        cutoff_micros = F.unix_micros(timestamp_literal(cutoff))
    target = Folder(df.sparkSession, path)
    staging_dir = target.new_staging_folder()
    df.withColumn(
        "part", F.when(timestamp_micros < cutoff_micros, 1).otherwise(2)
    ).write.parquet(staging_dir.path, partitionBy="part")
    for batch_number in (1, 2):
        if (staging_dir / f"part={batch_number}").exists():
            (staging_dir / f"part={batch_number}").rename_to(
                target / f"replay-{batch_number}"
            )
        yield batch_number
