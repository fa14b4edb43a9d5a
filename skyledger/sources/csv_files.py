"""CSV exports that round-trip losslessly.

Fields with commas, quotes or line breaks are quoted, and embedded quotes are doubled. Null is an empty
field and an empty string is ``""``. Timestamps are written in UTC, e.g. ``2025-10-21 14:05:00.250000 UTC``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.scaling.limits import cap_rows
from skyledger.sources.folders import replacing

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "timeZone": "UTC",
}

# Timestamp formats: readings need microsecond precision, while hourly timestamps don't.
MICROSECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

# A quoted line break makes a file unsplittable, so files are kept small enough for one task each.
ROWS_PER_FILE = 2_000_000


def export_csv(
    df: DataFrame,
    path: str,
    max_rows: int | None = None,
    timestamp_format: str = MICROSECONDS_FORMAT,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Export ``df`` with ``write_csv``, replacing any previous export only once the new one is complete."""
    with replacing(df.sparkSession, path) as staging_path:
        write_csv(df, staging_path, max_rows, timestamp_format, rows_per_file)


def write_csv(
    df: DataFrame,
    path: str,
    max_rows: int | None,
    timestamp_format: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``df`` to a new directory as sharded CSV with a header in every file."""
    output_df = df if max_rows is None else cap_rows(df, max_rows)
    writer = output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    writer.csv(
        path,
        timestampFormat=timestamp_format,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. The job fails if a file's header or values don't match ``schema``."""
    # The default nullValue would turn empty strings into nulls, so use a sentinel that won't occur in the data.
    null_sentinel = f"null-{uuid.uuid4().hex}"
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        mode="FAILFAST",
        multiLine=True,
        enforceSchema=False,
        nullValue=null_sentinel,
    )


def read_header(spark: SparkSession, path: str) -> str:
    """Return the header line from one of an export's files."""
    return (
        spark.read.text(path)
        .filter(F.col("_metadata.file_block_start") == 0)
        .first()
        .value
    )
