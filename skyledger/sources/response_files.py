"""Read and write the API response landing folder: JSON Lines, one record per poll."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import API_RESPONSES_SCHEMA, LANDED_RESPONSES_SCHEMA
from skyledger.sources.file_streams import build_file_stream_reader

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_responses(responses: DataFrame, path: str) -> None:
    """Append ``responses`` to the landing folder without loss of precision."""
    output_df = responses.select(*API_RESPONSES_SCHEMA.names)
    output_df.write.option("timeZone", "UTC").json(
        path, mode="append", timestampFormat=_TIMESTAMP_FORMAT
    )


def scan_responses(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the landing folder as a batch or a stream. Timestamps without an offset are parsed as UTC.

    Corrupt records keep their raw text in ``torn_line`` and are reported as a separate failure type.
    """
    options = {
        "timeZone": "UTC",
        "columnNameOfCorruptRecord": "torn_line",
        "recursiveFileLookup": True,
    }
    if streaming:
        return (
            build_file_stream_reader(spark, LANDED_RESPONSES_SCHEMA, files_per_batch)
            .options(**options)
            .json(path)
        )
    return spark.read.schema(LANDED_RESPONSES_SCHEMA).options(**options).json(path)
