"""Queries on the API responses and topic messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import format_iso
from skyledger.operators import messages, responses
from skyledger.schemas import (
    API_RESPONSES_SCHEMA,
    DEAD_LETTERS_SCHEMA,
    OBSERVATION_SCHEMA,
    PARTITION_OFFSET_SCHEMA,
)
from skyledger.sources import response_files
from skyledger.sources.dataset import read_table_parallel
from skyledger.sources.landing import LandingZone
from skyledger.sources.topics import FolderTopic
from skyledger.workspace import new_scratch_path


def _read_decoded_messages(
    spark: SparkSession, data_dir: str, naive_tz: str = "UTC"
) -> DataFrame:
    return messages.decode_messages(
        read_table_parallel(spark, data_dir, "topic_messages"), naive_tz
    )


def _land_and_scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_path = new_scratch_path(spark, "responses")
    response_files.land_responses(
        read_table_parallel(spark, data_dir, "api_responses"), landing_path
    )
    return response_files.scan_responses(spark, landing_path)


def scan_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON Lines to simulate poller output, then read the files back."""
    return _land_and_scan_responses(spark, data_dir).select(*API_RESPONSES_SCHEMA.names)


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the successful responses from their landed files."""
    return responses.flatten_responses(_land_and_scan_responses(spark, data_dir))


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that produced an observation, including the full body."""
    return responses.get_successful_responses(
        read_table_parallel(spark, data_dir, "api_responses")
    ).select(*API_RESPONSES_SCHEMA.names)


def failed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that produced no observation, with the failure reason."""
    return responses.failed_responses(
        read_table_parallel(spark, data_dir, "api_responses")
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table to a topic and return each payload with its decoded fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.publish_messages(
        messages.encode_messages(read_table_parallel(spark, data_dir, "raw_weather"))
    )
    decoded_df = messages.decode_messages(topic.read_messages())
    return decoded_df.select(
        F.col("raw_text").alias("value"), *OBSERVATION_SCHEMA.names
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw text, JSON keys and parsed fields for inspection."""
    return _read_decoded_messages(spark, data_dir).select(
        *PARTITION_OFFSET_SCHEMA.names,
        "raw_text",
        "is_object",
        "key_names",
        *OBSERVATION_SCHEMA.names
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter table from the messages that the loader rejects."""
    dead_letter_table = LandingZone.at(
        spark, new_scratch_path(spark, "rejects")
    ).dead_letters
    dead_letter_table.append(
        messages.get_rejected_messages(_read_decoded_messages(spark, data_dir)), "topic"
    )
    return dead_letter_table.read().select(*DEAD_LETTERS_SCHEMA.names)


def missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a temperature but are missing other expected keys."""
    return messages.find_incomplete_records(_read_decoded_messages(spark, data_dir))


def enforce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast records that have a temperature to the table schema, and list the fields that failed to cast."""
    records_df = messages.require_temperature(_read_decoded_messages(spark, data_dir))
    return records_df.select(
        *PARTITION_OFFSET_SCHEMA.names, *OBSERVATION_SCHEMA.names, "failed_fields"
    )


def parse_local_timestamps(
    spark: SparkSession, data_dir: str, producer_tz: str = "Europe/Berlin"
) -> DataFrame:
    """Parse the timestamps of accepted messages, interpreting naive values in the producer's time zone."""
    return messages.get_accepted_messages(
        _read_decoded_messages(spark, data_dir, producer_tz)
    ).select(
        *PARTITION_OFFSET_SCHEMA.names,
        "api_timestamp",
        "ingestion_timestamp",
        format_iso(F.col("api_timestamp")).alias("api_iso")
    )
