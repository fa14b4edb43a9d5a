"""Kafka and file-backed topics. Both return rows with ``TOPIC_MESSAGES_SCHEMA``."""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import TOPIC_MESSAGES_SCHEMA
from skyledger.sources.file_streams import stream_files
from skyledger.sources.folders import Folder
from skyledger.sources.tables import AppendTable

# Starting offset per partition. Omitted partitions are read from the earliest offset.
PartitionOffsets = Mapping[int, int]

# Producer settings that prevent message loss when a broker fails or restarts.
RELIABLE_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.request.timeout.ms": "45000",
    "kafka.metadata.max.age.ms": "300000",
}

MESSAGES_PER_TASK = 500_000

_EARLIEST_OFFSET = -2

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


class Topic(Protocol):
    """Interface for publishing to and reading from a topic."""

    def publish_messages(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Publish each row's ``value`` as an unkeyed message."""

    def subscribe_messages(
        self, batch_size: int | None = None, start: PartitionOffsets | None = None
    ) -> DataFrame:
        """Stream from the ``start`` offsets (default: earliest) in micro-batches of about ``batch_size`` messages."""

    def read_messages(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for dumps and for running without a broker.

    Concurrent publishers are not supported. Offsets increase within a partition but are not contiguous,
    and publishing is idempotent per load id. Micro-batches consist of whole files, so
    ``messages_per_file`` is used to convert a batch size into a file count.
    """

    spark: SparkSession
    path: str
    messages_per_file: int = MESSAGES_PER_TASK

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Return the topic at ``path``, creating an empty one if it does not exist."""
        Folder(spark, path).create()
        return cls(spark, path)

    def publish_messages(self, messages: DataFrame, load_id: str | None = None) -> None:
        table = AppendTable(self.spark, self.path, TOPIC_MESSAGES_SCHEMA)
        base_offset = self._take_load_number(table) << _ROW_NUMBER_BITS
        metadata_columns = {
            "topic_partition": F.spark_partition_id(),
            "topic_offset": F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
            + base_offset,
            "broker_timestamp": F.current_timestamp(),
        }
        table.append(messages.withColumns(metadata_columns), load_id)

    def subscribe_messages(
        self, batch_size: int | None = None, start: PartitionOffsets | None = None
    ) -> DataFrame:
        files_per_batch = batch_size and math.ceil(batch_size / self.messages_per_file)
        messages = stream_files(
            self.spark, self.path, TOPIC_MESSAGES_SCHEMA, files_per_batch
        )
        if not start:
            return messages
        start_offsets = F.create_map(
            *(F.lit(value).cast("long") for pair in start.items() for value in pair)
        )
        start_offset = F.try_element_at(start_offsets, F.col("topic_partition"))
        return messages.filter(
            start_offset.isNull() | (F.col("topic_offset") >= start_offset)
        )

    def read_messages(self) -> DataFrame:
        return self.spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def _take_load_number(self, table: AppendTable) -> int:
        """Allocate the next load number by renaming an empty counter folder, which avoids listing earlier loads."""
        counter_folder = Folder(self.spark, self.path) / "_next_load"
        if not counter_folder.names():
            (counter_folder / str(len(table.loads()))).create()
        load_number = int(counter_folder.names()[0])
        (counter_folder / str(load_number)).rename_to(
            counter_folder / str(load_number + 1)
        )
        return load_number


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, e.g. for authentication. ``partitions`` is the partition count,
    needed only to start from saved offsets because the connector requires an offset for every partition.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def writer_options(self) -> dict[str, str]:
        connection_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        return {**connection_options, **RELIABLE_PRODUCER_OPTIONS, **self.options}

    def reader_options(
        self, batch_size: int | None = None, start: PartitionOffsets | None = None
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(start) if start else "earliest",
            "maxOffsetsPerTrigger": str(
                batch_size
                or self.spark.sparkContext.defaultParallelism * MESSAGES_PER_TASK
            ),
            # Without this, each Kafka partition maps to one task, even when partitions are few or skewed.
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
            **self.options,
        }

    def publish_messages(self, messages: DataFrame, load_id: str | None = None) -> None:
        messages.select("value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def subscribe_messages(
        self, batch_size: int | None = None, start: PartitionOffsets | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(batch_size, start)
        )
        return from_kafka_records(reader.load())

    def read_messages(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def _starting_offsets(self, start: PartitionOffsets) -> str:
        if self.partitions is None:
            raise ValueError(
                "starting from saved positions needs the topic's number of partitions"
            )
        offsets = {
            partition: start.get(partition, _EARLIEST_OFFSET)
            for partition in range(self.partitions)
        }
        return json.dumps({self.name: offsets})


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match ``TOPIC_MESSAGES_SCHEMA``."""
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_timestamp"),
        "value",
    )


def open_topic(spark: SparkSession, uri: str, partitions: int | None = None) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name[?option=value&...]``, otherwise a folder topic."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    parsed_uri = urlsplit(uri)
    topic_name = parsed_uri.path.removeprefix("/")
    if not parsed_uri.netloc or not topic_name:
        raise ValueError("a Kafka address looks like kafka://host:port/name")
    return KafkaTopic(
        spark,
        parsed_uri.netloc,
        topic_name,
        partitions,
        dict(parse_qsl(parsed_uri.query)),
    )
