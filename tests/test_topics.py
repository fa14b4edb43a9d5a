"""Test folder topics end to end and the options passed to the Kafka connector. No broker is required."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import BinaryType

from skyledger.schemas import INT, LONG, TIMESTAMP, TOPIC_MESSAGES_SCHEMA, build_schema
from skyledger.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.support import (
    NOON,
    create_df,
    message,
    collect_rows,
    create_topic_df,
    collect_values,
)


def test_folder_topic_assigns_unique_offsets_and_is_idempotent_per_load_id(
    spark, tmp_path
):
    topic = open_topic(spark, str(tmp_path))
    for load_id in ("a", "b", "b"):
        topic.publish_messages(
            create_topic_df(spark, [load_id.encode()] * 6).repartition(2), load_id
        )
    messages = collect_values(
        topic.read_messages(), "topic_partition", "topic_offset", "value"
    )
    assert (
        len({(partition, offset) for partition, offset, _ in messages})
        == len(messages)
        == 12
    )
    assert messages == sorted(messages, key=lambda row: (row[0], row[2]))


@pytest.mark.parametrize(
    "read", [FolderTopic.read_messages, FolderTopic.subscribe_messages]
)
def test_reading_missing_topic_raises_without_creating_it(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(FolderTopic(spark, str(tmp_path / "mistyped")))
    assert list(tmp_path.iterdir()) == []


def test_open_topic_parses_brokers_and_topic_from_uri(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/feed", 3) == KafkaTopic(
        spark, "one:9092,two:9092", "feed", 3
    )
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")


def test_kafka_writes_with_acks_all_and_reads_from_earliest_offset(spark):
    topic = open_topic(spark, "kafka://one:9092/feed?kafka.security.protocol=SSL")
    common_options = {
        "kafka.bootstrap.servers": "one:9092",
        "kafka.security.protocol": "SSL",
    }
    assert (
        topic.writer_options().items()
        >= (common_options | {"topic": "feed", "kafka.acks": "all"}).items()
    )
    read_options = {
        "subscribe": "feed",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert (
        topic.reader_options(batch_size=10).items()
        >= (common_options | read_options).items()
    )


def test_kafka_partitions_without_saved_offset_start_at_earliest(spark):
    options = KafkaTopic(spark, "one:9092", "feed", partitions=3).reader_options(
        start={1: 2**40}
    )
    assert json.loads(options["startingOffsets"]) == {
        "feed": {"0": -2, "1": 2**40, "2": -2}
    }
    with pytest.raises(ValueError, match="number of partitions"):
        KafkaTopic(spark, "one:9092", "feed").reader_options(start={1: 5})


def test_kafka_records_are_mapped_to_topic_messages_schema(spark):
    schema = build_schema(
        value=BinaryType(), partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    records_df = create_df(
        spark, [{"value": b"x", "partition": 2, "offset": 7, "timestamp": NOON}], schema
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema == TOPIC_MESSAGES_SCHEMA
    assert collect_rows(messages_df) == [message(7, b"x", NOON, 2)]
