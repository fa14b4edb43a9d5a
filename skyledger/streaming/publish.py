"""Producer that publishes landed API responses to the topic as flat JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.messages import encode_messages
from skyledger.operators.responses import (
    validate_responses,
    failed_responses,
    flatten_responses,
)
from skyledger.operators.scaling.partitioning import spread
from skyledger.schemas import FAILED_RESPONSES_SCHEMA
from skyledger.sources.tables import AppendTable
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import Progress, write_loads
from skyledger.workspace import cached


def failure_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of polls that produced no observation."""
    return AppendTable(spark, path, FAILED_RESPONSES_SCHEMA)


def stream_publish(
    responses: DataFrame, topic: Topic, failures: AppendTable, progress: Progress
) -> StreamingQuery:
    """Publish one message per successful response, and record each failed response with its failure reason."""

    def publish_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(validate_responses(spread(batch_df)).drop("body")) as validated_df:
            topic.publish_messages(
                encode_messages(flatten_responses(validated_df)), load_id
            )
            if not (failed_df := failed_responses(validated_df)).isEmpty():
                failures.append(failed_df.hint("rebalance"), load_id)

    return write_loads(responses, publish_batch, progress)
