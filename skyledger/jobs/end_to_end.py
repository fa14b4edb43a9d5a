"""End-to-end pipeline from API responses to the topic, landing table, views and exports."""

from pyspark.sql import DataFrame

from skyledger.jobs.exports import export_all
from skyledger.operators.views import register_views
from skyledger.sources.landing import LandingZone
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.ingest import stream_ingest
from skyledger.streaming.publish import failure_table, stream_publish
from skyledger.streaming.runner import Progress, await_queries


def run_end_to_end(
    responses: DataFrame,
    root: str,
    export_root: str,
    topic: Topic | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Publish and ingest new records from the ``responses`` stream, then register the views and export.

    Tables and checkpoints are stored under ``root``, as is the topic unless one is given. A rerun
    resumes from the checkpoints. Returns the manifest from ``export_all``.
    """
    spark = responses.sparkSession
    topic = topic or FolderTopic.create(spark, f"{root}/topic")
    zone = LandingZone.at(spark, root)
    failures = failure_table(spark, f"{root}/failed_responses")
    await_queries(
        stream_publish(
            responses, topic, failures, Progress(f"{root}/progress/publish", drain=True)
        )
    )
    await_queries(
        stream_ingest(
            topic.subscribe_messages(batch_size),
            zone,
            Progress(f"{root}/progress/ingest", drain=True),
        )
    )
    raw_df = zone.raw.read()
    register_views(raw_df)
    return export_all(raw_df, export_root)
