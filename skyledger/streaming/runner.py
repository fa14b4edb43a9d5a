"""Helpers for running streaming queries that can be safely stopped, restarted and replayed."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import SMALL_PARTITION_SETTINGS, default_settings

_log = logging.getLogger(__name__)

_QUERY_ID = "sql.streaming.queryId"

# With dynamic allocation, the cluster may have only a few cores when a query first starts.
_LEAST_ELASTIC_PARTITIONS = 200

# RocksDB lets state exceed memory, and changelog checkpointing saves only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    A query resumes from the checkpoint in ``folder`` if one exists. With ``drain`` it processes all
    available input, including the last partial batch, and stops. Otherwise it triggers every
    ``interval_seconds`` until it is stopped.
    """

    folder: str
    drain: bool = False
    interval_seconds: float = 60

    def below(self, name: str) -> "Progress":
        """Return a copy with the same trigger settings that checkpoints to the subdirectory ``name``."""
        return Progress(f"{self.folder}/{name}", self.drain, self.interval_seconds)


def _start(
    spark: SparkSession, writer: DataStreamWriter, progress: Progress
) -> StreamingQuery:
    """Start a query, applying defaults for unset session settings to this query only."""
    trigger = (
        {"availableNow": True}
        if progress.drain
        else {"processingTime": f"{progress.interval_seconds} seconds"}
    )
    # The number of state partitions is fixed at the first start, and adaptive execution can't correct it.
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        _LEAST_ELASTIC_PARTITIONS if is_dynamic else 1,
    )
    shuffle_settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
    with default_settings(
        spark, _STATE_DEFAULTS | SMALL_PARTITION_SETTINGS | shuffle_settings
    ):
        return (
            writer.option("checkpointLocation", progress.folder)
            .trigger(**trigger)
            .start()
        )


def write_loads(
    stream: DataFrame,
    write: Callable[[DataFrame, str], None],
    progress: Progress,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and its load ID, which is stable across replays."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        if query_id is None:
            raise RuntimeError(
                "the batch doesn't know its query; leave PYSPARK_PIN_THREAD on"
            )
        write(batch_df, f"{query_id}-{batch_id}")
        _log.info("%s: batch %d is stored", progress.folder, batch_id)

    return _start(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(write_batch),
        progress,
    )


def write_changes(
    aggregated: DataFrame, write: Callable[[DataFrame, str], bool], progress: Progress
) -> StreamingQuery:
    """Call ``write`` with the updated groups of a streaming aggregation after each micro-batch.

    ``write`` is a table's ``append`` or ``upsert``, which returns False if the load is already committed.
    """

    def write_updates(updates_df: DataFrame, load_id: str) -> None:
        if not write(updates_df, load_id):
            advance_state(updates_df)

    return write_loads(aggregated, write_updates, progress, "update")


class BacklogJob:
    """A job that repeatedly drains its backlog, finalizes results that need all of it, and sleeps until the next run.

    ``await_queries`` drives finalization and subsequent runs. With ``progress.drain`` the job runs only once.
    """

    def __init__(
        self,
        df: DataFrame,
        write: Callable[[DataFrame, str], None],
        finalize: Callable[[], None],
        progress: Progress,
    ):
        self._start = lambda: write_loads(df, write, replace(progress, drain=True))
        self._settle, self._progress = finalize, progress
        self._resting_until = None
        self.query = self._start()

    def awaitTermination(self, timeout: float) -> bool:
        """Drive the job for about ``timeout`` seconds and return whether it has terminated, like a StreamingQuery."""
        if self._resting_until is None:
            if not self.query.awaitTermination(timeout):
                return False
            self._settle()
            self._resting_until = monotonic() + self._progress.interval_seconds
        elif not self._progress.drain:
            sleep(min(max(self._resting_until - monotonic(), 0), timeout))
            if monotonic() >= self._resting_until:
                self.query, self._resting_until = self._start(), None
        return self._progress.drain

    def stop(self) -> None:
        """Stop the current query. Data processed so far is finalized after the next start."""
        self.query.stop()


def advance_state(batch_df: DataFrame) -> None:
    """Replay an already committed batch into a no-op sink, as Spark saves state only when the batch executes."""
    batch_df.write.format("noop").mode("append").save()


def await_queries(*queries: StreamingQuery | BacklogJob) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and propagate its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
