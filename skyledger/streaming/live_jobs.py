"""Registry of streaming jobs that maintain result tables, with a common interface for running them by name."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.streaming import (
    aggregates,
    alerts,
    closed_hours,
    delivery,
    rollups,
    sessions,
)
from skyledger.streaming.runner import BacklogJob, Progress, await_queries

# Available input streams.
RESPONSES = "api_responses"
MESSAGES = "topic_messages"
RAW = "raw_weather"


class Output(Protocol):
    """The table or tables that a job maintains."""

    def read(self) -> DataFrame:
        """Return the current contents of the job's main output."""


@dataclass(frozen=True)
class LiveJob:
    """A streaming job's ``start`` function, ``output`` factory and ``inputs`` (stream names)."""

    start: Callable[..., StreamingQuery | BacklogJob]
    output: Callable[[SparkSession, str], Output]
    inputs: Sequence[str]

    def run(
        self, streams: Sequence[DataFrame], target: str, progress: Progress
    ) -> Output:
        """Run the job on one stream per input until it has drained them, is stopped or fails."""
        output = self.output(streams[0].sparkSession, target)
        await_queries(self.start(*streams, output, progress))
        return output


LIVE_JOBS = {
    "hourly-trend": LiveJob(
        aggregates.stream_hourly_trend, aggregates.hourly_table, [MESSAGES]
    ),
    "new-measurements": LiveJob(
        aggregates.stream_new_measurements, aggregates.readings_table, [MESSAGES]
    ),
    "current-conditions": LiveJob(
        aggregates.stream_current_conditions, aggregates.conditions_table, [MESSAGES]
    ),
    "reject-rates": LiveJob(
        aggregates.stream_reject_rates, aggregates.reject_rate_table, [MESSAGES]
    ),
    "wind-alerts": LiveJob(
        alerts.stream_wind_alerts, alerts.AlertTables.at, [MESSAGES]
    ),
    "delivery-check": LiveJob(
        delivery.stream_delivery_check,
        delivery.DeliveryTables.at,
        [RESPONSES, MESSAGES],
    ),
    "city-ranking": LiveJob(
        aggregates.stream_city_ranking, aggregates.leaderboard_table, [RAW]
    ),
    "closed-hours": LiveJob(
        closed_hours.stream_closed_hours, closed_hours.ClosedHourTables.at, [RAW]
    ),
    "feed-sessions": LiveJob(
        sessions.stream_feed_sessions, sessions.session_table, [RAW]
    ),
    "rollups": LiveJob(rollups.stream_rollups, rollups.Rollups.at, [RAW]),
}
