"""Build the five views from partial aggregates, so that dashboards avoid scanning the landing table.

Each batch of raw rows appends its partial aggregates, which the views merge on read.
There is no streaming state or watermark: a late row adds another partial aggregate for its hour.
The sums are exact, so the views match those over the landing table regardless of batch boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import views
from skyledger.operators.subtotals import (
    HOURLY_PARTIALS_SCHEMA,
    aggregate_city_partials,
    build_city_views,
    aggregate_hourly_partials,
    build_hourly_views,
    merge_partials,
)
from skyledger.schemas import LONG, STRING, build_schema
from skyledger.sources.tables import AppendTable
from skyledger.streaming.runner import Progress, write_loads

CONDITION_SUBTOTALS = build_schema(
    **dict.fromkeys(views.CITY_CONDITION_KEYS, STRING), occurrence_count=LONG
)


@dataclass(frozen=True)
class Rollups:
    """Partial aggregates for each load, grouped by (city, hour) and by (city, condition)."""

    hours: AppendTable
    conditions: AppendTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Rollups":
        return cls(
            hours=AppendTable(spark, f"{root}/hours", HOURLY_PARTIALS_SCHEMA),
            conditions=AppendTable(spark, f"{root}/conditions", CONDITION_SUBTOTALS),
        )

    def add(self, raw: DataFrame, load_id: str) -> None:
        """Append the partial aggregates of ``raw``, unless ``load_id`` is already committed."""
        self.hours.append(aggregate_hourly_partials(raw), load_id)
        self.conditions.append(views.count_conditions(raw), load_id)

    def views(self) -> dict[str, DataFrame]:
        """Return the five views over all committed loads, keyed by name."""
        condition_counts = views.count_conditions(
            self.conditions.read(), F.sum("occurrence_count")
        )
        summary = {
            "weather_condition_summary": views.with_condition_shares(condition_counts)
        }
        partials = self.hours.read()
        hourly_totals = partials.groupBy("city", "hour").agg(*merge_partials())
        return (
            build_hourly_views(hourly_totals)
            | build_city_views(aggregate_city_partials(partials))
            | summary
        )

    def register_views(self) -> None:
        """Register the rollups as temp views, replacing the session's views over the landing table."""
        for name, view in self.views().items():
            view.createOrReplaceTempView(name)

    def read(self) -> DataFrame:
        """Return the city scorecard without changing the session's temp views."""
        return views.city_scorecard(self.hours.spark, self.views())


def stream_rollups(
    raw: DataFrame, rollups: Rollups, progress: Progress
) -> StreamingQuery:
    """Incrementally update ``rollups`` from a stream of raw rows."""
    return write_loads(raw, rollups.add, progress)
