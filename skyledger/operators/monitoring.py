"""Feed health metrics: poll failures, API quota usage, data loss, schema drift and latency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    hour_bucket,
    seconds_between,
)
from skyledger.functions.values import try_decode_utf8
from skyledger.operators.cleaning import clock_shift_hours
from skyledger.operators.json_objects import json_member_types, with_json_object
from skyledger.operators.messages import decode_messages
from skyledger.operators.responses import (
    BAD_PAYLOAD,
    HTTP_ERROR,
    NO_RESPONSE,
    CORRUPT_LINE,
    validate_responses,
)
from skyledger.operators.scaling.order_statistics import exact_percentiles
from skyledger.operators.scaling.reuse import evaluate_once
from skyledger.operators.scaling.runs import find_runs
from skyledger.schemas import OBSERVATION_SCHEMA, build_schema
from skyledger.workspace import materialize

# Rate limit per API key on the free plan, and the HTTP status returned when it is exceeded.
REQUESTS_PER_MINUTE = 60
_TOO_MANY_REQUESTS = 429


def poll_health(responses_df: DataFrame) -> DataFrame:
    """Return the poll success rate and failure counts by type for each city."""
    reason = F.col("reason")
    success_count = F.count_if(reason.isNull())
    return (
        validate_responses(responses_df)
        .groupBy("city")
        .agg(
            F.count("*").alias("polls"),
            success_count.alias("successes"),
            F.count_if(reason == NO_RESPONSE).alias("no_responses"),
            F.count_if(reason.isin(BAD_PAYLOAD, CORRUPT_LINE)).alias("bad_payloads"),
            F.count_if(reason == HTTP_ERROR).alias("http_errors"),
            (success_count * 100.0 / F.count("*")).alias("success_pct"),
            F.max(F.when(reason.isNull(), F.col("fetched_at"))).alias(
                "last_success_at"
            ),
        )
    )


def poll_outages(responses_df: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failed polls per city, with the recovery time of each."""
    is_failed = F.col("reason").isNotNull().alias("failed")
    polls_df = materialize(
        validate_responses(responses_df).select(
            "city", "fetched_at", "response_id", is_failed
        )
    )
    is_outage = F.col("failed") & (F.col("length") >= min_failures)
    return find_runs(
        polls_df,
        ["city"],
        "fetched_at",
        "failed",
        then_by=["response_id"],
        keep=is_outage,
    ).select(
        "city",
        F.col("response_id").alias("first_response_id"),
        F.col("fetched_at").alias("started_at"),
        "ended_at",
        F.col("length").alias("failed_polls"),
        F.col("next_at").alias("recovered_at"),
    )


def api_quota_usage(
    responses_df: DataFrame, limit_per_minute: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return each hour's total and ``throttled`` request counts, and the ``keys_needed`` for its peak minute.

    Responses are deduplicated on city, fetch time, status code and body before counting.
    """
    requests_df = responses_df.select(
        "city", "fetched_at", "status_code", F.xxhash64("body")
    ).distinct()
    per_minute_df = requests_df.groupBy(
        floor_time(F.col("fetched_at"), MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status_code") == _TOO_MANY_REQUESTS).alias("throttled"),
    )
    return per_minute_df.groupBy(hour_bucket(F.col("minute")).alias("hour")).agg(
        F.sum("requests").alias("requests"),
        F.sum("throttled").alias("throttled"),
        F.max("requests").alias("peak_per_minute"),
        F.ceil(F.max("requests") / limit_per_minute).alias("keys_needed"),
    )


def feed_funnel(
    responses_df: DataFrame, messages_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Count records per fetch hour at each stage: ``polled``, ``answered``, ``published``, ``accepted`` and ``stored``.

    A decrease between consecutive stages indicates data loss, and an increase indicates duplication.
    Messages and rows are bucketed by their actual fetch hour, corrected for pollers that wrote local time.
    Those without a parseable fetch time are counted under a null hour.
    """
    valid_count = F.count_if(F.col("reason").isNull())

    def correct_fetch_time(received_col: str) -> Column:
        return add_seconds(
            F.col("ingestion_timestamp"), -clock_shift_hours(received_col) * HOUR
        )

    def count_by_hour(df: DataFrame, fetched_at: Column, **counts: Column) -> DataFrame:
        by_hour = df.groupBy(hour_bucket(fetched_at).alias("hour"))
        return by_hour.agg(*(count.alias(name) for name, count in counts.items()))

    polls_df = count_by_hour(
        validate_responses(responses_df),
        F.col("fetched_at"),
        polled=F.count("*"),
        answered=valid_count,
    )
    decoded_df = decode_messages(messages_df)
    topic_df = count_by_hour(
        decoded_df,
        correct_fetch_time("broker_timestamp"),
        published=F.count("*"),
        accepted=valid_count,
    )
    stored_df = count_by_hour(
        raw_df, correct_fetch_time("processing_timestamp"), stored=F.count("*")
    )
    stages_df = polls_df.unionByName(topic_df, allowMissingColumns=True).unionByName(
        stored_df, allowMissingColumns=True
    )
    return stages_df.groupBy("hour").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in stages_df.columns[1:])
    )


def schema_drift_report(messages_df: DataFrame) -> DataFrame:
    """Count messages per key and JSON type ('absent' for missing keys), with first and last seen times.

    Messages are first aggregated by schema, so only the few distinct schemas need to be exploded.
    """

    def build_aggregates(count: Column, first_col: str, last_col: str) -> list[Column]:
        return [
            count.alias("messages"),
            F.min(first_col).alias("first_seen"),
            F.max(last_col).alias("last_seen"),
        ]

    text_df = evaluate_once(messages_df, text=try_decode_utf8(F.col("value")))
    objects_df = with_json_object(text_df, "text", build_schema(), "object").filter(
        F.col("object").isNotNull()
    )
    schemas_df = objects_df.groupBy(
        json_member_types(F.col("text")).alias("members")
    ).agg(*build_aggregates(F.count("*"), "broker_timestamp", "broker_timestamp"))
    members = F.col("members")
    reversed_keys = F.col("names")
    deduplicated_members = F.filter(
        members,
        lambda member, index: F.array_position(reversed_keys, member["key_name"])
        == F.size(reversed_keys) - index,
    )
    absent_members = F.transform(
        F.array_except(F.lit(OBSERVATION_SCHEMA.names), reversed_keys),
        lambda name: F.struct(
            name.alias("key_name"), F.lit("absent").alias("json_type")
        ),
    )
    return (
        evaluate_once(schemas_df, names=F.reverse("members.key_name"))
        .select(
            "messages",
            "first_seen",
            "last_seen",
            F.inline(F.concat(deduplicated_members, absent_members)),
        )
        .groupBy(
            "key_name",
            "json_type",
            F.col("key_name").isin(OBSERVATION_SCHEMA.names).alias("expected"),
        )
        .agg(*build_aggregates(F.sum("messages"), "first_seen", "last_seen"))
    )


def ingest_latency(raw_df: DataFrame) -> DataFrame:
    """Compute exact latency percentiles in seconds per city and stage.

    'fetch' is measurement to fetch, 'transit' is fetch to validation, and 'total' is end to end.
    """
    measured_at, fetched_at, validated_at = map(
        F.col, ("api_timestamp", "ingestion_timestamp", "processing_timestamp")
    )
    stages = {
        "fetch": (measured_at, fetched_at),
        "transit": (fetched_at, validated_at),
        "total": (measured_at, validated_at),
    }
    latencies_df = raw_df.select(
        "city",
        *(seconds_between(*bounds).alias(stage) for stage, bounds in stages.items())
    )
    return exact_percentiles(
        latencies_df.unpivot("city", list(stages), "stage", "seconds"),
        ["city", "stage"],
        "seconds",
        {"p50_seconds": 0.5, "p95_seconds": 0.95, "max_seconds": 1.0},
        F.count("*").alias("readings"),
        F.count_if(F.col("seconds") < 0).alias("negative_count"),
    )
