"""Validate nested weather API responses and flatten them into observations, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from skyledger.functions.times import epoch_to_timestamp
from skyledger.functions.values import (
    finite_or_null,
    first_condition,
    nested_field,
    text_field,
    with_default,
)
from skyledger.operators.json_objects import first_entry_text, with_json_object
from skyledger.schemas import (
    DOUBLE,
    FAILED_RESPONSES_SCHEMA,
    LONG,
    OBSERVATION_SCHEMA,
    STRING,
    build_schema,
)

NO_RESPONSE = "no_response"
BAD_PAYLOAD = "bad_payload"
HTTP_ERROR = "http_error"
CORRUPT_LINE = "torn_line"

# Default message for an HTTP error whose body has none.
UNKNOWN_ERROR = "Unknown error"

_HTTP_OK = 200

# Only the body fields we use. ``weather`` stays a variant so that one mistyped entry doesn't invalidate the others.
_BODY_SCHEMA = build_schema(
    main=build_schema(temp=DOUBLE, humidity=LONG),
    weather=VariantType(),
    wind=build_schema(speed=DOUBLE),
    dt=DOUBLE,
    message=STRING,
)


def _corrupt_line_column(responses: DataFrame) -> Column:
    """Return the corrupt-line column, or null if absent. Only responses read from landing files have it."""
    return (
        F.col(CORRUPT_LINE)
        if CORRUPT_LINE in responses.columns
        else F.lit(None).cast(STRING)
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body as ``answer`` and a failure ``reason``, which is null on success.

    Already validated responses are returned unchanged, so downstream steps can share one parse.
    """
    if "answer" in responses.columns:
        return responses
    reason = (
        F.when(
            F.col("status_code").isNull(),
            F.nvl2(
                _corrupt_line_column(responses), F.lit(CORRUPT_LINE), F.lit(NO_RESPONSE)
            ),
        )
        .when(F.col("answer").isNull(), BAD_PAYLOAD)
        .when(F.col("status_code") != _HTTP_OK, HTTP_ERROR)
        .when(F.col("answer.main").isNull(), BAD_PAYLOAD)
    )
    # Variants reject duplicate keys. Keep the few bodies with no parsed conditions for a slower fallback parser.
    fallback_body = F.when(F.col("answer.weather").isNull(), F.col("body"))
    parsed_df = with_json_object(responses, "body", _BODY_SCHEMA, "answer")
    return parsed_df.withColumns({"reason": reason, "doubtful_body": fallback_body})


def get_successful_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200 whose body is a JSON object containing a ``main`` object."""
    return validate_responses(
        responses.filter(F.col("status_code") == _HTTP_OK)
    ).filter(F.col("reason").isNull())


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return failed responses with a ``reason`` and a ``message``: the API's HTTP error text or the corrupt line."""
    api_message = with_default(F.col("answer.message"), UNKNOWN_ERROR)
    message = F.when(F.col("reason") == HTTP_ERROR, api_message).when(
        F.col("reason") == CORRUPT_LINE, _corrupt_line_column(responses)
    )
    failed_df = validate_responses(responses).filter(F.col("reason").isNotNull())
    return failed_df.withColumn("message", message).select(
        *FAILED_RESPONSES_SCHEMA.names
    )


def with_ingestion_timestamp(
    responses: DataFrame, clock: Column | None = None
) -> DataFrame:
    """Set ``ingestion_timestamp`` to ``clock``, defaulting to the poller's request time, ``fetched_at``."""
    return responses.withColumn(
        "ingestion_timestamp", F.col("fetched_at") if clock is None else clock
    )


def flatten_responses(responses: DataFrame, clock: Column | None = None) -> DataFrame:
    """Return one observation per successful response, with its ``response_id`` and the requested city.

    Fields that are missing, null or of the wrong JSON type become null. Only the first weather condition is kept.
    """
    main = F.col("answer.main")
    fields = {
        "temperature": finite_or_null(nested_field(main, "temp")),
        "humidity": nested_field(main, "humidity"),
        "weather_main": _condition_text("main"),
        "weather_description": _condition_text("description"),
        "wind_speed": finite_or_null(nested_field(F.col("answer.wind"), "speed")),
        "api_timestamp": epoch_to_timestamp(F.col("answer.dt")),
    }
    flattened_df = get_successful_responses(responses).withColumns(fields)
    return with_ingestion_timestamp(flattened_df, clock).select(
        "response_id", *OBSERVATION_SCHEMA.names
    )


def _condition_text(field_name: str) -> Column:
    conditions = F.col("answer.weather")
    return F.when(
        conditions.isNotNull(), text_field(first_condition(conditions), field_name)
    ).otherwise(first_entry_text(F.col("doubtful_body"), "weather", field_name))
