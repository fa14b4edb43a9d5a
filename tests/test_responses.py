"""Tests for parsing API responses into observations. All malformed responses are synthetic."""

import pytest

from skyledger.functions.times import timestamp_literal
from skyledger.operators import responses
from skyledger.schemas import API_RESPONSES_SCHEMA
from skyledger.sources.response_files import land_responses, scan_responses
from tests.awkward_feed import INVALID_RESPONSES
from tests.support import (
    ABSENT,
    NOON,
    assert_same_rows,
    at,
    body,
    create_df,
    response,
    collect_rows,
    collect_values,
)

FLATTENED_RESPONSE = {
    "city": "Aldmere",
    "temperature": 7.25,
    "humidity": 64,
    "weather_main": "Clouds",
    "weather_description": "thin cloud",
    "wind_speed": 3.5,
    "api_timestamp": NOON,
    "ingestion_timestamp": at(minutes=1),
}


def create_responses_df(spark, status_body_pairs):
    return create_df(
        spark,
        [
            response(response_id, text, status)
            for response_id, (status, text) in enumerate(status_body_pairs)
        ],
        API_RESPONSES_SCHEMA,
    )


def test_fields_are_parsed_independently(spark):
    null_condition = {"weather_main": None, "weather_description": None}
    cases = {
        body(name="Elsewhere"): {},
        body(weather=[{"main": "Mist"}, {"main": "Rain"}]): null_condition
        | {"weather_main": "Mist"},
        body(weather=[]): null_condition,
        body(weather=[None]): null_condition,
        body(wind=None): {"wind_speed": None},
        body(wind=ABSENT, dt=0): {"wind_speed": None, "api_timestamp": None},
        body(main={}): {"temperature": None, "humidity": None},
        body(main={"temp": "warm", "humidity": 64}): {"temperature": None},
    }
    flattened_df = responses.flatten_responses(
        create_responses_df(spark, [(200, text) for text in cases])
    )
    expected = [
        {"response_id": response_id} | FLATTENED_RESPONSE | overrides
        for response_id, overrides in enumerate(cases.values())
    ]
    assert_same_rows(collect_rows(flattened_df), expected)


def test_reports_first_matching_failure_reason(spark):
    cases = {
        (None, body()): ("no_response", None),
        (502, "<html>"): ("bad_payload", None),
        (404, '{"message": "no such place"}'): ("http_error", "no such place"),
        (500, "{}"): ("http_error", "Unknown error"),
        (200, body(main=None)): ("bad_payload", None),
    }
    failed_rows = collect_rows(
        responses.failed_responses(create_responses_df(spark, cases)).orderBy(
            "response_id"
        )
    )
    assert [(row["reason"], row["message"]) for row in failed_rows] == list(
        cases.values()
    )


def test_every_response_either_succeeds_or_fails(spark):
    responses_df = create_responses_df(spark, INVALID_RESPONSES)
    flattened_df, failed_df = (
        transform(responses_df)
        for transform in (responses.flatten_responses, responses.failed_responses)
    )
    assert sorted(
        collect_values(flattened_df, "response_id")
        + collect_values(failed_df, "response_id")
    ) == list(range(len(INVALID_RESPONSES)))


def test_custom_clock_sets_ingestion_timestamp(spark):
    flattened_df = responses.flatten_responses(
        create_responses_df(spark, [(200, body())]), clock=timestamp_literal(at(5))
    )
    assert collect_values(flattened_df, "ingestion_timestamp") == [at(5)]


def test_truncated_line_keeps_raw_text_and_has_distinct_reason(spark, tmp_path):
    # This line is intentionally truncated.
    truncated_line = '{"response_id": 7, "status_code": 200, "city": "Ald'
    land_responses(
        create_responses_df(spark, [(200, body()), (None, None)]), str(tmp_path)
    )
    (tmp_path / "torn.json").write_text(f"{truncated_line}\n")
    failed_df = responses.failed_responses(scan_responses(spark, str(tmp_path)))
    assert set(collect_values(failed_df, "reason", "message")) == {
        ("no_response", None),
        ("torn_line", truncated_line),
    }


def test_duplicate_keys_in_conditions_do_not_break_parsing(spark):
    expected = {
        '[{"main": "Rain", "description": "say \\"wet\\""}, {"id": 1, "id": 2}]': (
            "Rain",
            'say "wet"',
        ),
        '[{"main": "Mist", "main": "Snow", "description": 7}]': ("Snow", None),
        '["{\\"main\\": \\"Rain\\"}", {"id": 1, "id": 2}]': (None, None),
    }
    responses_df = create_responses_df(
        spark,
        [
            (200, f'{{"weather": {weather_json}, "main": {{"temp": 1}}}}')
            for weather_json in expected
        ],
    )
    actual = collect_values(
        responses.flatten_responses(responses_df),
        "response_id",
        "weather_main",
        "weather_description",
    )
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("streaming", [False, True])
def test_missing_landing_folder_raises_error(spark, tmp_path, streaming):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_responses(spark, str(tmp_path / "mistyped"), streaming)
    assert list(tmp_path.iterdir()) == []
