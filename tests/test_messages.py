"""Tests for message encoding, decoding and validation. All malformed messages are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.operators import messages
from skyledger.schemas import OBSERVATION_SCHEMA
from tests.awkward_feed import MALFORMED_PAYLOADS, EDGE_CASE_NAMES, EDGE_CASE_TEXTS
from tests.support import (
    ABSENT,
    assert_same_rows,
    at,
    create_df,
    reading,
    collect_rows,
    create_topic_df,
    collect_values,
    wire,
)


def decode_payloads(spark, payloads):
    return collect_rows(
        messages.decode_messages(create_topic_df(spark, payloads)).orderBy(
            "topic_offset"
        )
    )


def is_one_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            json.loads(payload.decode("utf-8"), parse_constant=reject_constant), dict
        )
    except ValueError:
        return False


def damaged(rng):
    """Return a payload fuzzed by inserting, deleting or truncating bytes."""
    payload = rng.choice(
        [wire(), wire(extra={"list": [1, {"a": "}"}]}), b"{}", b'{"a":{}}']
    )
    for _ in range(rng.randint(1, 2)):
        position = rng.choice(
            [0, len(payload) - 1, len(payload), rng.randrange(len(payload) + 1)]
        )
        token = rng.choice(
            [
                b"",
                b" ",
                b"\n",
                b"{",
                b"}",
                b"[",
                b"]",
                b",",
                b":",
                b'"',
                b"\\",
                b"0",
                b"\xff",
                b"{}",
            ]
        )
        payload = (
            payload[:position]
            + token
            + payload[position + rng.choice([0, 0, 1, 1000]) :]
        )
    return payload


def test_json_object_detection_matches_reference_parser(spark):
    rng = random.Random(3)
    payloads = [damaged(rng) for _ in range(5_000)] + [
        payload for payload in MALFORMED_PAYLOADS if payload is not None
    ]
    mismatches = [
        row["value"]
        for row in decode_payloads(spark, payloads)
        if row["is_object"] != is_one_json_object(row["value"])
    ]
    assert mismatches == []


@pytest.mark.parametrize(
    "reason, values",
    [
        (
            None,
            [
                wire(temperature=0),
                wire(temperature="-7.5"),
                wire(humidity=140),
                wire(city=ABSENT),
                wire(more=1),
            ],
        ),
        (
            "malformed_json",
            [None, b"", b"null", b"42", b"[]", wire()[:-1], wire() + wire(), b"\xff"],
        ),
        (
            "missing_temperature",
            [
                b"{}",
                wire(temperature=None),
                wire(temperature=ABSENT, Temperature=3, humidity="x"),
            ],
        ),
        (
            "type_error",
            [
                wire(temperature="NaN"),
                wire(humidity=55.5),
                wire(api_timestamp="x"),
                wire(wind_speed=True),
            ],
        ),
    ],
    ids=lambda case: "values" if isinstance(case, list) else str(case),
)
def test_reports_first_matching_rejection_reason(spark, reason, values):
    assert [row["reason"] for row in decode_payloads(spark, values)] == [reason] * len(
        values
    )


def test_every_message_is_either_accepted_or_rejected(spark):
    decoded_df = messages.decode_messages(create_topic_df(spark, MALFORMED_PAYLOADS))
    accepted_offsets = collect_values(
        messages.get_accepted_messages(decoded_df), "topic_offset"
    )
    rejected_by_offset = dict(
        collect_values(
            messages.get_rejected_messages(decoded_df), "topic_offset", "value"
        )
    )
    assert sorted([*accepted_offsets, *rejected_by_offset]) == list(
        range(len(MALFORMED_PAYLOADS))
    )
    assert all(
        payload == MALFORMED_PAYLOADS[offset]
        for offset, payload in rejected_by_offset.items()
    )


def test_dead_letter_includes_city_when_available(spark):
    payloads = [
        wire(temperature=None),
        wire(temperature=None, city=""),
        wire(temperature=None, city=None),
        wire()[:-3],
    ]
    rejected_df = messages.get_rejected_messages(
        messages.decode_messages(create_topic_df(spark, payloads))
    )
    assert collect_values(rejected_df, "topic_offset", "city") == [
        (0, "Aldmere"),
        (1, ""),
        (2, "UNKNOWN"),
        (3, "UNKNOWN"),
    ]


def test_invalid_field_does_not_affect_other_fields(spark):
    [row] = decode_payloads(spark, [wire(api_timestamp="soon", humidity="damp")])
    assert row["failed_fields"] == ["humidity", "api_timestamp"]
    assert (row["temperature"], row["humidity"], row["ingestion_timestamp"]) == (
        7.25,
        None,
        at(minutes=1),
    )


def test_explicit_null_is_not_a_missing_field(spark):
    payloads = [
        wire(wind_speed=ABSENT, humidity=ABSENT, city=None),
        wire(humidity=None),
        wire(temperature=ABSENT),
    ]
    incomplete_df = messages.find_incomplete_records(
        messages.decode_messages(create_topic_df(spark, payloads))
    )
    assert [
        (row["topic_offset"], row["missing"]) for row in collect_rows(incomplete_df)
    ] == [(0, ["humidity", "wind_speed"])]


def test_encode_decode_round_trip(spark):
    rows = [reading(city, 1e-7, at(seconds=0.000001)) for city in EDGE_CASE_NAMES]
    rows += [
        reading(time=None, weather_description=text, humidity=-(2**63), wind_speed=None)
        for text in EDGE_CASE_TEXTS
    ]
    decoded_rows = collect_rows(
        messages.decode_messages(messages.encode_messages(create_df(spark, rows)))
    )
    assert all(
        row["key_names"] == OBSERVATION_SCHEMA.names and "\n" not in row["raw_text"]
        for row in decoded_rows
    )
    projections = [
        [{name: row[name] for name in OBSERVATION_SCHEMA.names} for row in records]
        for records in (decoded_rows, rows)
    ]
    assert_same_rows(*projections)


def test_missing_columns_are_encoded_as_null(spark):
    [row] = collect_rows(
        messages.encode_messages(create_df(spark, [reading()]).select("temperature"))
    )
    assert json.loads(row["value"]) == dict.fromkeys(OBSERVATION_SCHEMA.names) | {
        "temperature": 7.25
    }


def test_processing_timestamp_in_payload_is_ignored(spark):
    decoded_df = messages.decode_messages(
        create_topic_df(spark, [wire(processing_timestamp=at(-500))])
    )
    assert collect_values(
        messages.with_processing_timestamp(decoded_df, timestamp_literal(at(9))),
        "processing_timestamp",
    ) == [at(9)]
    default_check_df = messages.with_processing_timestamp(decoded_df).select(
        F.col("processing_timestamp") == F.current_timestamp()
    )
    assert default_check_df.first()[0]


def test_humidity_is_validated_without_precision_loss(spark):
    expected = {
        "61.0": 61,
        "12345678.0": 12345678,
        "1e2": 100,
        '"1e2"': 100,
        "61.00000000000000001": None,
    }
    expected |= {
        "9007199254740993.0": 2**53 + 1,
        "1e-400": None,
        "true": None,
        "[1.0]": None,
    }
    payloads = [
        f'{{"x": {{"humidity": 1}}, "temperature": 1, "humidity" : {literal}}}'.encode()
        for literal in expected
    ]
    rows = decode_payloads(spark, payloads)
    assert [row["humidity"] for row in rows] == list(expected.values())
    assert [row["reason"] is None for row in rows] == [
        value is not None for value in expected.values()
    ]
