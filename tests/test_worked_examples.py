"""Test the named queries on small inputs against hand-computed results. The malformed input is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import cos, pi, sin

import pytest

from skyledger.plans.catalog import named_queries
from skyledger.schemas import CITIES_SCHEMA, OFFSET_COMMITS_SCHEMA, RAW_WEATHER_SCHEMA
from skyledger.sources.dataset import TABLE_SCHEMAS
from tests.support import (
    ABSENT,
    assert_same_rows,
    at,
    body,
    message,
    reading,
    response,
    collect_rows,
    create_session,
    wire,
    write_data_folder,
)

FRIDAY, SATURDAY, SUNDAY = (date(2025, 10, day) for day in (24, 25, 26))

# Hours from noon on Friday to 01:00 UTC on Sunday, when Berlin's clocks go back from 03:00 to 02:00.
DST_TRANSITION_HOUR = 37

EXAMPLES = {}


def example(query, columns, expected, **tables):
    EXAMPLES[query] = (tables, columns.split(), expected)


def make_time_series(city, column, values_by_hour):
    """Build a city's readings, setting `column` from a dict or list of (hours after noon, value) pairs."""
    pairs = (
        values_by_hour.items() if isinstance(values_by_hour, dict) else values_by_hour
    )
    return [reading(city, time=at(hours)) | {column: value} for hours, value in pairs]


def listed(*cities):
    return [dict(zip(CITIES_SCHEMA.names, city)) for city in cities]


def commits(*offset_commits):
    return [dict(zip(OFFSET_COMMITS_SCHEMA.names, commit)) for commit in offset_commits]


def topic(*values):
    return [message(offset, value) for offset, value in enumerate(values)]


TIMEZONE_CITIES = listed(
    ("a", "XA", "r", "Europe/Berlin"), ("b", "XA", "r", "Mars/Olympus")
)

example(
    "current_conditions",
    "city temperature humidity",
    [("a", 2.0, None), ("b", 7.0, 64)],
    raw_weather=[
        reading("a", 9),
        reading("a", 2, humidity=None, processing_timestamp=at(1)),
        reading("a", 3, at(-1), processing_timestamp=at(5)),
        reading("a", 4, at(24, seconds=1), processing_timestamp=at(0)),
        *(
            reading("b", temperature, at(24), processing_timestamp=at(0))
            for temperature in (6, 7)
        ),
        reading(None),
    ],
)
example(
    "daily_rank_movement",
    "day city rank_hottest previous_rank places_gained",
    [
        *(
            (FRIDAY, city, rank, None, None)
            for city, rank in (("a", 1), ("b", 1), ("c", 3))
        ),
        (SATURDAY, "c", 1, 3, 2),
        (SATURDAY, "a", 2, 1, -1),
        (SUNDAY, "b", 1, None, None),
    ],
    raw_weather=make_time_series("a", "temperature", {0: 0.1, 1: 0.2, 12: 0})
    + make_time_series("b", "temperature", {0: 0.15, 48: 1})
    + make_time_series("c", "temperature", {11.99: 0, 24: 5}),
)
example(
    "wind_category_shares",
    "wind_category hours percentage max_wind_speed",
    [
        ("Calm", 2, 40.0, 2.99),
        ("Light Breeze", 1, 20.0, 4.0),
        ("Moderate Wind", 1, 20.0, 8.0),
        ("Strong Wind", 1, 20.0, 14.0),
    ],
    raw_weather=make_time_series(
        "a", "wind_speed", {0: -1, 1: 2.99, 2: 2, 2.5: 4, 3: 8, 4: 14, 5: None}
    ),
)
example(
    "region_rollup",
    "level country_code region readings cities avg_temp",
    [
        ("region", "XA", "r", 1, 1, 1.0),
        ("region", "XA", None, 1, 1, 3.0),
        ("region", None, None, 2, 1, 6.0),
        ("country", "XA", None, 2, 2, 2.0),
        ("country", None, None, 2, 1, 6.0),
        ("all", None, None, 4, 3, 4.0),
    ],
    raw_weather=[
        reading("a", 1),
        reading("b", 3),
        reading("unlisted", 5),
        reading(None, 7),
        reading("a", time=None),
    ],
    cities=listed(("a", "XA", "r"), ("b", "XA")),
)
example(
    "humidity_temp_coefficient",
    "city hours correlation slope intercept",
    [
        ("line", 3, -1.0, -10.0, 90.0),
        ("short", 2, None, None, None),
        ("flat", 3, None, None, None),
    ],
    raw_weather=[
        *(
            reading("line", hour, at(hour), humidity=90 - 10 * hour)
            for hour in range(3)
        ),
        *(reading("short", hour, at(hour), humidity=hour or None) for hour in range(3)),
        *(reading("flat", hour, at(hour)) for hour in range(3)),
    ],
)
example(
    "temp_humidity_grid",
    "temp_from humidity_from points cities percentage",
    [(-2, -5, 1, 1, 25.0), (2, 65, 2, 1, 50.0), (0, 60, 1, 1, 25.0)],
    raw_weather=[
        reading("a", -0.01, humidity=-1),
        reading("a", 2, at(1), humidity=65),
        reading("a", 3.99, at(2), humidity=69),
        reading("b", 1.99),
        reading("c", humidity=None),
    ],
)
example(
    "trend_chart_points",
    "bucket_start api_timestamp temperature",
    [
        (at(0), at(0), 5.0),
        (at(0), at(1), 9.0),
        (at(0), at(3), 1.0),
        (at(0), at(5.9), 4.0),
        (at(6), at(6), 2.0),
    ],
    raw_weather=make_time_series(
        "a",
        "temperature",
        [(0, 5), (0, -8), (1, 9), (2, 9), (3, 1), (4, 1), (5.9, 4), (6, 2)],
    ),
)
example(
    "poll_health",
    "polls successes no_responses bad_payloads http_errors success_pct last_success_at",
    [(5, 1, 1, 2, 1, 20.0, at(-1))],
    api_responses=[
        response(1, body(), time=at(-1)),
        response(2, body(), None),
        response(3, "<html>", 502),
        response(4, "{}", 404),
        response(5, body(main=3)),
    ],
)
example(
    "poll_outages",
    "first_response_id started_at ended_at failed_polls recovered_at",
    [(3, at(3), at(5), 3, at(6)), (7, at(7), at(10), 4, None)],
    api_responses=[
        response(n, body() if outcome == "+" else None, time=at(n))
        for n, outcome in enumerate("--+---+----")
    ],
)
example(
    "api_quota_usage",
    "hour requests throttled peak_per_minute keys_needed",
    [(at(0), 61, 1, 60, 1), (at(1), 61, 0, 61, 2)],
    api_responses=[
        *(response(n, "{}", time=at(seconds=n % 60)) for n in range(70)),
        *(response(100 + n, "{}", 429, time=at(minutes=1)) for n in range(2)),
        *(response(200 + n, "{}", city=str(n), time=at(1)) for n in range(61)),
    ],
)
example(
    "feed_funnel",
    "hour polled answered published accepted stored",
    [(at(0), 2, 1, 1, 1, 1), (None, 0, 0, 1, 0, 0)],
    api_responses=[response(1, body()), response(2, None, None)],
    topic_messages=[
        message(0, wire(ingestion_timestamp=at(2, 1)), at(minutes=2)),
        message(1, b"{"),
    ],
    raw_weather=[reading(ingestion_timestamp=at(2, 1))],
)
example(
    "schema_drift_report",
    "key_name json_type expected messages first_seen last_seen",
    [
        ("city", "string", True, 1, at(0), at(0)),
        ("city", "absent", True, 1, at(1), at(1)),
        ("City", "array", False, 1, at(1), at(1)),
        ("temperature", "string", True, 1, at(0), at(0)),
        ("temperature", "null", True, 1, at(1), at(1)),
        *(
            (name, "absent", True, 2, at(0), at(1))
            for name in RAW_WEATHER_SCHEMA.names[2:8]
        ),
    ],
    topic_messages=[
        message(0, b'{"city": "a", "temperature": 1, "temperature": "1"}'),
        message(1, b'{"City": [], "temperature": null}', at(1)),
        message(2, b'{"temperature": NaN}'),
    ],
)
example(
    "ingest_latency",
    "city stage readings negative_count p50_seconds p95_seconds max_seconds",
    [
        (None, "transit", 3, 1, 10.0, 100.0, 110.0),
        ("a", "fetch", 1, 0, 60.0, 60.0, 60.0),
        ("a", "transit", 1, 0, 1.0, 1.0, 1.0),
        ("a", "total", 1, 0, 61.0, 61.0, 61.0),
    ],
    raw_weather=[
        reading("a"),
        *(
            reading(None, time=None, processing_timestamp=at(0, 1, n))
            for n in (-5, 10, 110)
        ),
    ],
)
example(
    "topic_table_reconciliation",
    "city topic_count table_count status",
    [
        ("lost", 2, 1, "lost"),
        ("doubled", 1, 2, "doubled"),
        ("extra", 0, 1, "unexpected"),
    ],
    topic_messages=topic(
        *(
            wire(reading(city, time=at(40)))
            for city in (None, "lost", "lost", "doubled")
        ),
        wire()
    ),
    raw_weather=[
        reading(city, time=at(40))
        for city in (None, "lost", "doubled", "doubled", "extra")
    ],
)
example(
    "raw_quality_profile",
    "day readings no_city no_humidity no_wind no_condition no_time "
    "bad_humidity negative_wind future_time repeated_rows",
    [(FRIDAY, 5, 3, 2, 1, 1, 2, 2, 1, 1, 1)],
    raw_weather=[
        *[reading(None, time=None, humidity=None)] * 2,
        reading("", humidity=101, wind_speed=None),
        reading(" ", humidity=-1, wind_speed=-1, processing_timestamp=at(0)),
        reading(
            humidity=100,
            wind_speed=0,
            weather_main=None,
            processing_timestamp=at(seconds=-1),
        ),
    ],
)
example(
    "city_freshness",
    "city_key readings spellings status",
    [
        ("é", 2, 2, "fresh"),
        ("b", 1, 1, "stale"),
        ("c", 0, 0, "silent"),
        ("e", 1, 1, "unlisted"),
    ],
    raw_weather=[
        reading(city, processing_timestamp=time)
        for city, time in (
            ("É ", at(-9)),
            ("é", at(-1)),
            ("b", at(-1, seconds=-1)),
            ("e", at(-2)),
            (None, at(0)),
        )
    ],
    cities=listed(("É",), ("b",), ("c",)),
)
example(
    "temperature_outliers",
    "city temperature median_temp mad score",
    [("a", 33.5, 3.5, 1.5, 13.49)],
    raw_weather=[
        *(reading("a", n) for n in (1, 2, 3, 4, 5, 33.5)),
        *(reading("b", n) for n in (1, 1, 99)),
    ],
)
example(
    "stuck_sensor_runs",
    "started_at ended_at temperature measurements",
    [(at(0), at(3), 1.0, 3)],
    raw_weather=make_time_series(
        "a",
        "temperature",
        [(0, 1), (1, 1), (1, 0), (3, 1), (4, 2), (5, 2), (6.9, 2), (7, 3), (20, 3)],
    ),
)
example(
    "partition_balance",
    "topic_partition messages bytes peak_per_minute first_offset last_offset missing_offsets percentage",
    [(0, 3, 5, 2, 10, 14, 2, 75.0), (1, 1, 1, 1, 7, 7, 0, 25.0)],
    topic_messages=[
        message(10, b"ab"),
        message(11, None),
        message(14, b"abc", at(minutes=1)),
        message(7, b"a", partition=1),
    ],
)
example(
    "commit_rewinds",
    "group_id rewound_at from_offset to_offset replayed_offsets",
    [("g", at(2), 9, 4, 5)],
    offset_commits=commits(
        *(("g", 0, offset, at(n)) for n, offset in enumerate((9, 9, 4, 12))),
        ("h", 0, 1, at(5))
    ),
)
example(
    "consumer_lag_history",
    "topic_partition hour end_offset next_offset lag",
    [
        (0, at(0), 12, 11, 1),
        (0, at(1), 12, 11, 1),
        (0, at(2), 13, 11, 2),
        (0, at(3), 13, 13, 0),
        *((1, at(hour), 52, None, 2) for hour in (1, 2, 3)),
    ],
    topic_messages=[
        *(
            message(offset, b"", at(hour))
            for offset, hour in ((10, 0), (11, 0), (12, 2))
        ),
        *(message(offset, b"", at(1), partition=1) for offset in (50, 51)),
    ],
    offset_commits=commits(("g", 0, 11, at(-3)), ("g", 0, 13, at(3.5))),
)
example(
    "poll_cadence",
    "city poll_seconds longest_pause_seconds update_seconds polls_per_update",
    [("a", 60.0, 480.0, 600.0, 10.0), ("b", 60.0, 60.0, None, None)],
    raw_weather=[
        *(
            reading("a", time=at(0, n // 10 * 10), ingestion_timestamp=at(0, n))
            for n in (0, 1, 1, 2, 10)
        ),
        *(reading("b", ingestion_timestamp=at(0, minute)) for minute in (0, 1)),
        reading("c"),
    ],
)
example(
    "late_data_impact",
    "wait_minutes late_rows late_pct hours_lost hours_changed max_abs_error",
    [(0, 2, 50.0, 1, 1, 2.0), (5, 1, 25.0, 1, 0, None), (15, 1, 25.0, 1, 0, None)]
    + [
        (wait_minutes, 0, 0.0, 0, 0, None)
        for wait_minutes in (60, 120, 360, 1440, 2880)
    ],
    raw_weather=[
        *[reading("a", 1)] * 2,
        reading("a", 7, processing_timestamp=at(1, 5)),
        reading("b", processing_timestamp=at(2)),
    ],
)
example(
    "resolve_city_names",
    "city listed_city match",
    [
        ("Éa", "Éa", "exact"),
        (" éA", "Éa", "variant"),
        ("Ea", None, "unlisted"),
        ("BB", None, "ambiguous"),
    ],
    raw_weather=[reading(city) for city in ("Éa", " éA", "Ea", "BB", None)],
    cities=listed(("Éa",), ("Bb",), ("bB",)),
)
example(
    "export_file_audit",
    "file_name lines good skipped damaged last_processed ends_damaged",
    [("cut", 4, 1, 2, 1, at(0), True), ("whole", 2, 1, 0, 1, at(0), False)],
    export_lines=[
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in {
            "cut": [
                ",".join(RAW_WEATHER_SCHEMA.names),
                "a,1,,,,,,,2025-10-24 12:00:00 UTC",
                "",
                "a,1,",
            ],
            "whole": [
                "a,,,,,,,,2025-10-24 13:00:00 UTC",
                '"a,b",1,,,,,,,2025-10-24 12:00:00 UTC',
            ],
        }.items()
        for line_no, line in enumerate(lines, 1)
    ],
)
example(
    "daily_city_summary",
    "city local_day readings avg_temp warmest_at main_condition",
    [
        ("a", SATURDAY, 1, 0.0, at(33.9), None),
        ("a", SUNDAY, 2, 4.0, at(34), "Rain"),
        ("b", SATURDAY, 1, 1.0, at(34), "Clouds"),
    ],
    raw_weather=[
        reading("a", 0, at(33.9), weather_main=None),
        reading("a", 4, at(34), weather_main="mist"),
        reading("a", 4, at(34 + 24.9), weather_main="Rain"),
        reading("b", 1, at(34)),
    ],
    cities=TIMEZONE_CITIES,
)
example(
    "diurnal_profile",
    "city local_hour readings days avg_temp",
    [("a", 2, 3, 2, 3.0), ("a", 3, 1, 1, 9.0), ("b", 12, 1, 1, 5.0)],
    raw_weather=[
        *(
            reading("a", temperature, at(DST_TRANSITION_HOUR + hours))
            for hours, temperature in ((-25, 1), (-1, 2), (0, 6), (1, 9))
        ),
        reading("b", 5),
    ],
    cities=TIMEZONE_CITIES,
)
example(
    "evening_cooling",
    "local_day measurements first_temp last_temp degrees_per_hour",
    [(FRIDAY, 3, 10.0, 7.0, -0.5), (SUNDAY, 3, 4.0, 4.0, 0.0)],
    raw_weather=make_time_series(
        "a", "temperature", {-0.1: 50, 0: 10, 2: 9, 6: 7, 8: 50, 24: 1, 25: 1}
    )
    + make_time_series("a", "temperature", {48: 50, 49: 4, 50: 4, 56: 4}),
    cities=TIMEZONE_CITIES,
)
example(
    "time_weighted_temperature",
    "city polls poll_mean measurements measurement_mean covered_seconds time_mean",
    [("a", 4, 5.0, 3, 6.0, 5400.0, 5.0), ("b", 1, 1.0, 1, 1.0, 0.0, None)],
    raw_weather=[
        *make_time_series("a", "temperature", [(0, 2), (0, 3), (0.5, 6), (9, 9)]),
        reading("b", 1),
    ],
)
example(
    "hourly_temp_change",
    "hour change_1h change_24h moving_24h hours_in_window",
    [
        (at(0), None, None, 2.0, 1),
        (at(23), None, None, 3.0, 2),
        (at(24), 6.0, 8.0, 7.0, 2),
    ],
    raw_weather=make_time_series("a", "temperature", {0: 1, 0.5: 3, 23: 4, 24: 10}),
)
example(
    "hourly_gap_fill",
    "hour avg_temp filled",
    [
        (at(0), 0.0, False),
        *((at(n), 2.0 * n, True) for n in range(1, 7)),
        (at(7), 14.0, False),
        (at(15), 1.0, False),
    ],
    raw_weather=make_time_series("a", "temperature", {0: 0, 7: 14, 15: 1}),
)
example(
    "daily_cycle_model",
    "city hours level cos_coef sin_coef amplitude rmse",
    [("a", 12, 10.0, 3.0, 4.0, 5.0, 0.5)],
    raw_weather=[
        reading(
            city,
            10 + 3 * cos(n * pi / 6) + 4 * sin(n * pi / 6) + (-1) ** n / 2,
            at(2 * n - 12),
        )
        for city, hours in (("a", 12), ("b", 11))
        for n in range(hours)
    ],
)
example(
    "condition_spells",
    "started_at ended_at weather_main measurements next_main",
    [
        (at(0), at(2), "Rain", 2, "Rain"),
        (at(4.1), at(4.1), "Rain", 1, "rain"),
        (at(5), at(5), "rain", 1, None),
    ],
    raw_weather=make_time_series(
        "a", "weather_main", [(0, "Rain"), (2, "Rain"), (2, "Snow"), (3, None)]
    )
    + make_time_series("a", "weather_main", {4.1: "Rain", 5: "rain"}),
)
example(
    "condition_transitions",
    "from_main to_main transitions share",
    [("Rain", "Rain", 1, 0.5), ("Rain", "Snow", 1, 0.5)],
    raw_weather=make_time_series(
        "a",
        "weather_main",
        [(0, "Rain"), (1, "Snow"), (1, "Rain"), (2, "Snow"), (4, "Rain")],
    ),
)
example(
    "coverage_adjusted_temperature",
    "city hours plain_temp adjusted_temp",
    # The cities agree in their only shared hour. Each iteration divides the gap between their estimates by four.
    [("a", 2, 3.0, 4 - 4**-9), ("b", 1, 6.0, 4 + 2 * 4**-9)],
    raw_weather=[
        *make_time_series("a", "temperature", {0: 0, 1: 6}),
        reading("b", 6, at(1)),
        reading("unlisted"),
    ],
    cities=TIMEZONE_CITIES,
)
example(
    "comfort_conditions",
    "city avg_temp dew_point feels_like comfort",
    [
        ("dry", 30.0, None, 26.0, "Hot"),
        ("foggy", 0.0, 0.0, 0.33 * 6.112 - 7 - 4, "Freezing"),
    ],
    raw_weather=[
        *(
            reading("dry", temperature, humidity=0, wind_speed=0)
            for temperature in (28, 305.15, 150)
        ),
        reading("foggy", 0, humidity=100, wind_speed=10),
        reading("foggy", 0, humidity=101, wind_speed=-1),
    ],
)
example(
    "frost_episodes",
    "started_at ended_at hours lowest_mean degree_hours",
    [
        (at(0), at(3), 3, -3.0, 6.0),
        (at(4), at(5), 1, -1.0, 1.0),
        (at(6), at(7), 1, -1.0, 1.0),
    ],
    raw_weather=make_time_series(
        "a", "temperature", {0: -1, 1: 270.15, 2: -2, 3: 0, 4: -1, 6: -1}
    ),
)
example(
    "stream_hourly_trend",
    "city hour readings avg_temp avg_humidity",
    [("Aldmere", at(0), 2, 2.0, 64.0), (None, None, 1, 7.25, None)],
    topic_messages=topic(
        wire(temperature=1),
        wire(temperature="3", humidity=None, api_timestamp=at(0.99)),
        wire(city=ABSENT, humidity=ABSENT, api_timestamp=None),
        wire(humidity=61.5),
    ),
)
example(
    "stream_new_measurements",
    "temperature humidity",
    [(1.0, None), (2.0, None)],
    topic_messages=topic(
        wire(temperature=1, humidity=None),
        wire(temperature="1.0", humidity=ABSENT, ingestion_timestamp=at(9)),
        wire(temperature=2, humidity=None),
        wire(city=None),
    ),
)
example(
    "stream_current_conditions",
    "temperature",
    [(2.0,)],
    topic_messages=[
        message(9, wire(temperature=1)),
        message(0, wire(temperature=2), partition=1),
        message(10, wire(temperature=3, api_timestamp=at(-1)), at(1)),
        message(11, wire(temperature=4, api_timestamp=at(25, seconds=1)), at(1)),
    ],
)
example(
    "stream_city_ranking",
    "city readings avg_temp temp_range rank_hottest",
    [
        ("a", 2, 1.01, 0.01, 2),
        (None, 1, 1.01, 0.0, 2),
        ("b", 1, 1.01, 0.0, 1),
        ("c", 1, -1.01, 0.0, 4),
    ],
    raw_weather=[
        reading("a", 1),
        reading("a", 1.01),
        reading(None, 1.005),
        reading("b", 1.006),
        reading("c", -1.005),
    ],
)
example(
    "stream_reject_rates",
    "window_start messages accepted malformed_json missing_temperature type_error reject_pct",
    [
        (at(-0.75), 3, 0, 1, 1, 1, 100.0),
        *((at(hours), 4, 1, 1, 1, 1, 75.0) for hours in (-0.5, -0.25, 0)),
        (at(0.25), 1, 1, 0, 0, 0, 0.0),
    ],
    topic_messages=[
        *topic(b"[]", wire(temperature=None), wire(wind_speed="x")),
        message(3, wire(), at(0.25)),
    ],
)
example(
    "city_temperature_ranking",
    "city avg_temp rank_hottest",
    [("huge", 1e20, 1), ("cancelling", 0.01, 2), ("tiny", 0.0, 3), ("zero", 0.0, 4)],
    raw_weather=[
        *(reading("cancelling", temperature) for temperature in (1e15, 0.03, -1e15)),
        *(reading(*entry) for entry in (("tiny", 1e-20), ("zero", 0), ("huge", 1e20))),
    ],
)


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Yield a result future per selected query. Queries run concurrently because one small query leaves cores idle."""

    def run_query(query, tmp_dir):
        tables, columns, _ = EXAMPLES[query]
        data_dir = write_data_folder(tmp_dir, dict.fromkeys(TABLE_SCHEMAS, ()) | tables)
        return collect_rows(
            named_queries()[query](create_session(spark, {}), data_dir).select(*columns)
        )

    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: pool.submit(run_query, query, tmp_path_factory.mktemp(query))
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(answers, query):
    _, columns, expected = EXAMPLES[query]
    assert_same_rows(
        answers[query].result(),
        [dict(zip(columns, row, strict=True)) for row in expected],
    )
