"""A small synthetic test feed with many ties, boundary values and malformed inputs.

The data is skewed: one city has over a third of the rows. All malformed messages, responses and lines are deliberate.
"""

import math
import random
from datetime import UTC, datetime, timedelta

from skyledger.schemas import OFFSET_COMMITS_SCHEMA, RAW_WEATHER_SCHEMA
from tests.support import ABSENT, at, body, message, reading, response, wire

SKEWED_CITY = "Aldmere"
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "aldmere",
    " Aldmere ",
    "Zoë",
    "Zoë",
    'Port "Old", Upper',
    "#1",
    "￮",
    "\U0001f30d",
]
EDGE_CASE_TEXTS = [
    *(None, "", " padded ", "a,b", 'say "hail"', "back\\slash\\"),
    *("two\nlines", "crlf\r\nend", "cr\rend", "小雪 ❄"),
]

CITIES = [
    (SKEWED_CITY, "XA", "Coast", "Europe/Berlin"),
    ("Brackwater", "XA", "Coast", "Asia/Kathmandu"),
    ("Cindermoor", "XA", "Coast", "Pacific/Auckland"),
    ("Dunhollow", "XA", "Coast", "Mars/Olympus"),
    ("Eastfen", "XB", "Hills", "America/St_Johns"),
    ("Farrow", "XB", "Hills", None),
    ("Stillwell", "XB", "Hills", "UTC"),
    ("Gullstone", None, None, "Europe/Lisbon"),
    ("Neverpolled", "XB", "Hills", ""),
    ("NEVERPOLLED", "XB", None, "UTC"),
]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b"[]",
    b"{}",
    b"[" + wire() + b"]",
    wire()[:-9],
    wire() + b" trailing",
    wire() + wire(),
    wire()[:-1] + b",}",
    wire().replace(b'"', b"'"),
    wire().replace(b"Aldmere", b"Ald\xffmere"),
    wire(temperature=math.nan),
    b"\n " + wire() + b" \n",
    wire()[:-1] + b', "temperature": 9.5, "city": "Twice"}',
    wire()[:-1] + b', "temperature": null}',
    wire()[:-1]
    + b', "extra": {"a": 1, "a": [2]}, "extra": "last", "_error": true, "": null}',
    wire(temperature=ABSENT, Temperature=3),
    wire(temperature=ABSENT, station={"temperature": 3}),
    wire(city=ABSENT, humidity=ABSENT, wind_speed=None),
    wire(temperature="warm", api_timestamp=ABSENT),
    wire(weather_description="a } brace, NaN and ,]"),
    wire(processing_timestamp="2020-01-01T00:00:00Z"),
    wire(temperature=0.0),
    wire(temperature=-0.0),
    *(
        wire(temperature=value)
        for value in (
            "7.5",
            "-.5",
            "1e1",
            "",
            " 7",
            "7d",
            "0x10",
            "6,4",
            "NaN",
            True,
            [7],
        )
    ),
    *(
        wire(humidity=value)
        for value in ("64", 61.5, 61.0, 2**63 - 1, 2**63, "damp", False, 140)
    ),
    *(wire(wind_speed=value) for value in ("Infinity", "1e999", {"speed": 3}, -1)),
    *(
        wire(api_timestamp=text)
        for text in (
            "2025-10-26T02:30:00",
            "2025-03-30T02:30:00.5",
            "2025-10-26T02:30:00-03:30",
            "2025-10-26T02:30:00.123456Z",
            "1969-12-31T23:59:59.999999",
            "2025-02-30T00:00:00",
            "2025-10-26",
            "2025",
            "now",
            1761307200,
        )
    ),
]

INVALID_RESPONSES = [
    (None, None),
    (None, body()),
    (200, None),
    (200, ""),
    (200, "[]"),
    (200, body()[:-4]),
    (200, body() + "}"),
    (200, body(main={"temp": math.nan})),
    (502, "<html>Gateway trouble</html>"),
    (404, '{"message": "no such place"}'),
    (500, '{"message": null}'),
    (500, '{"message": ""}'),
    (203, body()),
    *((200, body(main=main)) for main in (ABSENT, None, {}, [], "", '{"temp": 1}', 5)),
    (200, body(main={"temp": "7.5", "humidity": 61.5})),
    (200, body(main={"temp": 1.005, "humidity": "64"}, name="Elsewhere")),
    *(
        (200, body(weather=weather))
        for weather in (ABSENT, None, [], [None], {"main": "Rain"}, "Rain")
    ),
    (200, body(weather=[{"main": 5, "description": "kept"}, 7])),
    *(
        (200, body(wind=wind))
        for wind in (ABSENT, None, 3, {"speed": "NaN"}, {"speed": {"speed": 1}})
    ),
    *(
        (200, body(dt=dt))
        for dt in (ABSENT, None, 0, -1, "5", 253402300799, 253402300800, 10**18, 10**30)
    ),
]

# Seconds between consecutive measurements, for the skewed city and for all other cities.
_SKEWED_GAP_SECONDS = [1e-6, 0.5, 600, 1200]
_GAP_SECONDS = [*[1800] * 20, 3600, 7200, 7200.000001, 25200, 28800]


def _generate_raw_weather(rng):
    rows = []
    for index, (city, *_) in enumerate(CITIES[:8]):
        event_time = at(-20)
        while event_time < at(56):
            diurnal_offset = 5 * math.sin(
                (event_time.timestamp() / 3600 + 7 * (index == 3)) * math.pi / 12
            )
            measurement = reading(
                city,
                (
                    4.0
                    if city == "Stillwell"
                    else round(
                        index + diurnal_offset + rng.gauss(0, 0.3),
                        rng.choice([0, 2, 3]),
                    )
                ),
                event_time,
                humidity=rng.choice(
                    [None, -1, 140, 50, 80, *[round(70 - 4 * diurnal_offset)] * 12]
                ),
                weather_main=rng.choice(
                    ["Clouds", "Clouds", "Clouds", "Rain", "Rain ", "clouds", "", None]
                ),
                weather_description=rng.choice(EDGE_CASE_TEXTS),
                wind_speed=rng.choice(
                    [None, -1.0, 2.9, 3.0, 3.1, 7.99, 8.0, 13.99, 14.0, 20.5]
                ),
            )
            rows += [
                _simulate_poll(measurement, rng) for _ in range(rng.choice([1, 1, 2]))
            ]
            event_time += timedelta(
                seconds=rng.choice(
                    _SKEWED_GAP_SECONDS if city == SKEWED_CITY else _GAP_SECONDS
                )
            )
    rows += [
        reading(name, rng.choice([10, 10.004, 10.001]), at(3))
        for name in EDGE_CASE_NAMES
    ]
    rows += [
        reading("Half", value, at(2), wind_speed=value + 1.991) for value in (1.0, 1.01)
    ]
    rows += [
        reading("Minus", -0.125, at(10, seconds=-1e-6), humidity=None, wind_speed=None)
    ]
    rows += [reading("Tenths", value, at(10)) for value in (0.1, 0.2, 0.3)] + [
        reading("Fifth", 0.2, at(10))
    ]
    rows += [
        reading(temperature=281.4, time=event_time) for event_time in (None, at(1, 7))
    ]
    rows += [
        reading(api_timestamp=datetime(year, 1, 1, 0, 30, tzinfo=UTC))
        for year in (1969, 2036)
    ]
    return rows + rng.choices(rows, k=80)


def _simulate_poll(measurement, rng):
    fetched_at = measurement["api_timestamp"] + timedelta(
        seconds=rng.choice([0, 60, 60.25])
    )
    lag_seconds = rng.choice(
        [*[1] * 30, 0, 7140, 7200, 90000, -1799, -1800, -5400, -50400, -50401]
    )
    revision = 0.5 if measurement["city"] != "Stillwell" and rng.random() < 0.05 else 0
    return measurement | {
        "temperature": round(measurement["temperature"] + revision, 3),
        "ingestion_timestamp": None if rng.random() < 0.02 else fetched_at,
        "processing_timestamp": fetched_at + timedelta(seconds=lag_seconds),
    }


def _generate_topic_messages(recent_rows, rng):
    records = [
        (
            row["ingestion_timestamp"]
            + timedelta(seconds=rng.choice([0, 1, 1, 600, 600.000001, -1])),
            wire(row),
        )
        for row in rng.choices(recent_rows, k=len(recent_rows))
    ]
    records += [
        (at(48, minutes=15 * (i % 5)), payload)
        for i, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    records.sort(key=lambda record: record[0])
    return [
        message(2**32 - 100 + i, payload, time, rng.randrange(4))
        for i, (time, payload) in enumerate(records)
    ]


def _generate_api_responses(recent_rows, rng):
    responses = [(status, text, "Farrow", at(50)) for status, text in INVALID_RESPONSES]
    for row in recent_rows:
        text = body(main={"temp": row["temperature"], "humidity": row["humidity"]})
        responses.append(
            (rng.choice([200, 200, 503]), text, row["city"], row["ingestion_timestamp"])
        )
    responses += [
        (404, "{}", "Unknown Place", at(minutes=minute)) for minute in range(3)
    ]
    rng.shuffle(responses)
    return [
        response(i, text, status, city, time)
        for i, (status, text, city, time) in enumerate(responses)
    ]


def _format_csv_line(row):
    def format_field(value):
        if isinstance(value, datetime):
            return f"{value.replace(tzinfo=None)} UTC"
        if isinstance(value, str) and (value == "" or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, row.values()))


def _generate_export_lines(raw_rows, rng):
    base = _format_csv_line(reading("Restored"))
    lines = [
        ",".join(RAW_WEATHER_SCHEMA.names),
        "",
        " ",
        base,
        base,
        base + ",",
        base[:-12],
        base.rpartition(",")[0],
    ]
    quoting_edge_cases = (
        'Re"stored',
        '"Restored',
        '"Re"stored"',
        '"Restored" ',
        '""""',
    )
    lines += [base.replace("Restored", city) for city in quoting_edge_cases]
    lines += [
        base.replace("7.25", value)
        for value in ("", '""', '"7.25"', '"7,25"', "NaN", " 7.25")
    ]
    lines += [
        base.replace(",64,", ',"",'),
        base.replace(" UTC", ""),
        base.replace("10-24", "02-30"),
    ]
    lines += [
        _format_csv_line(reading(processing_timestamp=None)),
        _format_csv_line(reading(time=at(-100))),
    ]
    lines += map(_format_csv_line, rng.sample(raw_rows, 60))
    return [
        {"file_name": f"part-{n % 2}.csv", "line_no": n // 2 + 1, "line": line}
        for n, line in enumerate(lines)
    ]


def generate_edge_case_tables():
    """Deterministically generate the six tables as lists of dictionaries."""
    rng = random.Random(7)
    raw_rows = _generate_raw_weather(rng)
    recent_rows = [
        row
        for row in raw_rows
        if row["ingestion_timestamp"] and row["ingestion_timestamp"] > at(30)
    ]
    commits = [
        ("archive_loader", 0, 2**32 + 90, at(1)),
        ("archive_loader", 0, 2**32 - 20, at(2)),
        ("archive_loader", 1, 2**32 - 1, at(2)),
        ("archive_loader", 1, 2**32, at(2)),
        ("archive_loader", 2, 2**40, at(2)),
        ("Archive_Loader", 3, 2**32 + 50, at(3)),
        ("other_topic", 9, 1, at(3)),
    ]
    return {
        "raw_weather": raw_rows,
        "topic_messages": _generate_topic_messages(recent_rows, rng),
        "api_responses": _generate_api_responses(recent_rows, rng),
        "export_lines": _generate_export_lines(raw_rows, rng),
        "offset_commits": [
            dict(zip(OFFSET_COMMITS_SCHEMA.names, commit)) for commit in commits
        ],
        "cities": [
            dict(zip(("city", "country_code", "region", "time_zone"), city))
            for city in CITIES
        ],
    }
