"""Test rows covering all known edge cases. All data is synthetic, including the corrupted text and bytes."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.operators.validation import CSV_HEADER
from skyledger.schema import LANDING_COLUMNS, RECORD_FIELDS
from skyledger.sources.tables import table_path
from tests.builders import (
    INF,
    NAN,
    body,
    day,
    hour,
    make_hourly,
    make_message,
    make_place,
    make_reading,
    make_request,
    make_response,
    make_wire_record,
)

FIRST_ID = 9 * 10**15

EXTREME_TIMES = [datetime(1, 1, 9), datetime(9999, 12, 20)]

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "back\\slash",
    "#tag",
    "é",
    "é",
    "😀",
]

EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "3",
    "{}",
    "ping",
    f"[{body()}]",
    body()[:-1],
    body()[:40],
    body() + " trailing",
    body() + "}",
    body() + body(),
    f"{body()},{body()}",
    f" \n{body()}\t",
    body().replace('"', "'"),
    body()[:-1] + ",}",
    body(temperature_2m=NAN),
    body(temperature_2m="NaN"),
    body(temperature_2m="5.5"),
    body(temperature_2m=" 5.5"),
    body(temperature_2m="5.5d"),
    body(temperature_2m="-.5e1"),
    body(temperature_2m=True),
    body(temperature_2m=[1.0]),
    body(temperature_2m=7),
    body(temperature_2m=None, city=None),
    body(weather_code=3.0),
    body(weather_code="3"),
    body(weather_code="3.0"),
    body(weather_code=3.5),
    body(weather_code=2**31),
    body(weather_code=-(2**31)),
    body(location_id=2**63 - 1),
    body(location_id=2**63),
    body(location_id=-5),
    body(location_id=1234),
    body(city=404),
    *[body(city=text) for text in EDGE_CASE_TEXTS],
    body(date="junk", date_UTC=""),
    body(date="2024-01-01", date_UTC="2024"),
    body(date="2024-02-30 00:00:00"),
    body(date="2024-01-01T05:06:07", date_UTC="2024-01-01T05:06:07+09:00"),
    body(date="2024-03-10 02:30:00", date_UTC="2024-03-10 02:30:00"),
    body(date="2024-01-01 05:06:07.5+09:00", date_UTC="2024-01-01 05:06:07.5-03:30"),
    body(tail='"temperature_2m": 9.5'),
    body(tail='"temperature_2m": "late"'),
    body(tail='"weather_code": 3.0'),
    body(tail='"city": null'),
    body(weather_code="early", tail='"weather_code": 61'),
    body(
        tail='"Temperature_2m": 1e3, "sender": {"city": "x", "city": "y"}, "a\\"b": [], "": false'
    ),
    body().replace('"city"', '"\\u0063ity"'),
]


def _make_series(
    location_id: int, start: datetime, hours: int, **overrides
) -> list[dict]:
    rng = random.Random(location_id)
    rows = []
    for step in range(hours):
        temperature = round(3 + 6 * math.sin(step / 3.82) + rng.gauss(0, 1), 3)
        weather = {
            "temperature_2m": temperature,
            "apparent_temperature": round(temperature + rng.gauss(3, 1), 3),
            "relative_humidity_2m": round(rng.uniform(30, 100), 1),
            "precipitation": rng.choice([0.0, 0.0, 0.0, 0.0, 0.335, 1.0, 2.5]),
            "wind_speed_10m": round(rng.uniform(0, 55), 1),
            "wind_speed_100m": round(rng.uniform(0, 70), 1),
            "wind_direction_10m": rng.choice([0.0, 11.25, 11.24, 348.75, 360.0, 180.0]),
            "weather_code": rng.choice([0, 3, 45, 71, 4, None]),
            "is_day": int(6 <= step % 24 < 18),
            "sunshine_duration": rng.choice([0.0, 1800.0, 3600.0]),
        }
        rows.append(
            make_reading(
                location_id, start + timedelta(hours=step), **{**weather, **overrides}
            )
        )
    return rows


def _make_readings() -> list[dict]:
    before_dst_change = datetime(2024, 3, 8)
    rows = []
    antimeridian_coords = [
        (10.0, 179.97),
        (10.0, -179.97),
        (10.01, 180.0),
        (10.01, -180.0),
        (10.0, 179.97),
    ]
    polar_coords = [(90.0, 0.0), (89.95, 10.0), (89.95, -170.0), (89.9, 100.0)]
    for i, (latitude, longitude) in enumerate(antimeridian_coords + polar_coords):
        location = {"latitude": latitude, "longitude": longitude, "city": f"C{i % 4}"}
        rows += _make_series(9000 + i, before_dst_change, 6 * 24, **location)
    rows += _make_series(
        -5, datetime(1969, 12, 29), 6 * 24, latitude=-33.0, elevation=None
    )
    rows += _make_series(2**63 - 1, datetime(2023, 12, 29), 6 * 24, latitude=91.0)
    rows += [
        make_reading(9100, hour(24 * 28 + step), is_day=1, apparent_temperature=5.0)
        for step in range(8 * 24)
    ]
    rows += [
        make_reading(9101, hour(step), city=text, latitude=34.0 + step % 3)
        for step, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        make_reading(9102, hour(24 * 40), city=text)
        for text in [None, *EDGE_CASE_TEXTS]
    ]
    rows += [
        make_reading(9103, hour(step), temperature_2m=float(step))
        for step in (0, 0.5, 0.5001, 7, 15, 24 * 400)
    ]
    rows += [
        make_reading(9104, hour(24 * step), temperature_2m=value)
        for step, value in enumerate((1.005, -0.125, -0.001))
    ]
    rows += [
        make_reading(9108, timestamp, precipitation=6.0) for timestamp in EXTREME_TIMES
    ]
    double_cols = [
        field.name
        for field in RECORD_FIELDS
        if field.is_number and not field.is_integer
    ]
    for step, invalid_value in enumerate((NAN, INF, -INF, -999.0)):
        rows += [
            make_reading(9105, hour(24 * step + offset // 2), **{name: invalid_value})
            for offset, name in enumerate(double_cols)
        ]
    for name in LANDING_COLUMNS:
        rows += [{**make_reading(9106), name: None}] * 2
    rows += [
        make_reading(9107, msg_key=key)
        for key in ("", "+1", "-1", " 1", "1\n", "007", "7", "9" * 19, "x", "y", "٣")
    ]
    return rows + [dict.fromkeys(LANDING_COLUMNS)] * 2 + [make_reading()] * 40


def _make_messages() -> list[dict]:
    rows = [
        make_message(FIRST_ID + i, value)
        for i, value in enumerate([*EDGE_CASE_BODIES, b"\x81\xff{}"])
    ]
    rows += [
        make_message(FIRST_ID + 500 + i, make_reading(), msg_key=key)
        for i, key in enumerate([None, b"", b"\xff"])
    ]
    storm_readings = [
        make_reading(9200, hour(step), precipitation=2.5, wind_speed_10m=30.0)
        for step in (21, 24, 27.0001, 27.5, 40, 21)
    ]
    storm_readings += [
        make_reading(9200, hour(27), precipitation=0.0),
        make_reading(9201, datetime(1969, 12, 31, 23), precipitation=5.0),
    ]
    storm_readings += [
        make_reading(9108, timestamp, precipitation=6.0, wind_speed_10m=30.0)
        for timestamp in EXTREME_TIMES
    ]
    rows += [
        make_message(i - 10, row, hour(3 * i + i // 4))
        for i, row in enumerate(storm_readings)
    ]
    return rows + [make_message(2**62, None, datetime(2024, 4, 1))]


def _make_posts() -> list[dict]:
    return [
        {
            "post_id": FIRST_ID + i,
            "received_at": hour(0) + timedelta(minutes=i),
            "body": text,
        }
        for i, text in enumerate(EDGE_CASE_BODIES)
    ]


def _make_csv_lines() -> list[dict]:
    def make_line(**overrides) -> str:
        return ",".join(str(value) for value in make_wire_record(**overrides).values())

    lines = [
        CSV_HEADER,
        "",
        " ",
        "," * 20,
        make_line(),
        make_line(),
        make_line() + ",",
        make_line() + ",x",
        make_line()[:40],
        CSV_HEADER,
    ]
    lines += [
        make_line(city=text)
        for text in ("", '""', " padded ", '"a, ""b"""', "back\\slash", "\\N", "null")
    ]
    lines += [
        make_line(weather_code=text)
        for text in ("3.0", '"3"', "3.5", "3e0", "2147483648", "", " 3", "+3")
    ]
    lines += [
        make_line(precipitation=text)
        for text in ("NaN", "inf", "n/a", "1e999", "0x1", "1.", ".5", "1f")
    ]
    lines += [
        make_line(timezone=""),
        make_line(timezone='""'),
        make_line(date=""),
        make_line(date="junk"),
        make_line(date_UTC="#then"),
    ]
    return [
        {
            "line_id": FIRST_ID + i,
            "file_name": "awkward.csv",
            "line_no": i + 1,
            "line_text": text,
        }
        for i, text in enumerate(lines)
    ]


def _make_responses() -> list[dict]:
    start = make_hourly()["time_start"]
    hourly_payloads = [
        make_hourly([0.1, NAN, None, INF, -2.9, 3e9, 1 / 3, 1e-10, 20000.5]),
        make_hourly([7.0, 8.0, 9.0, None], first_hour=-1),
        make_hourly([1.0] * 30, first_hour=24 * 69),
        make_hourly([]),
        make_hourly(time_end=start + 7201),
        make_hourly(step_seconds=900, time_end=start + 2700),
        None,
        make_hourly(time_start=None),
        make_hourly(step_seconds=0),
        make_hourly(step_seconds=-3600),
        make_hourly(time_end=start - 1),
        make_hourly(time_end=start * 1000),
        make_hourly(variables=None),
        make_hourly(variables=[[1.0, 2.0, 3.0]] * 13),
        make_hourly(variables=[[1.0, NAN, 3.0]] * 11 + [None]),
        make_hourly(variables=[[1.0, 2.0, 3.0]] * 11 + [[1.0]]),
    ]
    cases = [{"hourly": payload} for payload in hourly_payloads]
    cases += [
        {name: None}
        for name in ("location_id", "latitude", "elevation", "timezone_abbreviation")
    ]
    cases += [{"timezone_abbreviation": zone} for zone in (b"\xff", b"")]
    cases += [
        {"latitude": 10.0, "longitude": 179.99},
        {"latitude": 90.0},
        {"latitude": 95.0},
        {"latitude": NAN},
    ]
    cases += [
        {"latitude": -40.0, "longitude": float(i)} for i in range(len(EDGE_CASE_TEXTS))
    ]
    rows = [
        make_response(FIRST_ID + i, **overrides) for i, overrides in enumerate(cases)
    ]
    statuses_by_request = {
        100: [500] * 6 + [200],
        101: [429, 200],
        102: [502, 504, 500, 500, 500, 200],
        103: [200],
        105: [500],
    }
    for request_offset, statuses in statuses_by_request.items():
        rows += [
            make_response(
                FIRST_ID + request_offset * 10 + attempt,
                FIRST_ID + request_offset,
                status,
            )
            for attempt, status in enumerate(statuses)
        ]
    return rows


def _make_requests() -> list[dict]:
    rows = [make_request(FIRST_ID + i, timezone=f"Zone/{i}") for i in range(40)]
    rows += [
        make_request(FIRST_ID + i, latitude=None, variables=["is_day", None])
        for i in range(100, 106)
    ]
    cases = [
        {"location_id": None},
        {"start_date": None},
        {"start_date": day(3)},
        {"location_id": 9105, "end_date": day(3), "variables": None},
        {
            "location_id": 9105,
            "end_date": day(2),
            "variables": ["Precipitation", "is_day", "is_day", "dew_point_2m"],
        },
        {
            "location_id": 9100,
            "start_date": day(20),
            "end_date": day(70),
            "variables": [],
        },
        {
            "location_id": -5,
            "start_date": date(1969, 12, 1),
            "end_date": date(1970, 1, 9),
        },
        {"location_id": 2**63 - 1, "end_date": day(9)},
    ]
    return rows + [
        make_request(FIRST_ID + 200 + i, **overrides)
        for i, overrides in enumerate(cases)
    ]


def _make_places() -> list[dict]:
    rows = [
        make_place(FIRST_ID + 2, city="Second on the spot"),
        make_place(FIRST_ID + 1, city="Aoba", state="West"),
        make_place(FIRST_ID + 3, 10.0, -179.99, city="Across", state="Sea"),
        make_place(FIRST_ID + 4, 89.9, -50.0, City="Miscased", town="Pole"),
        make_place(FIRST_ID + 5, None, 131.2, city="Nowhere"),
        make_place(FIRST_ID + 6, 131.2, 34.0, city="Swapped"),
        {**make_place(FIRST_ID + 7, -33.0), "address": None},
    ]
    return rows + [
        make_place(FIRST_ID + 10 + i, -40.0, float(i), city=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    extra_rows_by_table = {
        "weather_data": _make_readings(),
        "topic_messages": _make_messages(),
        "posted_records": _make_posts(),
        "csv_lines": _make_csv_lines(),
        "archive_requests": _make_requests(),
        "archive_responses": _make_responses(),
        "gazetteer": _make_places(),
        "weather_codes": [],
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(table_path(source_dir, name))
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            table_path(output_dir, name),
        )
