"""Tests for fetching, idempotent publishing and repair. All archive responses and corrupt messages are synthetic."""

import io
import json
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

from skyledger.operators import archive
from skyledger.plans import jobs
from skyledger.plans.extract import ResponseCache
from skyledger.plans.pipeline import publish_responses
from skyledger.plans.site import Site
from skyledger.schema import MEASURES
from skyledger.sources import archive_http
from skyledger.sources.archive_batches import CallableBatchService
from skyledger.sources.archive_service import (
    CallableArchiveService,
    RecordedArchiveService,
)
from tests.builders import (
    body,
    collect_sorted_column,
    day,
    make_df,
    hour,
    make_hourly,
    make_request,
    make_response,
)
from tests.compare import assert_same_rows
from tests.counting import with_read_counter

ARCHIVE_CLIENT = archive_http.ArchiveHttpClient("https://archive.invalid")


def test_extract_and_publish_is_idempotent(spark, awkward_dir, folder):
    def extract_and_count_rows():
        jobs.extract_and_publish(spark, awkward_dir, folder)
        tables = ("topic", "rejected_records", "malformed_responses")
        return [spark.read.parquet(f"{folder}/{name}").count() for name in tables]

    initial_counts = extract_and_count_rows()
    assert all(initial_counts) and extract_and_count_rows() == initial_counts


def test_fetch_evaluates_service_responses_once(spark, folder):
    requests = make_df(
        spark,
        "archive_requests",
        [
            make_request(1, latitude=None),
            make_request(2, latitude=None),
            make_request(3),
        ],
    )
    service = RecordedArchiveService(
        make_df(
            spark,
            "archive_responses",
            [make_response(1), make_response(2), make_response(3, 3, 429)],
        )
    )
    responses, read_counter = with_read_counter(service.answer(requests))
    outcomes = ResponseCache(spark, f"{folder}/responses").fetch(
        requests, SimpleNamespace(answer=lambda _: responses)
    )
    assert_same_rows(
        outcomes, [(1, "fetched", 1, 1), (2, "cached", 0, 1), (3, "failed", 1, None)]
    )
    assert read_counter.value == 3


def test_publish_scans_responses_once_for_content_and_once_for_ids(spark, folder):
    responses, read_counter = with_read_counter(
        make_df(
            spark,
            "archive_responses",
            [make_response(1), make_response(2, hourly=None)],
        )
    )
    gazetteer = make_df(spark, "gazetteer", [(1, 34.0, 131.2, [("city", "Aoba")])])
    publish_responses(
        responses, gazetteer, day(0), day(0), Site.in_folder(spark, folder)
    )
    assert read_counter.value == 2 * 2


def test_publish_accounts_for_invalid_and_out_of_range_responses(spark, folder):
    valid = [
        make_response(1),
        make_response(1),
        make_response(2, hourly=make_hourly(first_hour=24)),
        make_response(3, hourly=make_hourly([])),
    ]
    invalid = [
        make_response(4, latitude=None),
        make_response(5, hourly=None),
        make_response(6, http_status=500),
    ]
    invalid += [
        make_response(7, hourly=make_hourly(first_hour=24, variables=[])),
        make_response(8, hourly=make_hourly(time_end=None)),
    ]
    site = Site.in_folder(spark, folder)
    gazetteer = make_df(spark, "gazetteer", [])
    for rows in ([], valid + invalid):
        publish_responses(
            make_df(spark, "archive_responses", rows), gazetteer, day(0), day(0), site
        )
    assert site.topic.read(spark).count() == 6
    assert (
        collect_sorted_column(
            spark.read.parquet(site.path("rejected_records")), "errors"
        )
        == ["latitude"] * 3
    )
    malformed = spark.read.parquet(site.path("malformed_responses")).select(
        "response_id", "reason"
    )
    assert_same_rows(malformed, [(5, "no_hourly"), (7, "wrong_count"), (8, "bad_axis")])
    assert collect_sorted_column(
        spark.read.parquet(site.path("published_responses")), "response_id"
    ) == [1, *range(1, 9)]


def test_arrays_are_sliced_to_date_range_before_explode(spark, capsys):
    six_hourly = make_hourly(
        range(12),
        first_hour=-7,
        step_seconds=21600,
        time_end=make_hourly()["time_start"] + 65 * 3600,
    )
    responses = [
        make_response(1, hourly=make_hourly(range(96))),
        make_response(2, hourly=six_hourly),
        make_response(3),
    ]
    gazetteer = make_df(spark, "gazetteer", [])
    records = archive.build_hourly_records(
        make_df(spark, "archive_responses", responses), gazetteer, days=(day(1), day(1))
    )
    expected = [(1, hour(offset), offset) for offset in range(24, 48)] + [
        (2, hour(6 * step - 7), step) for step in range(6, 10)
    ]
    assert_same_rows(
        records.select("response_id", "date_local", "weather_code"), expected
    )
    records.explain()
    assert "posexplode(slice(" in capsys.readouterr().out


def test_malformed_responses_do_not_fail_other_requests(spark, folder, monkeypatch):
    valid = {
        "latitude": 1.0,
        "hourly": {
            "time": [0],
            **{name: [index] for index, name in enumerate(MEASURES)},
        },
    }
    mistyped = {
        "latitude": "north",
        "timezone_abbreviation": 9,
        "hourly": {"time": [0], "is_day": ["yes"]},
    }
    bodies = [
        *map(json.dumps, [valid, [], None, mistyped, {"hourly": {"time": ["noon"]}}]),
        "<html>",
    ]

    def fake_urlopen(url, timeout):
        return io.BytesIO(
            bodies[int(float(parse_qs(urlsplit(url).query)["latitude"][0]))].encode()
        )

    monkeypatch.setattr(archive_http, "urlopen", fake_urlopen)
    rows = [
        make_request(request_id, latitude=float(request_id), variables=MEASURES[::-1])
        for request_id in range(len(bodies) + 1)
    ]
    cache = ResponseCache(spark, f"{folder}/responses")
    outcomes = cache.fetch(
        make_df(spark, "archive_requests", rows),
        CallableArchiveService(ARCHIVE_CLIENT, connections=1),
    )
    assert [row.outcome for row in outcomes.orderBy("request_id").collect()] == [
        "fetched"
    ] * len(bodies) + ["failed"]
    assert collect_sorted_column(archive.find_malformed(cache.read()), "reason") == [
        "no_hourly"
    ] * (len(bodies) - 1)
    assert_same_rows(
        archive.explode_hourly(cache.read()).select(*MEASURES), [range(12)]
    )


def test_locations_are_batched_and_responses_matched_by_position(
    spark, folder, monkeypatch
):
    def fake_urlopen(url, timeout):
        latitudes = [
            float(text)
            for text in parse_qs(urlsplit(url).query)["latitude"][0].split(",")
        ]
        responses = [
            None if latitude == 2 else {"latitude": latitude + 0.5}
            for latitude in latitudes
        ]
        return io.BytesIO(
            json.dumps(responses[1:] if latitudes == [4, 5] else responses).encode()
        )

    monkeypatch.setattr(archive_http, "urlopen", fake_urlopen)
    rows = [
        make_request(request_id, latitude=float(request_id))
        for request_id in range(1, 6)
    ]
    rows += [make_request(6, latitude=1.0), make_request(7, timezone=None)]
    rows += [make_request(8, end_date=day(-1)), make_request(9, variables=[])]
    cache = ResponseCache(spark, f"{folder}/responses")

    def fetch():
        outcomes = cache.fetch_together(
            make_df(spark, "archive_requests", rows),
            CallableBatchService(ARCHIVE_CLIENT.together),
            3,
        )
        return [
            tuple(row)
            for row in outcomes.orderBy("request_id")
            .select("call_id", "slot_no", "outcome")
            .collect()
        ]

    initial_outcomes = [
        (1, 0, "answered"),
        (1, 1, "unanswered"),
        (1, 2, "answered"),
        (4, 0, "unanswered"),
        (4, 1, "unanswered"),
    ]
    assert fetch() == [
        *initial_outcomes,
        (1, 0, "answered"),
        (7, 0, "answered"),
        *[(None, None, "invalid")] * 2,
    ]
    cached = (None, None, "answered")
    assert fetch()[:7] == [
        cached,
        (2, 0, "unanswered"),
        cached,
        (2, 1, "answered"),
        (2, 2, "answered"),
        cached,
        cached,
    ]
    assert cache.read().filter("latitude != parameters.latitude + 0.5").isEmpty()
