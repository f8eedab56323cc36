import csv
import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.operators import archive, marts
from skyledger.operators.requests import build_requests, plan_backfill
from skyledger.operators.staging import deduplicate_readings
from skyledger.operators.validation import CSV_HEADER
from skyledger.plans import jobs, pipeline, steps
from skyledger.plans.compaction import compact_landing
from skyledger.plans.current_hours import CurrentHoursTable
from skyledger.plans.daily_table import DailyTable
from skyledger.plans.extract import ResponseCache
from skyledger.plans.site import Site
from skyledger.quality import jobs as quality_jobs
from skyledger.schema import WIRE_NAMES
from skyledger.sources.archive_service import (
    CallableArchiveService,
    RecordedArchiveService,
    RetryPolicy,
)
from skyledger.sources.tables import read_readings, read_table
from tests.builders import (
    NAN,
    collect_sorted_column,
    day,
    make_df,
    hour,
    make_hourly,
    make_landing_df,
    make_message,
    make_reading,
    make_request,
    make_response,
)
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    fetch_reference_rows,
)
from tests.counting import with_read_counter


def read_csv_rows(path: str) -> list[list[str]]:
    rows = []
    for csv_path in Path(path).glob("*.csv"):
        with csv_path.open(newline="", encoding="utf-8") as file:
            header, *data_rows = csv.reader(file)
        assert tuple(header) == WIRE_NAMES
        rows += data_rows
    return rows


def test_relative_site_resolves_warehouse_against_working_directory(spark):
    assert (
        Site.in_folder(spark, "site").warehouse.folder
        == f"file:{Path.cwd()}/site/warehouse"
    )


@pytest.mark.parametrize("job", [jobs.stg_cities, steps.cities_sorted])
def test_cities_are_sorted_by_id_with_nulls_first(spark, awkward_dir, job):
    ids = [row.location_id for row in job(spark, awkward_dir).collect()]
    assert ids == sorted(ids, key=lambda value: -math.inf if value is None else value)
    assert ids[0] is None


def test_pipeline_recovers_from_interruption_at_any_stage(
    spark, small_dir, folder, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    for stage in ("publish_records", "run_refresh", "run_models"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(pipeline, stage, interrupt)
            jobs.archive_to_fact(spark, small_dir, folder, "stopped")
    assert_matches_reference_sql(
        jobs.archive_to_fact(spark, small_dir, folder, "stopped"),
        small_dir,
        "archive_to_fact",
    )
    fetched = [
        row
        for row in fetch_reference_rows(small_dir, "archive_extract")
        if row[1] == "fetched"
    ]
    assert spark.read.parquet(f"{folder}/responses").count() == len(fetched)


def test_every_extracted_hour_is_published_or_rejected(spark, awkward_dir, folder):
    published_count = jobs.extract_and_publish(spark, awkward_dir, folder).count()
    rejection_errors = collect_sorted_column(
        spark.read.parquet(f"{folder}/rejected_records"), "errors"
    )
    assert published_count + len(rejection_errors) == len(
        read_csv_rows(f"{folder}/hourly_csv")
    )
    assert "timezone" in rejection_errors
    reasons = set(
        collect_sorted_column(
            spark.read.parquet(f"{folder}/malformed_responses"), "reason"
        )
    )
    assert reasons == {"no_hourly", "bad_axis", "wrong_count", "wrong_length"}


def test_every_csv_line_is_skipped_rejected_or_published(spark, awkward_dir, folder):
    lines = read_table(spark, awkward_dir, "csv_lines")
    published_count = jobs.csv_to_topic(spark, awkward_dir, folder).count()
    rejected = spark.read.parquet(f"{folder}/rejected_lines")
    assert (
        published_count
        + rejected.count()
        + lines.filter(F.col("line_text").isin("", CSV_HEADER)).count()
        == lines.count()
    )
    assert {"file_name", "line_no", "line_text", "errors"} <= set(rejected.columns)


def test_validation_stores_typed_records_and_rejected_bodies(
    spark, awkward_dir, folder
):
    acceptance_counts = Counter(
        collect_sorted_column(
            jobs.validate_records(spark, awkward_dir, folder), "accepted"
        )
    )
    accepted = spark.read.parquet(f"{folder}/validated_posts/accepted=true").select(
        "record.*"
    )
    assert accepted.dropna().count() == acceptance_counts[True]
    assert dict(accepted.dtypes)["weather_code"] == "int"
    assert "ping" in collect_sorted_column(
        spark.read.parquet(f"{folder}/validated_posts/accepted=false"), "body"
    )


def test_clean_and_quarantined_rows_reconcile_with_deduplicated_input(
    spark, awkward_dir, folder
):
    quality_jobs.range_quarantine(spark, awkward_dir, folder)
    checked_readings = spark.read.parquet(f"{folder}/checked_readings")
    assert_same_rows(
        checked_readings.drop("verdict", "broken_rules"),
        deduplicate_readings(read_readings(spark, awkward_dir)),
    )


def test_second_fetch_retries_only_failed_requests(spark, folder):
    cache = ResponseCache(spark, f"{folder}/responses")
    requests = make_df(
        spark,
        "archive_requests",
        [make_request(1, latitude=None), make_request(2, location_id=2)],
    )
    first_service = RecordedArchiveService(
        make_df(
            spark,
            "archive_responses",
            [make_response(10, 1), make_response(20, 2, 429)],
        )
    )
    assert_same_rows(
        cache.fetch(requests, first_service),
        [(1, "fetched", 1, 10), (2, "failed", 1, None)],
    )
    second_service = RecordedArchiveService(
        make_df(
            spark, "archive_responses", [make_response(11, 1), make_response(21, 2)]
        )
    )
    assert_same_rows(
        cache.fetch(requests, second_service),
        [(1, "cached", 0, 10), (2, "fetched", 1, 21)],
    )
    assert collect_sorted_column(cache.responses_to(requests), "response_id") == [
        10,
        21,
    ]


def test_fetch_makes_no_redundant_service_calls(spark, folder):
    statuses_by_location = {1: [500, None, 200], 2: [429, 200], 3: [504] * 6}
    success_response = {"http_status": 200, "hourly": make_hourly()}

    def fake_call(parameters):
        call_log = Path(folder, f"calls-{parameters['location_id']}")
        with call_log.open("a") as file:
            file.write(".")
        status = statuses_by_location[parameters["location_id"]][
            len(call_log.read_text()) - 1
        ]
        if status is None:
            raise ConnectionResetError
        return success_response if status == 200 else {"http_status": status}

    rows = [
        make_request(request_id, location_id=location_id)
        for request_id, location_id in enumerate([1, 1, 2, 2, 2, 3])
    ]
    cache = ResponseCache(spark, f"{folder}/responses")
    outcomes = cache.fetch(
        make_df(spark, "archive_requests", rows),
        CallableArchiveService(fake_call, RetryPolicy(backoff_seconds=0)),
    )
    assert_same_rows(
        outcomes.drop("response_id"),
        [
            (0, "fetched", 3),
            (1, "cached", 0),
            (2, "failed", 1),
            (3, "fetched", 1),
            (4, "cached", 0),
            (5, "failed", 6),
        ],
    )
    assert {
        location_id: len(Path(folder, f"calls-{location_id}").read_text())
        for location_id in statuses_by_location
    } == {1: 3, 2: 2, 3: 6}
    assert archive.explode_hourly(cache.read()).count() == 6


def test_build_requests_deduplicates_by_location_and_date_range(spark):
    schema = "location_id BIGINT, latitude DOUBLE, longitude DOUBLE, start_date DATE, end_date DATE"
    requests = build_requests(
        make_df(
            spark,
            schema,
            [(index // 2, 34.0, 131.2, day(0), day(9)) for index in range(4)],
        )
    )
    assert requests.dtypes == make_df(spark, "archive_requests", []).dtypes
    assert (
        len(set(collect_sorted_column(requests, "request_id"))) == requests.count() == 2
    )


def test_backfill_plan_respects_daily_quota(spark):
    location_ids = [-(2**62), -1, 0, 2**21, 2**43]
    requests = make_df(
        spark,
        "archive_requests",
        [
            make_request(request_id, location_id=location_id)
            for request_id, location_id in enumerate(location_ids)
        ],
    )
    plan = plan_backfill(requests, make_landing_df(spark, []), daily_quota=2)
    assert_same_rows(
        plan.select("location_id", "request_no", "run_day"),
        zip(location_ids, range(1, 6), [1, 1, 2, 2, 3]),
    )


def test_sample_is_fixed_size_and_uniform_with_unmodified_rows(
    spark, awkward_dir, folder
):
    population = fetch_reference_rows(awkward_dir, "archive_records")
    sample = jobs.sample_fixed_n(spark, awkward_dir, folder).collect()
    assert (
        len({row[:2] for row in sample})
        == len(sample)
        == len(read_csv_rows(f"{folder}/sample_csv"))
        == 200
    )
    sampled_keys = {row[:2] for row in sample}
    assert_same_rows(
        sample, [row for row in population if row[:2] in sampled_keys], tolerance=0
    )
    sample_counts = Counter(row.location_id for row in sample)
    for location_id, row_count in Counter(row[14] for row in population).items():
        expected_count = 200 * row_count / len(population)
        assert abs(sample_counts[location_id] - expected_count) <= 6 + 4 * math.sqrt(
            expected_count
        )


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def sample_ids(df, seed):
        return collect_sorted_column(
            archive.sample_fixed_size(df, 10, seed, ["id"]), "id"
        )

    df = spark.range(1000)
    assert (
        sample_ids(df, 1)
        == sample_ids(df.orderBy(F.desc("id")).repartition(7), 1)
        != sample_ids(df, 2)
    )
    assert sample_ids(spark.range(3), 1) == [0, 1, 2]


def test_current_hours_merge_is_order_independent_and_idempotent(spark, folder):
    responses_by_id = {
        1: make_response(1, hourly=make_hourly([1.0, 1.0, 1.0])),
        2: make_response(2, hourly=make_hourly([2.0, NAN, None])),
        3: make_response(3, hourly=make_hourly([None, 3.0])),
    }
    table = CurrentHoursTable(spark, f"{folder}/hours")
    for response_id in (3, 1, 2, 1):
        table.merge(make_df(spark, "archive_responses", [responses_by_id[response_id]]))
    assert_same_rows(
        table.read().select("temperature_2m", "response_id"),
        [(2.0, 3), (3.0, 3), (1.0, 2)],
    )


def test_current_hours_merge_quarantines_invalid_responses_with_reason(spark, folder):
    far_future = make_hourly(time_start=10**15, time_end=10**15 + 3 * 3600)
    invalid = [
        make_response(2, hourly=far_future),
        make_response(3, location_id=None),
        make_response(4, hourly=None),
        make_response(5, 5, 500),
    ]
    table = CurrentHoursTable(spark, f"{folder}/hours")
    for _ in range(2):
        table.merge(make_df(spark, "archive_responses", [make_response(1), *invalid]))
    quarantined = spark.read.parquet(f"{folder}/hours.set_aside").select(
        "response_id", "reason"
    )
    assert_same_rows(
        quarantined, [(2, "off_calendar"), (3, "no_location"), (4, "no_hourly")]
    )


def test_daily_table_merge_is_idempotent(spark, folder):
    history = [
        make_reading(1, hour(0), precipitation=1.0),
        make_reading(2, hour(0)),
        make_reading(3, hour(0)),
    ]
    new_readings = [
        history[1],
        make_reading(1, hour(0), precipitation=2.0),
        make_reading(1, hour(24 * 40)),
        make_reading(None),
    ]
    table = DailyTable(spark, folder, make_landing_df(spark, history))

    def merge():
        table.build_once()
        return table.merge_and_compare(make_landing_df(spark, new_readings)).select(
            "location_id", "AccumPrecipitation", "change_kind"
        )

    assert_same_rows(
        merge(),
        [
            (1, 3.0, "updated"),
            (1, 0.0, "inserted"),
            (2, 0.0, "unchanged"),
            (3, 0.0, "unchanged"),
        ],
    )
    assert_same_rows(
        merge(),
        [
            (location_id, mm, "unchanged")
            for location_id, mm in [(1, 3.0), (1, 0.0), (2, 0.0), (3, 0.0)]
        ],
    )


def test_first_refresh_reads_messages_once_without_rescanning_history(spark, folder):
    history, history_reads = with_read_counter(
        make_landing_df(
            spark,
            [
                make_reading(1, hour(offset), precipitation=offset)
                for offset in range(3)
            ],
        )
    )
    valid_messages = [
        make_message(1, make_reading(1, hour(1), precipitation=1.0)),
        make_message(2, make_reading(1, hour(1), precipitation=4.0)),
    ]
    messages, message_reads = with_read_counter(
        make_df(spark, "topic_messages", [*valid_messages, make_message(3, None)])
    )
    table = DailyTable(spark, folder, history)
    table.build_once()
    history_reads.value = 0
    assert_same_rows(
        table.merge_new_messages(messages).select("AccumPrecipitation", "change_kind"),
        [(7.0, "updated")],
    )
    assert (history_reads.value, message_reads.value) == (0, 3)
    assert Path(folder, "daily.offset").read_text() == "3"


def test_later_refresh_includes_readings_landed_since_initial_build(spark, folder):
    def refresh(history, messages):
        table = DailyTable(spark, folder, make_landing_df(spark, history))
        table.build_once()
        merged = table.merge_new_messages(make_df(spark, "topic_messages", messages))
        return merged.select("MaxTemperature", "AccumPrecipitation", "change_kind")

    assert refresh([], []).isEmpty()
    history = [
        make_reading(temperature_2m=9.0),
        make_reading(precipitation=1.0),
        make_reading(None),
        make_reading(at=None),
    ]
    assert_same_rows(
        refresh(history, [make_message(1, history[1])] * 2), [(9.0, 1.0, "inserted")]
    )
    assert_same_rows(refresh(history, []), [(9.0, 1.0, "unchanged")])


def test_preaggregation_preserves_daily_model_with_and_without_replays(spark):
    rows = [
        make_reading(
            1, hour(offset), temperature_2m=offset, apparent_temperature=-offset
        )
        for offset in range(48)
    ]
    assert marts.preaggregate_dry_readings(make_landing_df(spark, rows)).count() == 4
    amounts = [None, NAN, 0.0, -0.0, -1.5, 0.25, math.inf]
    rows += [
        make_reading(10 + index, precipitation=mm, temperature_2m=mm)
        for index, mm in enumerate(amounts)
    ]
    rows += [
        make_reading(2, precipitation=mm, temperature_2m=mm, city=city)
        for mm in amounts[:-1]
        for city in (None, "")
    ]
    rows += [
        make_reading(None),
        make_reading(at=None),
        make_reading(None, None, precipitation=1.0),
    ]
    readings = make_landing_df(spark, rows * 2)
    expected = marts.build_daily_model(readings.distinct())
    preaggregated = marts.preaggregate_dry_readings(readings)
    for input_df in (preaggregated, preaggregated.unionByName(readings)):
        assert_same_rows(
            marts.build_daily_model(deduplicate_readings(input_df)), expected
        )


def test_compaction_preserves_distinct_rows_and_is_idempotent(
    spark, awkward_dir, folder
):
    readings = read_readings(spark, awkward_dir)
    compact_landing(readings, f"{folder}/once")
    compacted = spark.read.parquet(f"{folder}/once").drop("local_month")
    assert_same_rows(compacted, readings.distinct())
    assert Path(folder, "once", "local_month=2024-03-01").is_dir()
    assert (
        compact_landing(compacted, f"{folder}/twice")
        .filter("rows_before != rows_after")
        .isEmpty()
    )


def test_database_round_trip_preserves_duplicates_when_scratch_root_is_file_url(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        "skyledger.sources.scratch.shared_root", lambda _: f"file://{folder}/shared"
    )
    make_landing_df(
        spark, [make_reading(1), make_reading(1), make_reading(None, None)]
    ).write.parquet(f"{folder}/weather_data.parquet")
    row_counts = jobs.landing_database_round_trip(spark, folder)
    assert_same_rows(
        row_counts,
        [(*make_reading(1).values(), 2), (*make_reading(None, None).values(), 1)],
    )
