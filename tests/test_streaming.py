"""Results must not depend on batch boundaries, arrival order or restarts, including mid-batch restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.plans import steps
from skyledger.schema import LANDING_SCHEMA
from skyledger.sources.tables import read_table, table_path
from skyledger.streaming import jobs
from skyledger.streaming.alerts import RainAlerts, WindEpisodes
from skyledger.streaming.delivery import DeliveryCheck
from skyledger.streaming.live_tables import DailyRollup
from skyledger.streaming.monitoring import FeedOutages
from tests.builders import (
    body,
    collect_sorted_column,
    make_df,
    hour,
    make_landing_df,
    make_message,
    make_reading,
)
from tests.compare import assert_same_rows


def write_input_part(
    source_dir: str, input_dir: str, tables: list[str], part: str
) -> None:
    """Add one Parquet file to each input table: the even or odd rows of the source's second half, or its first half."""
    for name in tables:
        rows = pq.read_table(table_path(source_dir, name))
        half = len(rows) // 2
        indices = {
            "even": range(half, len(rows), 2),
            "odd": range(half + 1, len(rows), 2),
            "early": range(half),
        }[part]
        Path(table_path(input_dir, name)).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows.take(list(indices)),
            Path(table_path(input_dir, name), f"{part}.parquet"),
        )


def test_console_sink_prints_each_batch(spark, small_dir, capsys):
    jobs.console_sink(spark, small_dir, rows=3)
    assert "only showing top 3 rows" in capsys.readouterr().out


def run_batch(spark, job, *messages):
    """Process the messages as one micro-batch, without a streaming query, and return the job's result."""
    job.write_batch(
        job.transform(make_df(spark, "topic_messages", messages)),
        str(messages[0]["msg_offset"]),
    )
    return job.result()


def list_parquet_files(table_dir) -> set[Path]:
    return set(Path(table_dir).glob("period=*/*.parquet"))


@pytest.mark.parametrize(
    ("job_class", "table"),
    [(DailyRollup, "daily"), (RainAlerts, "alerts"), (WindEpisodes, "episodes")],
)
def test_late_message_reads_and_rewrites_only_its_day_and_bucket(
    spark, folder, job_class, table
):
    def make_storm_message(location_id, hour_no):
        return make_message(
            100 * hour_no + location_id,
            make_reading(
                location_id, hour(hour_no), precipitation=9.0, wind_speed_10m=50.0
            ),
        )

    job = job_class(spark, folder)
    run_batch(
        spark,
        job,
        *[
            make_storm_message(location_id, 24 * days + 12)
            for location_id in range(12)
            for days in (0, 5, 10)
        ],
    )
    files_before = list_parquet_files(f"{folder}/{table}")
    # Corrupt the other days' partitions so that reading any of them fails.
    for file in files_before:
        if "2024-01-06" not in str(file):
            file.write_bytes(b"not Parquet")
    run_batch(spark, job, make_storm_message(3, 24 * 5 + 13))
    (rewritten_partition,) = {
        file.parent.name
        for file in files_before ^ list_parquet_files(f"{folder}/{table}")
    }
    assert rewritten_partition.startswith("period=2024-01-06_")
    assert len({file.parent for file in files_before if "2024-01-06" in str(file)}) > 1


@pytest.mark.parametrize(
    ("job_class", "table"),
    [
        (DailyRollup, "merged_readings"),
        (RainAlerts, "hours"),
        (WindEpisodes, "windy_readings"),
    ],
)
def test_replayed_batch_does_not_duplicate_stored_readings(
    spark, folder, job_class, table
):
    job = job_class(spark, folder)
    for _ in range(2):
        run_batch(
            spark,
            job,
            *[
                make_message(
                    hour_no,
                    make_reading(1, hour(hour_no), wind_speed_10m=50.0, city=None),
                )
                for hour_no in range(3)
            ],
        )
    assert spark.read.parquet(f"{folder}/{table}").count() == 3


def test_finalized_outage_partitions_are_not_reread(spark, folder):
    job = FeedOutages(spark, folder)
    run_batch(
        spark,
        job,
        *[make_message(days, make_reading(), hour(24 * days)) for days in range(3)],
    )
    (finalized_file,) = [
        file
        for file in list_parquet_files(f"{folder}/spells")
        if "2024-01-02" in str(file)
    ]
    original_bytes = finalized_file.read_bytes()
    # Corrupt the file so that any read fails, then restore it before reading the result.
    finalized_file.write_bytes(b"not Parquet")
    run_batch(spark, job, make_message(3, make_reading(), hour(72)))
    finalized_file.write_bytes(original_bytes)
    assert_same_rows(
        job.result(), [(1, hour(24 * days), hour(24 * days + 24)) for days in range(3)]
    )


def test_revised_reading_retracts_alert(spark, folder):
    job = RainAlerts(spark, folder)
    alerts_df = run_batch(
        spark, job, make_message(1, make_reading(1, hour(2), precipitation=5.0))
    )
    assert collect_sorted_column(alerts_df, "period_start") == [
        hour(start) for start in range(-3, 3)
    ]
    assert run_batch(
        spark, job, make_message(2, make_reading(1, hour(2), precipitation=4.9))
    ).isEmpty()


def test_late_reading_merges_episodes_across_month_boundary(spark, folder):
    def make_high_wind_message(offset, hour_no):
        return make_message(
            offset, make_reading(1, hour(hour_no), wind_speed_10m=30.0 + offset)
        )

    job = WindEpisodes(spark, folder)
    assert (
        run_batch(
            spark, job, make_high_wind_message(1, -3), make_high_wind_message(2, 3)
        ).count()
        == 2
    )
    assert_same_rows(
        run_batch(
            spark, job, make_high_wind_message(3, 0), make_high_wind_message(4, 0)
        ),
        [(1, hour(-3), hour(3), 3, 34.0)],
    )


def test_outage_opens_as_topic_time_advances_and_closes_on_late_message(spark, folder):
    job = FeedOutages(spark, folder)
    assert run_batch(
        spark,
        job,
        make_message(1, make_reading(), hour(0)),
        make_message(2, None, hour(3)),
    ).isEmpty()
    assert_same_rows(
        run_batch(spark, job, make_message(3, None, hour(4))), [(1, hour(0), None)]
    )
    assert_same_rows(
        run_batch(spark, job, make_message(4, make_reading(), hour(6))),
        [(1, hour(0), hour(6))],
    )
    assert run_batch(spark, job, make_message(5, make_reading(), hour(3))).isEmpty()


def test_delivery_window_bounds_are_inclusive(spark, folder):
    def minute(minute_no):
        return hour(minute_no / 60)

    job = DeliveryCheck(spark, folder)
    posts_df = make_df(
        spark, "posted_records", [(1, minute(-3), body()), (2, minute(60), body())]
    )
    arrival_minutes = {1: -3.001, 2: 7.001, 3: 7, 4: -3}
    messages = [
        make_message(offset, make_reading(), minute(minute_no))
        for offset, minute_no in arrival_minutes.items()
    ]
    messages_df = make_df(spark, "topic_messages", messages)
    job.write_batch(job.transform(posts_df, messages_df.limit(0)), "posts")
    assert collect_sorted_column(job.undelivered(), "post_id") == [1, 2]
    job.write_batch(job.transform(posts_df.limit(0), messages_df), "messages")
    assert_same_rows(job.result(), [(1, 2, 3, 600.0), (2, 0, None, None)])


def test_retry_storm_is_matched_across_time_slot_subdivisions(spark, folder):
    rng = random.Random(13)
    post_times, arrival_times = (
        [
            hour(0)
            + timedelta(minutes=rng.randrange(40), milliseconds=rng.randrange(30))
            for _ in range(300)
        ]
        for _ in range(2)
    )
    expected = []
    for post_id, posted_at in enumerate(post_times):
        offsets = [
            offset
            for offset, arrived_at in enumerate(arrival_times)
            if posted_at <= arrived_at <= posted_at + timedelta(minutes=10)
        ]
        first_match = (
            (offsets[0], (arrival_times[offsets[0]] - posted_at).total_seconds())
            if offsets
            else (None, None)
        )
        expected.append((post_id, len(offsets), *first_match))
    posts_df = make_df(
        spark,
        "posted_records",
        [(post_id, posted_at, body()) for post_id, posted_at in enumerate(post_times)],
    )
    messages_df = make_df(
        spark,
        "topic_messages",
        [
            make_message(offset, make_reading(), arrived_at)
            for offset, arrived_at in enumerate(arrival_times)
        ],
    )
    job = DeliveryCheck(spark, folder)
    job.write_batch(job.transform(posts_df, messages_df), "storm")
    assert_same_rows(job.result(), expected)


def test_jdbc_append_resumes_with_file_url_directory(spark, folder):
    rows = [make_reading(1), make_reading(2)]
    for offset, row in enumerate(rows):
        messages_df = make_df(spark, "topic_messages", [make_message(offset, row)])
        messages_df.write.mode("append").parquet(table_path(folder, "topic_messages"))
        stored_df = steps.jdbc_append(spark, folder, f"file://{folder}/site")
        assert_same_rows(stored_df, make_landing_df(spark, rows[: offset + 1]))
