"""Each deduplication task processes a bounded number of readings, regardless of the input split size."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.cli import find_jobs
from skyledger.operators.staging import count_copies, deduplicate_readings
from skyledger.sources.tables import table_path
from tests.builders import (
    NAN,
    collect_sorted_column,
    make_df,
    make_landing_df,
    make_message,
    make_reading,
)
from tests.plan_text import assert_replay_dedup_is_rebalanced, capture_query_plans

JOBS = find_jobs()

REPLAY_DEDUP_JOBS = [
    "daily_model_history",
    "landing_compaction",
    "approx_measure_quantiles",
    "dedup_rows",
    "incremental_daily_refresh",
    "key_and_clock_audit",
    "materialize_table",
    "materialize_view",
    "warehouse_replace",
    "stg_temperatures",
    "topic_publish",
    "model_tests",
    "fact_weather_resolved",
]


@pytest.fixture(scope="module")
def one_reading_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("one_reading"))
    make_landing_df(spark, [make_reading()] * 2).write.parquet(
        table_path(data_dir, "weather_data")
    )
    make_df(spark, "topic_messages", [make_message(0, make_reading())]).write.parquet(
        table_path(data_dir, "topic_messages")
    )
    return data_dir


@pytest.mark.parametrize("name", REPLAY_DEDUP_JOBS)
def test_readings_are_rebalanced_before_deduplication(spark, one_reading_dir, name):
    assert_replay_dedup_is_rebalanced(
        capture_query_plans(JOBS[name], spark, one_reading_dir)
    )


def test_count_copies_splits_skewed_key_across_tasks(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    readings_df = session.range(50_000, numPartitions=8).crossJoin(
        F.broadcast(make_landing_df(session, [make_reading(elevation=NAN)]))
    )
    counts_df = count_copies(
        readings_df.withColumn("location_id", F.expr("IF(id % 100 = 0, id, NULL)"))
    )
    assert sorted(row.copies for row in counts_df.collect()) == [1] * 500 + [49_500]
    counts_df.explain()
    assert re.search("AQEShuffleRead.* skewed", capsys.readouterr().out)


def test_count_copies_groups_duplicates_with_nulls_and_signed_zeros(spark):
    duplicates = [
        make_reading(None, None, precipitation=zero, elevation=NAN)
        for zero in (0.0, -0.0)
    ]
    readings_df = make_landing_df(
        spark, [*duplicates, make_reading(city=""), make_reading(city=None)]
    )
    assert collect_sorted_column(count_copies(readings_df), "copies") == [1, 1, 2]


def test_only_daily_model_shuffles_full_rows(spark, one_reading_dir):
    assert (
        capture_query_plans(JOBS["materialize_table"], spark, one_reading_dir).count(
            "REBALANCE_PARTITIONS_BY_COL"
        )
        == 1
    )


def test_message_keys_are_rebalanced_before_partial_aggregation(spark, one_reading_dir):
    plans = capture_query_plans(JOBS["model_tests"], spark, one_reading_dir)
    assert re.search(
        r"keys=\[msg_key#\d+\], functions=\[partial_count.*\n.*Project .*\n.*REBALANCE",
        plans,
    )


@pytest.fixture
def small_tasks(spark):
    """Return a session with far too few shuffle partitions to meet its rows-per-task limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.skyledger.rowsPerTask", 500)
    return session


def make_numbered_readings(spark, num_rows: int, location_id_expr: str = "id"):
    readings_df = spark.range(num_rows, numPartitions=8).crossJoin(
        F.broadcast(make_landing_df(spark, [make_reading(elevation=NAN)]))
    )
    return readings_df.withColumn("location_id", F.expr(location_id_expr))


@pytest.fixture(scope="module")
def many_readings_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("many_readings"))
    make_numbered_readings(spark, 2000).drop("id").write.parquet(
        table_path(data_dir, "weather_data")
    )
    revisions = [
        make_message(i, make_reading(i, precipitation=7.0)) for i in range(600)
    ]
    make_df(spark, "topic_messages", revisions).write.parquet(
        table_path(data_dir, "topic_messages")
    )
    return data_dir


@pytest.mark.parametrize("count", [2000, 20_000])
def test_partition_size_stays_bounded_as_table_grows(small_tasks, count):
    deduplicated_df = deduplicate_readings(make_numbered_readings(small_tasks, count))
    partition_sizes = collect_sorted_column(
        deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == count
    assert max(partition_sizes) < 600


def test_count_copies_splits_skewed_key_among_many_distinct_keys(small_tasks, capsys):
    small_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    counts_df = count_copies(
        make_numbered_readings(small_tasks, 50_000, "IF(id % 10 = 0, id, NULL)")
    )
    assert sorted(row.copies for row in counts_df.collect()) == [1] * 5000 + [45_000]
    counts_df.explain()
    plan = capsys.readouterr().out
    assert re.search("AQEShuffleRead.* skewed", plan)
    assert "REPARTITION_BY_NUM" in plan


def test_count_copies_groups_duplicates_with_many_partitions(small_tasks):
    readings_df = make_numbered_readings(small_tasks, 4000, "nullif(id DIV 2, 0)")
    readings_df = readings_df.withColumn(
        "precipitation", F.when(F.col("id") % 2 == 0, 0.0).otherwise(-0.0)
    )
    assert collect_sorted_column(count_copies(readings_df), "copies") == [2] * 2000


@pytest.mark.parametrize(
    "name",
    [
        "dedup_rows",
        "incremental_daily_refresh",
        "key_and_clock_audit",
        "warehouse_replace",
        "stg_temperatures",
        "topic_publish",
        "fact_weather_resolved",
    ],
)
def test_deduplication_partition_count_scales_with_row_count(
    small_tasks, many_readings_dir, name
):
    plans = capture_query_plans(JOBS[name], small_tasks, many_readings_dir)
    assert set(
        re.findall(r"Exchange hashpartitioning\(msg_key#.*\), ([A-Z_]+)", plans)
    ) == {"REPARTITION_BY_NUM"}


def test_incremental_refresh_uses_hash_join_to_avoid_sorting_history(
    small_tasks, many_readings_dir
):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = capture_query_plans(
        JOBS["incremental_daily_refresh"], small_tasks, many_readings_dir
    )
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plans)) == {"ShuffledHashJoin"}


def test_hourly_resolution_partition_count_scales_with_row_count(
    small_tasks, many_readings_dir
):
    plans = capture_query_plans(
        JOBS["fact_weather_resolved"], small_tasks, many_readings_dir
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*hour_no#.*\), ([A-Z_]+)", plans)
    ) == {"REPARTITION_BY_NUM"}
