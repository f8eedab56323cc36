"""Check physical plans for the optimisations that keep the jobs efficient at scale."""

import re

import pytest

from skyledger.cli import find_jobs
from skyledger.operators import shuffles
from skyledger.quality import jobs as quality_jobs
from tests.compare import assert_matches_reference_sql

JOBS = find_jobs()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "normalize_hourly",
        "json_decode",
        "csv_scan",
        "archive_slice",
        "temperature_grid",
        "neighbour_lag_correlation",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InArrow|InPandas", plan_of(name)
    )


def test_month_filter_is_pushed_down_through_deduplication(plan_of):
    assert "GreaterThanOrEqual(date_local,2024-02-01" in plan_of(
        "dashboard_daily_precipitation"
    )


def test_series_scan_is_pruned_to_three_columns(plan_of):
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("frost_nights"))
    assert (
        columns == "temperature_2m:double,location_id:bigint,date_local:timestamp_ntz"
    )


def test_top_ten_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("daily_extremes_top")


def test_validation_filter_does_not_reparse_csv(plan_of):
    assert plan_of("csv_scan").count("from_csv") == 1


def test_skew_join_splits_hot_key_between_aggregation_stages(spark, capsys):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skew_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = skew_session.range(50_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    totals = (
        shuffles.join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .sum("id", "count")
    )
    assert len(totals.collect()) == 5001
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


def test_reconciliation_matches_reference_with_auto_broadcast_disabled(
    spark, awkward_dir
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = quality_jobs.topic_landing_reconcile(no_broadcast_session, awkward_dir)
    assert_matches_reference_sql(result, awkward_dir, "topic_landing_reconcile")
