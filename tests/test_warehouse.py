"""The warehouse load, models and dashboard read upstream data without modifying it."""

from datetime import date
from functools import reduce
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import marts
from skyledger.operators.staging import with_staging_types
from skyledger.plans import steps
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    NAN,
    collect_sorted_column,
    day,
    make_df,
    hour,
    make_landing_df,
    make_message,
    make_reading,
)
from tests.compare import assert_same_rows

FEBRUARY = date(2024, 2, 1)
ROWS = [
    make_reading(1, hour(0), precipitation=0.5),
    make_reading(1, hour(0), precipitation=0.5),
    make_reading(1, hour(24 * 31), precipitation=2.0, elevation=99.0),
    make_reading(2, hour(24 * 31), precipitation=0.25, temperature_2m=9.0),
    make_reading(3, hour(24 * 31), city=None),
    make_reading(None, None, precipitation=NAN),
]


@pytest.mark.parametrize("in_folder", [True, False])
def test_failed_replace_keeps_previous_snapshot(spark, folder, in_folder):
    warehouse = Warehouse(f"failing_{in_folder}", folder if in_folder else None)
    for num_rows in (1, 2, 3):
        warehouse.replace_table("numbers", spark.range(num_rows))
        with pytest.raises(PySparkException, match="lost the source"):
            warehouse.replace_table(
                "numbers",
                spark.range(9).filter(F.raise_error("lost the source").isNull()),
            )
        assert warehouse.read(spark, "numbers").count() == num_rows


def test_path_based_table_persists_without_catalog_and_protects_unrelated_files(
    spark, folder
):
    Warehouse("remembering", folder).replace_table("numbers", spark.range(2))
    new_warehouse = Warehouse("forgetful", folder)
    assert (
        new_warehouse.has_table(spark, "numbers")
        and new_warehouse.read(spark, "numbers").count() == 2
    )
    Path(folder, "numbers.snapshots", "second").mkdir()
    Path(folder, "numbers.snapshots", "second", "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        new_warehouse.replace_table("numbers", spark.range(5))


def test_jdbc_scan_accepts_file_url_directory(spark, folder):
    messages = [
        make_message(0, make_reading(1)),
        make_message(1, make_reading(1)),
        make_message(2, make_reading(2)),
    ]
    make_df(spark, "topic_messages", messages).write.parquet(
        f"{folder}/topic_messages.parquet"
    )
    staged_df = steps.jdbc_scan(spark, folder, f"file://{folder}/site")
    assert_same_rows(
        staged_df,
        with_staging_types(make_landing_df(spark, [make_reading(1), make_reading(2)])),
    )


def test_extreme_daily_totals_round_half_away_from_zero(spark):
    precipitation_by_location = {1: 2000000.125, 2: 1.00499999995, 3: 1e307}
    daily_df = marts.build_daily_model(
        make_landing_df(
            spark,
            [
                make_reading(location_id, precipitation=mm)
                for location_id, mm in precipitation_by_location.items()
            ],
        )
    )
    assert collect_sorted_column(daily_df, "AccumPrecipitation") == [
        1.0,
        2000000.13,
        1e307,
    ]


def test_daily_history_adds_version_only_when_refresh_changes_values(spark):
    original = make_reading(precipitation=1.0)
    revised = make_reading(precipitation=2.0, temperature_2m=7.0)
    arrivals = [
        (0, original),
        (1, original),
        (2, make_reading(1, hour(1), precipitation=0.004)),
        (3, revised),
        (4, revised),
    ]
    batch_dfs = [
        make_landing_df(spark, [row]).withColumn("appended_at", F.lit(day(day_no)))
        for day_no, row in arrivals
    ]
    history_df = marts.build_daily_history(reduce(DataFrame.union, batch_dfs))
    assert_same_rows(
        history_df.select(
            "version_no",
            "MaxTemperature",
            "AccumPrecipitation",
            "valid_from",
            "valid_to",
        ),
        [(1, 5.25, 1.0, day(0), day(3)), (2, 7.0, 3.0, day(3), None)],
    )
