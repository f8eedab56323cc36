"""Warehouse models and the dashboard series derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of, month_of
from skyledger.functions.numbers import nan_to_null, rounded_total
from skyledger.operators.shuffles import aggregate_mostly_unique
from skyledger.schema import LANDING_COLUMNS

DAILY_KEY = ("Date", "location_id")

DAILY_MEASURES = (
    "MaxTemperature",
    "MinTemperature",
    "MaxApparentTemperature",
    "MinApparentTemperature",
    "AccumPrecipitation",
)

DAILY_SCHEMA = "Date DATE, location_id BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in DAILY_MEASURES
)

FACT_COLUMNS = (*DAILY_KEY, "city", "latitude", "longitude", *DAILY_MEASURES)

# The fact is defined in SQL because the warehouse stores it as a view.
FACT_SELECT = f"SELECT {', '.join(FACT_COLUMNS)} FROM {{daily}} JOIN {{locations}} USING (location_id)"


def build_location_model(readings: DataFrame) -> DataFrame:
    """Return the distinct sets of location attributes. A location that moved or was renamed has multiple rows."""
    coordinates = [
        nan_to_null(name).alias(name) for name in ("latitude", "longitude", "elevation")
    ]
    return readings.select("location_id", *coordinates, "city", "timezone").distinct()


def sort_by_location_id(locations: DataFrame) -> DataFrame:
    """Sort locations for display by `location_id`, nulls first."""
    return locations.orderBy(F.col("location_id").asc_nulls_first())


def build_daily_model(distinct_readings: DataFrame) -> DataFrame:
    """Aggregate min/max temperatures and total precipitation per local day and location, including all revisions."""
    air_temp = nan_to_null("temperature_2m")
    apparent_temp = nan_to_null("apparent_temperature")
    extremes = [
        F.round(agg_func(temperature), 2)
        for temperature in (air_temp, apparent_temp)
        for agg_func in (F.max, F.min)
    ]
    total_precipitation = rounded_total(F.sum(nan_to_null("precipitation")))
    by_day = distinct_readings.groupBy(day_of("date_local"), "location_id")
    return by_day.agg(*extremes, total_precipitation).toDF(*DAILY_KEY, *DAILY_MEASURES)


def has_precipitation() -> Column:
    """Return true for non-zero precipitation. Duplicates of other readings do not affect the daily model."""
    return F.coalesce(nan_to_null("precipitation") != 0, F.lit(False))


def preaggregate_dry_readings(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings without precipitation into one max row and one min row per location-day.

    Readings with precipitation are kept intact so they can still be deduplicated. After deduplication, the result
    gives the same daily model as the input, whether used alone or unioned with more readings.
    """
    measures = ("temperature_2m", "apparent_temperature", "precipitation")
    extremes = [
        F.struct(*[agg_func(nan_to_null(name)).alias(name) for name in measures])
        for agg_func in (F.max, F.min)
    ]
    dry_extremes = (
        readings.filter(~has_precipitation())
        .groupBy(day_of("date_local").alias("Date"), "location_id")
        .agg(
            F.min("date_local").alias("date_local"),
            F.array(*extremes).alias("extremes"),
        )
        .select("location_id", "date_local", F.inline("extremes"))
    )
    return readings.filter(has_precipitation()).unionByName(
        dry_extremes, allowMissingColumns=True
    )


def build_daily_history(readings: DataFrame) -> DataFrame:
    """Build the version history of the daily model, as if it were refreshed after each UTC day of `appended_at`.

    A new version starts when a rounded measure changes. Duplicate readings count once, on their first ingestion day.
    """
    air_temp = nan_to_null("temperature_2m")
    apparent_temp = nan_to_null("apparent_temperature")
    agg_specs = [
        (F.max, air_temp),
        (F.min, air_temp),
        (F.max, apparent_temp),
        (F.min, apparent_temp),
        (F.sum, nan_to_null("precipitation")),
    ]
    first_seen = aggregate_mostly_unique(
        readings, LANDING_COLUMNS, F.min(day_of("appended_at")).alias("valid_from")
    )
    by_refresh = first_seen.groupBy(
        day_of("date_local").alias("Date"), "location_id", "valid_from"
    )
    increments = by_refresh.agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in zip(DAILY_MEASURES, agg_specs)
        ]
    )

    version_window = Window.partitionBy(*DAILY_KEY).orderBy("valid_from")
    *extremes, total_precipitation = (
        agg_func(name).over(version_window)
        for name, (agg_func, _) in zip(DAILY_MEASURES, agg_specs)
    )
    rounded = [
        *(F.round(extreme, 2) for extreme in extremes),
        rounded_total(total_precipitation),
    ]
    snapshots = increments.withColumns(dict(zip(DAILY_MEASURES, rounded)))
    measures = F.struct(*DAILY_MEASURES)
    versions = snapshots.withColumn(
        "changed", ~measures.eqNullSafe(F.lag(measures).over(version_window))
    ).filter("changed")
    return versions.select(
        *DAILY_KEY,
        F.row_number().over(version_window).alias("version_no"),
        *DAILY_MEASURES,
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    )


def build_dashboard(
    daily: DataFrame, locations: DataFrame, cities: Sequence[str | None] | None = None
) -> DataFrame:
    """Aggregate min/max temperature and precipitation per day and city.

    Precipitation is weighted by `fact_rows` to match the fact view's join fan-out without generating those rows.
    """
    if cities is not None:
        locations = locations.filter(
            F.coalesce(
                F.col("city").isin(*cities), F.isnull("city") & F.lit(None in cities)
            )
        )
    location_cities = locations.groupBy("location_id", "city").agg(
        F.count("*").alias("fact_rows")
    )
    city_days = daily.filter(F.isnotnull("Date")).join(location_cities, "location_id")
    return city_days.groupBy(month_of("Date").alias("local_month"), "Date", "city").agg(
        F.count("*").alias("locations"),
        F.max("MaxTemperature").alias("MaxTemperature"),
        F.min("MinTemperature").alias("MinTemperature"),
        rounded_total(F.sum(F.col("AccumPrecipitation") * F.col("fact_rows"))).alias(
            "AccumPrecipitation"
        ),
    )


def month_bounds(month: date) -> tuple[Column, Column]:
    """Return the first and last day of a month."""
    first_day = F.lit(month.replace(day=1))
    return first_day, F.last_day(first_day)


def build_monthly_dashboard(
    daily: DataFrame, locations: DataFrame, month: date, city: str | None = None
) -> DataFrame:
    """Build the dashboard for one month, optionally filtered to one city."""
    days = daily.filter(F.col("Date").between(*month_bounds(month)))
    return build_dashboard(days, locations, None if city is None else [city])
