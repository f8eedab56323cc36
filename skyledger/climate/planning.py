"""Weather reports for event planning, transport and tourism."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour, hour_start, month_of
from skyledger.operators.locations import get_latest_cities
from skyledger.operators.running import with_preceding_sum
from skyledger.operators.series import (
    hourly_window,
    aggregate_hourly,
    plausible_temperature,
    with_weather_family,
    with_run_id,
)
from skyledger.operators.shuffles import join_skewed
from skyledger.sources.scratch import materialize

CALM_BELOW_KMH = 20
STRONG_WIND_KMH = 40
MILD_RANGE = (5, 30)
SUNNY_HOUR_SECONDS = 1800
# Roads stay wet, and can freeze, for this many hours after precipitation.
WET_ROAD_HOURS = 3


def find_event_windows(readings: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find runs of consecutive dry, calm, mild daylight hours. An hour missing any of these measures ends the run."""
    hourly = aggregate_hourly(
        readings, "is_day", "precipitation", "wind_speed_10m", "apparent_temperature"
    )
    suitable_hours = hourly.filter(
        (F.col("is_day") == 1)
        & (F.col("precipitation") == 0)
        & (F.col("wind_speed_10m") < CALM_BELOW_KMH)
        & F.col("apparent_temperature").between(*MILD_RANGE)
    )
    return (
        with_run_id(suitable_hours, ["location_id"], "hour_no")
        .groupBy("location_id", "run")
        .agg(
            hour_start(F.min("hour_no")).alias("first_hour"),
            hour_start(F.max("hour_no")).alias("last_hour"),
            F.count("*").cast("int").alias("run_hours"),
            F.avg("apparent_temperature").alias("mean_apparent"),
            F.max("wind_speed_10m").alias("max_wind"),
        )
        .filter(F.col("run_hours") >= min_hours)
        .drop("run")
    )


def count_hazard_hours(readings: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Count hours of ice, snow, fog and strong wind per location and week. Missing values do not count as hazards."""
    hourly = aggregate_hourly(
        readings,
        "precipitation",
        "wind_speed_10m",
        "weather_code",
        temperature=plausible_temperature(),
    )
    last_wet_hour = F.max(F.when(F.col("precipitation") > 0, F.col("hour_no"))).over(
        hourly_window()
    )
    hourly = with_weather_family(
        hourly.withColumn("hours_dry", F.col("hour_no") - last_wet_hour), weather_codes
    )
    hazards = {
        "ice_hours": (F.col("temperature") <= 0)
        & (F.col("hours_dry") <= WET_ROAD_HOURS),
        "snow_hours": F.col("family") == "snow",
        "fog_hours": F.col("family") == "fog",
        "wind_hours": F.col("wind_speed_10m") >= STRONG_WIND_KMH,
    }
    conditions = {
        "hours_present": F.lit(True),
        **hazards,
        "hazard_hours": F.greatest(*hazards.values()),
    }
    by_week = hourly.groupBy(
        "location_id", F.trunc(day_of_hour("hour_no"), "week").alias("week_start")
    )
    return by_week.agg(
        *[
            F.count_if(condition).cast("int").alias(name)
            for name, condition in conditions.items()
        ]
    )


def rank_cities(readings: DataFrame) -> DataFrame:
    """Rank cities each month by their share of dry, sunny daylight hours. Ties get the same rank."""
    hourly = aggregate_hourly(readings, "is_day", "precipitation", "sunshine_duration")
    is_dry_and_sunny = (F.col("precipitation") == 0) & (
        F.col("sunshine_duration") >= SUNNY_HOUR_SECONDS
    )
    location_counts = (
        hourly.filter(F.col("is_day") == 1)
        .dropna()
        .groupBy("location_id", month_of(day_of_hour("hour_no")).alias("local_month"))
        .agg(F.count("*").alias("rated"), F.count_if(is_dry_and_sunny).alias("fine"))
    )
    cities = materialize(
        location_counts.join(get_latest_cities(readings), "location_id")
        .groupBy("local_month", "city")
        .agg(
            F.count("*").alias("locations"),
            F.sum("rated").alias("rated_hours"),
            F.sum("fine").alias("fine_hours"),
        )
        .withColumn("fine_share", F.col("fine_hours") / F.col("rated_hours"))
    )
    # Rank the distinct shares so that neither a whole month nor a large group of ties has to fit in one task.
    rank_keys = ["local_month", "fine_share"]
    share_counts = cities.groupBy(rank_keys).count()
    ranked = with_preceding_sum(
        share_counts,
        "ahead",
        F.col("count"),
        order=[F.desc("fine_share")],
        by=["local_month"],
    )
    return join_skewed(cities, ranked, rank_keys).select(
        *cities.columns, (F.col("ahead") + 1).alias("rank_no")
    )
