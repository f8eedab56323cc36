"""Weather summaries: daily and monthly aggregates, weather transitions, top-N rankings and wind roses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.climate.precipitation import WET_DAY_MM
from skyledger.functions.clock import day_of_hour, month_of
from skyledger.functions.numbers import finite_or_null, rounded_total, in_range_or_null
from skyledger.operators.series import (
    aggregate_hourly,
    build_hourly_series,
    value_at_hour_offset,
    plausible_temperature,
    with_weather_family,
)

WIND_HEIGHTS_M = (10, 100)
WIND_SECTORS = 16
# Lower bounds of the speed bands, in km/h.
WIND_BANDS = (0, 5, 10, 20, 30, 50)


def summarise_days(readings: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Aggregate humidity, sunshine, wind, wet hours and the prevailing weather per location and day."""
    measures = (
        "is_day",
        "precipitation",
        "relative_humidity_2m",
        "sunshine_duration",
        "wind_speed_10m",
    )
    hourly = with_weather_family(
        aggregate_hourly(readings, "weather_code", *measures), weather_codes
    )
    return hourly.groupBy("location_id", day_of_hour("hour_no").alias("local_day")).agg(
        F.count("*").cast("int").alias("hours_present"),
        F.count_if(F.col("is_day") == 1).cast("int").alias("daylight_hours"),
        F.count_if(F.col("precipitation") > 0).cast("int").alias("wet_hours"),
        F.avg("relative_humidity_2m").alias("mean_humidity"),
        (F.sum("sunshine_duration") / 3600).alias("sunshine_hours"),
        F.max("wind_speed_10m").alias("max_wind"),
        F.mode("family", deterministic=True).alias("main_family"),
    )


def summarise_months(readings: DataFrame) -> DataFrame:
    """Aggregate mean temperatures, extremes with their first dates, precipitation and wet days per location-month."""
    day = F.col("local_day")
    by_month = _daily_extremes(readings).groupBy(
        "location_id", month_of(day).alias("local_month")
    )
    return by_month.agg(
        F.count("high").cast("int").alias("day_count"),
        F.avg("high").alias("mean_high"),
        F.avg("low").alias("mean_low"),
        F.max("high").alias("highest"),
        F.min_by(day, F.when(F.isnotnull("high"), F.struct(-F.col("high"), day))).alias(
            "highest_day"
        ),
        F.min("low").alias("lowest"),
        F.min_by(day, F.when(F.isnotnull("low"), F.struct("low", day))).alias(
            "lowest_day"
        ),
        F.sum("precipitation").alias("precipitation_mm"),
        F.count_if(rounded_total("precipitation") >= WET_DAY_MM)
        .cast("int")
        .alias("wet_days"),
    ).filter(F.col("day_count") > 0)


def rank_daily_extremes(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` warmest, coldest, wettest and windiest locations, breaking ties by lowest ID.

    Spark applies the rank limit in each task before the shuffle, so no task processes all of a day's locations.
    """
    total_mm = rounded_total("precipitation")
    categories = {
        "warmest": F.col("high"),
        "coldest": F.col("low"),
        "wettest": F.when(total_mm > 0, total_mm),
        "windiest": F.col("wind"),
    }
    daily = _daily_extremes(readings).withColumns(categories)
    unpivoted = daily.unpivot(
        ["local_day", "location_id"], list(categories), "category", "reading"
    ).dropna()
    sort_key = F.when(F.col("category") == "coldest", F.col("reading")).otherwise(
        -F.col("reading")
    )
    rank = F.row_number().over(
        Window.partitionBy("local_day", "category").orderBy(sort_key, "location_id")
    )
    ranked = unpivoted.select(
        "local_day", "category", rank.alias("rank_no"), "location_id", "reading"
    )
    return ranked.filter(F.col("rank_no") <= top_n)


def _daily_extremes(readings: DataFrame) -> DataFrame:
    hourly = aggregate_hourly(
        readings, "precipitation", "wind_speed_10m", temperature=plausible_temperature()
    )
    return hourly.groupBy("location_id", day_of_hour("hour_no").alias("local_day")).agg(
        F.max("temperature").alias("high"),
        F.min("temperature").alias("low"),
        F.sum("precipitation").alias("precipitation"),
        F.max("wind_speed_10m").alias("wind"),
    )


def count_transitions(readings: DataFrame, weather_codes: DataFrame) -> DataFrame:
    """Compute hour-to-hour transition counts and probabilities between weather families, per location."""
    code_pairs = build_hourly_series(
        readings, F.col("weather_code"), "code"
    ).withColumn("next_code", value_at_hour_offset("code", 1))
    code_counts = code_pairs.groupBy("location_id", "code", "next_code").count()
    enriched = code_counts.join(
        weather_codes.selectExpr("weather_code AS code", "family AS from_family"),
        "code",
    ).join(
        weather_codes.selectExpr("weather_code AS next_code", "family AS to_family"),
        "next_code",
    )
    counts = enriched.groupBy("location_id", "from_family", "to_family").agg(
        F.sum("count").alias("transitions")
    )
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("location_id", "from_family")
    )
    return counts.withColumn("probability", F.col("transitions") / total_outgoing)


def build_wind_rose(readings: DataFrame) -> DataFrame:
    """Count hours per location, height, direction sector and speed band. Sector 0 is centred on north."""

    def build_wind_struct(height: int) -> Column:
        speed = finite_or_null(f"wind_speed_{height}m")
        direction = in_range_or_null(f"wind_direction_{height}m", 0, 360)
        wind = F.struct(
            speed.alias("speed"),
            direction.alias("direction"),
            F.lit(height).alias("height_m"),
        )
        return F.when((speed >= 0) & direction.isNotNull(), wind)

    wind_cols = {f"at_{height}": build_wind_struct(height) for height in WIND_HEIGHTS_M}
    hourly = (
        aggregate_hourly(readings, **wind_cols)
        .select("location_id", F.inline(F.array(*wind_cols)))
        .dropna()
    )
    sector_width = 360 / WIND_SECTORS
    sector = (
        F.floor((F.col("direction") + sector_width / 2) / sector_width) % WIND_SECTORS
    ).cast("int")
    band = F.greatest(
        *[
            F.when(F.col("speed") >= lower_bound, lower_bound)
            for lower_bound in WIND_BANDS
        ]
    )
    counts = hourly.groupBy(
        "location_id", "height_m", sector.alias("sector"), band.alias("band_from")
    ).agg(F.count("*").alias("hour_count"))
    total_hours = F.sum("hour_count").over(
        Window.partitionBy("location_id", "height_m")
    )
    return counts.withColumn("share", F.col("hour_count") / total_hours)
