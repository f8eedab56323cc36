"""Job entry points for the weather reports."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.climate import (
    evapotranspiration,
    planning,
    precipitation,
    summaries,
    temperature,
)
from skyledger.sources.tables import read_readings, read_table


def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily measures not in the fact table: humidity, sunshine, wind, wet hours and prevailing weather."""
    return summaries.summarise_days(
        read_readings(spark, data_dir), read_table(spark, data_dir, "weather_codes")
    )


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean temperatures, extremes with their dates, precipitation and wet days per location and month."""
    return summaries.summarise_months(read_readings(spark, data_dir))


def daily_extremes_top(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each day's warmest, coldest, wettest and windiest locations."""
    return summaries.rank_daily_extremes(read_readings(spark, data_dir), places)


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-to-hour transition probabilities between weather families, per location."""
    return summaries.count_transitions(
        read_readings(spark, data_dir), read_table(spark, data_dir, "weather_codes")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of wind direction and speed per location and height."""
    return summaries.build_wind_rose(read_readings(spark, data_dir))


def diurnal_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the diurnal cycle as exact temperature percentiles per location, month and hour of the day."""
    return temperature.compute_diurnal_percentiles(read_readings(spark, data_dir))


def temperature_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 30
) -> DataFrame:
    """Compare each daily high with the location's trailing baseline, and flag new records."""
    return temperature.compute_temperature_anomalies(
        read_readings(spark, data_dir), baseline_days
    )


def degree_days(
    spark: SparkSession,
    data_dir: str,
    growing_base: float = 5.0,
    heating_base: float = 18.0,
) -> DataFrame:
    """Compute growing and heating degree days per location, with year-to-date totals."""
    return temperature.accumulate_degree_days(
        read_readings(spark, data_dir), growing_base, heating_base
    )


def frost_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the onset, duration and severity of each night's frost, for crop protection."""
    return temperature.find_frost_nights(read_readings(spark, data_dir))


def rolling_precipitation_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peak precipitation per location over 1, 3, 6, 24 and 72 hours, for flood and drainage planning."""
    return precipitation.find_peak_precipitation_periods(read_readings(spark, data_dir))


def rain_events(
    spark: SparkSession, data_dir: str, max_step_hours: int = 6
) -> DataFrame:
    """Group wet hours into precipitation events with their duration, total and peak."""
    return precipitation.find_rain_events(
        read_readings(spark, data_dir), max_step_hours
    )


def dry_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive dry days per location, and flag those ended by rain."""
    return precipitation.find_dry_spells(read_readings(spark, data_dir), min_days)


def soil_water_balance(
    spark: SparkSession, data_dir: str, capacity_mm: float = 20.0
) -> DataFrame:
    """Compute the daily topsoil water balance per location, including irrigation deficit and runoff."""
    return precipitation.compute_soil_water_balance(
        read_readings(spark, data_dir), capacity_mm
    )


def daily_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily reference evapotranspiration, for irrigation planning."""
    return evapotranspiration.estimate_evapotranspiration(
        read_readings(spark, data_dir)
    )


def outdoor_event_windows(
    spark: SparkSession, data_dir: str, min_hours: int = 4
) -> DataFrame:
    """Find periods of dry, calm, mild daylight long enough for an outdoor event."""
    return planning.find_event_windows(read_readings(spark, data_dir), min_hours)


def transport_hazard_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly hours of ice, snow, fog and strong wind per location, for transport and logistics."""
    return planning.count_hazard_hours(
        read_readings(spark, data_dir), read_table(spark, data_dir, "weather_codes")
    )


def tourism_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities each month by their share of dry, sunny daylight hours."""
    return planning.rank_cities(read_readings(spark, data_dir))
