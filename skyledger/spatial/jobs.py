"""Entry points for the spatial jobs."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.scratch import resolve_output_dir
from skyledger.sources.tables import read_readings, read_table, overwrite_table
from skyledger.spatial import coverage, groups, homogenization, maps, neighbours, storms


def temperature_grid(
    spark: SparkSession,
    data_dir: str,
    step_degrees: float = 0.25,
    radius_km: float = 30.0,
) -> DataFrame:
    """Interpolate daily high temperatures to a regular map grid."""
    return maps.interpolate_highs(
        read_readings(spark, data_dir), step_degrees, radius_km
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation by region and day, with subtotals and a grand total."""
    return maps.roll_up_regions(
        read_readings(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


def neighbour_check(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0
) -> DataFrame:
    """Compare each location's daily temperature with its neighbours' to detect biased series."""
    return neighbours.check_against_neighbours(
        read_readings(spark, data_dir), radius_km
    )


def neighbour_lag_correlation(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0
) -> DataFrame:
    """Cross-correlate nearby locations' series at short lags to show which receives precipitation first."""
    return neighbours.correlate_with_lags(read_readings(spark, data_dir), radius_km)


def neighbour_gap_fill(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0
) -> DataFrame:
    """Fill long temperature gaps using neighbouring series and the location's typical offset from each."""
    return neighbours.fill_long_gaps(read_readings(spark, data_dir), radius_km)


def coverage_expansion_plan(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Select a small set of new locations to request from the archive so that every gazetteer place is covered."""
    return coverage.plan_sites(
        read_readings(spark, data_dir),
        read_table(spark, data_dir, "gazetteer"),
        radius_km,
    )


def series_homogenization(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 50.0,
    min_shift: float = 1.0,
    min_days: int = 7,
) -> DataFrame:
    """Detect persistent level shifts relative to neighbours and adjust each series so that trends are comparable."""
    return homogenization.homogenize(
        read_readings(spark, data_dir), radius_km, min_shift, min_days
    )


def location_clusters(
    spark: SparkSession, data_dir: str, link_km: float = 10.0
) -> DataFrame:
    """Cluster location ids that refer to the same site or built-up area to avoid double counting in reports."""
    return groups.cluster_locations(read_readings(spark, data_dir), link_km)


def rain_systems(
    spark: SparkSession, data_dir: str, link_km: float = 30.0, min_mm: float = 1.0
) -> DataFrame:
    """Group heavy precipitation across neighbouring locations and consecutive hours into precipitation systems."""
    return groups.find_rain_systems(read_readings(spark, data_dir), link_km, min_mm)


def storm_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track precipitation areas through splits and merges, and write arrival estimates for locations in their path."""
    tracks, arrivals = storms.track_storms(read_readings(spark, data_dir))
    overwrite_table(arrivals, resolve_output_dir(spark, output_dir, "storm_arrivals"))
    return tracks
