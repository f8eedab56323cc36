"""Weather alerts for heavy precipitation, strong wind and temperature anomalies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    day_of,
    explode_days,
    hour_number,
    hour_of_day,
    hour_start,
    interval,
)
from skyledger.functions.numbers import finite_or_null, rounded_total
from skyledger.operators.messages import decode_messages
from skyledger.operators.series import (
    build_hourly_series,
    filter_with_location_and_time,
    plausible_temperature,
    with_run_id,
)
from skyledger.sources.files import SharedPath, overwrite_files
from skyledger.sources.load_table import LoadPartitionedTable
from skyledger.sources.period_table import PeriodPartitionedTable
from skyledger.sources.scratch import cached
from skyledger.streaming.base import StreamJob


class RainAlerts(StreamJob):
    """Raise alerts for sliding windows whose total precipitation reaches a threshold.

    Each hour takes its value from the latest message, so a revision can create, update or retract an alert. Each batch
    recomputes the windows that start on the affected location-days.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_hours: int = 6,
        threshold_mm: float = 5.0,
    ):
        super().__init__(spark, folder)
        self.period_hours = period_hours
        self.threshold_mm = threshold_mm
        hour_schema = "location_id BIGINT, local_hour TIMESTAMP_NTZ, msg_offset BIGINT, precipitation DOUBLE"
        alert_schema = "location_id BIGINT, day DATE, period_start TIMESTAMP_NTZ, total_mm DOUBLE, hours_present INT"
        self.hours = PeriodPartitionedTable(
            spark, f"{folder}/hours", hour_schema, "local_hour", "day"
        )
        self.alerts = PeriodPartitionedTable(
            spark, f"{folder}/alerts", alert_schema, "day", "day", "location_id"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = decode_messages(
            messages, ["msg_offset", "location_id", "date_local", "precipitation"]
        )
        valid_readings = filter_with_location_and_time(readings).filter(
            finite_or_null("precipitation").isNotNull()
        )
        return valid_readings.withColumn(
            "local_hour", hour_start(hour_number("date_local"))
        )

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        hour = F.col("local_hour")
        margin = interval(self.period_hours - 1, "hour")
        with cached(self._latest(batch)) as incoming:
            start_days = explode_days(hour - margin, hour)
            affected_keys = incoming.select(
                "location_id", start_days.alias("day")
            ).distinct()
            read_end = F.date_add(day_of(hour), 1).cast("timestamp_ntz") + margin
            days_to_read = incoming.select(
                explode_days(hour - margin, read_end).alias("local_hour")
            )
            existing = self.hours.read_for_update(near=days_to_read)
            existing = existing.withColumn("day", start_days).join(
                affected_keys, ["location_id", "day"], "left_semi"
            )
            self.hours.append_new(incoming, existing)
            hours = self._latest(
                existing.unionByName(incoming.withColumn("day", start_days)), "day"
            )
            self.alerts.upsert(
                self._alerts(hours), ["location_id", "day"], affected_keys
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")

    @staticmethod
    def _latest(hours: DataFrame, *extra_keys: str) -> DataFrame:
        return hours.groupBy("location_id", "local_hour", *extra_keys).agg(
            F.max("msg_offset").alias("msg_offset"),
            F.max_by("precipitation", "msg_offset").alias("precipitation"),
        )

    def _alerts(self, hours: DataFrame) -> DataFrame:
        """Compute alerts for the windows that start on each row's `day`."""
        windowed = hours.withColumn(
            "period", F.window("local_hour", f"{self.period_hours} hours", "1 hour")
        )
        return (
            windowed.filter(day_of("period.start") == F.col("day"))
            .groupBy("location_id", "day", F.col("period.start").alias("period_start"))
            .agg(
                rounded_total(F.sum("precipitation")).alias("total_mm"),
                F.count("*").cast("int").alias("hours_present"),
            )
            .filter(F.col("total_mm") >= self.threshold_mm)
        )


class WindEpisodes(StreamJob):
    """Sessionize strong wind readings into episodes per location. Arbitrarily late data can extend or merge episodes.

    Each batch rebuilds the stored episodes on the days around its readings from both existing and incoming readings.
    An episode is stored in every day partition it spans, so only those partitions need to be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_speed: float = 30.0,
        max_pause_hours: int = 3,
    ):
        super().__init__(spark, folder)
        self.min_speed = min_speed
        self.max_pause = interval(max_pause_hours, "hour")
        reading_schema = (
            "location_id BIGINT, date_local TIMESTAMP_NTZ, wind_speed_10m DOUBLE"
        )
        episode_schema = """
            location_id BIGINT, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, readings BIGINT, peak_speed DOUBLE,
            day DATE
        """
        self.readings = PeriodPartitionedTable(
            spark, f"{folder}/windy_readings", reading_schema, "date_local", "day"
        )
        self.episodes = PeriodPartitionedTable(
            spark, f"{folder}/episodes", episode_schema, "day", "day", "location_id"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = decode_messages(
            messages, ["location_id", "date_local", "wind_speed_10m"]
        )
        return filter_with_location_and_time(readings).filter(
            finite_or_null("wind_speed_10m") >= self.min_speed
        )

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        event_time = F.col("date_local")
        episode_key = ["location_id", "first_time"]
        day_key = ["location_id", "day"]
        spanned_days = explode_days("first_time", "last_time")
        with cached(batch.distinct()) as incoming:
            affected_days = incoming.select(
                "location_id",
                explode_days(
                    event_time - self.max_pause, event_time + self.max_pause
                ).alias("day"),
            )
            nearby_episodes = self.episodes.read_for_update(affected_days).join(
                affected_days.distinct(), day_key, "left_semi"
            )
            stale_episodes = (
                nearby_episodes.drop("day").distinct().withColumn("day", spanned_days)
            )
            stored_readings = self.readings.read_for_update(
                near=stale_episodes.select(F.col("day").alias("date_local"))
            )
            affected_readings = stored_readings.withColumn(
                "day", day_of(event_time)
            ).join(stale_episodes, day_key)
            affected_readings = affected_readings.filter(
                event_time.between(F.col("first_time"), F.col("last_time"))
            ).select(incoming.columns)
            self.readings.append_new(incoming, affected_readings)
            with cached(
                self._episodes(incoming.unionByName(affected_readings)).withColumn(
                    "day", spanned_days
                )
            ) as rebuilt:
                self.episodes.upsert(
                    rebuilt,
                    episode_key,
                    touched=stale_episodes.unionByName(rebuilt).select(
                        *episode_key, "day"
                    ),
                )

    def result(self) -> DataFrame:
        return (
            self.episodes.read()
            .filter(F.col("day") == day_of("first_time"))
            .drop("day")
        )

    def _episodes(self, readings: DataFrame) -> DataFrame:
        # Pre-aggregate to at most one row per location and hour. This is safe as a session gap cannot fit in an hour.
        hours = readings.groupBy("location_id", hour_number("date_local")).agg(
            F.min("date_local").alias("first_time"),
            F.max("date_local").alias("last_time"),
            F.count_distinct("date_local").alias("readings"),
            F.max("wind_speed_10m").alias("peak_speed"),
        )
        runs = with_run_id(
            hours, ["location_id"], "first_time", self.max_pause, end="last_time"
        )
        episodes = runs.groupBy("location_id", "run").agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("readings").alias("readings"),
            F.max("peak_speed").alias("peak_speed"),
        )
        return episodes.drop("run")


class BaselineDepartureAlerts(StreamJob):
    """Flag temperature outliers by z-score against the location's historical baseline for that hour of the day.

    The baseline is persisted on the first start, so a resumed stream uses the same one.
    """

    SCHEMA = """
        msg_offset BIGINT, location_id BIGINT, date_local TIMESTAMP_NTZ, temperature_2m DOUBLE,
        baseline_mean DOUBLE, z_score DOUBLE
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        max_z_score: float = 3.0,
    ):
        super().__init__(spark, folder)
        self.history = history
        self.max_z_score = max_z_score
        self.alerts = LoadPartitionedTable(f"{folder}/alerts", self.SCHEMA)

    def transform(self, messages: DataFrame) -> DataFrame:
        readings = decode_messages(
            messages, ["msg_offset", "location_id", "date_local", "temperature_2m"]
        )
        z_score = F.try_divide(
            finite_or_null("temperature_2m") - F.col("baseline_mean"),
            F.col("deviation"),
        )
        return (
            readings.withColumn("hour_of_day", F.hour("date_local"))
            .join(self._baseline(), ["location_id", "hour_of_day"])
            .select(*readings.columns, "baseline_mean", z_score.alias("z_score"))
            .filter(F.abs("z_score") > self.max_z_score)
        )

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        self.alerts.append(batch, load_id)

    def result(self) -> DataFrame:
        return self.alerts.read(self.spark)

    def _baseline(self) -> DataFrame:
        baseline = (
            build_hourly_series(self.history, plausible_temperature(), "temperature")
            .groupBy("location_id", hour_of_day("hour_no").alias("hour_of_day"))
            .agg(
                F.avg("temperature").alias("baseline_mean"),
                F.stddev_samp("temperature").alias("deviation"),
                (
                    (F.count("*") >= 5) & (F.min("temperature") < F.max("temperature"))
                ).alias("usable"),
            )
            .filter("usable")
            .drop("usable")
        )
        path = f"{self.folder}/baseline"
        success_marker = SharedPath(self.spark, f"{path}.built")
        if not success_marker.exists():
            overwrite_files(baseline, path)
            success_marker.write_text("")
        return self.spark.read.schema(baseline.schema).parquet(path)
