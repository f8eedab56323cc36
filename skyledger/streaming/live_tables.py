"""Tables that serve a live dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.messages import decode_messages
from skyledger.operators.series import with_weather_family
from skyledger.plans.daily_table import DailyTable
from skyledger.sources.files import overwrite_files
from skyledger.sources.tables import read_if_present
from skyledger.streaming.base import StreamJob


class DailyRollup(StreamJob):
    """Incrementally update the daily model. It always equals the batch rollup of the messages processed so far."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = DailyTable(spark, folder)

    def transform(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages)

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        self.table.merge(batch)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentConditions(StreamJob):
    """Maintain each location's latest reading. State is one row per location; backfills never overwrite newer data."""

    output_mode = "complete"

    SCHEMA = """
        location_id BIGINT, msg_offset BIGINT, date_utc TIMESTAMP_NTZ, city STRING, temperature_2m DOUBLE,
        apparent_temperature DOUBLE, precipitation DOUBLE, wind_speed_10m DOUBLE, family STRING
    """

    def __init__(self, spark: SparkSession, folder: str, weather_codes: DataFrame):
        super().__init__(spark, folder)
        self.weather_codes = weather_codes
        self._path = f"{folder}/current"
        self._columns = StructType.fromDDL(self.SCHEMA).names

    def transform(self, messages: DataFrame) -> DataFrame:
        source_cols = [
            "weather_code" if name == "family" else name for name in self._columns
        ]
        readings = decode_messages(messages, source_cols).dropna(
            subset=["location_id", "date_utc"]
        )
        latest_reading = F.max_by(
            F.struct(*source_cols), F.struct("date_utc", "msg_offset")
        )
        return (
            readings.groupBy("location_id")
            .agg(latest_reading.alias("newest"))
            .select("newest.*")
        )

    def write_batch(self, batch: DataFrame, load_id: str) -> None:
        overwrite_files(
            with_weather_family(batch, self.weather_codes).select(self._columns),
            self._path,
        )

    def result(self) -> DataFrame:
        return read_if_present(self.spark, self._path, self.SCHEMA)
