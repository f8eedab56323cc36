"""Weather regimes, identified by clustering location-days."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour
from skyledger.learning.model_files import save_model
from skyledger.operators.series import (
    HOURS_PER_DAY,
    aggregate_hourly,
    plausible_humidity,
    plausible_temperature,
)
from skyledger.sources.scratch import materialize

FEATURES = ("mean_temperature", "mean_humidity", "mean_wind", "precipitation_mm")

# K-means runs until the centroids converge. Reaching this limit is treated as an error.
MAX_ITERATIONS = 1000


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Compute the features of every location-day that has all four measures for all 24 hours."""
    hourly = aggregate_hourly(
        readings,
        "wind_speed_10m",
        "precipitation",
        temperature=plausible_temperature(),
        humidity=plausible_humidity(),
    )
    by_day = hourly.dropna().groupBy(
        "location_id", day_of_hour("hour_no").alias("local_day")
    )
    daily_features = by_day.agg(
        F.avg("temperature").alias("mean_temperature"),
        F.avg("humidity").alias("mean_humidity"),
        F.avg("wind_speed_10m").alias("mean_wind"),
        F.sum("precipitation").alias("precipitation_mm"),
        F.count("*").alias("hours"),
    )
    return daily_features.filter(F.col("hours") == HOURS_PER_DAY).drop("hours")


def find_regimes(
    readings: DataFrame, model_path: str, num_regimes: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each day a `regime` by k-means on the standardised features, and save the scaler and centroids."""
    daily_features = materialize(build_daily_features(readings))
    if daily_features.isEmpty():
        return daily_features.withColumn("regime", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct days than regimes.
        KMeans(
            k=num_regimes,
            seed=seed,
            tol=0.01,
            maxIter=MAX_ITERATIONS,
            solver="row",
            predictionCol="regime",
        ),
    ]
    model = Pipeline(stages=stages).fit(daily_features)
    if model.stages[-1].summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(f"The regimes did not settle in {MAX_ITERATIONS} steps.")
    save_model(readings.sparkSession, model, model_path)
    return model.transform(daily_features).select(*daily_features.columns, "regime")
