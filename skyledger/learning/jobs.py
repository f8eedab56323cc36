"""Entry points for the ML jobs. Trained models are saved under `output_dir`, or in a scratch directory by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import (
    covariance,
    network_index,
    regimes,
    smoothing,
    wind_resource,
)
from skyledger.learning.predictors import (
    FamilyImputer,
    RainProbability,
    TemperatureForecast,
)
from skyledger.sources.scratch import resolve_output_dir
from skyledger.sources.tables import read_readings, read_table

CUTOFF_DATE = date(2024, 3, 1)


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Train a model that forecasts each location's temperature six hours ahead, and test it on later days."""
    model_path = resolve_output_dir(spark, output_dir, "models/temperature")
    return TemperatureForecast().train_and_test(
        read_readings(spark, data_dir), cut_off, model_path
    )


def rain_probability_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Train a model for the probability of precipitation in the next three hours, and test it on later days."""
    model_path = resolve_output_dir(spark, output_dir, "models/rain")
    return RainProbability().train_and_test(
        read_readings(spark, data_dir), cut_off, model_path
    )


def weather_code_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUTOFF_DATE,
) -> DataFrame:
    """Train a model that predicts the weather family from the other measures, to impute missing and unknown codes."""
    model_path = resolve_output_dir(spark, output_dir, "models/weather_family")
    imputer = FamilyImputer(read_table(spark, data_dir, "weather_codes"))
    return imputer.train_and_test(read_readings(spark, data_dir), cut_off, model_path)


def weather_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 6
) -> DataFrame:
    """Cluster location-days into weather regimes."""
    model_path = resolve_output_dir(spark, output_dir, "models/regimes")
    return regimes.find_regimes(read_readings(spark, data_dir), model_path, count)


def apparent_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress apparent temperature on air temperature, humidity and wind for each location."""
    return covariance.fit_apparent_temperature(read_readings(spark, data_dir))


def multivariate_outliers(
    spark: SparkSession, data_dir: str, max_score: float = 25.0
) -> DataFrame:
    """Flag hours that are multivariate outliers for their location, by squared Mahalanobis distance."""
    return covariance.find_unusual_hours(read_readings(spark, data_dir), max_score)


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each location's wind resource at 100 metres: fitted speed distribution and power density."""
    return wind_resource.assess_wind(read_readings(spark, data_dir))


def wind_energy_yield(
    spark: SparkSession, data_dir: str, rated_mw: float = 3.0
) -> DataFrame:
    """Estimate a turbine's monthly energy yield, capacity factor and idle hours at each location."""
    return wind_resource.estimate_yield(
        read_readings(spark, data_dir), wind_resource.Turbine(rated_mw)
    )


def smoothing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an exponential smoothing forecast of each location's next daily high by backtesting."""
    return smoothing.backtest_smoothing(read_readings(spark, data_dir))


def network_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide daily temperature index that is robust to locations being added or removed."""
    return network_index.fit_network_index(read_readings(spark, data_dir))
