"""Models that are trained on the hours before a cut-off day, stored, and applied to later hours."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, as_column
from skyledger.functions.clock import hour_of_day, hour_start
from skyledger.functions.numbers import in_range_or_null
from skyledger.learning.model_files import save_model
from skyledger.operators.series import (
    HOURS_PER_DAY,
    hourly_window,
    aggregate_hourly,
    build_hourly_series,
    value_at_hour_offset,
    moving_average,
    plausible_humidity,
    plausible_temperature,
    with_weather_family,
)
from skyledger.sources.scratch import cached, materialize

# Upper edges of the precipitation classes, in mm an hour.
PRECIPITATION_EDGES = (0.0, 0.1, 0.2, 0.4, 0.7, 1.0, 1.2, 1.5, 2.5, 4.0, 6.0, 10.0)

# With this many bins a tree looks for its splits in all training rows instead of in a random sample of them.
TREE_BINS = 2048


class Predictor(ABC):
    """The steps that the models share. `cases` has a row per location and `hour_no`, with the `features` as columns."""

    features: Sequence[str]

    @abstractmethod
    def cases(self, readings: DataFrame) -> DataFrame:
        """The inputs of every hour, from that hour and earlier ones only, and the outcome where it is known."""

    @abstractmethod
    def is_training_case(self, cut_off_hour: int) -> Column:
        """Whether a case, outcome included, lies wholly before the cut-off."""

    @abstractmethod
    def is_test_case(self, cut_off_hour: int) -> Column:
        """Whether a case is reported after training."""

    @abstractmethod
    def fit(self, training: DataFrame) -> PipelineModel:
        """Learn from at least one case."""

    @abstractmethod
    def predict(self, cases: DataFrame, model: PipelineModel | None) -> DataFrame:
        """The result rows. Without a model they hold the best guess that needs no training."""

    def train_and_test(
        self, readings: DataFrame, cut_off: date, model_path: str
    ) -> DataFrame:
        """Learn from the readings before a local day, store the model, and predict the cases held out."""
        cut_off_hour = (cut_off - date(1970, 1, 1)).days * HOURS_PER_DAY
        cases = materialize(self.cases(readings))
        training = cases.filter(self.is_training_case(cut_off_hour))
        model = None if training.isEmpty() else self.fit(training)
        if model:
            save_model(readings.sparkSession, model, model_path)
        return self.predict(cases.filter(self.is_test_case(cut_off_hour)), model)

    def score(self, readings: DataFrame, model_path: str) -> DataFrame:
        """Apply a stored model to every hour of the readings, also where the outcome is not known yet."""
        return self.predict(self.cases(readings), PipelineModel.load(model_path))

    def assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=list(self.features), outputCol="features")


def _bucketize(value: ColumnOrName, upper_edges: Sequence[float]) -> Column:
    """The number of edges below a value; -1 if it is missing.

    With inputs in classes, any amount of training data reduces to a table of counts of bounded size.
    """
    value = as_column(value)
    number = F.when(value.isNull(), -1)
    for position, edge in enumerate(upper_edges):
        number = number.when(value <= edge, position)
    return number.otherwise(len(upper_edges))


def _bucketize_uniform(
    value: ColumnOrName, low: float, high: float, step: float
) -> Column:
    """Like `_class_of`, for even steps from `low` to `high`."""
    value = as_column(value)
    limited = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.when(value.isNull(), -1).otherwise(
        F.floor((limited - low) / step).cast("int")
    )


class TemperatureForecast(Predictor):
    """A linear model of the temperature change over the next hours.

    It weighs the change that the location saw at this time of day in the past two weeks, how far the temperature now
    is from its recent levels, its tendency, and the daily cycle of the whole network.
    """

    features = (
        "usual_change",
        "above_usual",
        "above_last_day",
        "above_last_week",
        "change_1h",
        "change_3h",
        "change_24h",
        *(
            f"{prefix}{wave}_{cycles}"
            for prefix in ("", "new_")
            for wave in ("sin", "cos")
            for cycles in (1, 2)
        ),
    )

    def __init__(self, lead_hours: int = 6):
        if not 1 <= lead_hours <= HOURS_PER_DAY:
            raise ValueError("lead_hours must lie in 1..24")
        self.lead_hours = lead_hours

    def cases(self, readings: DataFrame) -> DataFrame:
        now = F.col("issue_temperature")
        hours = build_hourly_series(
            readings, plausible_temperature(), "issue_temperature"
        )
        hours = hours.withColumns(
            {
                "actual": value_at_hour_offset(now, self.lead_hours),
                "above_last_day": now
                - moving_average(now, hourly_window(), 1 - HOURS_PER_DAY, 0),
                **{
                    f"change_{lag}h": now - value_at_hour_offset(now, -lag)
                    for lag in (1, 3, 24)
                },
            }
        )
        same_hour = Window.partitionBy("location_id", hour_of_day("hour_no")).orderBy(
            "hour_no"
        )

        def usual(value: Column, days: int) -> Column:
            return moving_average(
                value, same_hour, -days * HOURS_PER_DAY, -HOURS_PER_DAY
            )

        hours = hours.withColumns(
            {
                "usual_change": usual(F.col("actual") - now, days=14),
                "above_usual": now - usual(now, days=14),
                "above_last_week": now - usual(now - F.col("above_last_day"), days=7),
            }
        )
        angle = hour_of_day("hour_no") * (2 * math.pi / HOURS_PER_DAY)
        cycle = {
            f"{wave.__name__}_{cycles}": wave(angle * cycles)
            for wave in (F.sin, F.cos)
            for cycles in (1, 2)
        }
        # A location without history has to lean on the network's cycle alone, so it gets weights of its own.
        newcomer = {
            f"new_{name}": F.when(F.isnull("usual_change"), wave)
            for name, wave in cycle.items()
        }
        return hours.withColumns({**cycle, **newcomer}).fillna(0.0, self.features)

    def is_training_case(self, cut_off_hour: int) -> Column:
        return F.isnotnull("actual") & (
            F.col("hour_no") < cut_off_hour - self.lead_hours
        )

    def is_test_case(self, cut_off_hour: int) -> Column:
        return F.isnotnull("actual") & (F.col("hour_no") >= cut_off_hour)

    def fit(self, training: DataFrame) -> PipelineModel:
        regression = LinearRegression(labelCol="change", solver="normal", regParam=1e-3)
        changes = training.withColumn(
            "change", F.col("actual") - F.col("issue_temperature")
        )
        return Pipeline(stages=[self.assembler(), regression]).fit(changes)

    def predict(self, cases: DataFrame, model: PipelineModel | None) -> DataFrame:
        scored = (
            model.transform(cases)
            if model
            else cases.withColumn("prediction", F.lit(0.0))
        )
        return scored.select(
            "location_id",
            hour_start("hour_no").alias("issue_hour"),
            "issue_temperature",
            "actual",
            (F.col("issue_temperature") + F.col("prediction")).alias("predicted"),
        )


class RainProbability(Predictor):
    """A tree for the chance of precipitation in the next hours. Each leaf holds the share of its cases that got wet."""

    features = ("falling", "fell_before", "humidity", "moistening", "sky", "wind")

    def __init__(self, lead_hours: int = 3):
        self.lead_hours = lead_hours

    def cases(self, readings: DataFrame) -> DataFrame:
        measures = ("precipitation", "weather_code", "wind_speed_10m")
        hours = aggregate_hourly(readings, *measures, percent=plausible_humidity())
        ahead = hourly_window().rangeBetween(1, self.lead_hours)
        all_known = F.count("precipitation").over(ahead) == self.lead_hours
        return hours.dropna(subset="precipitation").select(
            "location_id",
            "hour_no",
            F.when(all_known, F.max("precipitation").over(ahead) > 0).alias("rained"),
            _bucketize("precipitation", PRECIPITATION_EDGES).alias("falling"),
            _bucketize(
                value_at_hour_offset("precipitation", -1), (0.0, 0.3, 1.0)
            ).alias("fell_before"),
            _bucketize_uniform("percent", 50, 100, 5).alias("humidity"),
            _bucketize_uniform(
                F.col("percent") - value_at_hour_offset("percent", -3), -15, 10, 5
            ).alias("moistening"),
            _bucketize_uniform("weather_code", 0, 4, 1).alias("sky"),
            _bucketize_uniform("wind_speed_10m", 0, 40, 10).alias("wind"),
        )

    def is_training_case(self, cut_off_hour: int) -> Column:
        return F.isnotnull("rained") & (
            F.col("hour_no") < cut_off_hour - self.lead_hours
        )

    def is_test_case(self, cut_off_hour: int) -> Column:
        return F.isnotnull("rained") & (F.col("hour_no") >= cut_off_hour)

    def fit(self, training: DataFrame) -> PipelineModel:
        tree = DecisionTreeRegressor(
            weightCol="count",
            maxDepth=7,
            maxBins=TREE_BINS,
            minWeightFractionPerNode=0.002,
        )
        with cached(
            training.groupBy(
                *self.features, F.col("rained").cast("double").alias("label")
            ).count()
        ) as counts:
            return Pipeline(stages=[self.assembler(), tree]).fit(counts)

    def predict(self, cases: DataFrame, model: PipelineModel | None) -> DataFrame:
        persistence = (F.col("falling") > 0).cast("double")
        scored = (
            model.transform(cases)
            if model
            else cases.withColumn("prediction", persistence)
        )
        return scored.select(
            "location_id",
            hour_start("hour_no").alias("issue_hour"),
            "rained",
            F.col("prediction").alias("probability"),
        )


class FamilyImputer(Predictor):
    """A tree that tells the family of an hour's weather from the other eleven measures, never from its code."""

    features = (
        *(
            "falling",
            "temperature",
            "felt",
            "dew_point",
            "humidity",
            "sunshine",
            "daylight",
        ),
        *("wind", "wind_aloft", "direction", "direction_aloft"),
    )

    def __init__(self, weather_codes: DataFrame):
        self.weather_codes = weather_codes

    def cases(self, readings: DataFrame) -> DataFrame:
        hours = aggregate_hourly(
            readings,
            "weather_code",
            "precipitation",
            "apparent_temperature",
            "dew_point_2m",
            "wind_speed_10m",
            "wind_speed_100m",
            "wind_direction_10m",
            "wind_direction_100m",
            "is_day",
            degrees=plausible_temperature(),
            percent=plausible_humidity(),
            seconds=in_range_or_null("sunshine_duration", 0, 3600),
        )
        return with_weather_family(hours, self.weather_codes).select(
            "location_id",
            "hour_no",
            "family",
            _bucketize("precipitation", PRECIPITATION_EDGES).alias("falling"),
            _bucketize("degrees", (-3, -1, 0, 0.5, 1, 1.5, 2, 4, 10, 20)).alias(
                "temperature"
            ),
            _bucketize_uniform("percent", 40, 100, 4).alias("humidity"),
            _bucketize("wind_speed_10m", (3, 6, 12, 20, 30, 38, 50)).alias("wind"),
            _bucketize_uniform("apparent_temperature", -15, 30, 5).alias("felt"),
            _bucketize_uniform("dew_point_2m", -15, 25, 2.5).alias("dew_point"),
            _bucketize("wind_speed_100m", (5, 10, 20, 35, 50, 65, 80)).alias(
                "wind_aloft"
            ),
            _bucketize_uniform("wind_direction_10m", 0, 359, 45).alias("direction"),
            _bucketize_uniform("wind_direction_100m", 0, 359, 45).alias(
                "direction_aloft"
            ),
            _bucketize("seconds", (0, 900, 1800, 2700, 3300, 3599)).alias("sunshine"),
            _bucketize("is_day", (0,)).alias("daylight"),
        )

    def is_training_case(self, cut_off_hour: int) -> Column:
        return F.isnotnull("family") & (F.col("hour_no") < cut_off_hour)

    def is_test_case(self, cut_off_hour: int) -> Column:
        return ~self.is_training_case(cut_off_hour)

    def fit(self, training: DataFrame) -> PipelineModel:
        counts = training.groupBy(
            *self.features, F.col("family").alias("known_family")
        ).count()
        # Weighing a family by the root of its size keeps rare weather from being outvoted, without flooding the rest.
        sizes = materialize(
            training.groupBy(F.col("family").alias("known_family")).agg(
                F.count("*").alias("size")
            )
        )
        weight = F.col("count") / F.sqrt("size")
        with cached(
            counts.join(sizes, "known_family").withColumn("weight", weight)
        ) as weighted:
            # Keeping a spare label gives the tree the two classes it needs, even if only one family was seen.
            numbering = StringIndexer(
                inputCol="known_family",
                outputCol="label",
                stringOrderType="alphabetAsc",
            )
            indexer = numbering.setHandleInvalid("keep").fit(weighted)
            tree = DecisionTreeClassifier(
                weightCol="weight", maxDepth=8, maxBins=TREE_BINS
            )
            naming = IndexToString(
                inputCol="prediction",
                outputCol="predicted_family",
                labels=indexer.labels,
            )
            return Pipeline(stages=[self.assembler(), tree, naming]).fit(
                indexer.transform(weighted)
            )

    def predict(self, cases: DataFrame, model: PipelineModel | None) -> DataFrame:
        scored = (
            model.transform(cases)
            if model
            else cases.withColumn("predicted_family", F.lit(None).cast("string"))
        )
        return scored.select(
            "location_id",
            hour_start("hour_no").alias("local_hour"),
            "family",
            "predicted_family",
        )
