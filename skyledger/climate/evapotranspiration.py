"""Daily reference evapotranspiration, computed with the FAO-56 Penman-Monteith equation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import day_of_hour
from skyledger.functions.numbers import in_range_or_null
from skyledger.operators.locations import location_positions
from skyledger.operators.series import (
    HOURS_PER_DAY,
    aggregate_hourly,
    plausible_humidity,
    plausible_temperature,
)

# Each step can reference columns from earlier steps. Pressures are in kPa, radiation in MJ per square metre per day.
_FORMULA_STEPS = (
    {
        "middle": "(high + low) / 2",
        "saturated_high": "0.6108 * exp(17.27 * high / (high + 237.3))",
        "saturated_low": "0.6108 * exp(17.27 * low / (low + 237.3))",
        "psychrometric": "0.000665 * 101.3 * pow(1 - 0.0065 * elevation / 293, 5.26)",
        "wind_at_2m": "wind / 3.6 * 4.87 / ln(67.8 * 10 - 5.42)",
        "phi": "radians(latitude)",
        "season": "2 * pi() * dayofyear(local_day) / 365",
    },
    {
        "vapour": "(saturated_low * dampest + saturated_high * driest) / 200",
        "slope": "4098 * 0.6108 * exp(17.27 * middle / (middle + 237.3)) / pow(middle + 237.3, 2)",
        "declination": "0.409 * sin(season - 1.39)",
    },
    {"sunset": "acos(greatest(-1, least(1, -tan(phi) * tan(declination))))"},
    {
        "above_atmosphere": """
            24 * 60 / pi() * 0.082 * (1 + 0.033 * cos(season))
            * (sunset * sin(phi) * sin(declination) + cos(phi) * cos(declination) * sin(sunset))
        """,
        "let_through": "0.25 + 0.5 * least(1, nvl(try_divide(sun_hours, 24 * sunset / pi()), 0))",
    },
    {
        "net_radiation": """
            0.77 * let_through * above_atmosphere
            - 4.903e-9 * (pow(high + 273.16, 4) + pow(low + 273.16, 4)) / 2 * (0.34 - 0.14 * sqrt(vapour))
                * (1.35 * least(1, let_through / (0.75 + 2e-5 * elevation)) - 0.35)
        """,
        "vapour_deficit": "(saturated_high + saturated_low) / 2 - vapour",
    },
    {"evapotranspiration_mm": """
            greatest(
                0, 0.408 * slope * net_radiation + psychrometric * 900 / (middle + 273) * wind_at_2m * vapour_deficit
            ) / (slope + psychrometric * (1 + 0.34 * wind_at_2m))
        """},
)


def estimate_evapotranspiration(readings: DataFrame) -> DataFrame:
    """Estimate evapotranspiration per location and day with all 24 hours of temperature, humidity, wind and sunshine.

    Locations with invalid coordinates or elevation are excluded. Negative estimates (dew) are clamped to zero.
    """
    hourly = aggregate_hourly(
        readings,
        temperature=plausible_temperature(),
        humidity=plausible_humidity(),
        wind=in_range_or_null("wind_speed_10m", 0, 500),
        sunshine=in_range_or_null("sunshine_duration", 0, 3600),
    )
    daily = (
        hourly.dropna()
        .groupBy("location_id", day_of_hour("hour_no").alias("local_day"))
        .agg(
            F.count("*").alias("hours"),
            F.max("temperature").alias("high"),
            F.min("temperature").alias("low"),
            F.max("humidity").alias("dampest"),
            F.min("humidity").alias("driest"),
            F.avg("wind").alias("wind"),
            (F.sum("sunshine") / 3600).alias("sun_hours"),
        )
    )
    locations = location_positions(readings).filter(
        F.col("elevation").between(-500, 9000)
    )
    daily = daily.filter(F.col("hours") == HOURS_PER_DAY).join(locations, "location_id")
    for step in _FORMULA_STEPS:
        daily = daily.withColumns(
            {name: F.expr(formula) for name, formula in step.items()}
        )
    return daily.select(
        "location_id",
        "local_day",
        "net_radiation",
        "vapour_deficit",
        "evapotranspiration_mm",
    )
