"""Reverse geocoding against a table of address points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import is_valid_position
from skyledger.functions.text import get_address_field
from skyledger.operators.proximity import find_nearest_within_radius
from skyledger.sources.scratch import materialize


def with_nearest_place(
    df: DataFrame,
    gazetteer: DataFrame,
    address_field: str = "city",
    max_km: float = 25.0,
) -> DataFrame:
    """Add the `place_id`, `distance_km` and requested address field of the nearest place.

    Ties are broken by lowest id. The field is '' if no place is in range or its address lacks the field; there is no
    fallback to another field or a more distant place. Each distinct position is looked up once.
    """
    unique_places = (
        gazetteer.filter(is_valid_position())
        .groupBy("latitude", "longitude")
        .agg(
            F.min("place_id").alias("place_id"),
            F.min_by(get_address_field("address", address_field), "place_id").alias(
                address_field
            ),
        )
    )
    nearest = materialize(
        find_nearest_within_radius(
            df.filter(is_valid_position()), unique_places, max_km, tie_break="place_id"
        )
    )
    geocoded = df.join(nearest, ["latitude", "longitude"], "left")
    return geocoded.select(
        *df.columns,
        "place_id",
        "distance_km",
        F.coalesce(address_field, F.lit("")).alias(address_field)
    )
