"""Helpers for UTF-8 decoding, message keys and address fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import ColumnOrName, as_column


def utf8_text(data: ColumnOrName) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def message_key(local_time_text: ColumnOrName, location_id: ColumnOrName) -> Column:
    """Build a reading's key: its 14-digit local timestamp, then its location id zero-padded to at least 3 digits."""
    location_id = as_column(location_id)
    timestamp_digits = F.substring(F.translate(local_time_text, "- :", ""), 1, 14)
    padded_id = F.when(
        location_id < 100, F.format_string("%03d", location_id)
    ).otherwise(location_id.cast("string"))
    return F.concat(timestamp_digits, padded_id)


def numeric_key(key: ColumnOrName) -> Column:
    """Cast a message key to a 64-bit integer; null if it is not all digits or overflows."""
    key = as_column(key)
    return F.when(key.rlike(r"^[0-9]+\z"), key.try_cast("bigint"))


def get_address_field(address: ColumnOrName, name: str) -> Column:
    """Return a field of an address map unchanged, or '' if the address or the field is missing or null."""
    return F.coalesce(F.try_element_at(address, F.lit(name)), F.lit(""))
