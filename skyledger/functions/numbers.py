"""Cleaning, converting and rounding numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from skyledger.functions import ColumnOrName, as_column

_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Fast path for the common format, which is cheaper to match and cannot overflow.
_SHORT_DECIMAL_PATTERN = r"^-?[0-9.]{1,30}\z"


def in_range_or_null(name: str, low: float, high: float) -> Column:
    """Return the value if it is within [low, high], otherwise null. NaN is always out of range."""
    return F.expr(f"IF({name} >= {low} AND {name} <= {high}, {name}, NULL)")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF({_is_finite(name)}, {name}, NULL)")


def _is_finite(sql: str) -> str:
    # Spark orders NaN above infinity.
    return f"abs(double({sql})) < double('Infinity')"


def nan_to_null(name: str) -> Column:
    """Replace NaN with null so that it does not propagate through max and sum aggregations."""
    return F.expr(f"nanvl({name}, NULL)")


def rounded_total(total: ColumnOrName) -> Column:
    """Round a floating-point sum to 2 decimal places, half away from zero, regardless of summation order.

    Floating-point error can put a decimal tie on either side of the midpoint, so the sum is first shifted away from
    zero by a relative epsilon of 1e-12. The shift is capped so that it never reaches the second decimal of a large sum.
    """
    total = as_column(total)
    magnitude = F.least(F.greatest(F.abs(total), F.lit(1.0)), F.lit(1e7))
    return F.round(total + F.signum(total) * magnitude * 1e-12, 2)


def widen_float(name: str) -> Column:
    """Convert a 32-bit float to a double via its shortest decimal form, so 0.1 stays 0.1; null if not finite.

    Floats below 2^14 are less than 0.001 apart, so a match at three decimals is unique and needs no string conversion.
    Java before version 19 prints extra digits for very large and very small floats, so each precision is tried in turn.
    """
    three_decimals = f"rint(double({name}) * 1000) / 1000"
    candidates = f"transform(sequence(0, 8), digits -> double(format_string('%.' || digits || 'e', double({name}))))"
    return F.expr(f"""
        CASE
            WHEN abs({name}) < 16384 AND float({three_decimals}) = {name} THEN {three_decimals}
            WHEN abs({name}) >= 1e-7 AND abs({name}) <= 1e7 THEN double(string({name}))
            WHEN {_is_finite(name)} THEN get(filter({candidates}, shortened -> float(shortened) = {name}), 0)
        END
    """)


def truncate_to_int(name: str) -> Column:
    """Truncate a float toward zero; null if it is not finite or overflows a 32-bit integer."""
    return F.expr(f"try_cast({name} AS INT)")


def parse_double(name: str) -> Column:
    """Parse a decimal string as a finite double; null if invalid. Padding, `NaN`, `inf` and `12,5` are all rejected."""
    parsed = f"try_cast({name} AS DOUBLE)"
    return F.expr(f"""
        CASE
            WHEN {name} RLIKE r'{_SHORT_DECIMAL_PATTERN}' THEN {parsed}
            WHEN {name} RLIKE r'{_DECIMAL_PATTERN}' AND {_is_finite(parsed)} THEN {parsed}
        END
    """)


def parse_integer(name: str, data_type: DataType) -> Column:
    """Parse a decimal string as an integer: `3` and `3.0` give 3, while `3.5`, overflows and invalid input give null.

    Integrality is checked on the digits: the exponent must move the decimal point past the last non-zero digit.
    """
    sql_type = data_type.simpleString()
    sign, int_part, frac_part, exponent = (
        f"regexp_extract({name}, r'^([+-]?)([0-9]*)\\.?([0-9]*)[eE]?(.*)', {group})"
        for group in range(1, 5)
    )
    digits = f"trim(TRAILING '0' FROM {int_part} || {frac_part})"
    zeros = f"length({int_part}) - length({digits}) + nvl(try_cast({exponent} AS DOUBLE), 0)"
    return F.expr(f"""
        CASE
            WHEN NOT {name} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
            WHEN {name} RLIKE '^-?[0-9]+$' THEN try_cast({name} AS {sql_type})
            WHEN {digits} = '' THEN CAST(0 AS {sql_type})
            WHEN abs({zeros} - 10) <= 10 THEN try_cast({sign} || {digits} || repeat('0', int({zeros})) AS {sql_type})
        END
    """)


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array's non-null elements, returning 0 if there are none."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: F.coalesce(acc + x, acc))


def sorted_percentile(sorted_values: ColumnOrName, fraction: float) -> Column:
    """Return the exact percentile of an array sorted in ascending order, using linear interpolation."""
    position = (F.size(sorted_values) - 1) * fraction
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))
