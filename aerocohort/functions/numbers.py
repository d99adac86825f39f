"""Parse numeric strings and handle non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

# A column whose range (max - min) is below this threshold is treated as constant.
MIN_SPREAD = 1e-6

# Spark's cast also accepts "NaN", "1d" and hexadecimal. Restricting the character set limits it to
# decimal strings with an optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_CHARS_PATTERN = r"^[-+.0-9eE ]+\z"


def is_finite(number: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity leaves finite values unchanged and turns the rest into NaN. Unlike a
    # conditional, this evaluates the input expression only once.
    return nanvl(number % math.inf, lit(None))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for any other string."""
    return finite_or_null(
        when(text.rlike(DECIMAL_CHARS_PATTERN), text.try_cast("double"))
    )


def has_variance(column: str) -> Column:
    """Return an aggregate that checks whether a column varies by more than rounding error."""
    return F.max(column) - F.min(column) >= MIN_SPREAD
