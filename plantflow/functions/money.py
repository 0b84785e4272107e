"""Exact arithmetic on money and other measures stored as DOUBLE.

A DOUBLE such as 100.01 is taken as the decimal it denotes (its shortest
decimal form, which is how Spark casts a double to a decimal). Sums and
means are computed on decimals and rounded half away from zero only at the
end, so results do not depend on row order or partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values below 10^16 with up to six decimals are represented exactly. A wider
# type would leave the division in ``ratio`` too few fractional digits.
MONEY = T.DecimalType(22, 6)
LARGEST_EXACT = 1e16


def exact(c: Column) -> Column:
    """The decimal a double denotes; NULL for NaN and infinities.

    A finite value too large for ``MONEY`` is an error: leaving it out would
    make totals wrong without notice.
    """
    number = c.cast(T.DoubleType())
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    too_large = F.raise_error(F.concat(F.lit("value too large for exact sums: "), number.cast("string"))).cast(MONEY)
    return F.when(F.abs(number) < F.lit(LARGEST_EXACT), c.try_cast(MONEY)).when(finite, too_large)


def exact_sum(c: Column) -> Column:
    """Sum of the exact values; NULLs skipped, NULL when all are NULL."""
    return F.sum(exact(c))


def rounded(c: Column, places: int) -> Column:
    """Round a decimal half away from zero and return it as DOUBLE."""
    return F.round(c, places).cast(T.DoubleType())


def whole(c: Column) -> Column:
    """An integral sum or count as an exact decimal, for division."""
    return c.cast(T.DecimalType(20, 0))


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Exact numerator / denominator, rounded; NULL on a zero or NULL side.

    Both sides must be decimals (see ``exact`` and ``whole``); Spark then
    keeps at least 16 fractional digits before the final rounding.
    """
    return rounded(F.try_divide(numerator, denominator), places)
