"""Column expressions for validating ratings and for clamping and rounding predictions to the star scale."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid rating values.
STAR_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Predictions are clamped to the valid rating range; rounding alone also allows zero stars.
STAR_RANGE = (0.5, 5.0)
ROUNDING_RANGE = (0.0, 5.0)

# Means often fall exactly halfway between two ratings, up to floating-point error. Values within
# this tolerance are treated as ties, so that results do not depend on summation order.
TIE_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def on_scale(rating: str = "rating") -> Column:
    """Check whether the named column holds one of the ten valid ratings. Returns null for a null rating."""
    return F.expr(f"{rating} IN ({', '.join(f'{stars}D' for stars in STAR_SCALE)})")


def is_whole_star(rating: Column | str = "rating") -> Column:
    """Check whether a rating is a whole number of stars."""
    rating = as_column(rating)
    return rating == F.rint(rating)


def clamp(value: Column | str, bounds: tuple[float, float] = STAR_RANGE) -> Column:
    """Clamp a value to ``bounds``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    low, high = bounds
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def half_stars(value: Column | str) -> Column:
    """Round to the nearest half star from 0 to 5. Ties round to the whole star: 3.25 gives 3 and 3.75 gives 4."""
    value = as_column(value)
    nearest_whole = F.rint(value)
    remainder = value - nearest_whole
    half_step = F.when(
        F.abs(remainder) > 0.25 + TIE_TOLERANCE, F.signum(remainder) * 0.5
    ).otherwise(0.0)
    return clamp(nearest_whole + half_step, ROUNDING_RANGE)


def whole_stars(value: Column | str) -> Column:
    """Round to the nearest whole star from 1 to 5. Ties round to even: 2.5 gives 2 and 3.5 gives 4."""
    value = as_column(value)
    nearest_even = F.rint(value * 0.5) * 2
    remainder = value - nearest_even
    step = F.when(
        F.abs(remainder) > 0.5 + TIE_TOLERANCE, F.signum(remainder)
    ).otherwise(0.0)
    return clamp(nearest_even + step, (1.0, 5.0))


def sum_ignoring_missing(*terms: Column | str) -> Column:
    """Sum the terms row-wise, treating null and NaN as zero."""
    zero = F.lit(0.0)
    return reduce(
        add, (F.nanvl(F.coalesce(as_column(term), zero), zero) for term in terms), zero
    )
