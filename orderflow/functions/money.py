"""Money and score arithmetic that does not depend on summation order.

Doubles are taken at the exact value of their shortest decimal form (the
text a person would write, so 1.005 stays 1.005), which is what Spark's
double-to-decimal cast produces. Sums and means then run in fixed-point
decimals, so partial aggregates combine to the same result on any number
of partitions, and rounding is half away from zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

# Fixed-point types for exact aggregation. Ten billion rows of any of them can
# be added up. A double from SMALL_BELOW on has at most 7 decimals in its
# shortest form, so LARGE_MONEY holds it exactly.
SMALL_BELOW = 1e10
SMALL_MONEY = DecimalType(38, 18)
LARGE_MONEY = DecimalType(38, 8)
SCORE = DecimalType(38, 18)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int = 2) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(_col(c), places)


def exact_score(c) -> Column:
    """A score double in [0, 1] as an exact decimal of its shortest form."""
    return _col(c).cast(SCORE)


# From this magnitude on neighbouring doubles are more than 10,000 apart and hold
# no cents; a group with such a value, a NaN or an infinity is summed as doubles.
EXACT_LIMIT = 1e20


def _exactable(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < EXACT_LIMIT)


def exact_sum_parts(c) -> dict[str, Column]:
    """Aggregates behind sum_money, by the names of finish_money_sum's arguments."""
    x = _col(c)
    small = F.abs(x) < SMALL_BELOW
    return {
        "small": F.sum(F.when(small, x.cast(SMALL_MONEY))),
        "large": F.sum(F.when(~small & _exactable(x), x.cast(LARGE_MONEY))),
        "plain": F.sum(x),
        "inexact": F.count(F.when(~_exactable(x), 1)),
    }


def finish_money_sum(small: Column, large: Column, plain: Column, inexact: Column, places: int = 2) -> Column:
    """The rounded sum from exact_sum_parts' results."""
    both = small.cast(LARGE_MONEY) + large
    exact = F.when(large.isNull(), F.round(small, places).cast(DoubleType())).otherwise(
        F.round(F.coalesce(both, large), places).cast(DoubleType()))
    return F.when(inexact > 0, F.round(plain, places)).otherwise(exact)


def sum_money(c, places: int = 2) -> Column:
    """Order-independent sum of a money column, rounded half up.

    Exact on the decimal values of the inputs, to 18 places, or to 8 in a group
    with values of ten billion or more; see EXACT_LIMIT for what lies beyond.
    """
    return finish_money_sum(**exact_sum_parts(c), places=places)


def mean_score(c, places: int = 3) -> Column:
    """Order-independent mean of a score column, rounded half up."""
    x = _col(c)
    exact = F.round(F.avg(F.when(_exactable(x), exact_score(x))), places).cast(DoubleType())
    return F.when(F.count(F.when(~_exactable(x), 1)) > 0, F.round(F.avg(x), places)).otherwise(exact)
