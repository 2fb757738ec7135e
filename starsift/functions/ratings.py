"""Star rating expressions and the two rounding modes used for published metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, rint, try_divide, when

from starsift.functions.expressions import ColumnOrName, column


def is_valid_rating(rating: ColumnOrName) -> Column:
    """Return whether a rating is between one and five stars; false for null."""
    rating = column(rating)
    return rating.isNotNull() & rating.between(1, 5)


def is_low_rating(rating: ColumnOrName) -> Column:
    """Return whether a rating is three stars or fewer."""
    return column(rating) <= 3


def mean_valid_rating(rating: ColumnOrName) -> Column:
    """Aggregate function: return the mean of the valid ratings, or null if there are none."""
    return avg(when(is_valid_rating(rating), column(rating)))


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round ``total / count`` to two decimals (HALF_UP). Decimal arithmetic ensures 201/200 gives 1.01."""
    mean = try_divide(
        column(total).cast("decimal(20,0)"), column(count).cast("decimal(20,0)")
    )
    return mean.cast("decimal(12,2)")


def rounded_percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return a percentage rounded to one decimal (HALF_EVEN): 1 of 16 gives 6.2 and 3 of 16 gives 18.8."""
    return rint(column(count) / column(total) * 100 * 10) / 10
