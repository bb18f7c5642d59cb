"""Completion arithmetic: safe ratios, order-independent means and rounding.

Means that decide a rank are summed as decimals, which add exactly, so the
same set of ratios gives the same mean in any partitioning or order, and two
campaigns with equal means always tie.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type of one ratio while summing; 18 places keep the mean's error far
# below the 12 places that decide ties.
RATIO_DECIMAL = "decimal(38,18)"
RANK_PLACES = 12
DISPLAY_PLACES = 2


def completion_ratio(opens: Column, steps: Column) -> Column:
    """Opens over steps as an uncapped fraction; null for zero or null steps."""
    return F.try_divide(opens.cast("double"), steps.cast("double"))


def exact_mean(ratio_sum: Column, ratio_count: Column) -> Column:
    """Mean of ratios from a decimal sum and a count, rounded half-up to 12 places."""
    mean = F.when(ratio_count > 0, ratio_sum / ratio_count.cast("decimal(20,0)"))
    return F.round(mean, RANK_PLACES)


def rank_key(ratio: Column) -> Column:
    """A ratio as the decimal that rank-deciding sums add up."""
    return ratio.cast(RATIO_DECIMAL)


def display_round(mean_12: Column) -> Column:
    """A 12-place mean rounded half-up to two places, as a double."""
    return F.round(mean_12, DISPLAY_PLACES).cast("double")
