"""Arithmetic and aggregate expressions for vote counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, least, lit, min_by, struct, when


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``; null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator)


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the group's rows that meet the condition; 0 if none do."""
    return F.sum(when(condition, amount).otherwise(0))


def top_by_votes(name: Column, votes: Column) -> Column:
    """Return the name with the most votes in the group, breaking ties by smallest name. Null votes are ignored."""
    return min_by(name, when(votes.isNotNull(), struct(-votes, name)))


def ratio_bin(numerator: Column, denominator: Column, n_bins: int) -> Column:
    """Assign a ratio of integers to one of ``n_bins`` equal-width bins over [0, 1]; null outside that range.

    Integer division puts a ratio on a boundary in the upper bin, which floating point doesn't
    guarantee. A ratio of 1 belongs to the last bin.
    """
    bin_index = call_function(
        "div", numerator.cast("decimal(34, 0)") * n_bins, denominator
    )
    in_range = (denominator > 0) & numerator.between(0, denominator)
    return when(in_range, least(bin_index, lit(n_bins - 1)).cast("int"))
