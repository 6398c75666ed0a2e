"""What the exact joins on Jaccard similarity have in common.

They work on prefix entries: rows for the first elements of a set, in an order that all sets share.
An entry has its set's `size`, and as `rest` the number of elements from its own on.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_integer_ratio(threshold: float) -> tuple[int, int]:
    """A threshold as two integers, so that a pair exactly at it is not lost to rounding."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10_000).as_integer_ratio()


def meets_threshold(
    threshold: float, overlap: str, sizes: str = "a.size + b.size"
) -> Column:
    """Whether two sets of these `sizes` together are similar enough with this `overlap`."""
    part, whole = to_integer_ratio(threshold)
    return F.expr(f"({overlap}) * {part + whole}L >= {part} * ({sizes})")


def passes_positional_filter(threshold: float) -> Column:
    """The positional filter: whether enough elements follow the entries `a` and `b`."""
    return meets_threshold(threshold, "least(a.rest, b.rest)")


def _is_in_index_prefix(threshold: float) -> Column:
    return meets_threshold(threshold, "rest", "2 * size")


def join_prefixes(
    a: DataFrame, b: DataFrame, condition: Column, threshold: float
) -> DataFrame:
    """Join entries on `condition` and the positional filter, into the structs `a` and `b`.

    The smaller of two similar sets has their first common element early enough for a partner of
    its own size. So later entries never meet each other, and any number of texts that fill in one
    template, each too differently to match, cost no comparisons among themselves.
    """
    is_early = _is_in_index_prefix(threshold)
    passes = condition & passes_positional_filter(threshold)
    sides = F.struct("a.*").alias("a"), F.struct("b.*").alias("b")
    both, only_a, only_b = (
        a.filter(of_a).alias("a").join(b.filter(of_b).alias("b"), passes).select(*sides)
        for of_a, of_b in [
            (is_early, is_early),
            (is_early, ~is_early),
            (~is_early, is_early),
        ]
    )
    return both.union(only_a).union(only_b)


def semi_join_prefixes(
    entries: DataFrame, condition: Column, threshold: float
) -> DataFrame:
    """The entries that `join_prefixes` would pair on a symmetric `condition`, some of them twice.

    A late partner has a partner itself, so early entries try only the late ones that were kept.
    Where all entries meet, a merge join reads a token's rows faster than a hash join follows them.
    """
    is_early = _is_in_index_prefix(threshold)
    passes = condition & passes_positional_filter(threshold)

    def meeting(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.alias("a").join(b.alias("b"), passes, "left_semi")

    early = entries.filter(is_early)
    # Behind a shuffle of their own, the kept ones are found once for both of their uses.
    late = meeting(entries.filter(~is_early), early.hint("merge")).hint("rebalance")
    return meeting(early, early.hint("merge")).union(meeting(early, late)).union(late)
