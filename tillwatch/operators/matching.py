"""One-to-one matching, in which each item is assigned at most once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import ordered
from tillwatch.operators.groups import attach_totals, anti_join, keep_matching
from tillwatch.session import stage_table


def pair_with_latest(
    requests: DataFrame, offers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each request, in `time` order, to the latest unmatched offer with the same key (LIFO).

    Besides `keys` and `time`, the inputs have a `request` or `offer` struct, which also breaks
    ties. The result has the keys and both structs. An offer never matches an earlier request, but
    there is no limit on its age.

    This works like parenthesis matching: offers open and requests close, so a pair is two adjacent
    events at the same nesting depth. It takes two sorts, regardless of how many rows share a key.
    """
    events = offers.withColumn("_step", F.lit(1)).unionByName(
        requests.withColumn("_step", F.lit(-1)), allowMissingColumns=True
    )
    order = ["time", F.desc("_step"), "offer", "request"]
    with_depth = ordered.with_window_columns(
        events, keys, order, _depth=ordered.running_sum("_step")
    )
    with_pair_depth = with_depth.withColumn(
        "_depth", F.expr("greatest(_depth, _depth - _step)")
    )
    return (
        ordered.with_window_columns(
            with_pair_depth, [*keys, "_depth"], order, _taken=ordered.lag("offer")
        )
        .filter("request IS NOT NULL AND _taken IS NOT NULL")
        .selectExpr(*keys, "request", "_taken AS offer")
    )


def select_greedy_disjoint(
    candidates: DataFrame, members: Column, cost: Column
) -> DataFrame:
    """Greedily select candidates by ascending `cost`, using each member at most once.

    Each iteration selects every candidate that is the cheapest for all elements of its `members`
    array. A hash breaks ties, so few iterations are needed as long as there are few distinct costs.
    """
    ranked = stage_table(
        candidates.withColumn("_rank", F.struct(cost, F.xxhash64(members)))
    )
    remaining = ranked.select("_rank", F.explode(members).alias("member"))
    selected = [remaining.limit(0)]
    while not remaining.isEmpty():
        outranked = attach_totals(remaining, ["member"], best=F.min("_rank")).filter(
            "_rank > best"
        )
        selected.append(stage_table(anti_join(remaining, outranked, ["_rank"])))
        resolved = keep_matching(remaining, selected[-1], ["member"])
        remaining = stage_table(anti_join(remaining, resolved, ["_rank"]))
    return keep_matching(ranked, reduce(DataFrame.union, selected), ["_rank"]).drop(
        "_rank"
    )
