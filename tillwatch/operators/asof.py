"""As-of join: match each row to at most one row of another table, the nearest in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ordered import forward_fill, with_window_columns


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    row_id: str,
    forward: bool = False,
) -> DataFrame:
    """Join each `left` row to the latest `right` row with the same `keys` at or before its `time`.

    With `forward`, match the earliest row at or after it instead. Unmatched rows get nulls in the
    added columns. `right` must be unique on `keys` and `time`; null keys and times never match.
    `row_id` is a tiebreaker for `left` rows, so even rows with the same key and time can be spread
    across partitions.

    Both tables are unioned and sorted, and the `right` values are forward-filled, so the cost is
    that of a sort regardless of key skew.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time)]
    right_values = right.dropna(subset=[*keys, time]).select(
        *keys,
        time,
        F.struct(*value_cols).alias("_match"),
        F.lit(False).alias("_is_left")
    )
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right_values, allowMissingColumns=True
    )
    time_order = F.desc_nulls_first(time) if forward else F.asc_nulls_first(time)
    matched = with_window_columns(
        combined, keys, [time_order, "_is_left", row_id], _match=forward_fill("_match")
    )
    return matched.filter("_is_left").select(*left.columns, "_match.*")
