"""Gap-based sessionization of events. Sessions are called runs in the output columns.

Time is bucketed into slots as long as the gap. Events in the same slot are less than the gap apart,
so each slot belongs to one session and can be reduced to its first time, last time and event count.
Only slots are sorted, and their number is bounded by the time range, even for a hot key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.groups import join_summary


def to_sql_interval(gap: timedelta) -> str:
    """Format a positive `gap` as a SQL interval literal."""
    if gap <= timedelta(0):
        raise ValueError(f"The gap must be positive, not {gap}.")
    return f"INTERVAL {gap // timedelta(microseconds=1)} MICROSECONDS"


def time_slot(time_col: str, gap: timedelta) -> Column:
    """Return the index of the slot that contains a wall-clock timestamp."""
    return F.expr(
        f"(`{time_col}` - TIMESTAMP_NTZ '0001-01-01') div {to_sql_interval(gap)}"
    )


def aggregate_slots(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate events per key and `slot` to `first_at`, `last_at`, `n_events` and `extra_aggs`."""
    return events.groupBy(*keys, time_slot(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        F.count("*").alias("n_events"),
        *extra_aggs,
    )


def merge_slots_into_sessions(
    slots: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add `run_start`, the start time of each slot's session.

    An idle time of `gap` or more starts a new session. The input may also contain whole sessions,
    which may overlap the slots.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    idle_time = F.col("first_at") - F.max("last_at").over(preceding_window)
    new_session_start = F.when(
        idle_time < F.expr(to_sql_interval(gap)), None
    ).otherwise(F.col("first_at"))
    return slots.withColumn("run_start", new_session_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add each event's session (`run_start`, `run_end`, `run_size`) and `key_size`.

    `key_size` is the key's total event count. `time_col` must not be null. Reads `events` twice.
    """
    session_window = Window.partitionBy(*keys, "run_start")
    slot_sessions = merge_slots_into_sessions(
        aggregate_slots(events, keys, time_col, gap), keys, gap
    ).select(
        *keys,
        "slot",
        "run_start",
        F.max("last_at").over(session_window).alias("run_end"),
        F.sum("n_events").over(session_window).alias("run_size"),
        F.sum("n_events").over(Window.partitionBy(*keys)).alias("key_size"),
    )
    with_slot = events.withColumn("slot", time_slot(time_col, gap))
    return join_summary(with_slot, slot_sessions, [*keys, "slot"]).drop("slot")
