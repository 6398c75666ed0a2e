"""Streams that detect multi-row patterns, whose results can change when late data arrives.

Spark cannot chain streaming aggregations without dropping late rows. Instead, each stream keeps a
state table that batches can be merged into in any order, and recomputes results only for the keys
in each batch. Commits use the batch name as an idempotency key, so none is applied twice.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions import ColumnOrName
from tillwatch.functions.dates import month_start
from tillwatch.functions.money import cash_sum
from tillwatch.functions.txns import has_wallet_other_than, is_completed, is_not_sell
from tillwatch.operators.groups import (
    anti_join,
    range_partition,
    is_hot_key,
    join_summary,
    keep_matching,
    find_duplicate_keys,
    top_k_per_group,
)
from tillwatch.operators.runs import (
    to_sql_interval,
    merge_slots_into_sessions,
    time_slot,
    aggregate_slots,
)
from tillwatch.operators.series import trailing_days_window
from tillwatch.plans.monitoring.stacking import get_unchecked_signups
from tillwatch.policy import (
    CASH_THRESHOLD,
    OWN_WALLETS,
    SETTLEMENT_DAYS,
    STACKING_GAP,
    STACKING_MIN_ACCOUNTS,
)
from tillwatch.session import checkpoint
from tillwatch.sources.store import TableStore, Table, get_partitions
from tillwatch.streaming.runner import for_each_batch

WALLET_USES = Table("wallet_uses", partition="month")
SHARED_WALLETS = Table("shared_wallets", partition="month")
SIGN_UP_RUNS = Table("sign_up_runs", partition="month")
STACKING_BURSTS = Table(
    "stacking_bursts", partition="trunc(to_date(started_at), 'month')"
)
DEPOSIT_ITEMS = Table("deposit_items", partition="month")
DEPOSIT_MATCHES = Table("deposit_matches", partition="month")
SPENDING_SLOTS = Table("spending_slots", partition="month")
VELOCITY_ALERTS = Table("velocity_alerts", partition="month")

# A velocity window spans VELOCITY_SLOTS slots of SLOT_HOURS hours each, and slides by one slot.
VELOCITY_SLOTS, SLOT_HOURS = 4, 6


def _maintain_incremental_aggregate(
    stream_df: DataFrame,
    store: TableStore,
    key_cols: list[str],
    state_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    result_table: Table,
    compute_results: Callable[[DataFrame], DataFrame],
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Incrementally aggregate `stream_df` into `state_table` and derive `result_table` from it.

    `aggregate` must preserve the columns, as it is applied to both new and stored rows.
    `compute_results` receives all state rows for the affected keys. Both tables are partitioned by
    `month`, which must be in `key_cols`, and only the months in a batch are read and rewritten.

    `repartition` range-partitions the state rows, by month first, colocating the groups that
    `compute_results` needs. One shuffle then serves both that computation and the state write.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        updates = checkpoint(aggregate(batch_df))
        months = get_partitions(state_table, updates)
        existing_state = store.read(state_table, months, like=updates)
        merged_state = updates
        if any(store.has_partition(state_table, month) for month in months):
            merged_state = checkpoint(
                aggregate(
                    updates.unionByName(
                        keep_matching(existing_state, updates, key_cols)
                    )
                )
            )
        unchanged_state = anti_join(existing_state, updates, key_cols)
        try:
            if repartition:
                # Unlike a checkpoint, a cache exposes its output partitioning to downstream plans.
                merged_state = repartition(merged_state).persist(StorageLevel.DISK_ONLY)
                merged_state.count()
                unchanged_state = unchanged_state.hint("rebalance", "month")
            new_results = compute_results(merged_state)
            existing_results = store.read(result_table, months, like=new_results)
            table_dfs = {
                state_table: merged_state.select(*updates.columns).unionByName(
                    unchanged_state
                ),
                result_table: new_results.unionByName(
                    anti_join(existing_results, updates, key_cols)
                ),
            }
            store.replace(
                table_dfs,
                months,
                delivery=batch_name,
                arranged=[state_table] if repartition else [],
            )
        finally:
            merged_state.unpersist()

    return for_each_batch(stream_df, store, process_batch, cache=False)


def _explode_months(df: DataFrame, start: ColumnOrName, end: ColumnOrName) -> DataFrame:
    """Explode each row into one row per `month` from `start` to `end`, inclusive."""
    months = F.sequence(
        month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH")
    )
    return df.withColumn("month", F.explode(months))


def shared_wallets(
    txns: DataFrame,
    accounts: DataFrame,
    store: TableStore,
    excluded_wallets: Sequence[str] = OWN_WALLETS,
) -> DataStreamWriter:
    """Maintain `SHARED_WALLETS`: wallets with multiple customers in a month, and when sharing began."""
    key_cols = ["month", "wallet"]
    wallet_txns = txns.filter(has_wallet_other_than(excluded_wallets)).select(
        month_start("txn_time").alias("month"),
        "wallet",
        "account_pk",
        "txn_time",
        "cash",
    )

    def aggregate(usage: DataFrame) -> DataFrame:
        return (
            usage.groupBy(*key_cols, "account_pk")
            .agg(F.min("txn_time").alias("txn_time"), cash_sum("cash").alias("cash"))
            .join(accounts, "account_pk", "left_semi")
        )

    def repartition(usage: DataFrame) -> DataFrame:
        # Colocate each wallet's rows for a month, but salt hot keys by account to avoid skew.
        salt = F.when(is_hot_key(usage, key_cols), F.col("account_pk"))
        return range_partition(usage.withColumn("lane", salt), [*key_cols, "lane"])

    def compute_results(usage: DataFrame) -> DataFrame:
        # Filter out single-customer wallets within each partition; only salted keys need a shuffle.
        n_uses = F.count("*").over(Window.partitionBy(*key_cols, "lane"))
        unsalted = (
            usage.filter("lane IS NULL")
            .withColumn("n_uses", n_uses)
            .filter("n_uses > 1")
        )
        salted = usage.filter("lane IS NOT NULL")
        salted = join_summary(
            salted, find_duplicate_keys(salted, key_cols), key_cols, "left_semi"
        )
        usage = checkpoint(unsalted.drop("n_uses").unionByName(salted))
        second_customers = top_k_per_group(usage, key_cols, ["txn_time"], 2).filter(
            "position = 2"
        )
        return (
            usage.groupBy(*key_cols)
            .agg(F.count("*").alias("n_accounts"), F.sum("cash").alias("total_cash"))
            .join(
                second_customers.selectExpr(*key_cols, "txn_time AS shared_since"),
                key_cols,
            )
        )

    return _maintain_incremental_aggregate(
        wallet_txns,
        store,
        key_cols,
        WALLET_USES,
        aggregate,
        SHARED_WALLETS,
        compute_results,
        repartition,
    )


def write_deposit_matches(
    deposits: DataFrame,
    collections: DataFrame,
    store: TableStore,
    settlement_days: int = SETTLEMENT_DAYS,
) -> DataStreamWriter:
    """Maintain `DEPOSIT_MATCHES` from the `get_valid_deposits` and `get_bank_collections` streams.

    A deposit matches collections with the same serial and amount made up to `settlement_days`
    earlier. Collections are pre-aggregated by day to avoid a many-to-many join on duplicate keys,
    and are stored in every month partition in which they could settle.
    """
    key_cols = ["month", "serial", "amount"]
    deposit_events = deposits.withColumn(
        "month", month_start("settle_date")
    ).selectExpr(
        "month",
        "notes AS serial",
        "amount",
        "settle_date AS day",
        "row_id",
        "0 AS n_collections",
    )
    collection_events = collections.selectExpr(
        "serial",
        "amount",
        "to_date(collected_at) AS day",
        "1 AS n_collections",
        "struct(collected_at, collection_id) AS latest",
    )
    collection_events = _explode_months(
        collection_events, "day", F.date_add("day", settlement_days)
    )
    agg_exprs = (
        F.sum("n_collections").alias("n_collections"),
        F.max("latest").alias("latest"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols, "day", "row_id").agg(*agg_exprs)

    def compute_results(df: DataFrame) -> DataFrame:
        settlement_window = trailing_days_window(settlement_days + 1, *key_cols)
        daily_matches = (
            df.groupBy(*key_cols, "day")
            .agg(*agg_exprs)
            .withColumn("n_matches", F.sum("n_collections").over(settlement_window))
            .withColumn(
                "collection_id",
                F.max("latest").over(settlement_window)["collection_id"],
            )
            .drop("n_collections", "latest")
        )
        return join_summary(
            df.filter("row_id IS NOT NULL"), daily_matches, [*key_cols, "day"]
        ).selectExpr(
            "row_id", "day AS settle_date", *key_cols, "n_matches", "collection_id"
        )

    events = deposit_events.unionByName(collection_events, allowMissingColumns=True)
    return _maintain_incremental_aggregate(
        events,
        store,
        key_cols,
        DEPOSIT_ITEMS,
        aggregate,
        DEPOSIT_MATCHES,
        compute_results,
    )


def write_velocity_alerts(
    txns: DataFrame, store: TableStore, threshold: int = CASH_THRESHOLD
) -> DataStreamWriter:
    """Maintain `VELOCITY_ALERTS`: 24-hour sliding windows where an account spent over `threshold`.

    State is aggregated per slot rather than per overlapping window. Each slot is stored in every
    month partition in which a window containing it starts.
    """
    key_cols = ["month", "account_pk"]
    slot_length = timedelta(hours=SLOT_HOURS)
    first_window_start = F.col("slot") - F.expr(
        f"INTERVAL {(VELOCITY_SLOTS - 1) * SLOT_HOURS} HOURS"
    )
    spending = (
        txns.filter(is_completed() & is_not_sell())
        .filter("cash > 0 AND account_pk IS NOT NULL")
        .withColumn("slot", F.window("txn_time", f"{SLOT_HOURS} hours")["start"])
        .selectExpr(
            "account_pk", "slot", "cash total_cash", "1 n_txns", "cash largest_cash"
        )
    )
    agg_exprs = (
        cash_sum("total_cash").alias("total_cash"),
        F.sum("n_txns").alias("n_txns"),
        F.max("largest_cash").alias("largest_cash"),
    )

    def aggregate(slots: DataFrame) -> DataFrame:
        return slots.groupBy(*key_cols, "slot").agg(*agg_exprs)

    def repartition(slots: DataFrame) -> DataFrame:
        # The number of slots per account and month is bounded, so no account can cause skew.
        numbered_slots = range_partition(slots, key_cols).withColumn(
            "slot_no", time_slot("slot", slot_length)
        )
        # Pre-sort so `compute_results` need not hold a sort buffer alongside its aggregation. Each
        # partition spans few months, so sort by account first.
        return numbered_slots.sortWithinPartitions("account_pk", "month", "slot_no")

    def compute_results(slots: DataFrame) -> DataFrame:
        # Prefilter: a window can exceed the threshold only if each slot plus its neighbours does.
        account_window = Window.partitionBy("account_pk", "month").orderBy("slot_no")
        neighbour_window = account_window.rangeBetween(
            1 - VELOCITY_SLOTS, VELOCITY_SLOTS - 1
        )
        window_starts = F.sequence(
            first_window_start, F.col("slot"), F.expr(f"INTERVAL {SLOT_HOURS} HOURS")
        )
        return (
            slots.withColumn("around", F.sum("total_cash").over(neighbour_window))
            .filter(F.col("around") > threshold)
            .withColumn("window_start", F.explode(window_starts))
            .filter(month_start("window_start") == F.col("month"))
            .groupBy(*key_cols, "window_start")
            .agg(*agg_exprs)
            .filter(F.col("total_cash") > threshold)
        )

    spending_by_month = _explode_months(spending, first_window_start, "slot")
    return _maintain_incremental_aggregate(
        spending_by_month,
        store,
        key_cols,
        SPENDING_SLOTS,
        aggregate,
        VELOCITY_ALERTS,
        compute_results,
        repartition,
    )


def write_stacking_bursts(
    accounts: DataFrame,
    store: TableStore,
    gap: timedelta = STACKING_GAP,
    min_accounts: int = STACKING_MIN_ACCOUNTS,
) -> DataStreamWriter:
    """Maintain `STACKING_BURSTS` by sessionizing sign-ups per machine.

    A late sign-up can extend or merge sessions, so `SIGN_UP_RUNS` stores sessions of every size,
    each in every month partition in which a sign-up could extend it. A batch looks up sessions only
    in its own months, and rewrites only the months of the sessions it changes.
    """
    first_id = F.expr("min_by(public_id, struct(created_at, public_id)) AS first_id")
    agg_exprs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_events").alias("n_events"),
        F.expr("min_by(first_id, struct(first_at, first_id)) AS first_id"),
    )
    session_cols = ["machine_id", "first_at", "last_at", "n_events", "first_id"]
    padded_bounds = F.expr(f"first_at - {to_sql_interval(gap)}"), F.expr(
        f"last_at + {to_sql_interval(gap)}"
    )

    def select_bursts(sessions: DataFrame) -> DataFrame:
        output_cols = (
            "machine_id",
            "started_at",
            "ended_at",
            "n_accounts",
            "first_public_id",
        )
        return (
            sessions.filter(F.col("n_events") >= min_accounts)
            .select(*session_cols)
            .toDF(*output_cols)
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        slots = aggregate_slots(batch_df, ["machine_id"], "created_at", gap, first_id)
        new_slots = checkpoint(slots.select(*session_cols))
        slots_by_month = _explode_months(new_slots, "first_at", "last_at")
        stored_sessions = store.read(
            SIGN_UP_RUNS,
            get_partitions(SIGN_UP_RUNS, slots_by_month),
            like=slots_by_month,
        )
        candidate_sessions = (
            keep_matching(stored_sessions, new_slots, ["machine_id"])
            .select(*session_cols)
            .distinct()
        )
        intervals = new_slots.selectExpr("*", "true AS is_new").union(
            candidate_sessions.selectExpr("*", "false")
        )
        has_new_events = F.max("is_new").over(
            Window.partitionBy("machine_id", "run_start")
        )
        sessionized = merge_slots_into_sessions(
            intervals, ["machine_id"], gap
        ).withColumn("has_news", has_new_events)
        affected_intervals = checkpoint(sessionized.filter("has_news"))
        superseded_sessions = affected_intervals.filter("NOT is_new")
        sessions = (
            affected_intervals.groupBy("machine_id", "run_start")
            .agg(*agg_exprs)
            .select(*session_cols)
        )

        sessions_by_month = _explode_months(sessions, *padded_bounds)
        bursts = select_bursts(sessions)
        months = get_partitions(SIGN_UP_RUNS, sessions_by_month)
        unchanged_sessions = anti_join(
            store.read(SIGN_UP_RUNS, months, sessions_by_month),
            superseded_sessions,
            session_cols,
        )
        unchanged_bursts = store.read(STACKING_BURSTS, months, bursts).exceptAll(
            select_bursts(superseded_sessions)
        )
        table_dfs = {
            SIGN_UP_RUNS: sessions_by_month.union(unchanged_sessions),
            STACKING_BURSTS: bursts.union(unchanged_bursts),
        }
        store.replace(table_dfs, months, delivery=batch_name)

    return for_each_batch(
        get_unchecked_signups(accounts), store, process_batch, cache=False
    )
