"""Machine history: cash balances, activity and site locations over time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_start, is_on_or_before
from tillwatch.functions.money import CASH_TOTAL_TYPE, cash_sum_or_null, coalesce_zero
from tillwatch.functions.txns import is_completed_buy
from tillwatch.operators import ordered
from tillwatch.operators.asof import asof_join
from tillwatch.operators.groups import join_summary, keep_matching, has_multiple_values
from tillwatch.session import checkpoint, stage_table


def collection_cash_variance(collections: DataFrame, txns: DataFrame) -> DataFrame:
    """Compare each collection with the machine's completed buys since its previous collection.

    Records with the same machine and timestamp form one collection event. Duplicates count once.
    """
    collection_keys = ["machine_id", "collected_at"]
    records = collections.filter("machine_id IS NOT NULL")
    totals = (
        records.select(*collection_keys, "total", "summary")
        .distinct()
        .groupBy(*collection_keys)
        .agg(cash_sum_or_null("total").alias("collected"))
    )
    events = ordered.with_window_columns(
        totals,
        ["machine_id"],
        ["collected_at"],
        previous_at=ordered.lag("collected_at"),
    )
    events = checkpoint(events)
    buys = txns.filter(is_completed_buy() & F.isnotnull("machine_id")).selectExpr(
        "machine_id", "txn_time", "cash", "to_date(txn_time) AS day"
    )
    return (
        events.join(
            _aggregate_buys_by_collection(buys, events), collection_keys, "left"
        )
        .withColumns(
            {
                "n_buys": coalesce_zero("n_buys"),
                "expected": coalesce_zero("expected", CASH_TOTAL_TYPE),
            }
        )
        .select(*collection_keys, "previous_at", "collected", "n_buys", "expected")
        .withColumn("difference", F.col("collected") - F.col("expected"))
    )


def _aggregate_buys_by_collection(buys: DataFrame, events: DataFrame) -> DataFrame:
    """Return `n_buys` and the `expected` cash for each collection event that has buys.

    Most buys match a collection interval in their month and are aggregated directly. The as-of join
    only handles one row per month without a collection, plus the buys in merged same-day intervals.
    """
    collection_keys = ["machine_id", "collected_at"]
    # Intervals per machine and month are bounded, so there is no skew. A hash join avoids sorting buys.
    intervals = _build_collection_intervals(events).hint("shuffle_hash")
    asof_time_expr = "CASE WHEN span_end IS NULL THEN month WHEN collected_at IS NULL THEN txn_time END"
    partial_sums = checkpoint(
        join_summary(
            buys.withColumn("month", month_start("day")),
            intervals,
            ["machine_id", "month"],
            "left",
        )
        .filter("span_start IS NULL OR txn_time > span_start")
        .filter("span_end IS NULL OR txn_time <= span_end")
        .groupBy(*collection_keys, F.expr(asof_time_expr).alias("txn_time"))
        .agg(F.count("*").alias("n_buys"), F.sum("cash").alias("cash"))
    )
    unmatched = partial_sums.filter("collected_at IS NULL").drop("collected_at")
    # Only these events can be the next collection for an unmatched buy.
    has_month_gap = F.add_months(month_start("previous_at"), 1) < month_start(
        "collected_at"
    )
    candidates = events.filter(
        F.isnull("previous_at") | has_month_gap | _is_same_day_recollection()
    )
    candidates = candidates.selectExpr(*collection_keys, "collected_at AS txn_time")
    return (
        asof_join(
            unmatched, candidates, ["machine_id"], "txn_time", "n_buys", forward=True
        )
        .unionByName(partial_sums.filter("collected_at IS NOT NULL"))
        .groupBy(*collection_keys)
        .agg(F.sum("n_buys").alias("n_buys"), F.sum("cash").alias("expected"))
    )


def _build_collection_intervals(events: DataFrame) -> DataFrame:
    """Build the intervals between consecutive collections, keyed by the `month` of each endpoint.

    Collections after the first of a day are merged into one interval with a null `collected_at`.
    This bounds the join fan-out per buy, regardless of how often the machine is emptied.
    """
    bounds = ("previous_at AS span_start", "collected_at AS span_end")
    intervals = events.selectExpr("*", *bounds)
    same_day_intervals = (
        intervals.filter(_is_same_day_recollection())
        .groupBy("machine_id", F.to_date("collected_at").alias("day"))
        .agg(
            F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end")
        )
    )
    endpoint_months = F.array(
        month_start(F.coalesce("span_start", "span_end")), month_start("span_end")
    )
    return (
        intervals.filter(~_is_same_day_recollection())
        .unionByName(same_day_intervals, allowMissingColumns=True)
        .select("machine_id", "span_start", "span_end", "collected_at")
        .withColumn("month", F.explode(F.array_distinct(endpoint_months)))
    )


def _is_same_day_recollection() -> Column:
    """Check whether the machine's previous collection was on the same day."""
    return F.to_date("previous_at").eqNullSafe(F.to_date("collected_at"))


def compute_uncollected_cash(
    machines: DataFrame, collections: DataFrame, txns: DataFrame, report_date: date
) -> DataFrame:
    """Aggregate each machine's completed buys since its last collection, as of the report date."""
    latest_collections = (
        collections.filter(is_on_or_before("collected_at", report_date))
        .groupBy("machine_id")
        .agg(F.max("collected_at").alias("last_collected_at"))
    )
    buys = txns.filter(is_completed_buy() & is_on_or_before("txn_time", report_date))
    uncollected = (
        join_summary(buys, latest_collections, ["machine_id"], "left")
        .filter("last_collected_at IS NULL OR txn_time > last_collected_at")
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("n_buys"),
            F.sum("cash").alias("cash_inside"),
            F.min("txn_time").alias("oldest_buy_at"),
        )
    )
    return (
        machines.select("machine_id", "machine_no")
        .join(latest_collections, "machine_id", "left")
        .join(uncollected, "machine_id", "left")
        .withColumn("n_buys", coalesce_zero("n_buys"))
        .withColumn("cash_inside", coalesce_zero("cash_inside", CASH_TOTAL_TYPE))
    )


def compute_seasonal_activity(
    txns: DataFrame, machines: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Aggregate transactions, customers and cash by serial and year for a range of month numbers."""
    return (
        txns.filter(F.month("txn_time").between(first_month, last_month))
        .groupBy("machine_id", "account_pk", F.year("txn_time").alias("txn_year"))
        .agg(F.count("*").alias("n_txns"), F.sum("cash").alias("cash"))
        .join(machines, "machine_id")
        .groupBy("machine_no", "txn_year")
        .agg(
            F.sum("n_txns").alias("n_txns"),
            F.count_distinct("account_pk").alias("n_accounts"),
            cash_sum_or_null("cash").alias("total_cash"),
        )
    )


def build_machine_site_history(txns: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per stay: a maximal run of a machine's transactions at one known site."""
    intervals = checkpoint(
        _build_site_intervals(txns).join(sites, "site_id", "left_semi")
    )
    # A stay ends where the next begins, so the second window pass only needs the site changes.
    site_changes = ordered.with_window_columns(
        intervals,
        ["machine_id"],
        ["first_seen", "txn_id"],
        n_so_far=ordered.running_sum("n_txns"),
        before=ordered.lag(F.struct("site_id", "last_seen")),
    ).filter("NOT site_id <=> before.site_id")
    stays = ordered.with_window_columns(
        site_changes.withColumn("n_before", F.expr("n_so_far - n_txns")),
        ["machine_id"],
        ["n_before"],
        stay_no=ordered.row_number(),
        after=ordered.lead(F.struct("n_before", "first_seen", "before")),
    )
    machine_totals = intervals.groupBy("machine_id").agg(
        F.sum("n_txns").alias("n_all"), F.max("last_seen").alias("last_of_all")
    )
    return (
        join_summary(stays, machine_totals, ["machine_id"])
        .join(sites, "site_id")
        .selectExpr(
            "machine_id",
            "stay_no",
            "site_id",
            "city",
            "state",
            "first_seen",
            "coalesce(after.before.last_seen, last_of_all) AS last_seen",
            "after.first_seen AS valid_until",
            "coalesce(after.n_before, n_all) - n_before AS n_txns",
        )
    )


def _build_site_intervals(txns: DataFrame) -> DataFrame:
    """Group each machine's transactions into non-overlapping, single-site time intervals.

    Machines rarely move, so nearly every month aggregates to one interval without a sort. In a
    month with multiple sites, each transaction becomes its own interval.
    """
    site_txns = txns.filter(
        "machine_id IS NOT NULL AND site_id IS NOT NULL"
    ).withColumn("month", month_start("txn_time"))
    monthly = stage_table(
        site_txns.groupBy("machine_id", "month").agg(
            has_multiple_values("site_id").alias("has_moved"),
            F.min("site_id").alias("site_id"),
            F.min("txn_id").alias("txn_id"),
            F.min("txn_time").alias("first_seen"),
            F.max("txn_time").alias("last_seen"),
            F.count("*").alias("n_txns"),
        )
    )
    multi_site_txns = keep_matching(
        site_txns, monthly.filter("has_moved"), ["machine_id", "month"]
    )
    return (
        monthly.filter("NOT has_moved")
        .drop("month", "has_moved")
        .union(
            multi_site_txns.selectExpr(
                "machine_id", "site_id", "txn_id", "txn_time", "txn_time", "1"
            )
        )
    )
