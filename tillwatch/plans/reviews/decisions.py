"""Track each account's latest review decision and detect activity after a rejection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import month_start, parse_sheet_month
from tillwatch.functions.money import cash_sum
from tillwatch.functions.txns import is_completed
from tillwatch.operators.groups import top_k_per_group
from tillwatch.plans.reviews.log import get_dated_decisions, is_decided, is_rejection
from tillwatch.session import checkpoint, stage_table
from tillwatch.sources.store import TableStore, Table

LATEST_REVIEWS = Table("latest_reviews")
INVALID_REVIEWS = Table("unusable_reviews")


def validate_reviews(case_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add `review_month` and a `problem` error code to the log; `problem` is null for valid rows."""
    error_code = (
        F.when(F.isnull("account_pk"), "unknown_account")
        .when(~is_decided(), "undecided")
        .when(F.isnull("review_month"), "unreadable_sheet")
    )
    return (
        case_log.join(accounts.select("public_id", "account_pk"), "public_id", "left")
        .withColumn("review_month", parse_sheet_month("sheet"))
        .select(*case_log.columns, "review_month", error_code.alias("problem"))
    )


def upsert_reviews(store: TableStore, case_log: DataFrame, accounts: DataFrame) -> None:
    """Upsert new log rows into `LATEST_REVIEWS` and quarantine invalid ones in `INVALID_REVIEWS`.

    Keeps each account's latest review by `review_month`, then `row_id`, so the upsert is idempotent
    and independent of batch order.
    """
    validated_log = checkpoint(validate_reviews(case_log, accounts))
    valid_reviews = (
        validated_log.filter("problem IS NULL")
        .withColumn("is_rejected", is_rejection())
        .select(
            "public_id", "review_month", "row_id", "is_rejected", "reason", "department"
        )
    )
    combined_reviews = store.read(LATEST_REVIEWS, like=valid_reviews).unionByName(
        valid_reviews
    )
    latest_reviews = top_k_per_group(
        combined_reviews, ["public_id"], [F.desc("review_month"), F.desc("row_id")], 1
    )
    invalid_reviews = validated_log.filter("problem IS NOT NULL")
    retained_invalid_reviews = store.read(INVALID_REVIEWS, like=invalid_reviews).join(
        validated_log, ["sheet", "row_id"], "left_anti"
    )
    store.replace(
        {
            LATEST_REVIEWS: latest_reviews.drop("position"),
            INVALID_REVIEWS: invalid_reviews.unionByName(retained_invalid_reviews),
        }
    )


def find_activity_after_rejection(
    case_log: DataFrame, accounts: DataFrame, txns: DataFrame
) -> DataFrame:
    """Summarize each account's completed transactions after the month of its first rejection."""
    first_rejections = stage_table(
        get_dated_decisions(case_log)
        .filter(is_rejection())
        .groupBy("public_id")
        .agg(F.min("month").alias("rejected_month"))
        .join(accounts.select("public_id", "account_pk"), "public_id")
    )
    return (
        txns.filter(is_completed())
        .join(first_rejections, "account_pk")
        .filter(month_start("txn_time") > F.col("rejected_month"))
        .groupBy("public_id", "rejected_month")
        .agg(
            F.count("*").alias("n_txns"),
            cash_sum("cash").alias("total_cash"),
            F.min("txn_time").alias("first_txn_time"),
            F.max("txn_time").alias("last_txn_time"),
        )
    )
