"""Cash collections: the records a machine generates when a courier empties it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import CASH_TOTAL_TYPE
from tillwatch.functions.text import strip_suffix
from tillwatch.operators.groups import join_summary
from tillwatch.policy import BANK_GROUP_ID

# Summary suffix when only the cash box contained banknotes.
EMPTY_COMPARTMENTS = (
    ", dispenser_reject = {}, recycler_missing = {}, recycler_unknown = {}"
)
RECENT_COLLECTIONS_LIMIT = 5000
COLLECTION_TABLES = ("collections", "machines", "machine_groups")

_COMPARTMENT_PATTERN = r"(?<![a-z_])[a-z_]++ = \{[^{}]++\}"
_DENOMINATION_PATTERN = r"(?<=[{,]) *+([0-9]{1,6}=[0-9]{1,9}) *+(?=[,}])"


def _get_group_machine_ids(machine_groups: DataFrame, group_id: int) -> DataFrame:
    return machine_groups.filter(F.col("group_id") == group_id).select("machine_id")


def get_cash_collections(collections: DataFrame, machines: DataFrame) -> DataFrame:
    """Return collections with a positive total, inner-joined to `machines`."""
    return collections.filter("total > 0").join(machines, "machine_id")


def get_fleet_collections(
    collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    group_id: int = BANK_GROUP_ID,
) -> DataFrame:
    """Return one row per collection at a known machine, with `serial`, `amount` and `in_group`."""
    members = _get_group_machine_ids(machine_groups, group_id).selectExpr(
        "*", "true AS is_member"
    )
    enriched = collections.join(machines, "machine_id")
    return join_summary(
        enriched, members.distinct(), ["machine_id"], "left"
    ).selectExpr(
        "collection_id",
        "machine_no AS serial",
        "label",
        "total AS amount",
        "collected_at",
        "summary",
        "is_member IS NOT NULL AS in_group",
    )


def get_bank_collections(
    collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    group_id: int = BANK_GROUP_ID,
) -> DataFrame:
    """Return the fleet collections due at the bank: those in its group with a positive amount."""
    fleet_collections = get_fleet_collections(
        collections, machines, machine_groups, group_id
    )
    return fleet_collections.filter("in_group AND amount > 0").drop("in_group")


def build_collection_records(
    collections: DataFrame,
    machines: DataFrame,
    machine_groups: DataFrame,
    group_id: int = BANK_GROUP_ID,
) -> DataFrame:
    """Format a group's collections for accounting, with one row per matching membership row."""
    record = strip_suffix("summary", EMPTY_COMPARTMENTS).alias("record")
    return (
        get_cash_collections(collections, machines)
        .join(_get_group_machine_ids(machine_groups, group_id), "machine_id")
        .select("collection_id", "machine_no", "collected_at", "label", "total", record)
    )


def get_latest_records(
    records: DataFrame, limit: int = RECENT_COLLECTIONS_LIMIT
) -> DataFrame:
    """Return the latest `limit` rows from `build_collection_records`, numbered from 1 after limiting.

    A plain limit would shuffle `limit` rows from every task to a single task. To prefilter, records
    are hashed into `limit` buckets and the earliest per-bucket maximum timestamp is used as a cutoff.
    Every bucket has a record at or after the cutoff, so no older record can be in the result.
    """
    bucket_maxima = records.groupBy(
        F.pmod(F.xxhash64("collection_id"), F.lit(limit))
    ).agg(F.max("collected_at").alias("newest"))
    cutoff = bucket_maxima.selectExpr(
        f"if(count(*) = {limit}, min(newest), NULL)"
    ).scalar()
    newest_first = [F.desc("collected_at"), F.desc("collection_id")]
    position = F.row_number().over(Window.orderBy(*newest_first)).cast("bigint")
    return (
        records.filter(F.coalesce(F.col("collected_at") >= cutoff, F.lit(True)))
        .orderBy(*newest_first)
        .limit(limit)
        .select(position.alias("position"), "*")
    )


def parse_collection_denominations(collections: DataFrame) -> DataFrame:
    """Banknotes by compartment and value, from summaries like 'cashbox = {100=3, 20=10}'."""
    compartments = F.regexp_extract_all("summary", F.lit(_COMPARTMENT_PATTERN), 0)
    entries = F.regexp_extract_all("piece", F.lit(_DENOMINATION_PATTERN), 1)
    return (
        collections.select("collection_id", F.explode(compartments).alias("piece"))
        .withColumn("entry", F.explode(entries))
        .groupBy(
            "collection_id",
            F.substring_index("piece", " ", 1).alias("compartment"),
            F.substring_index("entry", "=", 1).cast("int").alias("denomination"),
        )
        .agg(F.sum(F.substring_index("entry", "=", -1).cast("bigint")).alias("n_notes"))
        .withColumn(
            "cash", F.col("n_notes").cast(CASH_TOTAL_TYPE) * F.col("denomination")
        )
    )
