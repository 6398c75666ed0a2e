"""Explain deposits that match no collection, which accountants would otherwise research manually.

Deposit rows from the same sealed bag are first aggregated into a lot. Lots are then matched one to
one with collections on serial and amount. For the unmatched remainder, each rule generates
candidate matches, and the best-ranked candidates that share no lot or collection are selected.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import parse_us_date
from tillwatch.functions.money import CASH_TOTAL_TYPE, coalesce_zero
from tillwatch.functions.text import (
    regexp_extract_or_null,
    extract_serial,
    full_match_or_null,
)
from tillwatch.operators import ordered
from tillwatch.operators.groups import (
    attach_totals,
    join_summary,
    skew_join,
    has_multiple_values,
)
from tillwatch.operators.matching import select_greedy_disjoint, pair_with_latest
from tillwatch.plans.cash.deposits import BANKNOTE_DENOMINATIONS, banknote_count
from tillwatch.policy import SETTLEMENT_DAYS
from tillwatch.session import stage_table

# Maximum difference treated as a miscount, for the bank and the courier's cash room respectively.
MISCOUNT_TOLERANCE = 100
COURIER_TOLERANCE = 500

UNEXPLAINED = "unexplained"
DUPLICATE_ROW = "repeated_row"

# Explanations for a candidate match, from highest to lowest confidence.
EXPLANATIONS = (
    "exact",
    "faulty_total",
    "noted_miscount",
    "merged",
    "split",
    "other_machine",
    "miscounted",
)


class MatchRule(NamedTuple):
    """An explanation and its SQL join keys: `sought` for lots, `offered` for collections."""

    explanation: str
    sought: tuple[str, ...]
    offered: tuple[str, ...]


EXACT_MATCH_RULE = MatchRule(
    "exact", ("serial", "amount"), ("serial", "if(amount > 0, amount, NULL)")
)
MATCH_RULES = (
    EXACT_MATCH_RULE,
    # The machine's reported total is missing or wrong, but its banknotes add up to the deposit.
    MatchRule(
        "faulty_total", ("serial", "amount"), ("serial", "nullif(counted, amount)")
    ),
    # The amount matches after adjusting for the bank's note, such as "over 20".
    MatchRule("noted_miscount", ("serial", "amount - surplus"), ("serial", "amount")),
    # A collection from another machine has the same banknote counts and amount.
    MatchRule("other_machine", ("banknotes", "amount"), ("banknotes", "amount")),
)


def explain_deposits(
    deposits: DataFrame, collections: DataFrame, tolerance: int = MISCOUNT_TOLERANCE
) -> DataFrame:
    """Find the collections that explain each deposit without a plain one-to-one match.

    Takes the outputs of `get_valid_deposits` and `get_fleet_collections`, and returns one row per
    deposit and collection. Rows with the same `match_id` form one match of `n_deposits` deposits to
    `n_collections` collections. `collected` is the total that the collections reported, and
    `difference` is the credited amount minus that total. A collection belongs to at most one match.

    `explanation` is one of `EXPLANATIONS`, except that exact matches report why they were flagged:
    'outside_group', 'settled_late' or 'mislabeled'. An unmatched deposit is `DUPLICATE_ROW` if it
    duplicates an earlier row with the same seal number, and `UNEXPLAINED` otherwise.
    """
    parsed_deposits = _parse_deposits(deposits)
    parsed_collections = _parse_collections(collections)
    lots = stage_table(_aggregate_lots(parsed_deposits))
    exact_matches = stage_table(
        _match_by_keys(lots, parsed_collections, [EXACT_MATCH_RULE])
    )
    unmatched_collections = stage_table(
        _exclude_matched(parsed_collections, exact_matches, "bags")
    )
    unmatched_lots = stage_table(
        _resolve_lot_pickups(
            _exclude_matched(lots, exact_matches, "lots"), unmatched_collections
        )
    )
    candidates = _match_by_keys(
        unmatched_lots, unmatched_collections, MATCH_RULES
    ).unionByName(_match_by_sums(unmatched_lots, unmatched_collections, tolerance))
    # Prefer exact sums, then on-time settlement. Difference and age are bucketed on a log2 scale.
    cost = F.struct(
        F.expr(
            "explanation IN ('merged', 'split', 'miscounted') AND credited <> collected"
        ),
        F.expr(f"age > {SETTLEMENT_DAYS}"),
        F.array_position(F.lit(list(EXPLANATIONS)), F.col("explanation")),
        F.expr("int(log2(1 + abs(credited - collected)))"),
        F.expr("int(log2(1 + age))"),
    )
    member_ids = F.expr(
        "transform(lots, id -> 'lot ' || id) || transform(bags, id -> 'bag ' || id)"
    )
    return _build_discrepancy_report(
        parsed_deposits,
        parsed_collections,
        exact_matches.unionByName(select_greedy_disjoint(candidates, member_ids, cost)),
    )


def find_unmatched_collections(
    deposits: DataFrame, collections: DataFrame
) -> DataFrame:
    """Return the fleet collections that remain after matching `deposits` on serial and amount."""
    exact_matches = _match_by_keys(
        _aggregate_lots(_parse_deposits(deposits)),
        _parse_collections(collections),
        [EXACT_MATCH_RULE],
    )
    matched_ids = exact_matches.select(F.explode("bags").alias("collection_id"))
    return collections.join(matched_ids, "collection_id", "left_anti")


def _parse_deposits(deposits: DataFrame) -> DataFrame:
    """Parse the fields used for matching and assign each row a `lot`. Unknown values are null."""
    noted_difference = regexp_extract_or_null(
        "notes", r"(?i)\A *(?:over|under) +([0-9]{1,9})\b"
    ).try_cast("int")
    counts = F.array(*map(banknote_count, BANKNOTE_DENOMINATIONS))
    has_valid_counts = F.forall(counts, F.isnotnull) & (F.array_max(counts) > 0)
    pickup_date = parse_us_date("revenue_date")
    parsed = deposits.select(
        "row_id",
        "settle_date",
        "amount",
        "notes",
        "location",
        F.coalesce(extract_serial(F.upper("notes")), "terminal").alias("serial"),
        F.when(F.col("notes").rlike(r"(?i)\A *over"), noted_difference)
        .otherwise(-noted_difference)
        .alias("surplus"),
        F.when(has_valid_counts, counts).alias("banknotes"),
        F.when(pickup_date <= F.col("settle_date"), pickup_date).alias("pickup"),
        F.coalesce(
            full_match_or_null(F.trim("bag"), "[0-9]+"), F.expr("'row ' || row_id")
        ).alias("seal"),
    )
    parsed = stage_table(parsed)
    lot_keys = ["seal", "location", "pickup"]
    dedup_keys = [*lot_keys, "settle_date", "amount", "notes"]
    first_row_ids = parsed.groupBy(*dedup_keys).agg(F.min("row_id").alias("first_copy"))
    with_lot_ids = attach_totals(parsed, lot_keys, lot=F.min("row_id"))
    return stage_table(join_summary(with_lot_ids, first_row_ids, dedup_keys))


def _aggregate_lots(deposits: DataFrame) -> DataFrame:
    """Aggregate to one row per sealed bag. `day` is the pickup date, else the first settle date."""
    return (
        deposits.filter("row_id = first_copy")
        .groupBy(F.col("lot").alias("id"), "location", "pickup")
        .agg(
            F.expr("coalesce(pickup, min(settle_date)) AS day"),
            F.mode("serial", deterministic=True).alias("serial"),
            F.sum("amount").cast(CASH_TOTAL_TYPE).alias("amount"),
            F.sum("surplus").alias("surplus"),
            F.expr("if(count(*) = 1, min(banknotes), NULL) AS banknotes"),
            F.expr("any(NOT notes <=> serial) AS is_doubtful"),
        )
    )


def _parse_collections(collections: DataFrame) -> DataFrame:
    """Parse each collection's cash box into `banknotes` and their `counted` total, if available."""
    cashbox = regexp_extract_or_null("summary", r"cashbox = \{([^{}]*)\}")
    counts = F.array(
        *(
            coalesce_zero(
                regexp_extract_or_null("box", rf"\b{denomination}=([0-9]+)").try_cast(
                    "int"
                )
            )
            for denomination in BANKNOTE_DENOMINATIONS.values()
        )
    )
    total_sql = " + ".join(
        f"banknotes[{i}] * {denomination}"
        for i, denomination in enumerate(BANKNOTE_DENOMINATIONS.values())
    )
    return stage_table(
        collections.withColumn("box", cashbox)
        .withColumn("banknotes", F.when(F.array_max(counts) > 0, counts))
        .selectExpr(
            "collection_id AS id",
            "serial",
            "label",
            "collected_at",
            "to_date(collected_at) AS day",
            f"CAST(amount AS {CASH_TOTAL_TYPE}) AS amount",
            "banknotes",
            f"CAST({total_sql} AS {CASH_TOTAL_TYPE}) AS counted",
            "in_group",
        )
    )


def _exclude_matched(df: DataFrame, matches: DataFrame, ids_column: str) -> DataFrame:
    return df.join(matches.select(F.explode(ids_column).alias("id")), "id", "left_anti")


def _resolve_lot_pickups(lots: DataFrame, collections: DataFrame) -> DataFrame:
    """Validate each lot's serial and pickup date against the unmatched collections.

    If the lot's machine has no collection on that date but exactly one machine at its location
    does, use that machine's serial. If neither lookup matches, set the unreliable date to null.
    """
    collection_dates = collections.selectExpr(
        "serial", "day AS pickup", "true AS was_visited"
    ).distinct()
    location_serials = (
        collections.filter("label <> ''")
        .groupBy(F.col("label").alias("location"), F.col("day").alias("pickup"))
        .agg(
            F.when(~has_multiple_values("serial"), F.min("serial")).alias("shop_serial")
        )
    )
    flagged_lots = join_summary(lots, collection_dates, ["serial", "pickup"], "left")
    return join_summary(
        flagged_lots, location_serials, ["location", "pickup"], "left"
    ).withColumns(
        {
            "serial": F.expr("if(was_visited, serial, coalesce(shop_serial, serial))"),
            "pickup": F.expr(
                "if(was_visited OR shop_serial IS NOT NULL, pickup, NULL)"
            ),
        }
    )


def _match_by_keys(
    lots: DataFrame, collections: DataFrame, rules: list[MatchRule]
) -> DataFrame:
    """For each rule, match each lot to the latest available collection with the same join key."""

    def explode_join_keys(df: DataFrame, key_field: str, payload_sql: str) -> DataFrame:
        key_exprs = (
            " || '|' || ".join(f"string({expr})" for expr in getattr(rule, key_field))
            for rule in rules
        )
        map_entries = ", ".join(
            f"'{rule.explanation}', {key}" for rule, key in zip(rules, key_exprs)
        )
        explode_sql = f"explode(map({map_entries})) AS (explanation, key)"
        return df.selectExpr("day AS time", payload_sql, explode_sql).filter(
            "key IS NOT NULL"
        )

    return pair_with_latest(
        explode_join_keys(
            lots, "sought", "struct(is_doubtful, id, amount, day) AS request"
        ),
        explode_join_keys(
            collections,
            "offered",
            "struct(in_group, collected_at, id, amount, day) AS offer",
        ),
        ["key", "explanation"],
    ).selectExpr(
        "explanation",
        "array(request.id) AS lots",
        "array(offer.id) AS bags",
        "request.amount AS credited",
        "offer.amount AS collected",
        "datediff(request.day, offer.day) AS age",
    )


def _match_by_sums(
    lots: DataFrame, collections: DataFrame, tolerance: int
) -> DataFrame:
    """Find miscounts, and merges and splits of any number of a machine's consecutive open items.

    Each lot is joined to the unmatched collections on its pickup date or, if it has none, to all
    those up to its `day`. For each pair, prefix sums determine in a single lookup whether a run of
    collections ending there adds up to the lot, or a run of lots starting there adds up to the
    collection. The tolerance applies to a run only if the pickup date matches.
    """

    def add_running_totals(
        df: DataFrame, struct_name: str, *order_by: object
    ) -> DataFrame:
        window_columns = {
            "place": ordered.row_number(),
            "through": ordered.running_sum("amount"),
        }
        numbered_rows = ordered.with_window_columns(
            df.filter("amount > 0"), ["serial"], [*order_by, "id"], **window_columns
        )
        row_struct = F.struct("id", "day", "amount", "place", "through").alias(
            struct_name
        )
        return stage_table(numbered_rows.select("serial", "pickup", row_struct))

    lots = add_running_totals(lots.filter("serial IS NOT NULL"), "lot", "day")
    collections = add_running_totals(
        collections.withColumn("pickup", F.col("day")), "bag", F.desc("collected_at")
    )
    with_null_pickup = collections.withColumn(
        "pickup", F.explode(F.array("pickup", F.lit(None)))
    )
    candidate_pairs = skew_join(lots, with_null_pickup, ["serial", "pickup"]).filter(
        "bag.day <= lot.day"
    )
    candidate_pairs = candidate_pairs.withColumn(
        "age", F.expr("datediff(lot.day, bag.day)")
    )
    bucket_width = 2 * tolerance + 1

    def find_matching_runs(df: DataFrame, part_col: str, target_col: str) -> DataFrame:
        """Find runs in `df` from `part_col` whose `total` is close to the `target_col` amount."""
        run_ends = df.selectExpr(
            "serial",
            f"{part_col} AS end",
            f"{part_col}.through div {bucket_width} AS bucket",
        )
        ids_by_position = df.selectExpr("serial", f"{part_col}.place", f"{part_col}.id")
        buckets_sql = f"sequence((goal - {tolerance}) div {bucket_width}, (goal + {tolerance}) div {bucket_width})"
        return (
            candidate_pairs.filter(f"{target_col}.amount > {part_col}.amount")
            .withColumn(
                "goal",
                F.expr(f"{part_col}.through - {part_col}.amount + {target_col}.amount"),
            )
            .withColumn("bucket", F.explode(F.expr(buckets_sql)))
            .join(run_ends, ["serial", "bucket"])
            .filter(f"abs(end.through - goal) <= if(pickup IS NULL, 0, {tolerance})")
            .filter(f"end.place > {part_col}.place")
            .withColumn(
                "place", F.explode(F.sequence(f"{part_col}.place", "end.place"))
            )
            .join(ids_by_position, ["serial", "place"])
            .withColumn("total", F.expr(f"{target_col}.amount + end.through - goal"))
            .groupBy(part_col, target_col, "total", "age")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        )

    merged_exprs = ["'merged'", "array(lot.id)", "ids", "lot.amount", "total", "age"]
    split_exprs = ["'split'", "ids", "array(bag.id)", "total", "bag.amount", "age"]
    miscount_exprs = [
        "'miscounted'",
        "array(lot.id)",
        "array(bag.id)",
        "lot.amount",
        "bag.amount",
        "age",
    ]
    return (
        candidate_pairs.filter(f"abs(lot.amount - bag.amount) <= {tolerance}")
        .selectExpr(*miscount_exprs)
        .union(find_matching_runs(collections, "bag", "lot").selectExpr(*merged_exprs))
        .union(find_matching_runs(lots, "lot", "bag").selectExpr(*split_exprs))
        .toDF("explanation", "lots", "bags", "credited", "collected", "age")
    )


def _build_discrepancy_report(
    deposits: DataFrame, collections: DataFrame, matches: DataFrame
) -> DataFrame:
    matches_by_lot = matches.select("*", F.explode("lots").alias("lot"))
    matched_deposits = stage_table(
        deposits.filter("row_id = first_copy")
        .join(matches_by_lot, "lot")
        .withColumns({"match_id": F.array_min("lots"), "n_collections": F.size("bags")})
        .drop("lots")
    )
    collection_details = collections.selectExpr(
        "id AS collection_id", "serial AS machine_no", "day", "in_group"
    )
    explanation_sql = f"""CASE
        WHEN n_deposits > 1 THEN if(n_collections > 1, 'merged_and_split', 'split')
        WHEN explanation <> 'exact' THEN explanation
        WHEN NOT in_group THEN 'outside_group'
        WHEN days_to_settle > {SETTLEMENT_DAYS} THEN 'settled_late'
        WHEN notes <> machine_no THEN 'mislabeled'
        ELSE 'plain' END"""
    explained_deposits = (
        attach_totals(matched_deposits, ["match_id"], n_deposits=F.count("*"))
        .withColumn("collection_id", F.explode("bags"))
        .join(collection_details, "collection_id")
        .withColumn("days_to_settle", F.datediff("settle_date", "day"))
        .selectExpr(
            "row_id",
            f"{explanation_sql} AS explanation",
            "collection_id",
            "machine_no",
            "match_id",
            "n_deposits",
            "n_collections",
            "collected",
            "credited - collected AS difference",
            "days_to_settle",
        )
    )
    fallback_explanation = F.expr(
        f"if(row_id > first_copy, '{DUPLICATE_ROW}', '{UNEXPLAINED}')"
    )
    return (
        deposits.join(explained_deposits, "row_id", "left")
        .withColumn("explanation", F.coalesce("explanation", fallback_explanation))
        .filter("explanation <> 'plain'")
        .select(
            "row_id", "settle_date", "serial", "amount", *explained_deposits.columns[1:]
        )
    )
