"""Entity resolution: group accounts that belong to the same person.

Two accounts match if the total weight of their shared evidence reaches a threshold, and a person is
a connected component of matches. Frequent values are down-weighted, so a placeholder tax ID, an
exchange wallet or a burst of sign-ups at one machine does not link accounts.

The weighting also limits the number of candidate pairs. To reach the threshold, a pair must share
either a rare value, or a birth date and a similar name. Only those pairs are generated, and each is
then scored on all its shared evidence. The result is equivalent to scoring every pair.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import extract_digits
from tillwatch.functions.txns import has_customer_wallet
from tillwatch.operators.graph import with_components
from tillwatch.operators.groups import attach_totals, join_summary
from tillwatch.operators.similarity import MAX_DISTANCE
from tillwatch.plans.monitoring.stacking import get_account_creations
from tillwatch.plans.networks import identities
from tillwatch.session import stage_table


class EvidenceType(NamedTuple):
    """Scoring parameters for one type of match evidence.

    Attributes:
        weight: Maximum weight of a match, which applies to the rarest values.
        family: Group of related evidence types. Only the strongest match per family counts.
        usual: Number of people sharing a value, beyond chance collisions, that halves its weight.
        n_values: Approximate cardinality, if limited, used to estimate chance collisions.
    """

    weight: float
    family: str
    usual: int = 20
    n_values: int | None = None


# No single family reaches the threshold, because IDs can be mistyped or stolen and a household
# shares its phone, address and wallet. Any two families do, provided the values are rare.
EVIDENCE_TYPES = {
    "tax_id": EvidenceType(6, "tax_id"),
    "document": EvidenceType(6, "document"),
    "birth_date": EvidenceType(5, "birth_date", n_values=20_000),
    "name": EvidenceType(5, "name", n_values=1_000_000),
    "address": EvidenceType(5, "household"),
    "phone": EvidenceType(5, "household"),
    "wallet": EvidenceType(4.5, "household"),
    "sign_up": EvidenceType(4.5, "sign_up"),
}
MATCH_THRESHOLD = 8

# Duration and slide interval of the sliding window that groups sign-ups at the same machine.
_SIGNUP_WINDOW = ("1 hour", "15 minutes")
_UNBOUNDED_EVIDENCE_TYPES = [
    name for name, spec in EVIDENCE_TYPES.items() if spec.n_values is None
]


def build_match_evidence(
    accounts: DataFrame, documents: DataFrame, phones: DataFrame, txns: DataFrame
) -> DataFrame:
    """Return distinct evidence rows with `account_pk`, `kind` and a hashed `identifier`."""
    street = F.regexp_replace(F.lower("street"), r"[^\p{L}\p{N}]", "")
    address = F.concat(
        F.nullif(street, F.lit("")), F.lit(" "), F.left(extract_digits("zip"), F.lit(5))
    )
    signup_windows = get_account_creations(accounts).withColumn(
        "sitting", F.window("created_at", *_SIGNUP_WINDOW)
    )
    identifiers = identities.extract_account_identifiers(accounts, documents, phones)
    evidence_dfs = [
        identifiers.select("account_pk", "kind", "identifier"),
        documents.selectExpr("account_pk", "'birth_date'", "string(birth_date)"),
        accounts.select("account_pk", F.lit("address"), address),
        txns.filter(has_customer_wallet()).selectExpr(
            "account_pk", "'wallet'", "wallet"
        ),
        signup_windows.selectExpr(
            "account_pk", "'sign_up'", "concat(machine_id, ' ', sitting.start)"
        ),
    ]
    return identities.hash_identifiers(
        reduce(DataFrame.union, evidence_dfs).dropna()
    ).distinct()


def resolve_people(
    accounts: DataFrame,
    documents: DataFrame,
    evidence: DataFrame,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Assign each account a `person_id`, the lowest `account_pk` among that person's accounts.

    The `evidence` and `evidence_weight` columns describe the account's strongest match and are
    null for a person with only one account.
    """
    if threshold <= max(spec.weight for spec in EVIDENCE_TYPES.values()):
        raise ValueError(
            "The threshold must be more than any single kind of evidence weighs."
        )
    n_accounts = accounts.count()
    profiles = _assign_profiles(accounts, documents, n_accounts, threshold)
    profile_evidence = (
        evidence.join(profiles, "account_pk")
        .select("profile", "kind", "identifier")
        .distinct()
    )
    weighted_evidence = stage_table(
        attach_totals(
            stage_table(profile_evidence), ["identifier"], n_holders=F.count("*")
        )
        .filter("n_holders > 1")
        .withColumn(
            "weight",
            _compute_evidence_weight(F.col("kind"), F.col("n_holders"), n_accounts),
        )
    )
    names = profiles.filter("account_pk = profile").select(
        "profile", "name", "name_weight"
    )
    matches = stage_table(
        _score_candidate_pairs(weighted_evidence, names, threshold).filter(
            f"weight >= {threshold}"
        )
    )

    best_matches = (
        profiles.filter("account_pk <> profile")
        .selectExpr("profile", "weight", "'birth_date, name' AS kinds")
        .union(matches.selectExpr("explode(array(one, other))", "weight", "kinds"))
        .groupBy("profile")
        .agg(F.expr("max(struct(round(weight, 2) AS weight, kinds)) AS best"))
    )
    members = with_components(
        join_summary(profiles, best_matches, ["profile"], "left").drop("name"),
        "profile",
        matches.selectExpr("one AS a", "other AS b"),
    )
    return attach_totals(
        members, ["component"], person_id=F.min("account_pk"), n_accounts=F.count("*")
    ).selectExpr(
        "account_pk",
        "public_id",
        "person_id",
        "n_accounts",
        "best.kinds AS evidence",
        "best.weight AS evidence_weight",
    )


def compare_with_reviews(resolved_accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare resolved person IDs with the analysts' majority verdict on each reviewed pair."""
    vote_expr = "decode(lower(trim(verdict)), 'same', 1, 'different', -1, 0)"
    pair_cols = ["first_account_pk", "second_account_pk"]
    person_ids = resolved_accounts.select("account_pk", "person_id")
    outcome = """CASE WHEN is_same THEN if(a = b, 'found', 'missed')
                      ELSE if(a = b, 'wrongly_joined', 'kept_apart') END"""
    return (
        reviews.filter("first_account_pk <> second_account_pk")
        .groupBy(
            F.least(*pair_cols).alias(pair_cols[0]),
            F.greatest(*pair_cols).alias(pair_cols[1]),
        )
        .agg(
            F.count("*").alias("n_reviews"),
            F.expr(f"nullifzero(sum({vote_expr})) > 0 AS is_same"),
        )
        .filter("is_same IS NOT NULL")
        .join(person_ids.toDF(pair_cols[0], "a"), pair_cols[0])
        .join(person_ids.toDF(pair_cols[1], "b"), pair_cols[1])
        .selectExpr(*pair_cols, "n_reviews", "is_same", f"{outcome} AS outcome")
    )


def _compute_evidence_weight(
    kind: Column, n_holders: Column, n_accounts: int
) -> Column:
    def compute_weight(spec: EvidenceType) -> Column:
        expected_collisions = n_accounts / spec.n_values if spec.n_values else 0
        return spec.weight / (1 + (n_holders / (spec.usual + expected_collisions)) ** 2)

    return F.coalesce(
        *(
            F.when(kind == name, compute_weight(spec))
            for name, spec in EVIDENCE_TYPES.items()
        )
    )


def _assign_profiles(
    accounts: DataFrame, documents: DataFrame, n_accounts: int, threshold: float
) -> DataFrame:
    """Assign each account a `profile`: the lowest `account_pk` matched on exact name and birth date.

    Value frequencies are counted per profile, so a person with hundreds of accounts does not make
    their own phone look common. In this step, a name's frequency is its number of distinct birth
    dates, and a birth date's frequency is its number of distinct names.
    """
    birth_dates = (
        documents.groupBy("account_pk")
        .agg(F.min("birth_date").alias("identifier"))
        .dropna()
    )
    hashed_birth_dates = identities.hash_identifiers(
        birth_dates.withColumn("kind", F.lit("birth_date"))
    )
    account_keys = stage_table(
        identities.normalize_account_names(accounts).join(
            hashed_birth_dates, "account_pk", "left"
        )
    )
    distinct_keys = account_keys.groupBy("name", "identifier").agg(
        F.min("account_pk").alias("lowest")
    )
    keys_with_counts = attach_totals(distinct_keys, ["name"], n_births=F.count("*"))
    names_per_birth_date = distinct_keys.groupBy("identifier").agg(
        F.count("identifier").alias("n_names")
    )
    weighted_keys = (
        join_summary(keys_with_counts, names_per_birth_date, ["identifier"])
        .withColumn(
            "name_weight",
            _compute_evidence_weight(F.lit("name"), F.col("n_births"), n_accounts),
        )
        .withColumn(
            "weight",
            _compute_evidence_weight(
                F.lit("birth_date"), F.nullifzero("n_names"), n_accounts
            ),
        )
        .withColumn("weight", F.expr("weight + name_weight"))
    )
    return stage_table(
        accounts.select("account_pk", "public_id")
        .join(
            join_summary(account_keys, weighted_keys, ["name", "identifier"]),
            "account_pk",
            "left",
        )
        .withColumn("profile", F.expr(f"if(weight >= {threshold}, lowest, account_pk)"))
        .select("account_pk", "public_id", "profile", "name", "name_weight", "weight")
    )


def _score_candidate_pairs(
    evidence: DataFrame, names: DataFrame, threshold: float
) -> DataFrame:
    """Generate and score candidate profile pairs, returning `one`, `other`, `kinds` and `weight`."""
    # Values below `min_weight` cannot bring a name-only or birth-date-only match to the threshold.
    shortfall = threshold - max(
        EVIDENCE_TYPES["name"].weight, EVIDENCE_TYPES["birth_date"].weight
    )
    min_weight = shortfall / len(
        {EVIDENCE_TYPES[name].family for name in _UNBOUNDED_EVIDENCE_TYPES}
    )
    is_rare = F.col("kind").isin(_UNBOUNDED_EVIDENCE_TYPES) & (
        F.col("weight") >= min_weight
    )

    def alias_profile(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(f"profile AS {alias}", "identifier", "kind", "weight")

    join_keys = ["identifier", "kind", "weight"]
    rare_evidence = evidence.filter(is_rare)
    common_evidence = evidence.filter(~is_rare)
    rare_scores = stage_table(
        alias_profile(rare_evidence, "one")
        .join(alias_profile(rare_evidence, "other"), join_keys)
        .filter("one < other")
        .groupBy("one", "other", "kind")
        .agg(F.max("weight").alias("weight"))
    )
    birth_date_blocks = (
        evidence.filter("kind = 'birth_date'")
        .join(names, "profile")
        .filter(f"weight + name_weight > {threshold - shortfall}")
        .selectExpr("identifier AS block", "name", "profile AS holder")
    )
    name_pairs = identities.find_similar_name_pairs(stage_table(birth_date_blocks))
    candidate_pairs = stage_table(
        rare_scores.select("one", "other").union(name_pairs["one", "other"]).distinct()
    )

    common_scores = candidate_pairs.join(
        alias_profile(common_evidence, "one"), "one"
    ).join(alias_profile(common_evidence, "other"), ["other", *join_keys])
    name_scores = (
        candidate_pairs.join(names.toDF("one", "name", "weight"), "one")
        .join(names.toDF("other", "other_name", "other_weight"), "other")
        .filter(F.levenshtein("name", "other_name", MAX_DISTANCE) >= 0)
        .selectExpr("one", "other", "'name'", "least(weight, other_weight)")
    )
    family_by_kind = F.map_from_arrays(
        F.lit(list(EVIDENCE_TYPES)),
        F.lit([spec.family for spec in EVIDENCE_TYPES.values()]),
    )
    return (
        rare_scores.union(common_scores.select(*rare_scores.columns))
        .union(name_scores)
        .groupBy("one", "other", family_by_kind[F.col("kind")])
        .agg(F.max("weight").alias("weight"), F.collect_set("kind").alias("kinds"))
        .groupBy("one", "other")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr(
                "array_join(sort_array(flatten(collect_list(kinds))), ', ') AS kinds"
            ),
        )
    )
