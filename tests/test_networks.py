"""Test the network jobs against brute-force references. All names and identifiers are synthetic."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product
from pathlib import Path
from statistics import mean

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    breadth_first_search,
    levenshtein,
    reference_connected_components,
    query,
    collect_rows,
    get_sample_dir,
    read_parquet_rows,
)
from tillwatch.plans.networks import jobs, people


def load_full_names(data_dir) -> dict[int, str]:
    rows = query(data_dir, "SELECT account_pk, first_name, last_name FROM accounts")
    parts = {
        key: [(part or "").strip(" ").lower() for part in name] for key, *name in rows
    }
    return {key: " ".join(name) for key, name in parts.items() if all(name)}


def test_hops_from_cases(spark, any_dir):
    edges = query(
        any_dir,
        """SELECT DISTINCT one.account_pk, other.account_pk
        FROM {{shared_wallet_uses}} AS one JOIN {{shared_wallet_uses}} AS other USING (wallet)""",
    )
    origins = query(
        any_dir, "SELECT account_pk, min(case_id) FROM {{case_members}} GROUP BY 1"
    )
    expected = [
        (key, *nearest)
        for key, nearest in breadth_first_search(edges, dict(origins)).items()
    ]
    assert collect_rows(jobs.hops_from_cases(spark, any_dir)) == sorted(expected)


def test_fund_flow_trace(spark, any_dir):
    export_rows = query(
        any_dir,
        """SELECT source, date_time, received_from, sent_to, entity_type
        FROM competitor_export ORDER BY source, line_no""",
    )
    senders, reverse_edges, risky_wallets = {}, [], {}
    for source, timestamp, received_from, sent_to, entity_type in export_rows:
        if timestamp is not None:
            senders[source] = received_from
        if not {senders.get(source), sent_to} & {None, "", "HOUSE"}:
            reverse_edges.append((sent_to, senders[source]))
        if entity_type in ("mixer", "darknet market", "scam") and sent_to is not None:
            risky_wallets[sent_to] = sent_to
    reachable = breadth_first_search(reverse_edges, risky_wallets)
    customer_wallets_sql = (
        "SELECT DISTINCT wallet FROM txns WHERE wallet NOT IN ('', 'HOUSE', 'VAULT')"
    )
    expected = [
        (w, *reachable[w])
        for (w,) in query(any_dir, customer_wallets_sql)
        if w in reachable
    ]
    assert collect_rows(jobs.fund_flow_trace(spark, any_dir)) == sorted(expected)


def test_rejection_risk_spread(spark, any_dir):
    wallet_accounts = defaultdict(list)
    account_wallets = defaultdict(list)
    for wallet, account, _ in query(any_dir, "FROM {{shared_wallet_uses}}"):
        wallet_accounts[wallet].append(account)
        account_wallets[account].append(wallet)
    rejections_sql = """
        SELECT account_pk FROM accounts JOIN case_log USING (public_id) WHERE rejected = 'Yes'
    """
    rejected = {account for (account,) in query(any_dir, rejections_sql)}
    scores = seed_scores = {
        account: float(account in rejected) for account in account_wallets
    }
    for _ in range(10):
        wallet_scores = {
            wallet: mean(scores[a] for a in wallet_accounts[wallet])
            for wallet in wallet_accounts
        }
        scores = {
            a: 0.15 * seed_scores[a]
            + 0.85 * mean(wallet_scores[w] for w in account_wallets[a])
            for a in account_wallets
        }
    expected = [
        (account, account in rejected, score) for account, score in scores.items()
    ]
    assert_same_rows(collect_rows(jobs.rejection_risk_spread(spark, any_dir)), expected)


def test_lookalike_accounts(spark, any_dir):
    names = load_full_names(any_dir)
    candidate_pairs = query(
        any_dir,
        """SELECT one.account_pk, other.account_pk, min(birth_date)
        FROM account_documents AS one JOIN account_documents AS other USING (birth_date)
        WHERE one.account_pk < other.account_pk GROUP BY ALL""",
    )
    expected = [
        (left, right, birth_date, distance)
        for left, right, birth_date in candidate_pairs
        if left in names and right in names
        if (distance := levenshtein(names[left], names[right])) <= 2
    ]
    assert collect_rows(jobs.lookalike_accounts(spark, any_dir)) == sorted(expected)


def test_lookalike_accounts_spreads_hot_key_across_partitions(
    spark, make_tables, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = make_tables(
        accounts=[dict(first_name="Tozera", last_name="Quill")] * 2000,
        account_documents=[dict(birth_date="1980-01-01")] * 2000,
    )
    partition_counts_df = (
        jobs.lookalike_accounts(spark, data_dir).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for (size,) in collect_rows(partition_counts_df, "count")]
    assert sum(sizes) == 1_999_000 and max(sizes) < sum(sizes) / 3


def test_hops_from_cases_fully_traverses_long_chain(spark, make_tables):
    data_dir = make_tables(
        accounts=[dict(public_id=str(n)) for n in range(1, 62)],
        txns=[
            dict(account_pk=n + step, wallet=f"w{n}", txn_time="2023-01-01")
            for n in range(1, 61)
            for step in (0, 1)
        ],
        case_requests=[dict(seq=1, public_id="1")],
    )
    assert collect_rows(jobs.hops_from_cases(spark, data_dir)) == [
        (n + 1, n, 1) for n in range(61)
    ]


def test_person_resolution_matches_brute_force_pairwise_scoring(spark, any_dir):
    accounts = query(
        any_dir,
        "SELECT account_pk, street, zip, created_machine_id, created_at FROM accounts",
    )

    def compute_weight(kind: str, frequency: int) -> float:
        weight, _, typical_frequency, n_values = people.EVIDENCE_TYPES[kind]
        return weight / (
            1
            + (frequency / (typical_frequency + len(accounts) / (n_values or math.inf)))
            ** 2
        )

    names = load_full_names(any_dir)
    birth_dates_sql = (
        "SELECT account_pk, min(birth_date) FROM account_documents GROUP BY 1"
    )
    birth_dates = dict(query(any_dir, birth_dates_sql))
    min_account_pks = {
        (names[key], birth_dates.get(key)): key for key in sorted(names, reverse=True)
    }
    n_birth_dates, n_names = (
        Counter(pair[side] for pair in min_account_pks) for side in (0, 1)
    )
    profile_ids = {key: key for key, *_ in accounts}
    for key, name in names.items():
        total = compute_weight("name", n_birth_dates[name]) + compute_weight(
            "birth_date", n_names[birth_dates.get(key)]
        )
        if birth_dates.get(key) and total >= people.MATCH_THRESHOLD:
            profile_ids[key] = min_account_pks[name, birth_dates[key]]

    profiles_by_value = defaultdict(set)
    evidence_sql = """
        SELECT kind, identifier, account_pk FROM {{account_identifiers}}
        UNION SELECT 'wallet', wallet, account_pk FROM {{customer_wallet_txns}}
        UNION SELECT 'birth_date', birth_date::VARCHAR, account_pk
        FROM account_documents SEMI JOIN accounts USING (account_pk) WHERE birth_date IS NOT NULL"""
    for kind, value, account in query(any_dir, evidence_sql):
        profiles_by_value[kind, value].add(profile_ids[account])
    for account, street, zip_code, machine, created_at in accounts:
        if (
            normalized_street := re.sub(r"[\W_]", "", (street or "").lower())
        ) and zip_code is not None:
            profiles_by_value[
                "address", (normalized_street, re.sub("[^0-9]", "", zip_code)[:5])
            ].add(profile_ids[account])
        if machine is not None and created_at is not None:
            time_bucket = (created_at - datetime.min) // timedelta(minutes=15)
            for start in range(time_bucket - 3, time_bucket + 1):
                profiles_by_value["sign_up", (machine, start)].add(profile_ids[account])
    pair_weights = defaultdict(Counter)
    for (kind, _), group in profiles_by_value.items():
        for pair in combinations(sorted(group), 2):
            pair_weights[pair] |= {
                people.EVIDENCE_TYPES[kind].family: compute_weight(kind, len(group))
            }

    def score_pair(left, right):
        total = pair_weights[left, right].total()
        if (
            left in names
            and right in names
            and levenshtein(names[left], names[right]) <= 2
        ):
            total += compute_weight(
                "name", max(n_birth_dates[names[left]], n_birth_dates[names[right]])
            )
        return total

    matches = [
        pair for pair in pair_weights if score_pair(*pair) >= people.MATCH_THRESHOLD
    ]
    expected = reference_connected_components(
        profile_ids, [*matches, *profile_ids.items()]
    )
    resolved_df = jobs.person_resolution(spark, any_dir)
    assert collect_rows(resolved_df, "account_pk", "person_id") == sorted(
        expected.items()
    )


def test_common_values_cause_no_false_matches_or_missed_duplicates(spark, make_tables):
    """Unrelated accounts share a placeholder tax ID, an exchange wallet and a busy machine."""
    start = datetime(2023, 1, 1)
    unrelated_accounts = [
        dict(
            first_name=f"{n * 7919:x}" * 2,
            last_name=f"{n}" * 3,
            street=f"{n} Elm St",
            zip="1",
        )
        | dict(created_machine_id=1, created_at=start + timedelta(minutes=30 * n))
        for n in range(200)
    ]
    documents = [
        dict(tax_id="999-99-9999", birth_date=f"{1800 + n}-01-01") for n in range(200)
    ]
    data_dir = make_tables(
        accounts=unrelated_accounts
        + [dict(first_name="Tozera", last_name="Quill")] * 300,
        account_documents=documents + [dict(birth_date="1980-05-05")] * 300,
        txns=[
            dict(account_pk=n, txn_time=start, wallet="exchange") for n in range(1, 501)
        ],
    )
    actual = collect_rows(
        jobs.person_resolution(spark, data_dir), "account_pk", "person_id"
    )
    assert actual == [(key, min(key, 201)) for key in range(1, 501)]


def test_staged_data_is_linear_in_input_size_and_has_no_raw_identifiers(
    spark, make_tables
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("stage-*"))
    key_number_pairs = list(product((1, 2), range(10, 30)))
    data_dir = make_tables(
        accounts=[dict(public_id="A"), dict(public_id="B")],
        account_documents=[
            dict(account_pk=key, birth_date=f"19{n}-01-01", tax_id="900771234")
            for key, n in key_number_pairs
        ],
        account_phones=[
            dict(account_pk=key, phone=f"20155501{n}") for key, n in key_number_pairs
        ],
        txns=[
            dict(account_pk=key, txn_time="2023-01-01", wallet=f"w{n}")
            for key, n in product((1, 2), range(500))
        ],
    )
    assert collect_rows(jobs.person_resolution(spark, data_dir), "person_id") == [
        (1,),
        (1,),
    ]
    new_dirs = set(checkpoint_dir.glob("stage-*")) - existing_dirs
    staged_rows = read_parquet_rows(
        path for stage_dir in new_dirs for path in stage_dir.glob("*.parquet")
    )
    assert len(staged_rows) < 3 * 1082 and not re.search(
        "'(900771234|20155501|1910-01)", str(staged_rows)
    )


def test_person_resolution_precision_and_recall_against_analyst_reviews(spark):
    outcomes_df = jobs.identity_review_check(spark, get_sample_dir("sf0.1"))
    counts = dict(outcomes_df.groupBy("outcome").count().collect())
    assert counts["found"] / (counts["found"] + counts["wrongly_joined"]) >= 0.95
    assert counts["found"] / (counts["found"] + counts["missed"]) >= 0.75


def test_identity_reviews_are_resolved_by_majority_vote(spark, make_tables):
    reviews = [(1, 2, "same"), (2, 1, "Same"), (1, 2, "different"), (1, 3, "unclear")]
    reviews += [(2, 3, "different"), (1, 9, "same"), (None, 1, "same")]
    columns = ("first_account_pk", "second_account_pk", "verdict")
    data_dir = make_tables(
        accounts=[{}] * 3, identity_reviews=[dict(zip(columns, row)) for row in reviews]
    )
    assert collect_rows(jobs.identity_review_check(spark, data_dir)) == [
        (1, 2, 3, True, "missed"),
        (2, 3, 1, False, "kept_apart"),
    ]


def test_person_resolution_merges_name_typos_but_not_household_members(
    spark, make_tables
):
    household = dict(last_name="Quill", street="1 Elm St", zip="00001")
    data_dir = make_tables(
        accounts=[
            dict(public_id="A", first_name="Tozera", **household),
            dict(
                public_id="B",
                first_name="Tozear",
                **household | {"street": "1 ELM ST."},
            ),
            dict(public_id="C", first_name="Behume", **household),
        ],
        account_phones=[dict(phone="201-555-0100")] * 3,
        txns=[
            dict(account_pk=key, txn_time="2023-01-01", wallet="family")
            for key in (1, 3)
        ],
    )
    resolved_df = jobs.person_resolution(spark, data_dir)
    assert collect_rows(
        resolved_df, "public_id", "person_id", "n_accounts", "evidence"
    ) == [
        ("A", 1, 2, "address, name, phone"),
        ("B", 1, 2, "address, name, phone"),
        ("C", 3, 1, None),
    ]
