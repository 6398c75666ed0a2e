"""Test DataFrame operators against native windows or brute force, with a hot key split many ways."""

import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    breadth_first_search,
    sort_rows,
    levenshtein,
    reference_connected_components,
    collect_rows,
)
from tillwatch.operators import graph, groups, matching, ordered, similarity
from tillwatch.operators.asof import asof_join
from tillwatch.operators.runs import sessionize
from tillwatch.operators.similarity import find_similar_pairs
from tillwatch.session import stage_table

WINDOW_FUNCTIONS = {
    "number": lambda: ordered.row_number(),
    "so_far": lambda: ordered.running_sum("value"),
    "overall": lambda: ordered.group_sum("value"),
    "filled": lambda: ordered.forward_fill("value"),
    "before": lambda: ordered.lag("value"),
    "after": lambda: ordered.lead("value"),
}


def apply_native_windows(df, keys, order):
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {
            "number": F.row_number().over(window),
            "so_far": F.sum("value").over(window),
            "overall": F.sum("value").over(Window.partitionBy(*keys)),
            "filled": F.last("value", ignorenulls=True).over(window),
            "before": F.lag("value").over(window),
            "after": F.lead("value").over(window),
        }
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one key, tied times and long runs of null values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{n % 40}"]),
            rng.randint(0, 5),
            (n - 300) * 900,
            value,
        )
        for n in range(1000)
        for value in [rng.randint(-9, 9) if rng.random() < 0.02 else None]
    ]
    return stage_table(
        spark.createDataFrame(rows, "key string, time int, id bigint, value int")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_columns_match_native_windows(skewed, spread_out, keys):
    order = [F.desc("time"), "id"]
    result_df = ordered.with_window_columns(
        skewed,
        keys,
        order,
        **{name: factory() for name, factory in WINDOW_FUNCTIONS.items()},
    )
    assert collect_rows(result_df) == collect_rows(
        apply_native_windows(skewed, keys, order)
    )


def test_window_columns_by_index_match_native_windows(skewed):
    columns = {name: factory() for name, factory in WINDOW_FUNCTIONS.items()}
    result_df = ordered.with_window_columns_by_index(skewed, ["key"], "id", **columns)
    assert collect_rows(result_df) == collect_rows(
        apply_native_windows(skewed, ["key"], ["id"])
    )


def test_window_columns_spread_same_key_and_time_across_partitions(spark, spread_out):
    hot_key_df = spark.range(8000).selectExpr(
        "string(id > -1) AS key", "id div 9000 AS time", "id"
    )
    result_df = ordered.with_window_columns(
        hot_key_df, ["key"], ["time", "id"], number=ordered.row_number()
    )
    partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("number")
    )
    assert max(size for _, size in partition_counts_df.collect()) < 1500


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row(spark, skewed, spread_out, forward):
    right_rows = [
        ("hot", 1, "a"),
        ("hot", 4, None),
        ("k1", 3, "c"),
        (None, 0, "d"),
        ("hot", None, "e"),
    ]
    left_df = skewed.withColumn("time", F.nullif("time", F.lit(2)))
    right_df = spark.createDataFrame(right_rows, "key string, time int, mark string")
    joined_df = asof_join(left_df, right_df, ["key"], "time", "id", forward)

    def find_nearest(key, time):
        sign = 1 if forward else -1
        key_matches = [
            (t, mark)
            for k, t, mark in right_rows
            if k == key and None not in (k, t, time)
        ]
        candidates = [
            (distance, mark)
            for t, mark in key_matches
            if (distance := sign * (t - time)) >= 0
        ]
        return min(candidates, default=(0, None))[1]

    assert collect_rows(joined_df) == sort_rows(
        (*row, find_nearest(row.key, row.time)) for row in left_df.collect()
    )


def test_group_operators_are_null_safe(skewed):
    expected_df = skewed.withColumn(
        "size", F.count("*").over(Window.partitionBy("key"))
    )
    assert collect_rows(
        groups.attach_totals(skewed, ["key"], size=F.count("*"))
    ) == collect_rows(expected_df)
    large_groups_df = groups.filter_groups(skewed, ["key"], F.count("*") > 100)
    assert collect_rows(large_groups_df) == collect_rows(
        expected_df.filter("size > 100").drop("size")
    )
    assert (
        groups.anti_join(skewed, large_groups_df, ["key"]).count()
        == 1000 - large_groups_df.count()
    )


def test_nullify_duplicates_handles_non_adjacent_rows(spark):
    df = spark.createDataFrame(
        list(enumerate(["BTC", "ETH", None, "BTC"])), "n int, coin string"
    )
    result_df = groups.nullify_duplicates(df, "coin", "shown", ["n"])
    assert collect_rows(result_df, "n", "shown") == [
        (0, "BTC"),
        (1, "ETH"),
        (2, None),
        (3, None),
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-60, 60), min_size=1, max_size=40), st.integers(1, 9))
def test_sessionize_splits_at_or_above_gap_threshold(spark, minutes, gap):
    sessions = []
    for minute in sorted(minutes):
        if not sessions or minute - sessions[-1][-1] >= gap:
            sessions.append([])
        sessions[-1].append(minute)

    def to_timestamp(minute):
        return datetime(1970, 1, 1) + timedelta(minutes=minute)

    events_df = spark.createDataFrame(
        [(1, to_timestamp(m)) for m in minutes], "key int, time timestamp_ntz"
    )
    sessions_df = sessionize(
        events_df.coalesce(1), ["key"], "time", timedelta(minutes=gap)
    )
    assert collect_rows(sessions_df, "time", "run_start", "run_end", "run_size") == [
        (
            to_timestamp(minute),
            to_timestamp(session[0]),
            to_timestamp(session[-1]),
            len(session),
        )
        for session in sessions
        for minute in session
    ]


@pytest.mark.parametrize("per_task", [1, graph.EDGES_PER_SHRINK])
def test_connected_components_handles_long_chains_hubs_and_self_loops(
    spark, spread_out, monkeypatch, per_task
):
    monkeypatch.setattr(graph, "EDGES_PER_SHRINK", per_task)
    rng = random.Random(2)
    nodes = rng.sample(range(-5000, 5000), 1200) + [-(2**63), 2**63 - 1]
    edges = [
        *pairwise(sorted(nodes[:300])),
        *pairwise(nodes[300:600]),
        *((nodes[600], spoke) for spoke in nodes[600:900]),
        *((rng.choice(nodes[900:]), rng.choice(nodes[900:])) for _ in range(150)),
        (nodes[-1], nodes[-2]),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    result_df = components_df.select(
        "node", F.min("node").over(Window.partitionBy("component"))
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_rows(result_df) == sorted(expected.items())


@pytest.mark.parametrize("edges_per_task", [0, 5, 1000])
def test_find_nearest_origins_handles_multiple_stages_and_cycles(
    spark, monkeypatch, edges_per_task
):
    expanded_nodes = []
    original_follow = graph._follow

    def follow_spy(frontier, edges):
        expanded_nodes.extend(collect_rows(frontier, "node"))
        return original_follow(frontier, edges)

    monkeypatch.setattr(graph, "EDGES_PER_TASK", edges_per_task)
    monkeypatch.setattr(graph, "_follow", follow_spy)
    rng = random.Random(3)
    edges = [*pairwise(range(100, 112)), (111, 100), (7, 100)]
    edges += [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    origins = {7: "b", 8: "a", 9: "c", 999: "alone"}
    result_df = graph.find_nearest_origins(
        stage_table(spark.createDataFrame(edges, "src int, dst int")),
        spark.createDataFrame(origins.items(), "node int, label string"),
    )
    expected = breadth_first_search(edges, origins)
    assert max(expected.values())[0] > 2 * graph.STEPS_PER_STAGE
    assert collect_rows(result_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )
    assert len(expanded_nodes) == len(set(expanded_nodes))


@pytest.mark.parametrize("segments", [{2: 3}, {100: 5, 2: 8}, {100: 8, 2: 5}], ids=str)
def test_find_similar_pairs_matches_brute_force(spark, monkeypatch, segments):
    monkeypatch.setattr(similarity, "SEGMENTS_BY_BLOCK_SIZE", segments)
    rng = random.Random(4)

    def add_typo(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )

    blocks = [
        {
            "".join(letters)
            for size in range(7)
            for letters in product("ab", repeat=size)
        }
    ]
    for name in ("ana li", "tozera hedaestrøm", "abcdefghij" * 4):
        blocks.append({name} | {add_typo(add_typo(name)) for _ in range(70)})
    texts = [
        (block_id, text) for block_id, block in enumerate(blocks) for text in block
    ]
    expected = [
        (block_id, left, right, distance)
        for block_id, block in enumerate(blocks)
        for left, right in combinations(
            sorted(block, key=lambda text: (len(text), text)), 2
        )
        if (distance := levenshtein(left, right)) <= 2
    ]
    pairs_df = find_similar_pairs(
        spark.createDataFrame(texts, "block int, text string"), ["block"], "text"
    )
    assert collect_rows(pairs_df) == sorted(expected)


def test_skew_join_returns_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 4)
    left_df = spark.range(40).selectExpr(
        "nullif(int(sqrt(id)), 2) AS key", "id div 2 AS a"
    )
    right_df = spark.range(5, 60).selectExpr(
        "nullif(int(sqrt(id)), 2) AS key", "id AS b"
    )
    expected = [
        (*a, b.b)
        for a, b in product(left_df.collect(), right_df.collect())
        if a.key == b.key
    ]
    assert collect_rows(groups.skew_join(left_df, right_df, ["key"])) == sort_rows(
        expected
    )


def test_pair_with_latest_assigns_latest_unmatched_offer(spark, spread_out):
    rng = random.Random(6)
    events = sorted(
        (rng.randrange(3), rng.randrange(30), n % 2 == 0, n) for n in range(200)
    )
    unmatched_offers = {key: [] for key in range(3)}
    expected = []
    for key, _, is_request, event_id in events:
        if not is_request:
            unmatched_offers[key].append(event_id)
        elif unmatched_offers[key]:
            expected.append((event_id, unmatched_offers[key].pop()))
    events_df = stage_table(
        spark.createDataFrame(events, "key int, time int, asks boolean, n int")
    )
    requests_df = events_df.filter("asks").selectExpr(
        "key", "time", "struct(n) AS request"
    )
    offers_df = events_df.filter("NOT asks").selectExpr(
        "key", "time", "struct(n) AS offer"
    )
    pairs_df = matching.pair_with_latest(requests_df, offers_df, ["key"])
    assert collect_rows(pairs_df, "request.n", "offer.n") == sorted(expected)


def test_select_greedy_disjoint_matches_sequential_greedy(spark):
    rng = random.Random(7)
    used_members = set()
    expected = []
    candidates = [
        (cost, rng.sample(range(40), rng.randint(1, 3))) for cost in range(60)
    ]
    for cost, members in candidates:
        if used_members.isdisjoint(members):
            used_members.update(members)
            expected.append((cost,))
    candidates_df = spark.createDataFrame(candidates, "cost int, members array<int>")
    selected_df = matching.select_greedy_disjoint(
        candidates_df, F.col("members"), F.col("cost")
    )
    assert collect_rows(selected_df, "cost") == expected
