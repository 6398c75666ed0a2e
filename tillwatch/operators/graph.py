"""Graph algorithms on edge tables. All run to convergence, with no limit on path length."""

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.groups import attach_totals, join_summary
from tillwatch.session import checkpoint, stage_table, temporary_scratch

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
BATCHES_PER_CHUNK = 200
# Minimum average number of edges that justifies a separate contraction task.
EDGES_PER_SHRINK = 100_000
# Number of BFS steps between prunings of edges that are no longer needed.
STEPS_PER_STAGE = 4
# Maximum number of edges in a connected component that is searched entirely within one task.
EDGES_PER_TASK = 500_000


def build_star_edges(
    memberships: DataFrame, group_cols: list[str], member_col: str
) -> DataFrame:
    """Return edges `a`, `b` that link each group's members to its minimum member.

    A group of n members produces n - 1 edges, avoiding the quadratic cost of all pairs.
    """
    return (
        attach_totals(memberships, group_cols, b=F.min(member_col))
        .select(F.col(member_col).alias("a"), "b")
        .filter("a <> b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` for the undirected graph with bigint edges `a`, `b`.

    `component` is the id of an arbitrary node in the component.

    Each task contracts its partition of the edges to one root per local component. A node assigned
    different roots by different tasks links those roots, and these links form the next, smaller
    graph. Roots are chosen by a hash that is reseeded at each level, which eliminates a constant
    fraction of the nodes per level even on long chains (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    labels_by_level = []
    for level in itertools.count():
        roots = stage_table(_find_local_roots(stage_table(edges), level))
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        labels_by_level.append(labels)
        edges = (
            join_summary(roots, labels, ["node"])
            .filter("root <> component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    return reduce(_relabel, reversed(labels_by_level))


def with_components(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    with temporary_scratch(df.sparkSession):
        components = connected_components(edges).toDF(node, "component")
        labelled = join_summary(df, components, [node], "left")
        return checkpoint(
            labelled.withColumn("component", F.coalesce("component", node))
        )


def _relabel(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    label_mapping = coarse.selectExpr("node AS component", "component AS merged")
    return join_summary(fine, label_mapping, ["component"], "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _find_local_roots(edges: DataFrame, level: int) -> DataFrame:
    """Return `node`, `root` for every node in each chunk of the materialized `edges`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Index nodes by rank, then hook each tree onto a lower-ranked neighbor until convergence.

        Nested so that it is pickled by value and executors do not need the package installed.
        """
        while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            a_rank, a, b_rank, b = (column.to_numpy() for column in table.columns)
            nodes, first_idx, inverse_idx = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            rank_order = np.argsort(np.r_[a_rank, b_rank][first_idx], kind="stable")
            left, right = np.argsort(rank_order)[inverse_idx].reshape(2, -1)
            root = np.arange(len(nodes))
            while (left != right).any():
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while (root != root[root]).any():
                    root = root[root]
                left, right = root[left], root[right]
            yield pa.record_batch(
                [nodes[rank_order], nodes[rank_order][root]], ["node", "root"]
            )

    endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(level)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    # Range partitioning co-locates a node's edges while spreading high-degree nodes across tasks.
    return (
        edges.select(
            F.greatest(*endpoints).alias("hi"), F.least(*endpoints).alias("lo")
        )
        .selectExpr(
            "hi.rank AS a_rank", "hi.node AS a", "lo.rank AS b_rank", "lo.node AS b"
        )
        .repartitionByRange("a_rank", "b_rank")
        .sortWithinPartitions("a_rank", "b_rank")
        # Each partition boundary leaves work for the next level, so avoid small partitions.
        .coalesce(edges.count() // EDGES_PER_SHRINK + 1)
        .mapInArrow(contract_partition, "node bigint, root bigint")
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over the materialized directed edges `src`, `dst`.

    `origins` has one row per `node`, with a non-null `label`. The result has one row per reachable
    `node`, with the minimum `steps` from any origin and the lowest `label` at that distance.

    Each node is expanded at most once, and edges are pruned as the search proceeds. Once the
    high-degree nodes are visited, the remaining graph splits into components. Those that fit in
    one task are searched to completion in parallel; only larger ones continue step by step.
    """
    frontier = stage_table(origins.select("node", F.lit(0).alias("steps"), "label"))
    results = [frontier]
    for stage in itertools.count(1):
        visited = frontier
        for _ in range(STEPS_PER_STAGE):
            frontier = stage_table(
                _follow(frontier, edges).join(visited, "node", "left_anti")
            )
            if frontier.isEmpty():
                return reduce(DataFrame.union, results)
            results.append(frontier)
            expanded = visited
            visited = visited.union(frontier)
        edges = join_summary(
            edges, visited.selectExpr("node AS dst"), ["dst"], "left_anti"
        )
        edges = join_summary(
            edges, expanded.selectExpr("node AS src"), ["src"], "left_anti"
        )
        edges = stage_table(edges)
        # Computing components takes several passes, so only do it at stages 1, 2, 4, 8, ...
        if stage.bit_count() == 1:
            edges, local_results = _search_small_components(edges, frontier)
            results.append(local_results)


def _follow(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    outgoing_edges = join_summary(
        edges, frontier.withColumnRenamed("node", "src"), ["src"]
    )
    return (
        outgoing_edges.groupBy("dst")
        .agg(F.min("steps") + 1, F.min("label"))
        .toDF(*frontier.columns)
    )


def _search_small_components(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges of large components touching the frontier, and BFS results for small ones."""

    def run_local_bfs(component_edges: pa.Table) -> pa.Table:
        adjacency, visited = defaultdict(list), {}
        for src, dst, steps, label in zip(
            *component_edges.select(columns).to_pydict().values()
        ):
            adjacency[src].append(dst)
            if steps is not None:
                visited[src] = steps, label
        queue, n_sources = list(visited), len(visited)
        for node in queue:
            candidate = visited[node][0] + 1, visited[node][1]
            for dst in adjacency[node]:
                if dst not in visited:
                    queue.append(dst)
                visited[dst] = min(candidate, visited.get(dst, candidate))
        rows = [
            dict(zip(columns[1:], (node, *visited[node]))) for node in queue[n_sources:]
        ]
        return pa.Table.from_pylist(rows, component_edges.select(columns[1:]).schema)

    columns = ["src", "dst", "steps", "label"]
    # Hash collisions are harmless: they only put the colliding nodes in the same component.
    hashed_edges = edges.withColumns({"a": F.xxhash64("src"), "b": F.xxhash64("dst")})
    seeded_edges = join_summary(
        hashed_edges, frontier.withColumnRenamed("node", "src"), ["src"], "left"
    )
    components = with_components(seeded_edges, "a", hashed_edges.select("a", "b"))
    components = attach_totals(
        components, ["component"], size=F.count("*"), n_starts=F.count("steps")
    )
    components = stage_table(
        components.filter("n_starts > 0").select(*columns, "component", "size")
    )
    is_small = F.col("size") <= EDGES_PER_TASK
    reached = (
        components.filter(is_small)
        .groupBy("component")
        .applyInArrow(run_local_bfs, components.select(*columns[1:]).schema)
    )
    return components.filter(~is_small).select("src", "dst"), reached.toDF(
        *frontier.columns
    )
