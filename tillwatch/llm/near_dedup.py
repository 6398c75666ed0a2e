"""Detect near-duplicate documents using LSH banding over DartMinHash signatures of word shingles.

Each shingle is weighted by its frequency in the text. Texts that share a band hash are candidate
pairs, and are linked if their exact weighted Jaccard similarity meets the threshold. Clusters are
the connected components of the resulting graph.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    Words,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    combine,
    expand_group_indices,
    mix64,
    make_text_udf,
)
from tillwatch.llm.corpus import document_key, materialize, materialize_with_cleanup
from tillwatch.llm.darts import compute_minhash_signatures
from tillwatch.llm.set_joins import join_prefixes, meets_threshold
from tillwatch.operators.graph import connected_components
from tillwatch.operators.groups import (
    attach_totals,
    join_summary,
    top_k_per_group,
    has_multiple_values,
)

# Number of 64-bit words in each text's parity bitmap.
_PARITY_WORDS = 8


@dataclass(frozen=True)
class LshConfig:
    """Similarity and LSH banding parameters for candidate generation.

    A pair with similarity s is missed with probability (1 - s ** band_size) ** n_bands. With the
    defaults, that is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def n_coordinates(self) -> int:
        return self.n_bands * self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hashes, counts and text indices of each text's distinct shingles, in text order."""
        words = Words.of(pc.utf8_lower(texts))
        width = self.shingle_words
        # Zero-pad each text so that one shorter than the shingle width still yields one shingle.
        padded = np.zeros(len(words.starts) + width * len(texts), np.uint64)
        padded[np.arange(len(words.starts)) + width * words.owners()] = words.hashes()
        window_hashes = reduce(
            combine, np.lib.stride_tricks.sliding_window_view(padded, width).T
        )
        text_indices, positions = expand_group_indices(
            np.maximum(words.counts - width + 1, 1)
        )
        hashes = window_hashes[
            words.bounds[text_indices] + width * text_indices + positions
        ]
        codes, uniques = pd.factorize(combine(hashes, text_indices))
        unique_indices = np.empty(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        return hashes[unique_indices], np.bincount(codes), text_indices[unique_indices]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the digest, total weight and band hashes of each text."""
        hashes, counts, text_indices = self.shingles(texts)
        signatures = compute_minhash_signatures(
            hashes, counts, text_indices, self.n_coordinates
        )
        start_offsets = sizes_to_offsets(np.bincount(text_indices))[:-1]
        weights = counts.astype(np.uint64)
        checksums = [
            np.add.reduceat(values * weights, start_offsets)
            for values in (hashes, mix64(hashes))
        ]
        return to_struct_array(
            digest=to_list_array(np.column_stack(checksums)),
            size=np.add.reduceat(counts, start_offsets),
            bands=to_list_array(reduce(combine, np.hsplit(signatures, self.band_size))),
        )

    def units(self, texts: pa.Array) -> pa.StructArray:
        """Hash each shingle occurrence (a unit), reducing weighted overlap to set intersection.

        Each unit also flips one bit of the parity bitmap `bits`, so the Hamming distance between
        two bitmaps is a lower bound on the number of units in which the texts differ.
        """
        hashes, counts, text_indices = self.shingles(texts)
        shingle_indices, occurrence_indices = expand_group_indices(counts)
        units = combine(hashes[shingle_indices], occurrence_indices)
        text_indices = text_indices[shingle_indices]
        bits = np.zeros((len(texts), _PARITY_WORDS), np.uint64)
        np.bitwise_xor.at(
            bits, (text_indices, units % _PARITY_WORDS), np.uint64(1) << (units >> 58)
        )
        return to_struct_array(
            units=to_list_array(units, sizes_to_offsets(np.bincount(text_indices))),
            bits=to_list_array(bits),
        )


def cluster_near_duplicates(
    docs: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `class_id`, `class_size` and `kept` for each row of `docs`.

    `class_id` is the lowest id in the cluster, and exactly one row per cluster, with that id, is
    marked `kept`. Words are lower-cased and delimited by ASCII whitespace. A text shorter than a
    shingle counts as one shingle, so null texts and texts without words form a single cluster. Long
    texts are compared in full. Null ids sort last, ties are broken by text hash, and repeated rows
    are treated as ordinary duplicates. Empty input gives empty output, and other columns are ignored.
    """
    texts = docs.select("doc_id", document_key().alias("doc_key"), "text")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _build_clusters(texts, config)
    )


def drop_near_duplicates(docs: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return the row that `cluster_near_duplicates` keeps for each cluster, with all its columns."""
    kept_keys = cluster_near_duplicates(docs, config).where("kept").select("doc_key")
    keyed_docs = docs.select(
        document_key().alias("doc_key"), F.struct("*").alias("doc")
    )
    tiebreaker = F.to_json(F.col("doc").dropFields("text"))
    deduplicated = top_k_per_group(keyed_docs, ["doc_key"], [tiebreaker], 1)
    return deduplicated.join(kept_keys, "doc_key", "left_semi").select("doc.*")


def _build_clusters(texts: DataFrame, config: LshConfig) -> DataFrame:
    sketch_udf = make_text_udf(
        config.sketch, "digest array<bigint>, size bigint, bands array<bigint>"
    )
    sketches = materialize(
        texts.select("doc_id", "doc_key", sketch_udf("text").alias("sketch")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "doc_key",
            "sketch.*",
        )
    )
    # Collapse exact duplicates into a single node before any comparison.
    digests = sketches.select("row", "doc_id", "doc_key", "digest")
    members = materialize(
        attach_totals(digests, ["digest"], node=F.min("row")).drop("digest")
    )
    nodes = sketches.withColumnRenamed("row", "node").join(
        members.where("row = node").select("node"), "node"
    )
    clusters = _relabel(
        members.withColumn("label", F.col("node")),
        _link_bucket_members(texts, nodes, config),
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "doc_key", "row")
    )
    return attach_totals(
        clusters, ["label"], first=representative, class_size=F.count("*")
    ).selectExpr(
        "doc_id",
        "doc_key",
        "first.doc_id AS class_id",
        "class_size",
        "row = first.row AS kept",
    )


def _link_bucket_members(
    texts: DataFrame, nodes: DataFrame, config: LshConfig
) -> DataFrame:
    """Return `node` and `component` for each node that shares an LSH bucket with another.

    Members are first compared only with their bucket's lowest node (the hub), which links a cluster
    of near-duplicates in linear time. `_find_unresolved_pairs` then handles the buckets that still
    span multiple components.
    """
    bucket_members = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = bucket_members.groupBy("bucket").agg(
        F.min("node").alias("hub"), has_multiple_values("node").alias("shared")
    )
    bucket_members = materialize(
        join_summary(bucket_members, hubs.where("shared").drop("shared"), ["bucket"])
    )
    units_udf = make_text_udf(config.units, "units array<bigint>, bits array<bigint>")
    unit_sets = materialize(
        nodes.join(bucket_members.select("node").distinct(), "node")
        .join(texts.drop("doc_id"), "doc_key")
        .dropDuplicates(["doc_key"])
        .withColumn("set", units_udf("text"))
        .select("node", "size", "set.*")
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialize(
            pairs.distinct()
            .join(unit_sets.alias("b"), F.expr("other = b.node"))
            .join(unit_sets.alias("a"), F.expr("one = a.node"))
            .where(
                meets_threshold(
                    config.threshold, "size(array_intersect(a.units, b.units))"
                )
            )
            .select(*pairs.columns)
        )

    hub_edges = verify_pairs(
        bucket_members.where("node <> hub").selectExpr("node AS one", "hub AS other")
    )
    labels = unit_sets.selectExpr("node", "node AS label")
    labels = materialize(
        _relabel(labels, connected_components(hub_edges.toDF("a", "b")))
    )
    cross_component_pairs = verify_pairs(
        _find_unresolved_pairs(bucket_members, labels, unit_sets, config)
    )
    if not cross_component_pairs.isEmpty():
        edges = cross_component_pairs.selectExpr("one_label AS a", "other_label AS b")
        labels = _relabel(labels, connected_components(edges))
    return materialize(labels.selectExpr("node", "label AS component"))


def _find_unresolved_pairs(
    bucket_members: DataFrame,
    labels: DataFrame,
    unit_sets: DataFrame,
    config: LshConfig,
) -> DataFrame:
    """Find all pairs that could still merge two components, among texts in multi-component buckets.

    These buckets can be huge, e.g. when many texts quote one passage or a cluster has loosely similar
    neighbours. Prefix filtering prunes the pairs without losing any edges: texts are joined only on
    units that occur in multiple components, ordered rarest first, and only if `rest`, the number of
    such units from that position onward, could meet the threshold. A unit's largest component is
    never paired with itself.
    """
    unresolved_nodes = materialize(
        attach_totals(
            bucket_members.join(labels, "node"),
            ["bucket"],
            is_divided=has_multiple_values("label"),
        )
        .where("is_divided")
        .select("node", "label")
        .distinct()
        .join(unit_sets, "node")
    )
    units = unresolved_nodes.select(
        "node", "label", "size", F.explode("units").alias("unit")
    )
    shared_units = (
        units.groupBy("unit", "label")
        .count()
        .groupBy("unit")
        .agg(
            F.sum("count").alias("n"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .where("n > largest.count")
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n"), "unit")
    )
    prefixes = materialize(
        join_summary(units, shared_units, ["unit"])
        .withColumn("rest", n_remaining)
        .where(meets_threshold(config.threshold, "rest", "size + rest"))
        .join(unresolved_nodes.select("node", "bits"), "node")
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(a.bits[{n}] ^ b.bits[{n}])" for n in range(_PARITY_WORDS)
    )
    join_condition = F.expr(
        "a.unit = b.unit AND (b.label = b.largest.label OR b.label < a.label)"
    )
    join_condition &= meets_threshold(
        config.threshold, f"shiftright(a.size + b.size - ({hamming_distance_sql}), 1)"
    )
    minority_prefixes = prefixes.where("label <> largest.label")
    return (
        join_prefixes(minority_prefixes, prefixes, join_condition, config.threshold)
        .select("a.node", "b.node", "a.label", "b.label")
        .toDF("one", "other", "one_label", "other_label")
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` that appears as a node in `components` with its component id."""
    joined = join_summary(df, components.toDF("label", "component"), ["label"], "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
