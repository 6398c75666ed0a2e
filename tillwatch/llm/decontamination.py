"""Detect benchmark passages in training text, allowing for a few word substitutions.

Documents and benchmark items are split into sliding windows of words. Each window is hashed under
several fixed masks that ignore some positions (spaced seeds). Windows that share a seed are then
verified word by word. The masks are lossless: for any allowed set of substitutions, at least one
mask ignores all of them.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    ALPHANUMERIC_TABLE,
    Words,
    to_list_array,
    mix64,
    iter_text_slices,
)
from tillwatch.llm.corpus import document_key, unique_column_name, materialize
from tillwatch.operators.groups import join_summary

# The Bloom filter of benchmark seeds is capped at 2 ** 22 blocks of 8 bytes. Saturating it only
# lets more false positives through to the join.
MAX_FILTER_BITS = 22


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks that match `width`-word windows differing in at most `substitutions` words.

    Positions are assigned round-robin to `substitutions + 2` groups. At least two groups contain no
    substitution, so each pair of groups forms a mask.
    """

    width: int
    substitutions: int

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions <= self.width - 2:
            raise ValueError("A window needs two words more than may be replaced.")

    def seeds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a seed matrix with one row per mask and one column per window start."""
        n_windows = max(len(hashes) - self.width + 1, 0)
        n_groups = self.substitutions + 2
        multipliers = mix64(np.arange(self.width) + (self.width << 32)) | 1
        group_hashes = np.zeros((n_groups, n_windows), np.uint64)
        for position, multiplier in enumerate(multipliers):
            group_hashes[position % n_groups] += (
                hashes[position : position + n_windows] * multiplier
            )
        return np.stack([left + right for left, right in combinations(group_hashes, 2)])


# Each benchmark item uses the widest family that fits it. Matches shorter than eight words are not
# evidence of contamination.
SEED_FAMILIES = (SeedFamily(13, 2), SeedFamily(8, 0))


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    families: Sequence[SeedFamily] = SEED_FAMILIES,
) -> DataFrame:
    """Return one row per row of `docs`, describing its overlap with `benchmark` (`item_id`, `text`).

    The output columns are `doc_id`, `contaminated`, `n_overlap_words`, `spans` (zero-based,
    end-exclusive word ranges), `fewest_substitutions` (the minimum over matching windows) and
    `item_ids` (the closest item for each window, with ties broken by lowest ID).

    Words are lowercased alphanumeric runs, so ASCII punctuation and whitespace do not affect
    matching. Texts are never truncated. Null, empty and too-short texts on either side never match,
    and an empty benchmark flags no documents. Null IDs and duplicate rows are processed like any
    other row, and extra columns are ignored.
    """
    doc_overlaps = (
        find_matching_windows(docs, benchmark, families)
        .groupBy("doc_key")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(positions)))) AS covered"
            ),
            F.min("substitutions").alias("fewest_substitutions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    doc_keys = docs.select("doc_id", document_key().alias("doc_key"))
    covered = F.coalesce("covered", F.array())
    return join_summary(doc_keys, doc_overlaps, ["doc_key"], "left").select(
        "doc_id",
        F.isnotnull("covered").alias("contaminated"),
        F.size(covered).cast("bigint").alias("n_overlap_words"),
        _positions_to_spans(covered).alias("spans"),
        "fewest_substitutions",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    families: Sequence[SeedFamily] = SEED_FAMILIES,
) -> DataFrame:
    """Return the rows of `docs` not flagged by `detect_contamination`, keeping all columns."""
    key_col = unique_column_name(docs, "doc_key")
    matched_keys = find_matching_windows(docs, benchmark, families).select(
        F.col("doc_key").alias(key_col)
    )
    return docs.join(
        materialize(matched_keys.distinct()),
        document_key() == F.col(key_col),
        "left_anti",
    )


def find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    families: Sequence[SeedFamily] = SEED_FAMILIES,
) -> DataFrame:
    """Return `doc_key`, word `positions`, `item_id` and `substitutions` per matching window."""
    widths = [family.width for family in families]

    def is_widest_fit(
        family: SeedFamily, seeds: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        return n_words < min(
            (width for width in widths if width > family.width), default=np.inf
        )

    benchmark_seeds = materialize(
        _extract_windows(benchmark.select("item_id", "text"), families, is_widest_fit)
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "item_id",
            F.col("words").alias("item_words"),
            F.explode("seeds").alias("seed"),
        )
    )
    n_seeds, used_widths = benchmark_seeds.agg(
        F.count("*"), F.collect_set(F.size("item_words"))
    ).first()
    n_bits = min(n_seeds.bit_length() + 2, MAX_FILTER_BITS)
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds, n_bits)
    )

    def might_match(
        family: SeedFamily, seeds: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        is_candidate = np.zeros(len(n_words), bool)
        for mask_seeds in seeds:
            blocks = bloom_filter.value[_bloom_block_index(mask_seeds, n_bits)]
            idx = np.flatnonzero(blocks)
            is_candidate[idx] |= _bloom_bit_mask(mask_seeds[idx]) & ~blocks[idx] == 0
        return is_candidate

    texts = docs.select(document_key().alias("doc_key"), "text")
    candidates = materialize(
        _extract_windows(
            texts,
            [family for family in families if family.width in used_widths],
            might_match,
        )
    )
    max_substitutions = F.map_from_arrays(
        F.lit(widths), F.lit([f.substitutions for f in families])
    )
    mismatches = F.zip_with("words", "item_words", lambda left, right: left != right)
    # Deduplicate windows first, so even a very common passage is joined and verified only once.
    best_matches = (
        candidates.select("words", "seeds")
        .distinct()
        .select("words", F.explode("seeds").alias("seed"))
        .join(benchmark_seeds, "seed")
        .withColumn("substitutions", F.size(F.array_remove(mismatches, False)))
        .filter(F.col("substitutions") <= max_substitutions[F.size("words")])
        .groupBy(F.xxhash64("words").alias("window"))
        .agg(F.min(F.struct("substitutions", "item_id")).alias("closest"))
    )
    occurrences = candidates.selectExpr(
        "doc_key", "start", "size(words) AS n", "xxhash64(words) AS window"
    )
    return join_summary(occurrences, best_matches, ["window"]).selectExpr(
        "doc_key", "sequence(start, start + n - 1) AS positions", "closest.*"
    )


def _extract_windows(
    texts: DataFrame,
    families: Sequence[SeedFamily],
    predicate: Callable[[SeedFamily, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the key, `start`, hashed `words` and `seeds` of each window that passes `predicate`.

    The key is the first column of `texts`. `predicate` receives the seed family, the seeds of all
    windows and the word count of each window's text.
    """
    key_field = texts.schema[0]

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key_field.name]
            for chunk in iter_text_slices(batch["text"]):
                words = Words.of(pc.utf8_lower(chunk), ALPHANUMERIC_TABLE)
                hashes, word_rows = words.hashes(), words.owners()
                for family in families:
                    seeds = family.seeds(hashes)
                    window_rows = word_rows[: seeds.shape[1]]
                    in_bounds = window_rows == word_rows[family.width - 1 :]
                    idx = np.flatnonzero(
                        in_bounds & predicate(family, seeds, words.counts[window_rows])
                    )
                    yield pa.record_batch(
                        {
                            key_field.name: keys.take(window_rows[idx]),
                            "start": idx - words.bounds[window_rows[idx]],
                            "words": to_list_array(
                                hashes[idx[:, None] + np.arange(family.width)]
                            ),
                            "seeds": to_list_array(seeds.T[idx]),
                        }
                    )
                keys = keys[len(chunk) :]

    window_schema = "start bigint, words array<bigint>, seeds array<bigint>"
    return texts.mapInArrow(
        generate_windows,
        f"{key_field.name} {key_field.dataType.simpleString()}, {window_schema}",
    )


def _bloom_block_index(seeds: np.ndarray, n_bits: int) -> np.ndarray:
    return (seeds >> (64 - n_bits)).view(np.int64)


def _bloom_bit_mask(seeds: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each seed sets in its Bloom filter block."""
    return np.bitwise_or.reduce(
        [np.uint64(1) << (seeds >> shift & 63) for shift in (16, 22, 28, 34)]
    )


def _build_bloom_filter(benchmark_seeds: DataFrame, n_bits: int) -> np.ndarray:
    """Build a blocked Bloom filter with 2 ** `n_bits` blocks from the `seed` column."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            bits = _bloom_bit_mask(seeds).view(np.int64)
            yield pa.record_batch(
                {"cell": _bloom_block_index(seeds, n_bits), "bits": bits}
            )

    seed_masks = benchmark_seeds.select("seed").mapInArrow(
        assign_blocks, "cell bigint, bits bigint"
    )
    block_masks = (
        seed_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    blocks = np.zeros(2**n_bits, np.int64)
    blocks[block_masks["cell"].to_numpy()] = block_masks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions into end-exclusive spans. Input must be sorted and distinct."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda lo, hi: F.struct(lo.alias("start"), (hi + 1).alias("end")),
    )
