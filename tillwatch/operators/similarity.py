"""Exact edit-distance self-join that avoids an all-pairs comparison within each block.

The shorter of two strings is split into segments. Two edits affect at most two segments, so the
rest appear unchanged in the longer string, within a small shift of their original offsets. Strings
are joined on a hash of the unchanged segments, and the distance is computed only for those pairs.

With three segments this is the filter of Li, Deng, Wang and Feng ("Pass-Join", 2011). More segments
produce more signatures, but each covers more of the string. Large blocks need that selectivity, or
a common first name alone would yield a candidate pair. The segment count does not affect results.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.groups import attach_totals

MAX_DISTANCE = 2
# Maps the minimum number of strings in a block to the number of segments to use.
SEGMENTS_BY_BLOCK_SIZE = {1_000_000: 8, 500: 5, 2: 3}


def _iter_alignments(
    n_segments: int, max_change: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the possible alignments of two edits that shift characters by up to `max_change`.

    Each tuple holds the indices of the two edited segments, the increase in string length, and the
    shift applied to the segments between the two.
    """
    for first, second in combinations(range(n_segments), 2):
        shifts = range(-max_change, max_change + 1) if second > first + 1 else [0]
        for length_diff in range(max_change + 1):
            for shift in shifts:
                if abs(shift) + abs(length_diff - shift) <= max_change:
                    yield first, second, length_diff, shift


def _build_signatures(
    df: DataFrame, block_keys: Sequence[str], name: str, max_change: int
) -> DataFrame:
    """Hash the unedited segments of each string (aliased as `name`), one row per alignment."""

    def build_when_clause(n_segments: int) -> str:
        structs = ", ".join(
            f"struct{alignment}"
            for alignment in _iter_alignments(n_segments, max_change)
        )
        return f"WHEN {n_segments} THEN array({structs})"

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * (_size - _growth) div _segments)"

    alignments = f"CASE _segments {' '.join(map(build_when_clause, SEGMENTS_BY_BLOCK_SIZE.values()))} END"
    prefix = f"left(_text, {segment_offset('_first')})"
    middle_start = segment_offset("_first + 1")
    middle = f"substring(_text, {middle_start} + _shift + 1, {segment_offset('_second')} - {middle_start})"
    suffix = f"substring(_text, {segment_offset('_second + 1')} + _growth + 1)"
    signature = f"xxhash64(_size - _growth, _first, _second, {prefix}, {middle}, {suffix}, _block)"
    return (
        df.selectExpr(
            "*", f"inline({alignments}) AS (_first, _second, _growth, _shift)"
        )
        .filter("_size >= _growth")
        .selectExpr(*block_keys, f"_text AS {name}", f"{signature} AS _signature")
    )


def find_similar_pairs(
    df: DataFrame, block_keys: Sequence[str], text: str
) -> DataFrame:
    """Return all pairs of strings in the same block with a Levenshtein distance of 1 or 2.

    `df` should contain each string once per block, and is read more than once. The result has the
    `block_keys`, `shorter`, `longer` and `distance`; equal-length strings are in ascending order.
    """
    segment_counts = [
        F.when(F.count("*") >= size, n) for size, n in SEGMENTS_BY_BLOCK_SIZE.items()
    ]
    df = (
        attach_totals(
            df.select(*block_keys, text),
            block_keys,
            _segments=F.coalesce(*segment_counts),
        )
        .filter("_segments IS NOT NULL")
        .withColumns(
            {
                "_text": F.col(text),
                "_size": F.length(text),
                "_block": F.xxhash64(*block_keys),
            }
        )
    )
    # Avoid a broadcast join: Spark's size estimate ignores the many signatures per string.
    return (
        _build_signatures(df, block_keys, "shorter", max_change=0)
        .hint("merge")
        .join(
            _build_signatures(df, block_keys, "longer", MAX_DISTANCE),
            ["_signature", *block_keys],
        )
        .filter("length(shorter) <= length(longer)")
        .filter("length(shorter) < length(longer) OR shorter < longer")
        .withColumn("distance", F.levenshtein("shorter", "longer", MAX_DISTANCE))
        .filter("distance > 0")
        .select(*block_keys, "shorter", "longer", "distance")
        .distinct()
    )
