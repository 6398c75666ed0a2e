"""DartMinHash: weighted MinHash signatures in time that scales with set size plus signature size.

Each element has a (weight, rank) quarter plane, on which hashing generates a Poisson process of
points called darts. A dart hits a weighted set if it lies below its element's weight. Each dart is
assigned to one signature coordinate, which keeps the lowest-ranked hit. The probability that two
sets collide in a coordinate then equals their weighted Jaccard similarity (Christiani,
"DartMinHash: fast sketching for weighted sets", 2020).

The plane is divided into unit regions, which suits weights of about 1 or more, such as counts.
"""

import math

import numpy as np

from tillwatch.llm.arrays import combine, expand_group_indices, mix64

# Poisson(1) CDF scaled to uint64. A region whose hash exceeds n of these thresholds has n darts.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)
_EMPTY_HASH = np.iinfo(np.uint64).max


def compute_minhash_signatures(
    element_hashes: np.ndarray,
    weights: np.ndarray,
    set_ids: np.ndarray,
    n_coordinates: int,
) -> np.ndarray:
    """Return a signature matrix with one row of `n_coordinates` hashes per set.

    `set_ids` maps each element to its set and must be contiguous from 0. Weights must be positive.
    Ranks are scanned in unit strips. Each iteration scans as many strips as are expected to fill a
    signature, until every coordinate has a value.
    """
    element_idx, column_idx = expand_group_indices(np.ceil(weights).astype(np.int64))
    column_hashes = combine(element_hashes[element_idx], column_idx)
    heights = weights[element_idx] - column_idx
    column_set_ids = set_ids[element_idx]

    n_darts = n_coordinates * (math.log(n_coordinates) + 1)
    n_strips = np.ceil(n_darts / np.bincount(set_ids, weights)).astype(np.int64)
    min_ranks = np.full((len(n_strips), n_coordinates), _EMPTY_HASH)
    n_scanned = np.zeros_like(n_strips)
    while len(column_hashes):
        region_columns, strip_idx = expand_group_indices(n_strips[column_set_ids])
        strip_idx += n_scanned[column_set_ids[region_columns]]
        region_hashes = combine(column_hashes[region_columns], strip_idx)
        region_idx, dart_idx = expand_group_indices(
            np.searchsorted(_POISSON_CDF, region_hashes)
        )
        darts = combine(region_hashes[region_idx], dart_idx)
        if (heights < 1).any():
            is_hit = mix64(darts) / 2.0**64 < heights[region_columns[region_idx]]
            darts = darts[is_hit]
            region_idx = region_idx[is_hit]
        # A dart's rank is its strip index followed by 40 random bits, and doubles as its ID.
        ranks = strip_idx[region_idx].astype(np.uint64) << 40 | darts >> 24
        coordinates = ((darts & 0xFFFFFF) * n_coordinates >> 24).astype(np.int64)
        flat_idx = (
            column_set_ids[region_columns[region_idx]] * n_coordinates + coordinates
        )
        np.minimum.at(min_ranks.reshape(-1), flat_idx, ranks)

        n_scanned += n_strips
        is_pending = (min_ranks == _EMPTY_HASH).any(axis=1)[column_set_ids]
        column_hashes = column_hashes[is_pending]
        heights = heights[is_pending]
        column_set_ids = column_set_ids[is_pending]
    return mix64(min_ranks)
