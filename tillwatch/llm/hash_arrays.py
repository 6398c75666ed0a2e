"""Count tables with 64-bit keys, stored as sorted arrays in files that tasks memory-map.

A table has one file per shard of the key space. Each file is sorted by hash, and the leading hash
bits are stored only implicitly, as bucket offsets. An entry takes about six bytes, and the false
positive rate is about two per billion lookups.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tillwatch.llm.arrays import sizes_to_offsets, combine, mix64
from tillwatch.llm.corpus import write_file_atomically

_KEYS_PER_BUCKET = 8


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of an integer matrix to a 64-bit key."""
    keys = np.ones(matrix.shape[1], np.uint64)
    for row in matrix:
        keys = combine(keys, row)
    return keys


def assign_partitions(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return each key's partition ID, splitting the key space into `n_partitions` equal ranges."""
    return ((keys >> 32) * n_partitions >> 32).view(np.int64)


def iter_partition_slices(sorted_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct partition ID in a sorted array, with the slice it occupies."""
    starts = np.flatnonzero(np.diff(sorted_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sorted_ids)]):
        yield int(sorted_ids[start]), slice(start, end)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def write_shard(
    table_uri: str, shard: int, keys: np.ndarray, values: np.ndarray
) -> None:
    """Write one shard. `keys` must be distinct, and `values` has one column of counts per key."""
    n_buckets = len(keys) // _KEYS_PER_BUCKET + 1
    buckets, fingerprints = _bucket_and_fingerprint(mix64(keys), n_buckets)
    order = np.argsort(buckets << 32 | fingerprints)
    # Counts have low cardinality, so dictionary-encode them.
    codes, uniques = pd.factorize(hash_columns(values))
    dictionary = np.zeros((len(values), len(uniques)), np.int64)
    dictionary[:, codes] = values
    arrays = {
        "bounds": downcast_unsigned(
            sizes_to_offsets(np.bincount(buckets, minlength=n_buckets))
        ),
        "rests": fingerprints[order],
        "codes": downcast_unsigned(codes[order]),
        "palette": downcast_unsigned(dictionary.ravel()),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    write_file_atomically(f"{table_uri}/{shard:08d}.arrow", [sink.getvalue()])


class MemoryMappedTable:
    """Zero-copy reader for a table in a mounted directory. Tasks on one host share its pages."""

    def __init__(self, table_dir: str, n_shards: int, n_values: int) -> None:
        self._folder = table_dir
        self._n_shards = n_shards
        self._n_values = n_values
        self._mapped: dict[int, list[np.ndarray]] = {}

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        codes, keys = pd.factorize(keys)
        return self.lookup_each(keys).take(codes, axis=1)

    def lookup_each(self, keys: np.ndarray) -> np.ndarray:
        """Like `lookup`, but for keys that are already deduplicated."""
        shards = downcast_unsigned(assign_partitions(keys, self._n_shards))
        order = np.argsort(shards, kind="stable")
        hashes = mix64(keys[order])
        values = np.zeros((self._n_values, len(keys)), np.int64)
        for shard, shard_slice in iter_partition_slices(shards[order]):
            values[:, shard_slice] = self._search(shard, hashes[shard_slice])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return values.take(inverse_order, axis=1)

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray | int:
        """Look up hashes in one shard with a vectorized binary search of their buckets."""
        if shard not in self._mapped:
            with pa.memory_map(f"{self._folder}/{shard:08d}.arrow") as file:
                columns = pa.ipc.open_file(file).get_batch(0).columns
            self._mapped[shard] = [column.values.to_numpy() for column in columns]
        offsets, fingerprints, codes, dictionary = self._mapped[shard]
        if not len(fingerprints):
            return 0
        buckets, targets = _bucket_and_fingerprint(hashes, len(offsets) - 1)
        first = offsets.take(buckets)
        last = offsets.take(buckets + 1).astype(np.int64) - 1
        low = np.minimum(first, last)
        for bit in reversed(range(int((last - low).max()).bit_length())):
            probe = np.minimum(low + 2**bit, last)
            low += (probe - low) * (fingerprints.take(probe) <= targets)
        is_hit = (fingerprints.take(low) == targets) & (first <= last)
        return (
            dictionary.reshape(self._n_values, -1).take(codes.take(low), axis=1)
            * is_hit
        )


def _bucket_and_fingerprint(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    return assign_partitions(hashes, n_buckets), hashes.astype(np.uint32)
