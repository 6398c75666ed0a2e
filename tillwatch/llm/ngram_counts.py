"""Aggregate and serialize partial n-gram counts for a shuffle.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would be several
times the size of the text. Instead, each task pre-aggregates its counts and sends one compressed
run to each shard. Sharding by the hash of the whole n-gram avoids skew from frequent words or
phrases.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from tillwatch.llm.hash_arrays import (
    hash_columns,
    downcast_unsigned,
    assign_partitions,
    iter_partition_slices,
)

RUNS_SCHEMA = "kind string, shard bigint, run binary"

# Number of decoded entries that a task buffers before aggregating them.
_MERGE_THRESHOLD = 2**20


@dataclass(frozen=True)
class Counts:
    """Distinct n-grams stored as columns of word ids, each with a hash key and a `values` column."""

    keys: np.ndarray
    grams: np.ndarray
    values: np.ndarray

    @classmethod
    def sum(cls, grams: np.ndarray, values: np.ndarray) -> "Counts":
        """Group by n-gram and sum the values."""
        codes, keys = pd.factorize(hash_columns(grams))
        unique_indices = np.empty(len(keys), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        sums = np.array([np.bincount(codes, row) for row in values], np.int64)
        return cls(keys, grams.take(unique_indices, axis=1), sums)

    @classmethod
    def merge(
        cls, batches: Iterable[pa.RecordBatch], n: int, n_values: int
    ) -> "Counts":
        """Sum the runs in `batches` incrementally, so memory grows only with the result size."""

        def aggregate(tables: list[np.ndarray]) -> Counts:
            return cls.sum(*np.split(np.hstack(tables), [n]))

        tables, n_buffered = [np.zeros((n + n_values, 0), np.uint8)], 0
        decompressor = zstandard.ZstdDecompressor()
        for run in (
            run for batch in batches for run in batch["run"].drop_null().to_pylist()
        ):
            tables.append(
                _decode_run(decompressor.decompressobj().decompress(run), n + n_values)
            )
            n_buffered += tables[-1].shape[1]
            if n_buffered >= _MERGE_THRESHOLD:
                merged = aggregate(tables)
                tables, n_buffered = [
                    np.vstack([merged.grams, downcast_unsigned(merged.values)])
                ], 0
        return aggregate(tables)

    def as_runs(self, kind: str, n_shards: int) -> pa.RecordBatch:
        """Serialize to one `RUNS_SCHEMA` row per shard, using byte planes for better compression."""
        shards = assign_partitions(self.keys, n_shards)
        rows = [downcast_unsigned(row) for row in (*self.grams, *self.values)]
        order = np.argsort(
            shards.view(np.uint64) << 36 | rows[0] & np.uint64(2**36 - 1)
        )
        byte_widths = bytes(row.itemsize for row in rows)
        byte_planes = np.vstack(
            [row[order].view(np.uint8).reshape(-1, row.itemsize).T for row in rows]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        runs = {}
        for shard, shard_slice in iter_partition_slices(shards[order]):
            stream = compressor.compressobj()
            blocks = [
                stream.compress(block) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
                for block in (
                    byte_widths,
                    *(plane.tobytes() for plane in byte_planes[:, shard_slice]),
                )
            ]
            runs[shard] = b"".join(blocks) + stream.flush()
        schema = pa.schema(
            {"kind": pa.string(), "shard": pa.int64(), "run": pa.binary()}
        )
        return pa.record_batch(
            [[kind] * len(runs), list(runs), list(runs.values())], schema=schema
        )


def _decode_run(run: bytes, n_rows: int) -> np.ndarray:
    byte_widths = list(run[:n_rows])
    byte_planes = np.frombuffer(run, np.uint8, offset=n_rows).reshape(
        sum(byte_widths), -1
    )
    rows = np.split(byte_planes, np.cumsum(byte_widths)[:-1])
    return np.vstack([row.T.copy().view(f"<u{len(row)}").ravel() for row in rows])
