"""Vectorized helpers for splitting text and hashing words in Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at a time. Intermediate arrays use tens of times more memory.
SLICE_BYTES = 2**20

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def make_byte_table(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `predicate` to 1 and others to 0."""
    return bytes(bool(predicate(bytes([value]))) for value in range(256))


NON_SPACE_TABLE = make_byte_table(lambda byte: not byte.isspace())
ALPHANUMERIC_TABLE = make_byte_table(lambda byte: byte.isalnum() or not byte.isascii())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each running hash with the next value in its sequence."""
    return mix64(hashes * GOLDEN_GAMMA + values.astype(np.uint64, copy=False))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given the group sizes."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def to_list_array(
    values: np.ndarray, offsets: np.ndarray | None = None
) -> pa.ListArray:
    """Convert hashes to Spark's `array<bigint>`, split at `offsets` or one list per matrix row."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.ravel().view(np.int64)
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one contiguous UTF-8 buffer, along with their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]` span, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = combine(lengths.astype(np.uint64), first_blocks)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = expand_group_indices(n_tail_blocks)
    offsets = starts[long_spans][span_idx] + 8 * (block_idx + 1)
    tail_hashes = combine(
        mix64(
            blocks[offsets]
            & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - offsets, 8)]
        ),
        block_idx,
    )
    hashes[long_spans] = combine(
        hashes[long_spans],
        np.add.reduceat(tail_hashes, sizes_to_offsets(n_tail_blocks)[:-1]),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    `data` holds the newline-terminated texts at the offsets in `text_bounds`. Word k is
    `data[starts[k]:ends[k]]`, and text i contains words `bounds[i]` to `bounds[i + 1]`, exclusive.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_table: bytes = NON_SPACE_TABLE) -> "Words":
        """Split non-null texts into words: maximal runs of bytes that `byte_table` maps to 1."""
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        data, text_bounds = to_utf8_buffer(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        is_word_byte = np.frombuffer(b"\0" + data.translate(byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return (start, end) of consecutive slices that exceed `limit` by at most their last item."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    return pairwise([*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(sizes)])


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `n_bytes` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    # Add a fixed per-row overhead, since even an empty text needs memory for its result.
    for start, end in iter_slice_bounds(
        pc.binary_length(texts).to_numpy() + 256, n_bytes
    ):
        yield texts[start:end]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, n_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to each batch, sliced with `iter_text_slices`."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, n_bytes)]
        )

    return F.arrow_udf(apply, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()
