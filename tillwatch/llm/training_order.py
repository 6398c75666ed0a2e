"""Export a corpus as sharded token sequences in training order.

Documents are packed into fixed-length sequences. A keyed permutation assigns each sequence a slot,
and each range of slots is written as one shard of raw little-endian token ids. A trainer can read
sequentially and resume from any slot with a single seek. The same documents and key produce
byte-identical shards, regardless of input partitioning.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import sizes_to_offsets, combine, mix64, make_text_udf
from tillwatch.llm.corpus import document_key, materialize, write_file_atomically
from tillwatch.llm.piece_model import ENCODE_BATCH_BYTES, PieceModel
from tillwatch.session import get_shared_dir
from tillwatch.sources.files import Files, escape_glob

MANIFEST_FILE = "manifest.json"

# Target number of documents per packing block. Only the last sequence of a block is padded.
DOCUMENTS_PER_BLOCK = 1024
# Past this limit, blocks get larger instead. Their sizes are collected and broadcast (8 MB max).
MAX_BLOCKS = 2**20
# Shards are written in this many batches, so only part of the corpus is shuffled at a time.
NUM_WRITE_BATCHES = 4

_FEISTEL_ROUNDS = 6
_SEQUENCE_SCHEMA = (
    "block bigint, number bigint, n_tokens bigint, doc_ids array<bigint>, tokens binary"
)
_INDEX_SCHEMA = (
    "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, "
    "doc_ids array<bigint>, crc32 bigint"
)


@dataclass(frozen=True)
class ShardManifest:
    """Metadata needed to read the shards, stored alongside them once all are written."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def permute(indices: np.ndarray, n: int, key: int) -> np.ndarray:
    """Map `indices` through a pseudo-random permutation of `range(n)` seeded by `key`.

    A Feistel network permutes the range up to the next power of four. Reapplying it to results of
    `n` or more (cycle walking) keeps the mapping bijective and takes under four steps on average.
    """
    half_bits = max(math.ceil((n - 1).bit_length() / 2), 1)
    round_keys = combine(
        mix64(np.full(_FEISTEL_ROUNDS, key % 2**64, np.uint64)),
        np.arange(_FEISTEL_ROUNDS),
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(values[pending], 2**half_bits)
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) >> (64 - half_bits)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= n]
    return values.astype(np.int64)


def write_training_shards(
    docs: DataFrame,
    model: PieceModel,
    out_dir: str,
    key: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> DataFrame:
    """Write shards, an index and a manifest to the new directory `out_dir`, and return the index.

    The index has one row per sequence: `slot`, `shard`, `byte_offset`, `sequence` (its position
    before the permutation), `n_tokens` (excluding padding), `doc_ids` and `crc32`. The model's
    end id is appended to each document and also used for padding. Each task holds one shard in
    memory at a time.

    Null and empty texts are skipped, long texts span as many sequences as needed, and rows are not
    deduplicated. Null ids remain null in `doc_ids`. Empty input produces a manifest and no shards.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    files = Files(docs.sparkSession, out_dir)
    if min(sequence_length, sequences_per_shard) < 1 or model.end_id < 0:
        raise ValueError("Sizes must be positive, and the model needs an end piece.")
    if files.names(out_dir):
        raise FileExistsError(f"{out_dir} is not empty.")
    dtype = "<u2" if model.size <= 2**16 else "<u4"
    n_blocks = min(docs.count() // DOCUMENTS_PER_BLOCK + 1, MAX_BLOCKS)
    shared_dir = get_shared_dir(spark)

    with Files(spark, shared_dir).temporary_folder(shared_dir) as scratch_dir:
        packed = _pack_sequences(
            _tokenize(docs, model, dtype, n_blocks), model, dtype, sequence_length
        )
        sequences = materialize(packed, f"{scratch_dir}/sequences")
        block_sizes = sequences.groupBy("block").count().toArrow()
        block_offsets = sizes_to_offsets(
            np.bincount(
                *(column.to_numpy() for column in block_sizes.columns), n_blocks
            )
        )
        shape = int(block_offsets[-1]), sequence_length, sequences_per_shard
        layout = ShardManifest(*shape, dtype, model.end_id, key)
        slotted_df = _assign_slots(sequences, block_offsets, layout)
        n_shards = math.ceil(layout.n_sequences / sequences_per_shard)
        shards_per_batch = max(
            math.ceil(n_shards / NUM_WRITE_BATCHES),
            spark.sparkContext.defaultParallelism,
        )
        for first_shard in range(0, max(n_shards, 1), shards_per_batch):
            index_df = _write_shards(
                slotted_df,
                range(first_shard, first_shard + shards_per_batch),
                files.uri(out_dir),
            )
            materialize(index_df, f"{out_dir}/index/from-{first_shard:08d}")

    files.create(f"{out_dir}/{MANIFEST_FILE}", json.dumps(asdict(layout)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{escape_glob(out_dir)}/index/*")


def read_sequences(uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences stored at `uri` in training order, starting from `first_slot`."""
    fs, directory = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{directory}/{MANIFEST_FILE}") as manifest_file:
        layout = ShardManifest(**json.load(manifest_file))
    slots = range(first_slot, layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        with fs.open_input_file(_shard_path(directory, shard)) as file:
            file.seek(
                max(first_slot - shard * layout.sequences_per_shard, 0) * layout.stride
            )
            yield from (
                np.frombuffer(file.read(layout.stride), layout.dtype)
                for _ in shard_slots
            )


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:08d}.bin"


def _tokenize(
    docs: DataFrame, model: PieceModel, dtype: str, n_blocks: int
) -> DataFrame:
    """Return `block`, `doc_id` and `tokens`, partitioned by block and sorted deterministically."""

    def encode_to_bytes(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy().astype(dtype), offsets[1:], model.end_id
        )
        spans = pairwise(offsets + np.arange(len(offsets)))
        return pa.array(
            [ids_with_eos[start:end].tobytes() for start, end in spans], pa.binary()
        )

    tokenize_udf = make_text_udf(encode_to_bytes, "binary", ENCODE_BATCH_BYTES)
    return (
        docs.filter("text <> ''")
        .select(
            "doc_id",
            document_key().alias("doc_key"),
            tokenize_udf("text").alias("tokens"),
        )
        .withColumn("block", F.pmod(F.xxhash64("doc_key"), n_blocks))
        .repartition("block")
        .sortWithinPartitions("block", F.hash("doc_key"), "doc_key")
        .select("block", F.col("doc_id").cast("bigint"), "tokens")
    )


def _pack_sequences(
    tokenized_df: DataFrame, model: PieceModel, dtype: str, sequence_length: int
) -> DataFrame:
    """Split each block's token stream into fixed-length sequences, numbered within the block."""
    pad_token = np.array(model.end_id, dtype).tobytes()
    stride = sequence_length * len(pad_token)

    def pack_block(block_docs: Iterator[tuple]) -> Iterator[tuple[list, bytes]]:
        doc_ids, buffer = [], b""
        for _, doc_id, tokens in block_docs:
            for start in range(-len(buffer), len(tokens), stride):
                doc_ids.append(doc_id)
                buffer += tokens[max(start, 0) : start + stride]
                if len(buffer) == stride:
                    yield doc_ids, buffer
                    doc_ids, buffer = [], b""
        if buffer:
            yield doc_ids, buffer

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["block", "number", "n_tokens", "doc_ids", "tokens"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
        return pa.record_batch(list(zip(*rows)), schema=pa.schema(zip(names, types)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        output_rows = []
        for block, block_docs in groupby(input_rows, itemgetter(0)):
            for sequence_idx, (doc_ids, token_bytes) in enumerate(
                pack_block(block_docs)
            ):
                n_tokens = len(token_bytes) // len(pad_token)
                token_bytes += pad_token * (sequence_length - n_tokens)
                output_rows.append(
                    (block, sequence_idx, n_tokens, doc_ids, token_bytes)
                )
                if len(output_rows) * stride >= ENCODE_BATCH_BYTES:
                    yield to_record_batch(output_rows)
                    output_rows = []
        if output_rows:
            yield to_record_batch(output_rows)

    return tokenized_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def _assign_slots(
    sequences: DataFrame, block_offsets: np.ndarray, layout: ShardManifest
) -> DataFrame:
    """Number the sequences globally across blocks and assign each one its permuted slot."""
    broadcast_offsets = sequences.sparkSession.sparkContext.broadcast(block_offsets)

    def compute_slots(block: pa.Array, sequence_idx: pa.Array) -> pa.Array:
        sequence = broadcast_offsets.value[block.to_numpy()] + sequence_idx.to_numpy()
        slot = permute(sequence, layout.n_sequences, layout.key)
        return pa.StructArray.from_arrays([sequence, slot], ["sequence", "slot"])

    slot_struct = F.arrow_udf(compute_slots, "sequence bigint, slot bigint")(
        "block", "number"
    )
    return sequences.withColumn("placed", slot_struct).selectExpr(
        "placed.slot",
        f"placed.slot div {layout.sequences_per_shard} AS shard",
        f"placed.slot % {layout.sequences_per_shard} * {layout.stride} AS byte_offset",
        "placed.sequence",
        "n_tokens",
        "doc_ids",
        "crc32(tokens) AS crc32",
        "tokens",
    )


def _write_shards(slotted_df: DataFrame, shards: range, uri: str) -> DataFrame:
    """Return the index rows for `shards`. Evaluating them writes the files as a side effect."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            buffers = (
                row.as_buffer() for batch in shard_batches for row in batch["tokens"]
            )
            write_file_atomically(
                _shard_path(uri, shard_batches[0]["shard"][0].as_py()), buffers
            )
            yield from (batch.drop_columns(["tokens"]) for batch in shard_batches)

    # Slots are contiguous, so equal-sized partition ranges are known without sampling.
    return (
        slotted_df.filter(F.col("shard").between(shards[0], shards[-1]))
        .repartitionById(len(shards), (F.col("shard") - shards[0]).cast("int"))
        .sortWithinPartitions("slot")
        .mapInArrow(write_partition, _INDEX_SCHEMA)
    )
