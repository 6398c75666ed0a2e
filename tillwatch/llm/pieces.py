"""SentencePiece encoding and decoding, with long documents parallelized by a max-plus scan.

A long text is split into chunks at fixed offsets, even mid-word. The state at a chunk boundary is
the piece that spans it. Each chunk produces a transfer matrix of best scores from its entry states
to its exit states. Matrix multiplication is associative in the (max, +) semiring, which resolves
the state at every boundary, so each chunk can then be encoded independently. The resulting token
ids are identical to those from encoding the whole text in a single pass.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions import ColumnOrName
from tillwatch.llm.arrays import make_text_udf
from tillwatch.llm.corpus import (
    unique_column_name,
    materialize,
    materialize_with_cleanup,
    text_or_empty,
)
from tillwatch.llm.piece_model import ENCODE_BATCH_BYTES, PieceModel
from tillwatch.operators.groups import join_summary

CHUNK_CHARS = 16_384

_WINDOW_SCHEMA = "digest binary, chunk bigint, window string"
_MATRIX_SCHEMA = (
    "entries array<bigint>, exits array<bigint>, scores array<array<double>>"
)


def encode(
    docs: DataFrame, model: PieceModel, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Tokenize `text` into an `ids` column, replacing any existing column of that name.

    A text that fits in one chunk has a single state at each end, so it is encoded without a
    shuffle. Longer texts are shuffled and deduplicated before encoding. Null and empty texts
    produce no ids, and control strings such as "</s>" are treated as ordinary text. All rows and
    other columns are preserved.
    """
    if chunk_chars < 2 * model.reach:
        raise ValueError(f"A chunk must have at least {2 * model.reach} characters.")
    is_long = F.length(text_or_empty()) > chunk_chars
    encode_udf = make_text_udf(model.encode, "array<int>", ENCODE_BATCH_BYTES)
    short_docs = docs.filter(~is_long).drop("ids").withColumn("ids", encode_udf("text"))

    digest_col = unique_column_name(docs, "digest")
    long_docs = (
        docs.filter(is_long)
        .drop("ids")
        .withColumn(digest_col, F.unhex(F.sha2("text", 256)))
    )
    chunks = _build_chunks(long_docs.select(digest_col, "text"), model, chunk_chars)
    encoded = materialize_with_cleanup(
        docs.sparkSession, lambda: _decode_best_paths(materialize(chunks), model)
    )
    return short_docs.unionByName(
        join_summary(long_docs, encoded.toDF(digest_col, "ids"), [digest_col]).drop(
            digest_col
        )
    )


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode a column of token ids to text. An empty array gives an empty string; null gives null.

    This inverts `encode` up to the model's normalization, and "▁" is decoded as a space.
    """

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        return model.decode(id_arrays)

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_validate(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids` and `round_trip` (whether the ids decode to the text)."""
    return encode(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (decode("ids", model) == text_or_empty()).alias("round_trip"),
    )


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path through a chain of transfer matrices.

    The chain must have a single state at each end. Adjacent matrices are multiplied pairwise, the
    half-length chain is solved recursively, and each pair's middle state is recovered by argmax.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = find_best_path([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), (entry_state, exit_state) in zip(pairs, pairwise(outer_states)):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


def _build_chunks(texts: DataFrame, model: PieceModel, chunk_chars: int) -> DataFrame:
    """Return one row per chunk with its context window, state start offsets and transfer matrix."""

    def split_text(digest: bytes, text: str) -> Iterator[tuple]:
        text = model.normalize(text)
        boundaries = [0, *range(chunk_chars, len(text), chunk_chars), len(text)]
        for chunk, (start, end) in enumerate(pairwise(boundaries)):
            window_start = max(start - model.reach, 0)
            yield digest, chunk, text[window_start : end + model.reach], [
                start - window_start,
                end - window_start,
            ]

    def score_chunk(
        digest: bytes, chunk: int, window: str, boundaries: list[int]
    ) -> Iterator[tuple]:
        entries, exits = (model.states_at(window, boundary) for boundary in boundaries)
        starts = ([start for start, _ in states] for states in (entries, exits))
        scores = model.transfer(window, entries, exits).astype(float).tolist()
        yield digest, chunk, window, *starts, scores

    windows = _flat_map(
        texts.distinct(), split_text, f"{_WINDOW_SCHEMA}, cuts array<bigint>"
    )
    return _flat_map(
        windows.repartition("digest", "chunk"),
        score_chunk,
        f"{_WINDOW_SCHEMA}, {_MATRIX_SCHEMA}",
    )


def _flat_map(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                out for row in zip(*batch.to_pydict().values()) for out in func(*row)
            ]
            yield pa.record_batch(list(zip(*results)), column_names)

    return df.mapInArrow(map_batches, schema)


def _decode_best_paths(chunks: DataFrame, model: PieceModel) -> DataFrame:
    """Return `digest` and `ids` per text.

    Each group is a single text, so group size is bounded by Spark's maximum string size.
    """

    def resolve_spans(matrices: pa.Table) -> pa.Table:
        matrices = matrices.sort_by("chunk")
        states = find_best_path(
            [np.array(scores) for scores in matrices["scores"].to_pylist()]
        )
        starts = [
            row[state] for row, state in zip(matrices["entries"].to_pylist(), states)
        ]
        ends = [
            row[state] for row, state in zip(matrices["exits"].to_pylist(), states[1:])
        ]
        columns = [matrices["digest"], matrices["chunk"], starts, ends]
        return pa.table(columns, ["digest", "chunk", "start", "end"])

    spans = (
        chunks.drop("window")
        .groupBy("digest")
        .applyInArrow(
            resolve_spans, "digest binary, chunk bigint, start bigint, end bigint"
        )
    )
    encode_udf = make_text_udf(model.encode_parts, "array<int>", ENCODE_BATCH_BYTES)
    return (
        chunks.join(spans, ["digest", "chunk"])
        .withColumn(
            "ids",
            encode_udf(F.expr("substr(window, int(start) + 1, int(end - start))")),
        )
        .groupBy("digest")
        .agg(F.expr("flatten(sort_array(collect_list(struct(chunk, ids))).ids) AS ids"))
    )
