"""SentencePiece model wrapper for tokenizing text batches and chunks of long texts in Spark tasks."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.arrays import to_utf8_buffer
from tillwatch.sources.files import Files

DEFAULT_MODEL = "piece_bpe_32k.model"

# Target batch size for `PieceModel.encode`. Larger batches gain more from word deduplication.
ENCODE_BATCH_BYTES = 4 * 2**20
# Maximum number of words whose token ids a task caches. The first words seen are never evicted.
REMEMBERED_WORDS = 400_000

_SPACE_MARKER = "▁"
# Appending this protobuf fragment to a model sets `normalizer_spec.add_dummy_prefix` and
# `normalizer_spec.remove_extra_whitespaces` to false, as required to encode mid-document text.
_KEEP_WHITESPACE_PROTO = b"\x1a\x04\x18\x00\x20\x00"

Span = tuple[int, int]


class PieceModel:
    """A BPE or unigram model whose pieces never cross word boundaries."""

    def __init__(self, proto: bytes) -> None:
        self._proto = proto
        self._whole = SentencePieceProcessor(model_proto=proto)
        self._part = SentencePieceProcessor(model_proto=proto + _KEEP_WHITESPACE_PROTO)
        self.size, self.end_id = self._whole.get_piece_size(), self._whole.eos_id()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self) -> tuple:
        return type(self), (self._proto,)

    @cached_property
    def pieces(self) -> frozenset[str]:
        """All vocabulary pieces, with the space marker replaced by a plain space."""
        raw_pieces = self._whole.id_to_piece(list(range(self.size)))
        return frozenset(piece.replace(_SPACE_MARKER, " ") for piece in raw_pieces)

    @cached_property
    def reach(self) -> int:
        """The length of the longest piece, in characters."""
        return max(map(len, self.pieces))

    @cached_property
    def _is_gap(self) -> np.ndarray:
        """Lookup table of byte pairs that always have a piece boundary, keyed as little-endian ints."""
        is_boundary = np.zeros((256, 256), bool)
        # Without byte fallback, consecutive unknown characters form one piece, so only spaces are
        # safe split points.
        has_byte_fallback = "<0x00>" in self.pieces
        is_boundary[np.r_[:0x80, 0xC0:0x100] if has_byte_fallback else ord(" ")] = True
        piece_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self.pieces)), np.uint8
        )
        is_boundary[piece_bytes[1:], piece_bytes[:-1]] = False
        return is_boundary.ravel()

    @cached_property
    def _is_unigram(self) -> bool:
        try:
            self._whole.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True

    def normalize(self, text: str) -> str:
        """Apply the model's normalization, replacing space markers with plain spaces."""
        return self._whole.normalize(text).replace(_SPACE_MARKER, " ")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalize complete texts and encode them as token ids."""
        return self.encode_parts(
            pa.array(map(self.normalize, texts.to_pylist()), pa.string())
        )

    def encode_parts(self, normalized_texts: pa.Array) -> pa.ListArray:
        """Encode normalized texts as token ids, segmenting each distinct word only once."""
        data, text_offsets = to_utf8_buffer(normalized_texts)
        is_boundary = self._is_gap[
            np.ndarray(len(data) + 1, "<u2", b" %s " % data, strides=(1,))
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._segment(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets.searchsorted(text_offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        texts = (
            self._whole.decode(row.values.to_numpy()) if row.is_valid else None
            for row in ids
        )
        return pa.array(texts, pa.string())

    def states_at(self, text: str, position: int) -> list[Span]:
        """Return the spans of all pieces that could cover `text[position]`.

        The start and end of the text each have a single empty span.
        """
        if position in (0, len(text)):
            return [(position, position)]
        return [
            (start, end)
            for start in range(max(position - self.reach + 1, 0), position + 1)
            for end in range(position + 1, min(start + self.reach, len(text)) + 1)
            if end - start == 1
            or text[start:end] in self.pieces
            and self._is_one(text[start:end])
        ]

    def transfer(
        self, text: str, entry_spans: list[Span], exit_spans: list[Span]
    ) -> np.ndarray:
        """Compute the best path score from each entry piece to each exit piece, minus a constant.

        Pieces never cross word boundaries. If there are boundaries between the two split points,
        the text between the first and last of them adds the same score to every path and is skipped.
        """
        low = max(end for _, end in entry_spans)
        high = min(start for start, _ in exit_spans)
        positions = range(low + 1, high)

        def find_word_boundary(indices: range) -> int | None:
            return next((i for i in indices if text[i] == " " != text[i - 1]), None)

        if (first_boundary := find_word_boundary(positions)) is None:
            return np.array(
                [
                    [
                        self._score(text, entry_span, exit_span)
                        for exit_span in exit_spans
                    ]
                    for entry_span in entry_spans
                ]
            )
        last_boundary = find_word_boundary(positions[::-1])
        entry_scores = [
            self._score(text, entry_span, (first_boundary, first_boundary))
            for entry_span in entry_spans
        ]
        return np.add.outer(
            entry_scores,
            [
                self._score(text, (last_boundary, last_boundary), exit_span)
                for exit_span in exit_spans
            ],
        )

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only those not already cached."""
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        new_ids = pa.array(
            self._part.encode(uncached_words.to_pylist(), num_threads=1), self._ids.type
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        self._words = pa.concat_arrays([self._words, uncached_words])[:REMEMBERED_WORDS]
        self._ids = ids[:REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _is_one(self, piece: str) -> bool:
        return len(self._part.encode(piece)) == 1

    def _score(self, text: str, entry_span: Span, exit_span: Span) -> float:
        """Score the best path from the piece at `entry_span` up to, but excluding, `exit_span`.

        BPE is deterministic: a piece sequence is its output if and only if no merge would cross
        between adjacent pieces, so every other path scores negative infinity.
        """
        entry_ids = self._part.encode(text[slice(*entry_span)])
        exit_ids = self._part.encode(text[slice(*exit_span)])
        if self._is_unigram:
            ids = entry_ids + self._part.encode(text[entry_span[1] : exit_span[0]])
        else:
            path = self._part.encode(text[entry_span[0] : exit_span[1]])
            ids = path[: len(path) - len(exit_ids)]
            if ids[: len(entry_ids)] != entry_ids or path[len(ids) :] != exit_ids:
                return -np.inf
        return sum(self._part.get_score(ids))


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    model = PieceModel(Files(spark, path).read_bytes(path))
    if any(" " in piece.lstrip(" ") for piece in model.pieces):
        raise ValueError(f"{path} has pieces that span words.")
    return model
