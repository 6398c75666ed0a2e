"""Compare chunked encoding with SentencePiece's encoding of the full text."""

import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import sort_rows, collect_rows
from tillwatch.llm import pieces
from tillwatch.llm.piece_model import PieceModel


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model as a manually serialized protocol buffer."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    normal_pieces = (
        serialize_piece(text.encode(), score, 1) for text, score in scores.items()
    )
    return serialize_piece(b"<unk>", 0, 2) + b"".join(normal_pieces)


@pytest.mark.parametrize("n_chunks", range(1, 8))
def test_find_best_path_matches_brute_force(n_chunks):
    rng = np.random.default_rng(n_chunks)
    sizes = [1, *rng.integers(1, 4, n_chunks - 1), 1]
    matrices = [rng.normal(size=shape) for shape in pairwise(sizes)]

    def score_path(states):
        return sum(matrix[step] for matrix, step in zip(matrices, pairwise(states)))

    assert tuple(pieces.find_best_path(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


@pytest.mark.parametrize("chunk_chars", [33, pieces.CHUNK_CHARS])
def test_chunked_encoding_matches_full_text_encoding(
    make_docs, piece_model, chunk_chars
):
    rng = random.Random(1)
    tokenizer = support.load_reference_tokenizer()
    # Texts in which a much earlier merge determines the tokens at a chunk boundary.
    boundary_texts = [
        "=" * 131,
        "a" * 100,
        " " * 101,
        "x" + "-" * 99 + "▁",
        "😀梦" * 60,
        "thereafter" * 20,
    ]
    boundary_texts += ["".join(rng.choices("aeht= \n", k=150)) for _ in range(20)]
    rows = [*enumerate(boundary_texts, 1000), *support.load_sample_rows()[:20]]
    rows += [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 20 * chunk_chars]
    docs = make_docs(rows + rows[:2])
    encoded_df = pieces.encode(docs, piece_model, chunk_chars)
    expected = [
        (doc_id, tokenizer.encode(text or ""), "digest")
        for doc_id, text in rows + rows[:2]
    ]
    assert collect_rows(encoded_df, "doc_id", "ids", "digest") == sort_rows(expected)
    assert sorted(encoded_df.columns) == sorted(docs.columns)


def test_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tillwatch.llm.piece_model.REMEMBERED_WORDS", 500)
    tokenizer = support.load_reference_tokenizer()
    rng = random.Random(3)
    model = PieceModel(tokenizer.serialized_model_proto())
    random_texts = [
        tokenizer.decode(rng.choices(range(3, 32_000), k=200)) for _ in range(100)
    ]
    for text in ["", *random_texts, *(text for _, text in support.load_sample_rows())]:
        assert model.encode(pa.array([text])).to_pylist() == [tokenizer.encode(text)]


def test_unigram_model_selects_most_likely_segmentation(make_docs):
    rng = random.Random(2)
    vocab = ["▁", "a", "b", "▁a", "ab", "ba", "aab", "abab", "bbab"]
    proto = build_unigram_model({piece: -rng.uniform(1, 4) for piece in vocab})
    tokenizer = support.SentencePieceProcessor(model_proto=proto)
    texts = ["".join(rng.choices("ab ", [9, 9, n % 2], k=80)) for n in range(30)]
    encoded_df = pieces.encode(
        make_docs(enumerate(texts)), PieceModel(proto), chunk_chars=11
    )
    for (_, ids), text in zip(
        collect_rows(encoded_df, "doc_id", "ids"), texts, strict=True
    ):
        expected_ids = tokenizer.encode(text)
        assert tokenizer.decode(ids) == tokenizer.decode(expected_ids)
        assert sum(tokenizer.get_score(ids)) == pytest.approx(
            sum(tokenizer.get_score(expected_ids))
        )


def test_encode_decode_round_trip(spark, make_docs, piece_model):
    validated_df = pieces.encode_and_validate(
        make_docs([*EDGE_CASE_ROWS, (1, "a▁b")]), piece_model
    )
    expected = [(1, False), *((doc_id, True) for doc_id, _ in EDGE_CASE_ROWS)]
    assert collect_rows(validated_df, "doc_id", "round_trip") == sort_rows(expected)
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert collect_rows(null_ids_df.select(pieces.decode("ids", piece_model))) == [
        (None,)
    ]
