"""Tests for training shards: valid permutation, lossless round trip and deterministic output."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS
from tillwatch.llm import training_order
from tillwatch.llm.training_order import permute, read_sequences, write_training_shards


@pytest.mark.parametrize("n", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permute_is_bijective(n):
    assert sorted(permute(np.arange(n), n, key=-5)) == list(range(n))


def test_permutation_is_pseudorandom_and_depends_on_key():
    indices = np.arange(10_000)
    order_a, order_b = (permute(indices, len(indices), key) for key in (1, 2))
    assert (
        abs(
            np.corrcoef([indices, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert len(set(permute(indices, 10**15, 1) // 10**14)) == 10


def test_shards_round_trip_and_are_deterministic(
    make_docs, piece_model, tmp_path, monkeypatch
):
    monkeypatch.setattr(training_order, "DOCUMENTS_PER_BLOCK", 10)
    rows = EDGE_CASE_ROWS + support.load_sample_rows()[:30]
    tokenizer = support.load_reference_tokenizer()
    shard_options = dict(key=7, sequence_length=128, sequences_per_shard=100)
    docs = make_docs(rows)
    out_dir = tmp_path / "run 1"
    index = sorted(
        write_training_shards(
            docs, piece_model, str(out_dir), **shard_options
        ).collect()
    )
    sequences = list(read_sequences(out_dir.as_uri()))
    shards = [path.read_bytes() for path in sorted(out_dir.glob("*.bin"))]

    assert [row.slot for row in index] == list(range(len(sequences)))
    assert {len(shard) for shard in shards[:-1]} == {100 * 128 * 2}
    for row, sequence in zip(index, sequences):
        assert shards[row.shard][row.byte_offset :][:256] == sequence.tobytes()
        assert (
            row.crc32 == zlib.crc32(sequence) and (sequence[row.n_tokens :] == 2).all()
        )
    assert np.array_equal(list(read_sequences(out_dir.as_uri(), 250)), sequences[250:])

    unshuffled_index = sorted(index, key=lambda row: row.sequence)
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    )
    documents = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.eos_id()) + 1
    )[:-1]
    assert Counter(tokenizer.decode(ids.tolist()) for ids in documents) == Counter(
        text for _, text in rows if text
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, text in rows if text
    }

    write_training_shards(
        docs.repartition(5), piece_model, f"{tmp_path}/again", **shard_options
    )
    assert [
        path.read_bytes() for path in sorted(tmp_path.glob("again/*.bin"))
    ] == shards


def test_handles_empty_input_and_rejects_existing_output(
    make_docs, piece_model, tmp_path
):
    assert write_training_shards(make_docs([]), piece_model, str(tmp_path)).isEmpty()
    assert not list(read_sequences(tmp_path.as_uri()))
    with pytest.raises(FileExistsError):
        write_training_shards(make_docs([]), piece_model, str(tmp_path))
