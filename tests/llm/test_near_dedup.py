"""Test DartMinHash signatures, and near-duplicate clustering against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    split_on_whitespace,
)
from tests.support import sort_rows, reference_connected_components, collect_rows
from tillwatch.llm.darts import compute_minhash_signatures
from tillwatch.llm.near_dedup import (
    LshConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_counts = {}
    for doc_id, text in rows:
        words = split_on_whitespace(text.lower())
        shingle_counts[doc_id] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    edges = [
        (id_a, id_b)
        for (id_a, counts_a), (id_b, counts_b) in combinations(
            shingle_counts.items(), 2
        )
        if not counts_a.keys().isdisjoint(counts_b)
        if 5 * (counts_a & counts_b).total() >= 4 * (counts_a | counts_b).total()
    ]
    return sorted(reference_connected_components(shingle_counts, edges).items())


@pytest.mark.parametrize("scale", [0.05, 1, 30])
@pytest.mark.parametrize("n_elements", [2, 500])
def test_signature_collision_rate_approximates_weighted_jaccard(scale, n_elements):
    weights = scale * np.random.default_rng(1).uniform(0.2, 2, (2, n_elements))
    elements = np.tile(
        np.random.default_rng(2).integers(2**63, size=n_elements, dtype="u8"), 2
    )
    signature_a, signature_b = compute_minhash_signatures(
        elements, weights.ravel(), np.repeat([0, 1], n_elements), 4000
    )
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(jaccard, abs=0.03)


def test_pairs_at_threshold_share_a_band_across_batches():
    originals = [generate_text(seed, 94) for seed in range(500)]
    duplicates = [replace_words(text, 20, 60) for text in originals]
    original_bands = LshConfig().sketch(pa.array(originals)).field("bands").to_pylist()
    duplicate_bands = (
        LshConfig().sketch(pa.array(["", *duplicates])).field("bands").to_pylist()[1:]
    )
    assert all(set(a) & set(b) for a, b in zip(original_bands, duplicate_bands))


def test_clusters_match_brute_force(make_docs):
    rng, base = random.Random(2), generate_text(1, 94)
    texts = [
        base,
        replace_words(base, 20, 60),
        replace_words(base, 10, 40, 70, 93),
        replace_words(base, 20, 60, 80),
    ]
    texts += [
        replace_words(generate_text(2, 200), *rng.sample(range(200), rng.randint(1, 6)))
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, 20)}" for seed in range(10, 50)
    ]
    texts += ["ha " * 100, "ha " * 90, "ha " * 50, "Too short", "too  SHORT", "too"]
    rows = [*enumerate(texts, 1000), *support.load_sample_rows()]
    clusters_df = cluster_near_duplicates(make_docs(rows))
    assert collect_rows(clusters_df, "doc_id", "class_id") == brute_force_clusters(rows)
    assert clusters_df.filter("kept <> (doc_id = class_id)").isEmpty()


def test_finds_duplicate_pairs_dissimilar_to_first_doc_in_bucket(make_docs):
    """With `band_size=1`, all documents sharing the passage land in the same few LSH buckets."""
    texts = [
        f"{generate_text(3, 100)} {generate_text(n // 2 + 10, 40)} end{n}"
        for n in range(60)
    ]
    clusters_df = cluster_near_duplicates(
        make_docs(enumerate(texts)), LshConfig(n_bands=3, band_size=1)
    )
    assert collect_rows(clusters_df, "doc_id", "class_id") == [
        (n, n - n % 2) for n in range(60)
    ]


def test_keeps_one_row_per_cluster_for_edge_case_rows(make_docs):
    docs = make_docs(
        [
            *EDGE_CASE_ROWS,
            (None, "ONE"),
            (950, replace_words(generate_text(904, 30_000), 29_999)),
        ]
    )
    deduped_df = drop_near_duplicates(docs)
    dropped_rows = {(901, ""), EDGE_CASE_ROWS[2], (None, None)}
    assert collect_rows(deduped_df, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - dropped_rows
    )
    support.assert_extra_columns_preserved(deduped_df, docs)
