"""Test spaced-seed matching against a brute-force comparison of document and benchmark windows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm import support
from tests.llm.support import EDGE_CASE_ROWS, replace_words, generate_text
from tests.support import sort_rows, collect_rows
from tillwatch.llm import decontamination
from tillwatch.llm.arrays import mix64
from tillwatch.llm.decontamination import (
    SeedFamily,
    detect_contamination,
    drop_contaminated,
)

BENCHMARK_ITEMS = [
    generate_text(1, 40),
    generate_text(2, 13),
    generate_text(3, 9),
    generate_text(4, 7),
    None,
    "",
    generate_text(1, 40),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        list(enumerate(BENCHMARK_ITEMS)), "item_id bigint, text string"
    ).coalesce(1)


def get_covered_positions(text: str) -> set[int]:
    words = re.findall("[a-z0-9]+", text.lower())
    covered = set()
    for item_words in (item.split() for item in BENCHMARK_ITEMS if item):
        width, max_mismatches = (13, 2) if len(item_words) >= 13 else (8, 0)
        for doc_start in range(len(words) - width + 1):
            for item_start in range(len(item_words) - width + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            words[doc_start : doc_start + width],
                            item_words[item_start:],
                        )
                    )
                    <= max_mismatches
                ):
                    covered.update(range(doc_start, doc_start + width))
    return covered


@pytest.mark.parametrize(
    "family", [SeedFamily(13, 2), SeedFamily(8, 0), SeedFamily(10, 3)]
)
def test_at_least_one_seed_matches_for_any_allowed_substitutions(family):
    word_hashes = mix64(np.arange(family.width))
    for positions in combinations(range(family.width), family.substitutions):
        mutated_hashes = np.where(
            np.isin(np.arange(family.width), positions), mix64(word_hashes), word_hashes
        )
        assert (family.seeds(word_hashes) == family.seeds(mutated_hashes)).any()


@pytest.mark.parametrize(
    "filter_bits", [22, 1], ids=["roomy filter", "overfull filter"]
)
def test_overlaps_match_brute_force(make_docs, benchmark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(1)

    def make_text_with_quote(seed: int) -> str:
        item = rng.choice(BENCHMARK_ITEMS[:4])
        quote = replace_words(
            item, *rng.sample(range(len(item.split())), rng.randint(0, 6))
        )
        quote = quote.upper().replace(" ", ",\n") if seed % 3 == 0 else quote
        return f"{generate_text(seed, rng.randint(0, 20))} {quote} {generate_text(-seed - 1, rng.randint(0, 3))}"

    texts = [make_text_with_quote(seed) for seed in range(10, 110)]
    # Matches must not span the boundary between adjacent documents.
    texts += [
        " ".join(half)
        for half in np.array_split(BENCHMARK_ITEMS[1].split(), 2)
        for _ in range(3)
    ]
    actual_rows = sorted(
        detect_contamination(make_docs(enumerate(texts)), benchmark).collect()
    )
    assert 20 < sum(row.contaminated for row in actual_rows) < 80
    for row, text in zip(actual_rows, texts, strict=True):
        covered = get_covered_positions(text)
        assert {pos for span in row.spans for pos in range(*span)} == covered
        assert (row.contaminated, row.n_overlap_words) == (bool(covered), len(covered))
        assert len(row.item_ids) == row.contaminated and set(row.item_ids) <= {0, 1, 2}


def test_handles_edge_case_rows_and_empty_benchmark(make_docs, benchmark):
    contaminated_rows = [
        (906, f"{generate_text(5, 30_000)} {BENCHMARK_ITEMS[1]}"),
        (None, BENCHMARK_ITEMS[2]),
        (None, BENCHMARK_ITEMS[2]),
    ]
    docs = make_docs(EDGE_CASE_ROWS + contaminated_rows)
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    support.assert_extra_columns_preserved(clean_df, docs)
    empty_benchmark_result = detect_contamination(docs, benchmark.limit(0)).drop(
        "doc_id"
    )
    assert [tuple(row) for row in empty_benchmark_result.collect()] == [
        (False, 0, [], None, [])
    ] * docs.count()
