"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    split_on_whitespace,
)
from tests.support import sort_rows, collect_rows
from tillwatch.llm import line_dedup
from tillwatch.llm.line_dedup import remove_repeated_lines, repeated_lines
from tillwatch.llm.set_joins import join_prefixes, semi_join_prefixes


def brute_force_line_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    min_jaccard = Fraction(str(threshold))
    seen = []
    result = []
    for doc_id, text in sorted(rows):
        kept_lines, removed_line_nos = [], []
        for line_no, line in enumerate(text.split("\n")):
            words = set(split_on_whitespace(line.lower()))
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            is_duplicate = any(
                overlap and Fraction(overlap, total_size - overlap) >= min_jaccard
                for overlap, total_size in overlaps
            )
            (
                removed_line_nos.append(line_no)
                if is_duplicate
                else kept_lines.append(line)
            )
            seen.append(words)
        result.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len("\n".join(kept_lines)),
                removed_line_nos,
            )
        )
    return result


@pytest.mark.parametrize("threshold", [0.8, 0.55])
def test_similarity_join_matches_brute_force(make_docs, threshold):
    rng = random.Random(1)
    base_lines = [
        generate_text(n, n, vocabulary=10 * n)
        for n in (1, 2, 4, 5, 9, 10, 11, 30, 50, 68, 400)
    ]

    def random_variant() -> str:
        words = rng.choice(base_lines).split()
        for _ in range(rng.randint(0, 2 + len(words) // 4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], [f"É{rng.randrange(30)}"]]
            )
        return rng.choice([" ", "  ", "\t"]).join(words)

    rows = [(-n, "\n".join(random_variant() for _ in range(8))) for n in range(1, 70)]
    rows += support.load_sample_rows()[:40]
    result = remove_repeated_lines(make_docs(rows), threshold, report="numbers")
    assert collect_rows(
        result, "doc_id", "text", "n_chars", "numbers"
    ) == brute_force_line_dedup(rows, threshold)


def test_handles_edge_case_rows_and_threshold_boundary(make_docs):
    cases = [
        (1, "a b c d\n\nA B C D e\na b c d e f\n\na b c x", "a b c d\n\n\na b c x"),
        (2, "ONE\r", ""),
        (950, replace_words(generate_text(904, 30_000), *range(0, 30_000, 100)), ""),
    ]
    docs = make_docs(EDGE_CASE_ROWS + [case[:2] for case in cases] * 2)
    result = remove_repeated_lines(docs).cache()
    assert collect_rows(result, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS + [case[::2] for case in cases] * 2
    )
    support.assert_extra_columns_preserved(result.unpersist(), docs)


def test_handles_empty_input_without_python_udfs_or_cross_joins(make_docs, all_plans):
    plans = all_plans(remove_repeated_lines, make_docs([]))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
    # The word frequency lookup table must be accessed in place, not projected into every row.
    assert not re.search(r"Subquery[^\n]*\] AS levels", plans)


def test_templated_lines_avoid_all_pairs_comparison(spark):
    """Every line has a template word in its prefix, so a naive join would yield 10 ** 10 pairs."""
    text = F.concat(F.lit(generate_text(1, 10)), F.expr("' a' || id || ' b' || id"))
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert repeated_lines(docs).isEmpty()


def test_word_counting_and_ordering_share_one_scan(spark, make_docs):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_reads(text: str) -> str:
        read_count.add(1)
        return text

    docs = make_docs([(1, "a b c d e"), (2, "x y\na b c d e f")])
    docs = docs.withColumn("text", count_reads.asNondeterministic()("text"))
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert collect_rows(repeated_lines(docs), "line_no") == [(1,)]
    # Each text is read once to compute hashes and once to verify candidates.
    assert read_count.value == 2 * 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_duplicate_lines_are_tokenized_once(spark, make_docs, monkeypatch):
    split_count = spark.sparkContext.accumulator(0)

    @F.udf("array<string>", useArrow=False)
    def count_splits(words: list[str]) -> list[str]:
        split_count.add(1)
        return words

    original_split = line_dedup._words
    monkeypatch.setattr(
        line_dedup, "_words", lambda line: count_splits(original_split(line))
    )
    docs = make_docs([(n, f"own{n}\none footer for all") for n in range(20)])
    assert collect_rows(repeated_lines(docs), "line_no") == [(1,)] * 19
    assert split_count.value == 20 + 1


def test_keeps_first_occurrence_of_each_word_set(make_docs, spread_out):
    rng = random.Random(3)

    def random_variant() -> str:
        words = generate_text(rng.randrange(12), 3).split() * rng.randint(1, 2)
        rng.shuffle(words)
        return rng.choice([str.lower, str.upper])(" ".join(words))

    rows = [
        (n, "\n \n".join(random_variant() for _ in range(6)))
        for n in rng.sample(range(200), 60)
    ]
    result = remove_repeated_lines(make_docs(rows), report="numbers")
    assert collect_rows(
        result, "doc_id", "text", "n_chars", "numbers"
    ) == brute_force_line_dedup(rows, 0.8)


def test_semi_join_keeps_both_sides_of_each_pair(spark):
    rng = random.Random(2)
    sizes = [rng.randint(20, 30) for _ in range(400)]
    rows = [
        (n, s, s - rng.randint(0, s // 5), rng.randrange(150))
        for n, s in enumerate(sizes)
    ]
    prefix_df = spark.createDataFrame(
        rows, "line long, size long, rest long, token int"
    )
    join_condition = F.expr("a.token = b.token AND a.line <> b.line")
    matched_rows = collect_rows(
        join_prefixes(prefix_df, prefix_df, join_condition, 0.8)
        .select("a.*")
        .distinct()
    )
    assert 0 < len(matched_rows) < len(rows)
    assert (
        collect_rows(semi_join_prefixes(prefix_df, join_condition, 0.8).distinct())
        == matched_rows
    )
