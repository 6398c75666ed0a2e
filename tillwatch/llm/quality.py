"""Document quality rules, recorded as a failure bitmask.

Texts are scanned once. The metrics table stores each document's metrics and one bit per failed
rule, so changing the policy or ablating a rule only needs bitwise operations on one bigint column.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    ALPHANUMERIC_TABLE,
    Words,
    to_struct_array,
    make_byte_table,
    combine,
    hash_spans,
    make_text_udf,
)
from tillwatch.llm.corpus import unique_column_name, materialize

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_dup_line_words",
    "n_letter_words",
    "n_capitals",
    "n_insults",
)

# Failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * n_dup_line_words > 30 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "abusive": "n_insults >= 2 AND 200 * n_insults >= n_words",
}

# Common English insults. A single match is weak evidence, so the rule uses a density threshold.
ABUSIVE_WORDS = tuple("""
    asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers
    moron morons pathetic scum scumbag stupid trash worthless
    """.split())

_WORD_CHAR_TABLE = make_byte_table(
    lambda byte: not byte.isspace() and byte[0] & 0xC0 != 0x80
)
_SYMBOL_TABLE = make_byte_table(lambda byte: byte in b"#*$%&|<>")
_LETTER_TABLE = make_byte_table(lambda byte: byte.isalpha() or not byte.isascii())
_UPPERCASE_TABLE = make_byte_table(bytes.isupper)


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any `fatal` rule or more than `tolerated` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_minor = F.bit_count(failed_bits.bitwiseAND(mask_of(self.minor)))
        return (failed_bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


# Never modify a policy version once it has been used to filter a corpus.
BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repetitive"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy", "few_letters", "shouting", "abusive"),
    minor=("repeated_lines", "odd_word_length"),
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, CURRENT_POLICY)}


def build_metrics_table(
    docs: DataFrame, path: str | None = None, insults: Sequence[str] = ABUSIVE_WORDS
) -> DataFrame:
    """Materialize and return `doc_id`, the `METRIC_COLUMNS` and `failed_bits` for each input row.

    Words are delimited by ASCII whitespace, and lines without words are ignored. `n_dup_lines`
    counts lines that duplicate an earlier line of the same text. `n_repeat_words` counts words
    covered by a trigram that occurs more than once in the text.

    A null text is treated as empty: its metrics are 0 and it fails `too_short`. Long texts are
    never truncated. Null ids and duplicate rows are preserved, empty input gives empty output,
    and other columns are ignored.
    """
    metrics_df = docs.select("doc_id", _metrics_column(insults).alias("measured"))
    failed_bits = _build_failure_bitmask("measured")
    return materialize(
        metrics_df.select("doc_id", "measured.*", failed_bits.alias("failed_bits")),
        path,
    )


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass `policy`, with all columns and without a shuffle."""
    metrics_col = unique_column_name(docs, "measured")
    metrics_df = docs.withColumn(metrics_col, _metrics_column(insults))
    return metrics_df.where(policy.keeps(_build_failure_bitmask(metrics_col))).drop(
        metrics_col
    )


def compute_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute the impact of each `rule` under `policy`, using only the metrics table.

    `n_failed` counts the documents that fail the rule. `n_regained` and `words_regained` count the
    documents and words that would be recovered by removing it. `always_with` and `ever_with` are
    the bitwise AND and OR of the failing documents' bitmasks. Empty input gives empty output.
    """
    bitmask_counts = metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_masks = F.map_from_arrays(
        F.lit(list(RULES)), F.lit([mask_of([rule]) for rule in RULES])
    )
    failed_bits = F.col("failed_bits")
    mask = F.col("mask")
    fails_rule = failed_bits.bitwiseAND(mask) != 0
    is_recovered = (
        fails_rule
        & ~policy.keeps(failed_bits)
        & policy.keeps(failed_bits.bitwiseXOR(mask))
    )
    return (
        bitmask_counts.select("*", F.explode(rule_masks).alias("rule", "mask"))
        .groupBy("rule", "mask")
        .agg(
            F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_recovered, F.col("n_docs")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_recovered, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(fails_rule, failed_bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, failed_bits)).alias("ever_with"),
        )
    )


def _build_failure_bitmask(metrics_col: str) -> Column:
    """Evaluate every rule against the struct column `metrics_col` and return the bitmask."""

    def evaluate_rule(rule: str) -> Column:
        terms = (
            f"{metrics_col}.{x}" if x in METRIC_COLUMNS else x
            for x in RULES[rule].split()
        )
        return F.expr(" ".join(terms)).cast("bigint") * mask_of([rule])

    return reduce(lambda acc, bit: acc.bitwiseOR(bit), map(evaluate_rule, RULES))


def _metrics_column(insults: Sequence[str]) -> Column:
    insult_hashes = Words.of(
        pa.array([" ".join(insults).lower()]), ALPHANUMERIC_TABLE
    ).hashes()
    schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    return make_text_udf(partial(_compute_text_metrics, insults=insult_hashes), schema)(
        "text"
    )


def _compute_text_metrics(texts: pa.Array, insults: np.ndarray) -> pa.StructArray:
    words = Words.of(texts)
    word_text_idx = words.owners()

    def byte_mask(byte_table: bytes) -> np.ndarray:
        return np.frombuffer(words.data.translate(byte_table), bool)

    def count_bytes(byte_table: bytes) -> np.ndarray:
        return np.add.reduceat(
            byte_mask(byte_table), words.text_bounds[:-1], dtype=np.int64
        )

    def count_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    line_text_idx, words_per_line, is_duplicate = _compute_line_stats(words)
    normalized_words = Words.of(pc.ascii_lower(texts), ALPHANUMERIC_TABLE)
    return to_struct_array(
        n_words=words.counts,
        word_chars=count_bytes(_WORD_CHAR_TABLE),
        n_symbols=count_bytes(_SYMBOL_TABLE),
        n_dup_lines=count_per_text(line_text_idx[is_duplicate]),
        n_repeat_words=count_per_text(
            word_text_idx[_repeated_trigram_mask(words.hashes(), word_text_idx)]
        ),
        n_lines=count_per_text(line_text_idx),
        n_dup_line_words=count_per_text(
            line_text_idx[is_duplicate], words_per_line[is_duplicate]
        ),
        n_letter_words=count_per_text(
            word_text_idx[
                np.logical_or.reduceat(byte_mask(_LETTER_TABLE), words.starts)
            ]
        ),
        n_capitals=count_bytes(_UPPERCASE_TABLE),
        n_insults=count_per_text(
            normalized_words.owners()[np.isin(normalized_words.hashes(), insults)]
        ),
    )


def _compute_line_stats(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word count and duplicate flag of each non-blank line."""
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    n_words = np.diff(np.searchsorted(words.starts, ends), prepend=0)
    starts = starts[n_words > 0]
    ends = ends[n_words > 0]
    n_words = n_words[n_words > 0]
    text_idx = np.searchsorted(words.text_bounds, starts, side="right") - 1
    keys = combine(hash_spans(words.data, starts, ends), text_idx)
    return text_idx, n_words, pd.Index(keys).duplicated()


def _repeated_trigram_mask(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    keys = reduce(
        combine,
        (hashes[starts], hashes[starts + 1], hashes[starts + 2], text_idx[starts]),
    )
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts[pd.Index(keys).duplicated(keep=False), None] + np.arange(3)] = (
        True
    )
    return is_repeated
