"""Detect licence notices in text, including reworded, rewrapped or reordered ones.

Texts are split into overlapping word blocks, and an exact set-similarity join finds every block
that contains enough of a template's words. With words sorted by block frequency across the corpus,
a matching block must contain one of the template's rarest words (prefix filter), enough template
words overall (length filter), and enough of them from that word onward (positional filter). The
text itself is never shuffled.

Only built-in Spark expressions are used.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import create_literal_df, materialize, text_or_empty
from tillwatch.llm.license_notices import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)

CONTAINMENT_THRESHOLD = 0.9
# Words between block starts. Blocks are twice as long, so any passage of this length fits in one.
BLOCK_STRIDE = 48
# Templates are broadcast and their word frequencies are collected to the driver, so cap their size.
MAX_TEMPLATE_WORDS = 100_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
    stride: int = BLOCK_STRIDE,
) -> DataFrame:
    """Return `doc_id`, `n_words`, and the `phrases` and `matches` arrays for each row of `docs`.

    Each phrase has a start offset (`word`) and a `label`. Each match has its block's start offset
    (`word`), a `label`, the `template` index, and `containment`, the fraction of the template's
    distinct words found in the block. Offsets are zero-based word indices. Words are runs of
    digits, letters and non-ASCII characters, with A-Z lower-cased.

    Null and empty texts yield zero words and empty arrays, and long texts are scanned in full. Null
    ids and duplicate rows get no special handling, empty input gives empty output, and other
    columns are ignored.
    """
    word_sets = [set(split_words(template.text)) for template in templates]
    template_sizes = [len(split_words(template.text)) for template in templates]
    if not 0 < threshold <= 1 or not all(0 < size <= stride for size in template_sizes):
        raise ValueError(
            f"Templates need 1 to {stride} words, and the threshold a share above 0."
        )
    if sum(template_sizes) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time."
        )
    vocabulary = sorted(
        set().union(*word_sets, *(template.unless for template in templates))
    )

    tokenized = materialize(_tokenize_documents(docs, vocabulary, phrases, stride))
    blocks = tokenized.select("row", F.posexplode("blocks").alias("block", "words"))
    block_counts = dict(
        blocks.select(F.explode("words")).groupBy("col").count().collect()
    )
    word_order = sorted(vocabulary, key=lambda word: block_counts.get(word, 0))
    matches = (
        _join_blocks_to_templates(
            blocks,
            _build_template_prefixes(templates, word_order, threshold),
            word_order,
        )
        .withColumn("word", F.col("block").cast("bigint") * stride)
        .groupBy("row")
        .agg(
            F.collect_list(F.struct("word", "label", "template", "containment")).alias(
                "matches"
            )
        )
    )
    return tokenized.join(matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "phrases",
        "sort_array(coalesce(matches, array())) AS matches",
    )


def split_words(text: str) -> list[str]:
    """Tokenize a template or phrase using the same rules as for document text."""
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _tokenize_documents(
    docs: DataFrame, vocabulary: list[str], phrases: Mapping[str, str], stride: int
) -> DataFrame:
    """Extract phrase matches and word blocks in a single pass. Blocks keep only vocabulary words.

    Words are accessed by index because `slice` inside a lambda copies the whole array on each call.
    """
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.col("words")

    def build_block(start: Column) -> Column:
        indices = F.sequence(start, start + 2 * stride - 1)
        vocab_indices = F.filter(indices, lambda i: F.get(words, i).isin(vocabulary))
        return F.array_distinct(F.transform(vocab_indices, lambda i: words[i]))

    def find_phrase(phrase: str, label: str) -> Column:
        phrase_words = split_words(phrase)
        match_starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: reduce(
                and_,
                (F.get(words, i + n) == word for n, word in enumerate(phrase_words)),
            ),
        )
        matches = F.transform(
            match_starts, lambda i: F.struct(i.cast("bigint"), F.lit(label))
        )
        has_all_words = F.forall(
            F.lit(phrase_words), lambda word: F.array_contains(words, word)
        )
        return F.when(has_all_words, matches).otherwise(F.array())

    block_starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - stride - 1, F.lit(0)), F.lit(stride)
    )
    phrase_matches = F.flatten(
        F.array(F.array(), *(find_phrase(*item) for item in phrases.items()))
    )
    tokenized = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("bigint").alias("n_words"),
        F.sort_array(
            phrase_matches.cast("array<struct<word: bigint, label: string>>")
        ).alias("phrases"),
        F.transform(block_starts, build_block).alias("blocks"),
    )


def _build_template_prefixes(
    templates: Sequence[LicenseTemplate], word_order: list[str], threshold: float
) -> list[dict]:
    """Build a record per template with its sorted words, minimum overlap (`needed`) and `prefix`."""
    word_ranks = {word: rank for rank, word in enumerate(word_order)}
    records = []
    for template_index, template in enumerate(templates):
        words = sorted(set(split_words(template.text)), key=word_ranks.get)
        min_overlap = math.ceil(
            Fraction(threshold).limit_denominator(10_000) * len(words)
        )
        records.append(
            {
                "template": template_index,
                "label": template.label,
                "template_words": words,
                "unless": template.unless,
                "needed": min_overlap,
                "prefix": words[: len(words) - min_overlap + 1],
            }
        )
    return records


def _join_blocks_to_templates(
    blocks: DataFrame, template_records: list[dict], word_order: list[str]
) -> DataFrame:
    """Join blocks to the templates they contain, emitting each pair once at its rarest shared word."""
    schema = (
        "template: int, label: string, template_words: array<string>, unless: array<string>, "
        "needed: int, prefix: array<string>"
    )
    prefix_index = create_literal_df(
        blocks.sparkSession, template_records, schema
    ).withColumn("prefix", F.explode("prefix"))
    prefix_words = sorted(
        {word for record in template_records for word in record["prefix"]}
    )
    join_condition = (
        "token = prefix AND size(words) >= needed AND size(words) - position >= needed"
    )
    return (
        blocks.filter(F.exists("words", lambda word: word.isin(prefix_words)))
        .withColumn(
            "words", F.array_intersect(F.lit(word_order).cast("array<string>"), "words")
        )
        .select("*", F.posexplode("words").alias("position", "token"))
        .join(F.broadcast(prefix_index), F.expr(join_condition))
        .withColumn("common", F.array_intersect("template_words", "words"))
        .filter("get(common, 0) = token AND size(common) >= needed")
        .filter("NOT arrays_overlap(words, unless)")
        .withColumn("containment", F.size("common") / F.size("template_words"))
    )
