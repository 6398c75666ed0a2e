"""Remove near-duplicates of earlier lines using an exact set-similarity join.

Each line is treated as a set of lower-cased words. When all sets are sorted in one global order,
rarest word first, similar sets share a word in their short prefixes (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). Identical lines are deduplicated
before tokenization, and only prefixes are joined. The length filter, the positional filter and a
parity bitmap (Sandes, Teodoro and Melo, "Bitmap filter", 2020) prune nearly all candidate pairs
within the join, and the remaining pairs are verified against the full sets.

Only built-in Spark expressions are used.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import (
    cached_on_disk,
    document_key,
    setting,
    unique_column_name,
    materialize,
    materialize_with_cleanup,
)
from tillwatch.llm.set_joins import (
    to_integer_ratio,
    passes_positional_filter,
    join_prefixes,
    semi_join_prefixes,
    meets_threshold,
)
from tillwatch.operators.groups import join_summary

JACCARD_THRESHOLD = 0.8

# Number of hash slots for counting words. This fixes the rarity table sent to every task at 4 MB
# regardless of corpus size. Collisions are safe because any word order gives the same result.
RARITY_SLOTS = 2**20
_SLOT_BITS = RARITY_SLOTS.bit_length() - 1
_SLOTS_PER_PAGE = 2**14
# Spark's fast aggregation hash map holds 2 ** 16 keys by default.
_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# Spark uses a shuffled hash join, avoiding both sorts, when one side's partitions and the session's
# advisory partition size are within this limit.
_HASH_JOIN_SETTING = ("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "16m")

_OTHER_WHITESPACE = "\t\v\f\r"
_LOCATION_COLUMNS = ("doc_id", "doc_key", "line_no")
_SUMMARY_COLUMNS = ("size", "bits", "half_bits")


def remove_repeated_lines(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD, report: str | None = None
) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on "\\n" and ordered by `doc_id`, then by line number. The earlier line may be in
    the same text, and may itself be removed. `n_chars` is recomputed if present. If given, `report`
    names an output column for the zero-based numbers of the removed lines.

    All rows and other columns are preserved. Null texts, empty texts and lines without words are
    unchanged, and lines of any length are compared in full. Null ids sort first, texts with the
    same id are ordered by hash, and rows with the same id and text get the same result.
    """
    removal_col = unique_column_name(docs, "removal")
    removals = (
        repeated_lines(docs, threshold)
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))
        .select(F.struct("doc_key", "line_nos").alias(removal_col))
    )
    removed_line_nos = F.col(removal_col).line_nos
    joined = docs.join(removals, document_key() == F.col(removal_col).doc_key, "left")
    remaining_text = _apply_to_lines(
        lambda lines: _remove_lines(lines, removed_line_nos)
    )
    text = F.when(removed_line_nos.isNull(), F.col("text")).otherwise(remaining_text)
    cleaned = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
    if report:
        cleaned = cleaned.withColumn(report, F.coalesce(removed_line_nos, F.array()))
    return cleaned.drop(removal_col)


def repeated_lines(docs: DataFrame, threshold: float = JACCARD_THRESHOLD) -> DataFrame:
    """Return the `doc_key` and `line_no` of each line that `remove_repeated_lines` removes."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", document_key().alias("doc_key"), "text")
    with setting(spark, *_HASH_JOIN_SETTING):
        return materialize_with_cleanup(
            spark, lambda: _find_duplicate_lines(texts, threshold)
        )


def _find_duplicate_lines(texts: DataFrame, threshold: float) -> DataFrame:
    # Tokenizing and hashing is the most expensive step, so cache it for the next two.
    with cached_on_disk(_hash_lines(texts)) as hashed_lines:
        rarity_table = _build_rarity_table(hashed_lines).scalar()
        line_summaries = materialize(
            _summarise_lines(hashed_lines, rarity_table, threshold), plain=True
        )
    candidate_entries = materialize(
        _filter_prefix_entries(line_summaries, threshold), plain=True
    )
    candidate_lines = materialize(
        _find_candidate_lines(texts, line_summaries, candidate_entries), plain=True
    )
    first_occurrences = materialize(_get_first_occurrences(candidate_lines), plain=True)
    exact_duplicates = candidate_lines.join(
        first_occurrences, "place", "left_anti"
    ).select("place")
    near_duplicates = _find_near_duplicate_lines(
        first_occurrences.filter("is_live"), candidate_entries, threshold
    )
    return exact_duplicates.unionByName(near_duplicates).select(
        "place.doc_key", "place.line_no"
    )


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the lines of `text`, splitting only once however often they are referenced."""
    return F.transform(F.array(F.split("text", "\n")), func)[0]


def _remove_lines(lines: Column, removed_line_nos: Column) -> Column:
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
    )
    return F.array_join(
        F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )


def _words(text: Column) -> Column:
    """Split into lower-cased words on a single space for speed. Adjacent spaces yield ''."""
    has_other_whitespace = reduce(
        or_, (text.contains(char) for char in _OTHER_WHITESPACE)
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    )
    return F.split(F.lower(normalized.otherwise(text)), " ")


def _hash_word_set(line: Column) -> Column:
    hashes = F.array_distinct(F.transform(_words(line), lambda word: F.xxhash64(word)))
    return F.sort_array(F.array_remove(hashes, F.xxhash64(F.lit(""))))


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    )
    return lines.filter("content <> ''")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct line's `digest`, `has_copy` flag and the int `hashes` of its word set."""
    distinct_lines = _explode_lines(texts).groupBy("content").count()
    words = F.array_except(_words(F.col("content")), F.array(F.lit("")))
    return distinct_lines.select(
        F.xxhash64("content").alias("digest"),
        (F.col("count") > 1).alias("has_copy"),
        F.transform(words, lambda word: F.hash(word)).alias("hashes"),
    )


def _slot_index(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 32 - _SLOT_BITS)


def _build_rarity_table(hashed_lines: DataFrame) -> DataFrame:
    """Materialize a single row with one XOR mask per slot, for converting word hashes to tokens.

    The mask replaces a hash's top six bits with a level that increases with the slot's word count
    across all sets. Each count is incremented by one so that empty slots also get an entry.
    """
    spark = hashed_lines.sparkSession
    word_hashes = hashed_lines.select(F.explode("hashes").alias("hash"))
    slots = word_hashes.select(_slot_index(F.col("hash")).alias("slot"))
    level_sql = "int(least(1.5 * log2(count), 63)) - 32"
    sorted_masks_sql = "sort_array(collect_list(shiftleft(slot, 6) | mask))"
    rarity_table = (
        slots.union(spark.range(RARITY_SLOTS).selectExpr("int(id)"))
        .groupBy("slot")
        .count()
        .withColumn(
            "mask", F.expr(f"(({level_sql}) ^ shiftright(slot, {_SLOT_BITS - 6})) & 63")
        )
        .groupBy(F.expr(f"slot div {_SLOTS_PER_PAGE} AS page"))
        .agg(
            F.expr(
                f"transform({sorted_masks_sql}, entry -> shiftleft(entry, 26)) AS levels"
            )
        )
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(page, levels))).levels) AS levels"
            )
        )
    )
    with setting(spark, _FAST_MAP_BITS_CONF, str(_SLOT_BITS)):
        return materialize(rarity_table)


def _summarise_lines(
    hashed_lines: DataFrame, rarity_table: Column, threshold: float
) -> DataFrame:
    """Compute the `digest`, set size, parity bitmaps and prefix of each line that has words.

    A token is a word's rarity level followed by a short hash. Token collisions add candidate pairs
    but never lose a match. Spark interprets lambdas without codegen, so they are kept minimal.
    """

    def to_token(word_hash: Column) -> Column:
        return F.coalesce(
            F.get("levels", _slot_index(word_hash)).bitwiseXOR(word_hash), F.lit(0)
        )

    def parity_bitmap(hashes_sql: str) -> Column:
        return F.expr(
            f"aggregate({hashes_sql}, 0L, (bits, hash) -> bits ^ shiftleft(1L, hash))"
        )

    size = F.size("hashes").cast("bigint")
    numerator, denominator = to_integer_ratio(threshold)
    max_unmatched = F.floor(size * (denominator - numerator) / denominator)
    return (
        hashed_lines.filter(size > 0)
        # A lambda cannot reference a subquery, but the optimizer inlines a column that is used once.
        .withColumn("levels", rarity_table)
        .withColumn("tokens", F.sort_array(F.transform("hashes", to_token)))
        .select(
            "digest",
            "has_copy",
            size.alias("size"),
            parity_bitmap("hashes").alias("bits"),
            # Long lines would saturate 64 bits, so they get a second bitmap over half their words.
            F.when(size > 64, parity_bitmap("filter(hashes, hash -> hash < 0)")).alias(
                "half_bits"
            ),
            F.slice("tokens", 1, max_unmatched.cast("int") + 1).alias("prefix"),
        )
    )


def _passes_candidate_filters(threshold: float) -> Column:
    """Check that prefix entries `a` and `b` share a token and pass the bitmap and length filters."""
    half_xor_sql = "coalesce(a.half_bits ^ b.half_bits, 0L)"
    hamming_distance_sql = (
        f"bit_count({half_xor_sql}) + bit_count(a.bits ^ b.bits ^ {half_xor_sql})"
    )
    return (
        F.expr("a.token = b.token")
        & meets_threshold(
            threshold, f"shiftright(a.size + b.size - ({hamming_distance_sql}), 1)"
        )
        & meets_threshold(threshold, "least(a.size, b.size)")
    )


def _filter_prefix_entries(line_summaries: DataFrame, threshold: float) -> DataFrame:
    """Return the prefix entries that pass the filters against an entry of another line.

    The semi-join stops at the first match. Each entry is shuffled only once, provided that the
    columns of `line_summaries` are in the order used here.
    """
    entries = line_summaries.select(
        "digest", *_SUMMARY_COLUMNS, F.posexplode("prefix").alias("position", "token")
    )
    entries = entries.selectExpr(
        "digest", *_SUMMARY_COLUMNS, "size - position AS rest", "token"
    )
    join_condition = _passes_candidate_filters(threshold) & F.expr(
        "a.digest <> b.digest"
    )
    return semi_join_prefixes(entries, join_condition, threshold)


def _find_candidate_lines(
    texts: DataFrame, line_summaries: DataFrame, candidate_entries: DataFrame
) -> DataFrame:
    """Return every location (`place`) of lines with an exact duplicate or a candidate prefix entry.

    Only lines with a candidate entry (`is_live`) keep their `content`. Rereading the texts is
    cheaper than storing the locations and full word sets of all lines.
    """
    candidate_digests = (
        line_summaries.filter("has_copy")
        .selectExpr("digest", "false AS is_live")
        .union(candidate_entries.selectExpr("digest", "true"))
        .groupBy("digest")
        .agg(F.max("is_live").alias("is_live"))
    )
    lines = _explode_lines(texts).withColumn("digest", F.xxhash64("content"))
    return join_summary(lines, candidate_digests, ["digest"]).select(
        F.struct(*_LOCATION_COLUMNS).alias("place"),
        "digest",
        F.hash("content").alias("second_digest"),
        "is_live",
        F.when(F.col("is_live"), F.col("content")).alias("content"),
    )


def _get_first_occurrences(candidate_lines: DataFrame) -> DataFrame:
    """Return each distinct line's first location (`place`), with a `line` id in location order."""
    return (
        candidate_lines.groupBy("digest", "second_digest", "is_live", "content")
        .agg(F.min("place").alias("place"))
        .orderBy(*(f"place.{name}" for name in _LOCATION_COLUMNS))
        .withColumn("line", F.monotonically_increasing_id())
    )


def _get_distinct_word_sets(first_occurrences: DataFrame) -> DataFrame:
    """Deduplicate lines by their full word set, keeping the earliest line for each set."""
    return (
        first_occurrences.groupBy(_hash_word_set(F.col("content")).alias("words"))
        .agg(F.min("line").alias("line"), F.min_by("digest", "line").alias("digest"))
        .withColumn("size", F.size("words").cast("bigint"))
    )


def _find_near_duplicate_lines(
    first_occurrences: DataFrame, candidate_entries: DataFrame, threshold: float
) -> DataFrame:
    """Return the location (`place`) of each first occurrence that is similar to an earlier one.

    One earlier match is enough, so the first pass compares lines only with the earliest line that
    has a shared token at each distance from the end of its set. This resolves a cluster of
    near-duplicates without generating all its pairs. The second pass compares the unresolved lines
    with all their candidates.
    """
    word_sets = materialize(_get_distinct_word_sets(first_occurrences), plain=True)
    entries = materialize(
        candidate_entries.join(word_sets.select("digest", "line"), "digest").drop(
            "digest"
        ),
        plain=True,
    )
    # Taking the minimum of a struct would force a sort-based aggregation.
    earliest_entries = entries.groupBy("token", "rest").agg(
        *(F.min_by(name, "line").alias(name) for name in ("line", *_SUMMARY_COLUMNS))
    )
    join_condition = _passes_candidate_filters(threshold) & F.expr("b.line < a.line")

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return (
            candidates.selectExpr("a.line AS later", "b.line AS earlier")
            .distinct()
            .join(word_sets.alias("b"), F.expr("earlier = b.line"))
            .join(word_sets.alias("a"), F.expr("later = a.line"))
            .filter(
                meets_threshold(threshold, "size(array_intersect(a.words, b.words))")
            )
            .select("a.line")
            .distinct()
        )

    # Each token has few earliest entries, so a single join is cheaper than handling entries late
    # in the prefix separately.
    first_pass_pairs = entries.alias("a").join(
        earliest_entries.alias("b"),
        join_condition & passes_positional_filter(threshold),
    )
    first_pass_matches = materialize(verify_candidates(first_pass_pairs))
    unresolved_entries = entries.join(first_pass_matches, "line", "left_anti")
    second_pass_matches = verify_candidates(
        join_prefixes(
            unresolved_entries, entries.hint("merge"), join_condition, threshold
        )
    )
    retained_lines = word_sets.select("line").join(
        first_pass_matches.union(second_pass_matches), "line", "left_anti"
    )
    return first_occurrences.join(retained_lines, "line", "left_anti").select("place")
