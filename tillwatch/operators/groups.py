"""Skew-tolerant group operations that avoid processing a whole group in one task.

A window partitioned by a key sends all rows of that key to one task. These operators use a map-side
partial aggregation instead and join the result back, so that Spark can split skewed partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.session import checkpoint, stage_table

# Target average number of rows per salted block on each side of `skew_join`.
BLOCK_ROWS = 256
# Hash buckets per task in `is_hot_key`, chosen to keep a typical bucket well below the threshold.
BUCKETS_PER_TASK = 8


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. An aggregate is already partitioned by its keys and would skip that shuffle in
    a plain equi-join; the null-safe comparison forces it.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skew_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted, null-safe inner join for keys that are skewed on both sides.

    AQE detects skew by input size, so a few thousand rows that produce millions of pairs stay in
    one task. This join salts each key's rows into blocks and distributes the block pairs across
    all tasks before expanding them. Reads both sides more than once.
    """

    def count_blocks(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias(f"_n{salt_col}")
        )

    block_counts = stage_table(
        join_summary(count_blocks(left, "_row"), count_blocks(right, "_column"), keys)
    )
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A string key has the same type on both sides. A cast in the join would add another shuffle.
    salted_key = F.to_json(
        F.array(*(F.col(name).cast("string") for name in [*keys, "_row", "_column"]))
    )

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            join_summary(df, block_counts, keys)
            .withColumn(
                salt_col, F.pmod(F.xxhash64(*df.columns), F.col(f"_n{salt_col}")) + 1
            )
            .withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(1), f"_n{other_salt_col}"))
            )
            .select(*df.columns, salted_key.alias("_tile"))
            .repartition(n_partitions, "_tile")
        )

    salted_right = salt_and_replicate(right, "_column", "_row").drop(*keys)
    return (
        salt_and_replicate(left, "_row", "_column")
        .hint("merge")
        .join(salted_right, "_tile")
        .drop("_tile")
    )


def range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition a checkpointed `df` by `keys`, keeping its number of partitions."""
    return df.repartitionByRange(_num_partitions(df), *keys)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys with more rows than half an average partition of `df`.

    `df` should be checkpointed. Rows are counted per hash bucket rather than per key, so the
    predicate also matches other keys in a hot bucket.
    """
    n_partitions = _num_partitions(df)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_partitions * BUCKETS_PER_TASK))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / n_partitions / 2
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return F.array_contains(F.lit(hot_buckets).cast("array<bigint>"), bucket)


def _num_partitions(df: DataFrame) -> int:
    return max(df.rdd.getNumPartitions(), 1)


def attach_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the group-level `aggregates` to each row. Reads `df` twice."""
    summary = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_summary(df, summary, keys)


def keep_matching(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `df` to `other` on null-safe `keys`, tolerating skew on either side."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` with no match in `other`; the complement of `keep_matching`."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_anti")


def filter_groups(df: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    """Keep all rows of the groups that meet the aggregate condition. Reads `df` twice.

    The matching keys are materialized first, so Spark can avoid shuffling the rows if they are few.
    """
    matching_keys = (
        df.groupBy(*keys).agg(having.alias("_kept")).filter("_kept").select(*keys)
    )
    return join_summary(df, stage_table(matching_keys), keys, "left_semi")


def count_by_table(
    tables: Mapping[str, DataFrame], keys: DataFrame, name: str
) -> DataFrame:
    """Count rows per key and table as `n_rows`, with the table name in column `name`.

    A value of `keys` that is missing from a table gets a count of 0.
    """
    zeros = keys.distinct().select(
        "*", F.explode(F.lit(list(tables))).alias(name), F.lit(0)
    )
    ones = [
        df.select(*keys.columns, F.lit(table), F.lit(1)) for table, df in tables.items()
    ]
    combined = reduce(DataFrame.union, ones, zeros).toDF(*keys.columns, name, "n_rows")
    return combined.groupBy(*keys.columns, name).agg(F.sum("n_rows").alias("n_rows"))


def has_multiple_values(column: ColumnOrName) -> Column:
    """Return an aggregate that tests for multiple non-null values without a distinct count."""
    return F.min(column) != F.max(column)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").drop("count")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys` when duplicates are rare, shuffling only the keys of unique rows."""
    duplicate_keys = checkpoint(find_duplicate_keys(df, keys))
    if duplicate_keys.isEmpty():
        return df
    deduplicated = join_summary(df, duplicate_keys, keys, "left_semi").dropDuplicates(
        list(keys)
    )
    return join_summary(df, duplicate_keys, keys, "left_anti").unionByName(deduplicated)


def find_duplicate_candidates(df: DataFrame, content: Sequence[str]) -> DataFrame:
    """Return rows that share a hash of `content`, shuffling only the hashes of the other rows.

    Duplicate hashes are materialized first. If they are few, the second read of `df` only filters.
    """
    hashed = df.withColumn("_digest", F.xxhash64(*content))
    duplicate_hashes = stage_table(find_duplicate_keys(hashed, ["_digest"]))
    return hashed.join(duplicate_hashes, "_digest", "left_semi").drop("_digest")


def find_duplicates(df: DataFrame, row_id: str, content: Sequence[str]) -> DataFrame:
    """Return rows that duplicate the `content` of a row with a lower `row_id`. Reads `df` twice.

    Adds the lowest such id as `original_<row_id>`, and `n_copies`, which includes the original.
    """
    candidates = checkpoint(find_duplicate_candidates(df, content))
    original_id_col = f"original_{row_id}"
    with_counts = attach_totals(
        candidates, content, **{original_id_col: F.min(row_id)}, n_copies=F.count("*")
    )
    return with_counts.filter(F.col(row_id) > F.col(original_id_col))


def nullify_duplicates(
    df: DataFrame,
    input_col: str,
    output_col: str,
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Copy the first occurrence of each `input_col` value to `output_col`, leaving null elsewhere.

    The first occurrence is determined within each group of `keys` by `order`, which must be
    unique. Duplicates need not be adjacent. Reads `df` twice.
    """
    sort_key = F.struct(
        *(as_column(order_col).alias(f"_{i}") for i, order_col in enumerate(order))
    )
    with_first_key = attach_totals(
        df,
        [*keys, input_col],
        _first_place=F.max(sort_key) if descending else F.min(sort_key),
    )
    value_if_first = F.when(sort_key == F.col("_first_place"), F.col(input_col))
    return with_first_key.withColumn(output_col, value_if_first).drop("_first_place")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `position`.

    Spark applies the limit before the shuffle, so each map task sends at most `k` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)
