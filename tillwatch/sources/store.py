"""Versioned table storage for a job's output folder, with atomic multi-table commits.

Overwriting in place would leave a partially written report after a failure, and would keep stale
rows in a partition that is now empty. Instead, each commit writes a new version ("edition") to new
folders and then adds a small index file that lists the current folders:

    <out_dir>/<table>/edition=3-9f2c41aa/part=<value>/*.parquet
    <out_dir>/_index/00000003.json

Nothing is deleted, so earlier editions remain as an audit trail of what was reported. Concurrent
writers to the same folder are not supported.
"""

import hashlib
import json
import uuid
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.session import new_scratch_path, run_concurrently
from tillwatch.sources.files import Files, escape_glob
from tillwatch.sources.sheets import OUTPUT_CSV_OPTIONS

# Prefix of micro-batch delivery IDs. Only the last batch can be replayed, so only its ID is kept.
STREAM_BATCH_PREFIX = "stream-batch-"
# The index lists every partition, so guard against partitioning by a high-cardinality column.
MAX_PARTITIONS = 100_000

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File systems limit name length, so longer partition values are replaced by their hash.
_MAX_PARTITION_VALUE_BYTES = 64


@dataclass(frozen=True)
class Table:
    """A table's storage layout: its SQL partition expression and sort order.

    Set `is_csv` to write CSV instead of Parquet, for use in spreadsheets.
    """

    name: str
    partition: str | None = None
    order: tuple[str, ...] = ()
    descending: bool = False
    is_csv: bool = False

    def sort(self, df: DataFrame, *leading_cols: str) -> DataFrame:
        """Sort by `leading_cols`, then by the table's sort order. No-op if it has no sort order."""
        sort_cols = [
            F.desc(name) if self.descending else F.asc(name) for name in self.order
        ]
        return df.orderBy(*leading_cols, *sort_cols) if sort_cols else df


def _build_partition_column(table: Table) -> Column:
    value = F.coalesce(F.expr(table.partition).cast("string"), F.lit(""))
    return F.when(F.octet_length(value) <= _MAX_PARTITION_VALUE_BYTES, value).otherwise(
        F.sha2(value, 256)
    )


def _get_format_options(is_csv: bool) -> dict:
    return {"format": "csv", **OUTPUT_CSV_OPTIONS} if is_csv else {"format": "parquet"}


def _encode_partition_value(value: object) -> str:
    encoded = str(value).encode()
    return (
        encoded.decode()
        if len(encoded) <= _MAX_PARTITION_VALUE_BYTES
        else hashlib.sha256(encoded).hexdigest()
    )


def get_partitions(table: Table, df: DataFrame) -> list[str] | None:
    """Return the partition values in `df`, or None (the whole table) if it is unpartitioned."""
    if table.partition is None:
        return None
    partition_rows = (
        df.select(_build_partition_column(table)).distinct().take(MAX_PARTITIONS + 1)
    )
    if len(partition_rows) > MAX_PARTITIONS:
        raise ValueError(
            f"{table.partition} has too many values to file {table.name} by it."
        )
    return [partition for (partition,) in partition_rows]


class TableStore:
    """Read and write the tables in `folder`, by default a new folder in shared scratch storage.

    A store sees a snapshot of the edition that was current when it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "output")).rstrip("/")
        self._files = Files(spark, self.folder)
        self._index = {"edition": 0, "tables": {}, "applied": []}
        if index_files := self._files.names(f"{self.folder}/_index", "*.json"):
            (index_json,) = self._files.first_lines(
                f"{self.folder}/_index/{index_files[-1]}", 1
            )
            self._index = json.loads(index_json)

    @property
    def edition(self) -> int:
        """The current version number, equal to the number of commits so far."""
        return self._index["edition"]

    def tables(self) -> list[Table]:
        """Return the committed tables."""
        return [
            Table(
                name,
                metadata["partition"],
                tuple(metadata["order"]),
                metadata["descending"],
                metadata.get("is_csv", False),
            )
            for name, metadata in self._index["tables"].items()
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the table's committed partition values."""
        return list(self._folders(table))

    def has_partition(self, table: Table, partition: object) -> bool:
        """Return whether the partition has been committed, even if it is empty."""
        return _encode_partition_value(partition) in self._folders(table)

    def has_applied(self, delivery: str) -> bool:
        """Return whether a write was committed with the idempotency key `delivery`."""
        return delivery in self._index["applied"]

    def read(
        self,
        table: Table,
        partitions: Iterable | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to the given `partitions`.

        If the table does not exist, return an empty DataFrame with the schema of `like`, or raise
        `FileNotFoundError` if `like` is not given.
        """
        metadata = self._index["tables"].get(table.name)
        if metadata is None:
            if like is None:
                raise FileNotFoundError(
                    f"There is no table {table.name} in {self.folder}."
                )
            return self._no_rows(like.schema)
        partition_values = (
            metadata["folders"]
            if partitions is None
            else set(map(_encode_partition_value, partitions))
        )
        paths = [
            escape_glob(f"{self.folder}/{folder}")
            for partition in sorted(partition_values)
            for folder in metadata["folders"].get(partition, [])
        ]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return self._no_rows(schema)
        return self.spark.read.load(
            paths, schema=schema, **_get_format_options(metadata.get("is_csv"))
        )

    def replace(
        self,
        table_dfs: Mapping[Table, DataFrame],
        partitions: Sequence | None = None,
        delivery: str | None = None,
        arranged: Container[Table] = (),
    ) -> None:
        """Overwrite whole tables, or only the given `partitions`, emptying any that get no rows.

        Tables in `arranged` skip rebalancing. Their rows must already be evenly distributed, with
        few table partitions per task.
        """
        cleared = {
            _encode_partition_value(partition): [] for partition in partitions or ()
        }
        folders = self._write_all(table_dfs, arranged)
        if partitions is not None:
            for table, new_folders in folders.items():
                if unexpected := new_folders.keys() - cleared.keys():
                    raise ValueError(
                        f"{table.name} got rows of other partitions: {sorted(unexpected)}"
                    )
                folders[table] = {**self._folders(table), **cleared, **new_folders}
        self._commit(table_dfs, folders, delivery)

    def append(
        self, table_dfs: Mapping[Table, DataFrame], delivery: str | None = None
    ) -> None:
        """Append rows to one or more tables in a single commit."""
        folders = {}
        for table, new_folders in self._write_all(table_dfs).items():
            existing = self._folders(table)
            folders[table] = {
                partition: existing.get(partition, []) + new_folders.get(partition, [])
                for partition in existing | new_folders
            }
        self._commit(table_dfs, folders, delivery)

    def upsert(
        self,
        table: Table,
        changes_df: DataFrame,
        keys: list[str],
        keep: Column | None = None,
    ) -> None:
        """Insert or update by `keys`, rewriting only the partitions present in `changes_df`.

        A change that does not satisfy `keep` deletes its key. The operation is idempotent.
        """
        affected_partitions = get_partitions(table, changes_df)
        unchanged_df = self.read(table, affected_partitions, like=changes_df).join(
            changes_df, keys, "left_anti"
        )
        upserts_df = changes_df if keep is None else changes_df.filter(keep)
        self.replace({table: upserts_df.unionByName(unchanged_df)}, affected_partitions)

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a whole table and read it back from storage."""
        self.replace({table: df})
        return self.read(table)

    def compact(self, table: Table) -> None:
        """Rewrite each partition that appends have split across folders into a single folder."""
        fragmented = [
            partition
            for partition, paths in self._folders(table).items()
            if len(paths) > 1
        ]
        if fragmented:
            self.replace({table: self.read(table, fragmented)}, fragmented)

    def superseded_folders(self) -> list[str]:
        """Return the edition folders that no current table references, for retention cleanup."""
        unused = []
        for name, metadata in self._index["tables"].items():
            used = {
                path.split("/")[1]
                for paths in metadata["folders"].values()
                for path in paths
            }
            editions = self._files.names(f"{self.folder}/{name}", "edition=*")
            unused += [
                f"{self.folder}/{name}/{edition}"
                for edition in editions
                if edition not in used
            ]
        return unused

    def _no_rows(self, schema: StructType) -> DataFrame:
        """Return an empty DataFrame that the optimizer can recognize and prune from a plan."""
        null_exprs = [
            f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
        ]
        return self.spark.range(1).selectExpr(*null_exprs).toDF(*schema.names).limit(0)

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._index["tables"].get(table.name, {}).get("folders", {})

    def _write_all(
        self, table_dfs: Mapping[Table, DataFrame], arranged: Container[Table] = ()
    ) -> dict[Table, dict[str, list[str]]]:
        writes = [
            partial(self._write, table, df, table in arranged)
            for table, df in table_dfs.items()
        ]
        return dict(zip(table_dfs, run_concurrently(self.spark, *writes)))

    def _write(
        self, table: Table, df: DataFrame, skip_rebalance: bool
    ) -> dict[str, list[str]]:
        """Write a new edition of one table and return its folders by partition value."""
        edition_dir = f"{table.name}/edition={self.edition + 1}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{edition_dir}"
        if table.partition is None:
            table.sort(df).write.save(path, **_get_format_options(table.is_csv))
            return {"": [edition_dir]}
        df = df.withColumn(_PARTITION_COLUMN, _build_partition_column(table))
        # Sorting and rebalancing both limit the folders per task and split up large partitions.
        if table.order:
            df = table.sort(df, _PARTITION_COLUMN)
        elif not skip_rebalance:
            df = df.hint("rebalance", _PARTITION_COLUMN)
        df.write.save(
            path, partitionBy=_PARTITION_COLUMN, **_get_format_options(table.is_csv)
        )
        folders = {}
        for name in self._files.names(path, f"{_PARTITION_COLUMN}=*"):
            partition = unquote(name.partition("=")[2])
            folders["" if partition == _DEFAULT_PARTITION else partition] = [
                f"{edition_dir}/{name}"
            ]
        return folders

    def _commit(
        self,
        table_dfs: Mapping[Table, DataFrame],
        folders: Mapping[Table, dict[str, list[str]]],
        delivery: str | None,
    ) -> None:
        updated_metadata = {
            table.name: dict(
                asdict(table), schema=df.schema.jsonValue(), folders=folders[table]
            )
            for table, df in table_dfs.items()
        }
        applied = self._index["applied"]
        if delivery and delivery.startswith(STREAM_BATCH_PREFIX):
            applied = [
                name for name in applied if not name.startswith(STREAM_BATCH_PREFIX)
            ]
        index = {
            "edition": self.edition + 1,
            "tables": self._index["tables"] | updated_metadata,
            "applied": applied + ([delivery] if delivery else []),
        }
        self._files.create(
            f"{self.folder}/_index/{index['edition']:08d}.json", json.dumps(index)
        )
        self._index = index
