"""Tests for the table store and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, list_data_files, read_parquet_rows
from tillwatch import session
from tillwatch.plans.warehouse.jobs import compact_output
from tillwatch.sources.store import TableStore, Table

UNPARTITIONED_TABLE = Table("plain", order=("n",), descending=True)
PARTITIONED_TABLE = Table("by_key", partition="key")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, n int"
    ).coalesce(1)


def test_rows_are_written_in_sort_order(spark, frame, tmp_path, spread_out):
    TableStore(spark, tmp_path).replace(
        {UNPARTITIONED_TABLE: frame(*(("a", n * 7 % 50) for n in range(50)))}
    )
    written_rows = read_parquet_rows(list_data_files(tmp_path, "plain"))
    assert [row["n"] for row in written_rows] == list(reversed(range(50)))


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_empty_dataframe_overwrites_existing_rows(spark, frame, tmp_path, table):
    TableStore(spark, tmp_path).replace({table: frame(("a", 1))})
    stored_df = TableStore(spark, tmp_path).publish(table, frame())
    assert (stored_df.dtypes, stored_df.count()) == (
        [("key", "string"), ("n", "int")],
        0,
    )


def test_partition_values_can_be_arbitrary_strings(spark, frame, tmp_path):
    keys = [
        "",
        " ",
        "007",
        "a/b=c",
        "{x}*[1]",
        "%41",
        "January '24",
        "é" * 200,
        "A",
        "a",
    ]
    store = TableStore(spark, tmp_path / "out {1}")
    store.replace({PARTITIONED_TABLE: frame(*((key, 1) for key in keys))})
    store.replace(
        {PARTITIONED_TABLE: frame(*((key, 2) for key in keys[:-1]))},
        partitions=keys[:-1],
    )
    assert dict(store.read(PARTITIONED_TABLE).collect()) == dict.fromkeys(keys, 2) | {
        "a": 1
    }
    assert store.read(PARTITIONED_TABLE).count() == len(keys)


def test_partition_overwrite_allows_empty_input_and_rejects_other_partitions(
    spark, frame, tmp_path
):
    store = TableStore(spark, tmp_path)
    store.replace({PARTITIONED_TABLE: frame(("a", 1), ("b", 2))})
    store.replace({PARTITIONED_TABLE: frame()}, partitions=["a"])
    with pytest.raises(ValueError, match="other partitions"):
        store.replace({PARTITIONED_TABLE: frame(("b", 3))}, partitions=["a"])
    assert collect_rows(TableStore(spark, tmp_path).read(PARTITIONED_TABLE)) == [
        ("b", 2)
    ]


def test_multi_table_replace_is_atomic(spark, frame, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace(
        {UNPARTITIONED_TABLE: frame(("a", 1)), PARTITIONED_TABLE: frame(("a", 1))}
    )
    failing_df = frame(("a", 2)).withColumn(
        "n", F.raise_error("stopped by the test").cast("int")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        store.replace(
            {UNPARTITIONED_TABLE: frame(("a", 2)), PARTITIONED_TABLE: failing_df}
        )
    assert collect_rows(TableStore(spark, tmp_path).read(UNPARTITIONED_TABLE)) == [
        ("a", 1)
    ]


def test_upsert_inserts_updates_and_deletes(spark, frame, tmp_path):
    store = TableStore(spark, tmp_path)
    store.upsert(PARTITIONED_TABLE, frame(("a", 1), ("b", 1), ("c", 1)), ["key"])
    store.upsert(
        PARTITIONED_TABLE,
        frame(("b", 2), ("c", 0), ("d", 2)),
        ["key"],
        keep=F.col("n") > 0,
    )
    assert collect_rows(store.read(PARTITIONED_TABLE)) == [("a", 1), ("b", 2), ("d", 2)]


def test_concurrent_writer_is_rejected(spark, frame, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.append({UNPARTITIONED_TABLE: frame(("a", 1))})
    with pytest.raises(FileExistsError):
        second_writer.append({UNPARTITIONED_TABLE: frame(("b", 1))})


def test_superseded_versions_are_retained_and_listed(spark, frame, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace({UNPARTITIONED_TABLE: frame(("a", 1))})
    store.replace({UNPARTITIONED_TABLE: frame(("a", 2))})
    store.append({UNPARTITIONED_TABLE: frame(("a", 3))})
    (superseded_dir,) = store.superseded_folders()
    assert read_parquet_rows(Path(superseded_dir).glob("*.parquet")) == [
        {"key": "a", "n": 1}
    ]


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_compaction_preserves_rows_and_applied_batch_ids(spark, frame, tmp_path, table):
    for n in range(3):
        TableStore(spark, tmp_path).append(
            {table: frame(("a", n))}, delivery=f"batch-{n}"
        )
    compacted_df = compact_output(spark, tmp_path)[table.name]
    assert collect_rows(compacted_df) == [("a", 0), ("a", 1), ("a", 2)]
    assert len({Path(path).parent for path in compacted_df.inputFiles()}) == 1
    assert TableStore(spark, tmp_path).has_applied("batch-2")


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert TableStore(spark).folder.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in session.stage_table(spark.range(1)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
