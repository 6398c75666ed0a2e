"""Tests that streaming results match batch results for any arrival order, batching or restarts."""

import random
import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_rows,
    collect_rows,
    collect_formatted_rows,
    list_data_files,
)
from tillwatch.crosscheck import load_sql
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.store import STREAM_BATCH_PREFIX, TableStore
from tillwatch.sources.tables import read_table, read_table_stream
from tillwatch.streaming import ingest, jobs, patterns, totals
from tillwatch.streaming.runner import run

STREAMED_TABLES = {
    "stream_txn_ingest": ["txns"],
    "stream_case_activity": ["txns"],
    "stream_daily_volume": ["txns"],
    "stream_high_volume": ["txns"],
    "stream_account_velocity": ["txns"],
    "stream_shared_wallets": ["txns"],
    "stream_stacking_bursts": ["accounts"],
    "stream_deposit_matches": ["deposit_sheet", "collections"],
}


class StreamingInputDir:
    """A copy of an input directory whose streamed tables start empty and receive files over time."""

    def __init__(
        self, data_dir: str, base_dir: Path, streamed_tables: list[str]
    ) -> None:
        self.path = str(base_dir / "inbox")
        for table in streamed_tables:
            Path(self.path, f"{table}.parquet").mkdir(parents=True)
        for table in SCHEMAS.keys() - streamed_tables:
            shutil.copy(f"{data_dir}/{table}.parquet", self.path)

    def deliver(self, table: str, rows) -> None:
        table_dir = Path(self.path, f"{table}.parquet")
        rows = make_arrow_table(table, rows) if isinstance(rows, list) else rows
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_batches_with_restarts_match_sql(
    spark, awkward_dir, tmp_path, stop_at_publication, name
):
    job = getattr(jobs, name)
    out_dir = tmp_path / "out"
    source = StreamingInputDir(awkward_dir, tmp_path, STREAMED_TABLES[name])

    def deliver_batch(batch_index: int) -> None:
        for table in STREAMED_TABLES[name]:
            rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
            shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
            source.deliver(table, rows.take(shuffled_indices[batch_index::3]))

    # The first failure occurs before the output is committed, so the batch's output is lost.
    # The second occurs after the commit, but before Spark records the batch in its checkpoint.
    for batch_index, after_commit in enumerate([False, True]):
        deliver_batch(batch_index)
        stop_at_publication(after=after_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, source.path, out_dir)
    job(spark, source.path, out_dir)
    deliver_batch(2)
    assert_matches_sql(job(spark, source.path, out_dir), load_sql(name), awkward_dir)


def test_redelivered_transactions_are_ingested_once_and_unchanged(
    spark, awkward_dir, tmp_path
):
    source = StreamingInputDir(awkward_dir, tmp_path, ["txns"])
    out_dir = tmp_path / "out"
    rows = pq.read_table(f"{awkward_dir}/txns.parquet")
    for batch in ([rows[:800], rows[:100]], [rows[500:]]):
        for chunk in batch:
            source.deliver("txns", chunk)
        jobs.stream_txn_ingest(spark, source.path, out_dir)
    quarantined_df = (
        TableStore(spark, out_dir).read(ingest.QUARANTINED_TXNS).drop("outcome")
    )
    ingested_df = read_table(spark, out_dir, "txns").unionByName(quarantined_df)
    assert collect_rows(ingested_df) == collect_rows(
        read_table(spark, awkward_dir, "txns")
    )


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, awkward_dir, tmp_path
):
    source = StreamingInputDir(awkward_dir, tmp_path, ["txns"])
    store = TableStore(spark, tmp_path / "out")
    rows = pq.read_table(f"{awkward_dir}/txns.parquet").sort_by(
        [("txn_time", "descending")]
    )
    for start in range(0, len(rows), 500):
        source.deliver("txns", rows[start : start + 500])
    txns_df = read_table_stream(spark, source.path, "txns", bytes_per_batch=1)
    run(patterns.write_velocity_alerts(txns_df, store), store)
    assert store.edition >= 3 and store.has_applied(
        f"{STREAM_BATCH_PREFIX}{store.edition - 1}"
    )
    alerts_df = store.read(patterns.VELOCITY_ALERTS).drop("month")
    assert_matches_sql(alerts_df, load_sql("stream_account_velocity"), awkward_dir)


def test_band_alerts_once_even_if_threshold_is_crossed_again(
    spark, make_tables, tmp_path
):
    source = StreamingInputDir(
        make_tables(accounts=[dict(public_id="A")]), tmp_path, ["txns"]
    )
    for cash, expected_bands in [
        (100_000, [100_000]),
        (-1, []),
        (1, [100_000]),
        (100_000, [200_000]),
    ]:
        source.deliver("txns", [dict(account_pk=1, txn_time="2023-01-01", cash=cash)])
        high_volume_df = jobs.stream_high_volume(spark, source.path, tmp_path / "out")
        assert [row.band for row in high_volume_df.collect()] == expected_bands
    alerts_df = TableStore(spark, tmp_path / "out").read(totals.BAND_ALERTS)
    assert collect_rows(alerts_df, "band") == [(100_000,), (200_000,)]


def test_late_sign_up_merges_two_bursts(spark, empty_dir, tmp_path):
    source = StreamingInputDir(empty_dir, tmp_path, ["accounts"])
    batches = [["10:00", "10:10", "10:20", "12:00", "12:10", "12:20"], ["11:10"]]
    expected = [[(3, "10:00"), (3, "12:00")], [(7, "10:00")]]
    for times, expected_bursts in zip(batches, expected):
        rows = [
            dict(public_id=time, created_machine_id=1, created_at=f"2023-05-01 {time}")
            for time in times
        ]
        source.deliver("accounts", rows)
        bursts_df = jobs.stream_stacking_bursts(spark, source.path, tmp_path / "out")
        assert (
            collect_rows(bursts_df, "n_accounts", "first_public_id") == expected_bursts
        )


def test_sign_ups_read_and_write_only_affected_month_partitions(
    spark, empty_dir, tmp_path, monkeypatch
):
    source = StreamingInputDir(empty_dir, tmp_path, ["accounts"])
    store = TableStore(spark, tmp_path / "out")
    read_partitions = set()
    original_read = TableStore.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        read_partitions.update(Path(path).parent.name for path in df.inputFiles())
        return df

    def process_sign_ups(*times: str) -> None:
        rows = [
            dict(public_id=time, created_machine_id=1, created_at=time)
            for time in times
        ]
        source.deliver("accounts", rows)
        run(
            patterns.write_stacking_bursts(
                read_table_stream(spark, source.path, "accounts"), store
            ),
            store,
        )

    process_sign_ups(
        *(f"2021-03-01 10:0{n}" for n in range(3)),
        "2023-05-31 22:50",
        "2023-05-31 23:40",
    )
    monkeypatch.setattr(TableStore, "read", spy_read)
    process_sign_ups("2023-06-01 00:20")
    tables = (patterns.SIGN_UP_RUNS.name, patterns.STACKING_BURSTS.name)
    written_partitions = {
        path.parent.name
        for name in tables
        for path in list_data_files(tmp_path / "out", name)
    }
    assert (
        read_partitions == written_partitions == {"part=2023-05-01", "part=2023-06-01"}
    )
    bursts = collect_rows(
        store.read(patterns.STACKING_BURSTS), "first_public_id", "n_accounts"
    )
    assert bursts == [("2021-03-01 10:00", 3), ("2023-05-31 22:50", 3)]


@pytest.mark.parametrize("job", [jobs.stream_txn_ingest, jobs.stream_shared_wallets])
def test_micro_batches_clean_up_staged_tables(spark, awkward_dir, tmp_path, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("stage-*"))
    job(spark, awkward_dir, tmp_path)
    assert set(checkpoint_dir.glob("stage-*")) == staged_before


def test_wallet_use_write_and_count_share_one_shuffle(
    spark, awkward_dir, all_plans, spread_out
):
    plans = all_plans(jobs.stream_shared_wallets, spark, awkward_dir)
    (window_subplan,) = re.findall(
        r"Window \[count.*?InMemoryTableScan", plans, re.DOTALL
    )
    assert "Exchange" not in window_subplan
    assert plans.count("REBALANCE") == 1, "only the flagged wallets are rebalanced"


def test_skewed_and_edge_case_wallets_across_two_batches(
    spark, make_tables, tmp_path, spread_out
):
    # The wallets are synthetic. Account 2 is duplicated in accounts, and account 999 is missing.
    accounts = [dict(account_pk=n, public_id=str(n)) for n in [2, *range(1, 301)]]
    source = StreamingInputDir(make_tables(accounts=accounts), tmp_path, ["txns"])
    out_dir = tmp_path / "out"
    first_batch = [
        *(("busy", n, f"2023-05-{10 + n % 9}", 1) for n in range(1, 301)),
        *((f"lone {n}", n, f"2023-0{1 + n % 6}-01", 1) for n in range(1, 301)),
        *((wallet, n, "2023-05-01", 1) for wallet in (None, "HOUSE") for n in (1, 2)),
        *(("strangers", n, "2023-05-01", 1) for n in (1, 1, 999, None)),
        *(("", n, "2023-05-02", None) for n in (1, 2)),
        *(("timeless", n, None, 1) for n in (1, 2)),
        *[("later", 2, "2023-05-20", 5)] * 2,
    ]
    late_batch = [
        ("later", 1, "2023-05-03", 7),
        *(("busy", n, f"2023-05-0{n}", 1) for n in (1, 2)),
    ]
    blank_wallet_row = ("2023-05-01", "", 2, 0, "2023-05-02")

    def process_batch(rows: list[tuple]) -> list[tuple]:
        source.deliver(
            "txns", make_rows("wallet account_pk txn_time cash", *rows, txn_id=1)
        )
        return collect_formatted_rows(
            jobs.stream_shared_wallets(spark, source.path, out_dir)
        )

    assert process_batch([]) == []
    assert process_batch(first_batch) == [
        blank_wallet_row,
        ("2023-05-01", "busy", 300, 300, "2023-05-10"),
    ]
    files = list_data_files(out_dir, patterns.WALLET_USES.name)
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(files) < n_shuffle_partitions + len({path.parent for path in files})
    assert max(pq.read_metadata(path).num_rows for path in files) < 150
    assert process_batch(late_batch) == [
        blank_wallet_row,
        ("2023-05-01", "busy", 300, 302, "2023-05-02"),
        ("2023-05-01", "later", 2, 17, "2023-05-20"),
    ]
    uses_df = TableStore(spark, out_dir).read(patterns.WALLET_USES)
    assert (uses_df.columns, uses_df.count()) == (
        "account_pk month wallet txn_time cash".split(),
        607,
    )


def test_slot_write_and_window_sum_share_one_shuffle(
    spark, awkward_dir, all_plans, spread_out
):
    plans = all_plans(jobs.stream_account_velocity, spark, awkward_dir)
    (window_subplan,) = re.findall(
        r"Window \[sum.*?InMemoryTableScan", plans, re.DOTALL
    )
    assert "Exchange" not in window_subplan and "Sort" not in window_subplan
    assert plans.count("REBALANCE") == 1, "only the alerts are rebalanced"


def test_velocity_across_month_boundary_with_invalid_and_late_rows(
    spark, empty_dir, tmp_path, spread_out
):
    source = StreamingInputDir(empty_dir, tmp_path, ["txns"])
    out_dir = tmp_path / "out"

    def process_batch(*rows: tuple) -> list[tuple]:
        source.deliver(
            "txns", make_rows("account_pk txn_time cash", *rows, txn_id=1, status=1)
        )
        return collect_formatted_rows(
            jobs.stream_account_velocity(spark, source.path, out_dir)
        )

    duplicate_rows = [(1, "2023-06-01 06:00", 5000)] * 2
    invalid_rows = [(None, "2023-06-01", 20_000), (1, None, 20_000)]
    invalid_rows += [(1, "2023-06-01", None), (1, "2023-06-01", -1)]
    assert process_batch() == []
    assert process_batch(*duplicate_rows, *invalid_rows) == []
    assert process_batch((1, "2023-05-31 23:59", 1)) == [
        (1, "2023-05-31 12:00", 10_001, 3, 5000),
        (1, "2023-05-31 18:00", 10_001, 3, 5000),
    ]
    slots_df = TableStore(spark, out_dir).read(patterns.SPENDING_SLOTS)
    assert (
        slots_df.columns
        == "month account_pk slot total_cash n_txns largest_cash".split()
    )
    assert slots_df.count() == 3
