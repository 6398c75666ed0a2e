"""Tests for database snapshots, incremental totals and parameterized lookups."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SAMPLE_DATE,
    make_arrow_table,
    assert_matches_sql,
    collect_rows,
)
from tillwatch.crosscheck import load_sql
from tillwatch.plans.monitoring import jobs as monitoring
from tillwatch.plans.warehouse import jobs, totals
from tillwatch.sources.schemas import DATABASE_SCHEMAS, SchemaError
from tillwatch.sources.store import TableStore
from tillwatch.sources.tables import read_table, read_tables


def test_snapshot_preserves_rows_and_is_usable_as_job_input(
    spark, awkward_dir, tmp_path
):
    jobs.database_snapshot_load(spark, awkward_dir, tmp_path)
    jobs.database_snapshot_load(spark, awkward_dir, tmp_path)
    for table in DATABASE_SCHEMAS:
        snapshot_df, source_df = (
            read_table(spark, data_dir, table) for data_dir in (tmp_path, awkward_dir)
        )
        assert collect_rows(snapshot_df) == collect_rows(source_df)

    (december_df,) = read_tables(
        spark, tmp_path, "txns", period=(date(2023, 12, 5),) * 2
    )
    assert {Path(path).parent.name for path in december_df.inputFiles()} == {
        "part=2023-12-01"
    }
    report_df = monitoring.shared_wallets(spark, tmp_path, report_date=SAMPLE_DATE)
    assert_matches_sql(report_df, load_sql("shared_wallets"), awkward_dir)


def test_schema_error_aborts_snapshot_before_any_write(spark, make_tables, tmp_path):
    data_dir = make_tables()
    pq.write_table(
        make_arrow_table("sites", []).drop_columns("zip"), f"{data_dir}/sites.parquet"
    )
    with pytest.raises(SchemaError, match="sites: column zip is missing"):
        jobs.database_snapshot_load(spark, data_dir, tmp_path)
    assert not list(tmp_path.iterdir())


def test_totals_merge_is_idempotent_across_failures_and_retries(
    spark, awkward_dir, tmp_path, stop_at_publication
):
    txns_df = read_table(spark, awkward_dir, "txns")
    batch_filters = {"late": "txn_id >= 9000", "early": "txn_id < 4000"}
    batch_filters["middle"] = "txn_id >= 4000 AND txn_id < 9000"
    for after_commit, (batch_id, condition) in zip(
        [False, True, False], batch_filters.items()
    ):
        stop_at_publication(after=after_commit)
        with pytest.raises(OSError, match="stopped by the test"):
            totals.merge_batch(
                TableStore(spark, tmp_path), txns_df.filter(condition), batch_id
            )
        totals.merge_batch(
            TableStore(spark, tmp_path), txns_df.filter(condition), batch_id
        )
    merged_df = totals.read_totals(TableStore(spark, tmp_path))
    assert_matches_sql(merged_df, load_sql("update_account_totals"), awkward_dir)

    from_history_df = monitoring.high_volume_customers(
        spark, awkward_dir, None, date(2024, 1, 31)
    )
    from_totals_df = monitoring.high_volume_from_totals(
        spark, awkward_dir, tmp_path, date(2024, 1, 1)
    )
    assert collect_rows(from_totals_df) == collect_rows(from_history_df) != []


def test_surname_lookup_prevents_sql_injection(spark, make_tables):
    # Synthetic SQL injection and variable substitution payloads.
    surnames = ["O'Vrendal", "' OR '1'='1", "%", "\\' OR true --"]
    surnames += ["${spark.master}", ":end", "{txns}"]
    data_dir = make_tables(
        accounts=[dict(public_id=name, last_name=name) for name in surnames],
        txns=[dict(account_pk=n, txn_time="2021-01-01", cash=100) for n in range(1, 9)],
    )
    for surname in surnames:
        result_df = jobs.bound_parameter_lookup(
            spark, data_dir, surname, datetime.min, datetime.max
        )
        assert collect_rows(result_df, "public_id") == [(surname,)]


def test_batches_without_id_are_deduplicated_by_content(spark, tmp_path):
    def load_batch(dir_name: str, file_name: str, txn_id: int, cash: int) -> int:
        (table_dir := tmp_path / dir_name / "txns.parquet").mkdir(
            parents=True, exist_ok=True
        )
        row = dict(txn_id=txn_id, account_pk=1, txn_time="2023-01-01", cash=cash)
        pq.write_table(make_arrow_table("txns", [row]), table_dir / file_name)
        merged_df = jobs.update_account_totals(
            spark, f"{tmp_path}/{dir_name}", tmp_path / "out"
        )
        return merged_df.first().total_cash

    assert load_batch("in", "a.parquet", 1, 100) == 100
    assert (
        load_batch("in/", "a.parquet", 1, 100)
        == load_batch("copy", "z.parquet", 1, 100)
        == 100
    )
    assert load_batch("in", "b.parquet", 2, 20) == 120
    assert load_batch("in", "a.parquet", 3, 3) == 123
