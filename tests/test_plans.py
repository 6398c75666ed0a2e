"""Tests for the physical plan properties the jobs need in order to scale on a cluster."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import SAMPLE_DATE, bind_sample_arguments, get_sample_dir
from tillwatch.operators import groups
from tillwatch.plans.cash import jobs as cash
from tillwatch.plans.market import jobs as market
from tillwatch.plans.monitoring import jobs as monitoring
from tillwatch.plans.monitoring import screens
from tillwatch.plans.warehouse import jobs as warehouse
from tillwatch.session import RUNTIME_DEFAULTS, apply_runtime_defaults, stage_table
from tillwatch.sources.tables import read_tables


@pytest.fixture
def final_plan(capsys, settings):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def snapshot_dir(spark, tmp_path_factory) -> str:
    out_dir = str(tmp_path_factory.mktemp("snapshot"))
    warehouse.database_snapshot_load(spark, get_sample_dir("sf0.001"), out_dir)
    return out_dir


def test_runtime_defaults_do_not_override_user_config(spark, settings):
    user_set_key, unset_key = list(RUNTIME_DEFAULTS)[:2]
    settings({user_set_key: "false"})
    spark.conf.unset(unset_key)
    apply_runtime_defaults(spark)
    assert spark.conf.get(user_set_key) == "false"
    assert spark.conf.get(unset_key) == RUNTIME_DEFAULTS[unset_key]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, final_plan):
    inputs = read_tables(spark, get_sample_dir("sf0.001"), "txns", "accounts")
    plan = final_plan(screens.high_volume_customers(*inputs, [SAMPLE_DATE]))
    assert "LessThan(txn_time,2024-01-11T00:00)" in plan
    assert "struct<account_pk:bigint,txn_time:timestamp_ntz,cash:decimal(18,2)>" in plan
    assert "struct<account_pk:bigint,public_id:string>" in plan


def test_bound_parameters_are_pushed_down_to_scan(spark, final_plan):
    plan = final_plan(
        bind_sample_arguments(warehouse.bound_parameter_lookup)(
            spark, get_sample_dir("sf0.01")
        )
    )
    assert (
        "EqualTo(last_name,O'Vrendal)" in plan
        and "GreaterThanOrEqual(cash,100.00)" in plan
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, final_plan):
    df = spark.range(1000).selectExpr("id", "id div 900 AS key")
    plan = final_plan(groups.top_k_per_group(df, ["key"], ["id"], 3))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: groups.attach_totals(df, ["key"], size=F.count("*")),
        lambda df: groups.keep_matching(df, df, ["key"]),
    ],
    ids=["attach_totals", "keep_matching"],
)
def test_skew_join_is_used_when_broadcast_is_disabled(
    spark, settings, final_plan, operator
):
    skewed_df = stage_table(
        spark.range(90_000, numPartitions=8).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key"
        )
    )
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    assert "skew=true" in final_plan(
        operator(skewed_df).groupBy("key").sum().groupBy().sum()
    )


@pytest.mark.parametrize(
    "job",
    [
        monitoring.stacked_accounts,
        monitoring.account_creation_gaps,
        cash.month_number_activity,
    ],
)
def test_transactions_are_partially_aggregated_before_first_shuffle(
    spark, all_plans, job
):
    plans = all_plans(bind_sample_arguments(job), spark, get_sample_dir("sf0.001"))
    *fragments_above_scans, _ = plans.split("txns.parquet")
    assert fragments_above_scans
    assert all(
        "HashAggregate" in fragment.rpartition("Exchange")[2]
        for fragment in fragments_above_scans
    )


def test_monthly_pack_scans_full_history_once(spark, all_plans):
    plans = all_plans(
        bind_sample_arguments(monitoring.monthly_pack), spark, get_sample_dir("sf0.001")
    )
    scans = [line for line in plans.splitlines() if "txns.parquet" in line]
    assert ["GreaterThanOrEqual(txn_time,2023-12-01" in scan for scan in scans] == [
        False,
        True,
    ]


def test_date_filtered_jobs_prune_month_partitions(spark, snapshot_dir, all_plans):
    def get_scanned_partitions(df: DataFrame) -> set[str]:
        return {Path(path).parent.name for path in df.inputFiles() if "/txns/" in path}

    one_day_range = datetime(2023, 11, 30), datetime(2023, 12, 1)
    lookup_df = warehouse.bound_parameter_lookup(
        spark, snapshot_dir, "Quill", *one_day_range
    )
    assert get_scanned_partitions(lookup_df) == {"part=2023-11-01"}
    seasonal_partitions = get_scanned_partitions(
        cash.month_number_activity(spark, snapshot_dir)
    )
    assert {partition[-5:-3] for partition in seasonal_partitions} == {"11", "12"}
    plans = all_plans(
        market.own_daily_volume, spark, snapshot_dir, SAMPLE_DATE, "UTC", SAMPLE_DATE
    )
    assert re.findall(r"part=[\d-]+", plans) == ["part=2024-01-01"]


def test_duplicate_count_shuffles_full_rows_only_for_candidates(spark, final_plan):
    plan = final_plan(
        warehouse.database_snapshot_load(spark, get_sample_dir("sf0.001"))
    )
    assert not re.search(r"Exchange hashpartitioning\(txn_id", plan)
