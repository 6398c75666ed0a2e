"""Tests for models and forecasts: holdout accuracy, data leakage and very small inputs."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    bind_sample_arguments,
    query,
    collect_rows,
    get_sample_dir,
)
from tillwatch.crosscheck import render_sql, load_sql
from tillwatch.plans.models import forecasts, jobs
from tillwatch.plans.models.features import USAGE_FEATURES
from tillwatch.sources.schemas import SCHEMAS
from tillwatch.sources.store import TableStore

CO_CREATED_ACCOUNTS_SQL = """
    SELECT one.account_pk FROM accounts AS one JOIN accounts AS other USING (created_machine_id)
    WHERE one.account_pk <> other.account_pk
      AND abs(epoch(one.created_at) - epoch(other.created_at)) < 3600"""


def copy_with_overrides(data_dir: str, output_dir: Path, **overrides: str) -> str:
    """Copy all tables to `output_dir`, replacing those in `overrides` with their query results."""
    for table in SCHEMAS:
        if table in overrides:
            connect_duckdb(data_dir).sql(
                f"COPY ({overrides[table]}) TO '{output_dir}/{table}.parquet'"
            )
        else:
            shutil.copyfile(
                f"{data_dir}/{table}.parquet", output_dir / f"{table}.parquet"
            )
    return str(output_dir)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank()[labels == 1]
    n_positive = (labels == 1).sum()
    return (ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (labels == 0).sum()
    )


def total_absolute_error(result: pd.DataFrame, column: str) -> float:
    return (result[column].astype(float) - result.actual.astype(float)).abs().sum()


@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (jobs.rejection_risk_model, "SELECT account_pk FROM {{shared_wallet_uses}}"),
        (jobs.stacker_triage_model, CO_CREATED_ACCOUNTS_SQL),
    ],
    ids=["rejection", "stacking"],
)
def test_classifiers_beat_rule_baseline_on_holdout_set(spark, job, rule):
    data_dir = get_sample_dir("sf0.1")
    scored_pdf = bind_sample_arguments(job)(spark, data_dir).toPandas()
    assert scored_pdf.score.between(0, 1).all() and scored_pdf.account_pk.is_unique
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    flagged = holdout_pdf.account_pk.isin([key for (key,) in query(data_dir, rule)])
    assert roc_auc(holdout_pdf.label, holdout_pdf.score) > roc_auc(
        holdout_pdf.label, flagged
    )


@pytest.mark.parametrize(
    ("job", "is_positive"),
    [
        (jobs.rejection_risk_model, "rejected = 'Yes'"),
        (jobs.stacker_triage_model, "rejected = 'Yes' AND reason = 'Stacking'"),
    ],
    ids=["rejection", "stacking"],
)
def test_labels_match_sql_and_saved_model_has_no_leakage(
    spark, tmp_path, job, is_positive
):
    data_dir = get_sample_dir("sf0.01")
    train = bind_sample_arguments(job)
    scored_df = train(spark, data_dir, tmp_path / "model")
    labels_sql = f"""
        SELECT account_pk, max(({is_positive})::INT) AS label,
               coalesce(bool_or(sheet IN ('December ''23', 'January ''24')), false) AS held_out
        FROM accounts LEFT JOIN (FROM case_log WHERE rejected IN ('Yes', 'No')) USING (public_id)
        GROUP BY account_pk"""
    assert_matches_sql(scored_df.drop("score"), labels_sql, data_dir)

    flipped_labels_sql = """
        SELECT * REPLACE (if(sheet IN ('December ''23', 'January ''24') AND rejected = 'Yes',
                             'No', rejected) AS rejected) FROM case_log"""
    null_updated_at_sql = (
        "SELECT * REPLACE (NULL::TIMESTAMP AS updated_at) FROM accounts"
    )
    modified_dir = copy_with_overrides(
        data_dir, tmp_path, case_log=flipped_labels_sql, accounts=null_updated_at_sql
    )
    expected = pytest.approx(
        dict(collect_rows(scored_df, "account_pk", "score")), abs=1e-9
    )
    retrained_df = train(spark, modified_dir)
    assert dict(collect_rows(retrained_df, "account_pk", "score")) == expected
    assert (
        dict(collect_rows(jobs.score_accounts(spark, modified_dir, tmp_path / "model")))
        == expected
    )


@pytest.mark.parametrize("decisions", [[], ["Yes", "Yes"], ["Yes", "No"]])
def test_scores_all_accounts_with_minimal_training_data(spark, make_tables, decisions):
    data_dir = make_tables(
        accounts=[dict(public_id=name) for name in "ABC"],
        case_log=[
            dict(public_id=name, rejected=decision)
            for name, decision in zip("AB", decisions)
        ],
    )
    scores = jobs.rejection_risk_model(spark, data_dir).toPandas().score
    assert len(scores) == 3 and scores.between(0.4, 0.8).all()


def test_segment_inertia_does_not_exceed_cash_quantile_baseline(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    segments_df = jobs.customer_segments(spark, data_dir, tmp_path)
    assert_matches_sql(segments_df.drop("segment"), load_sql("usage_points"), data_dir)
    accounts_pdf = segments_df.toPandas().sort_values(["log_cash", "account_pk"])
    features = accounts_pdf[list(USAGE_FEATURES)].to_numpy()
    centroids = accounts_pdf.groupby("segment")[list(USAGE_FEATURES)].mean()
    assert list(centroids.index) == list(range(6))
    distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.95
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(features, 6)
    )
    assert (
        distances[np.arange(len(features)), accounts_pdf.segment].sum()
        <= baseline_inertia
    )
    stored_pdf = (
        TableStore(spark, tmp_path)
        .read(jobs.SEGMENT_CENTRES)
        .toPandas()
        .sort_values("segment")
    )
    assert np.allclose(stored_pdf[list(USAGE_FEATURES)], centroids)


def test_outlier_scores_are_mahalanobis_distances(spark, awkward_dir):
    scored_pdf = jobs.unusual_accounts(spark, awkward_dir).toPandas()
    centered = (
        scored_pdf[list(USAGE_FEATURES)] - scored_pdf[list(USAGE_FEATURES)].mean()
    ).to_numpy()
    inverse_cov = np.linalg.inv(np.cov(centered.T, bias=True))
    assert np.allclose(
        scored_pdf.score**2, ((centered @ inverse_cov) * centered).sum(axis=1)
    )


@pytest.mark.parametrize(
    ("owners", "scores"), [([], []), ([1], [0]), ([1, 2, 2], [1, 1])]
)
def test_outlier_scores_and_segments_handle_very_few_accounts(
    spark, make_tables, owners, scores
):
    data_dir = make_tables(
        accounts=[dict(public_id="A"), dict(public_id="B")],
        txns=[dict(account_pk=key, txn_time="2023-01-01", cash=20) for key in owners],
    )
    assert list(
        jobs.unusual_accounts(spark, data_dir).toPandas().score
    ) == pytest.approx(scores)
    segments = collect_rows(
        jobs.customer_segments(spark, data_dir), "account_pk", "segment"
    )
    assert segments == [(key, key - 1) for key in sorted(set(owners))]


def test_volume_forecast_beats_trailing_mean_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    result = jobs.daily_volume_forecast(spark, data_dir, date(2023, 12, 27))
    expected_sql = """
        SELECT operator, is_own, target::DATE AS day,
               coalesce(sum(volume) FILTER (WHERE v.day = target), 0) AS actual,
               coalesce(sum(volume) FILTER (WHERE v.day BETWEEN '2023-11-30' AND '2023-12-27'), 0)
                   ::DOUBLE / 28 AS baseline
        FROM (SELECT *, DATE '2023-12-28' + unnest(range(14))::INT AS target
              FROM {{operator_volumes}}) AS v
        GROUP BY operator, is_own, target HAVING min(v.day) <= '2023-12-27'"""
    assert_matches_sql(result.drop("forecast"), render_sql(expected_sql), data_dir)
    assert total_absolute_error(result.toPandas(), "forecast") < total_absolute_error(
        result.toPandas(), "baseline"
    )


def test_cash_forecast_beats_last_week_baseline(spark):
    data_dir = get_sample_dir("sf0.1")
    result = jobs.machine_cash_forecast(spark, data_dir, date(2024, 1, 3))
    expected_sql = """
        SELECT machine_id,
               coalesce(sum(cash) FILTER (WHERE day BETWEEN '2023-12-28' AND '2024-01-03'), 0)
                   AS last_week,
               coalesce(sum(cash) FILTER (WHERE day BETWEEN '2024-01-04' AND '2024-01-10'), 0)
                   AS actual
        FROM machines
        LEFT JOIN (SELECT *, txn_time::DATE AS day FROM txns WHERE txn_type = 0 AND status = 1)
            USING (machine_id)
        GROUP BY machine_id"""
    assert_matches_sql(result.drop("forecast"), expected_sql, data_dir)
    assert total_absolute_error(result.toPandas(), "forecast") < total_absolute_error(
        result.toPandas(), "last_week"
    )


@pytest.mark.parametrize(
    "job", [jobs.daily_volume_forecast, jobs.machine_cash_forecast]
)
def test_forecasts_ignore_data_after_cutoff(
    spark, awkward_dir, empty_dir, tmp_path, job
):
    cutoff = date(2023, 12, 20)
    future_spike_sql = """
        FROM competitor_export UNION ALL BY NAME
        SELECT source, max(line_no) + 1 AS line_no, 'Dec 21, 2023, 9:05 AM' AS date_time,
               7777::DECIMAL(28, 8) AS amount
        FROM competitor_export GROUP BY source"""
    past_txns_sql = "FROM txns WHERE txn_time < '2023-12-21'"
    modified_dir = copy_with_overrides(
        awkward_dir, tmp_path, txns=past_txns_sql, competitor_export=future_spike_sql
    )
    original_df, modified_df = (
        job(spark, data_dir, cutoff).drop("actual")
        for data_dir in (awkward_dir, modified_dir)
    )
    assert collect_rows(original_df) == collect_rows(modified_df)
    assert all(
        0 <= value < np.inf for (value,) in collect_rows(original_df, "forecast")
    )
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "totals", [np.zeros(56), np.ones(56), np.eye(56)[-1], np.arange(56.0) ** 9]
)
def test_market_trend_is_positive_and_bounded(totals):
    trend = forecasts.fit_market_trend(totals, 14)
    assert trend.shape == (70,) and (trend > 0).all() and trend.max() < 25


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_volume_forecast_beats_baseline_on_sparse_series(spark, sample):
    result = jobs.daily_volume_forecast(
        spark, get_sample_dir(sample), date(2023, 12, 27)
    ).toPandas()
    assert total_absolute_error(result, "forecast") < total_absolute_error(
        result, "baseline"
    )


def test_cash_forecast_uses_history_of_long_idle_machine(spark, make_tables):
    buys = [(1, "2021-01-01"), (2, "2024-01-02")]
    data_dir = make_tables(
        machines=[dict(machine_no=name) for name in "ABC"],
        txns=[
            dict(machine_id=m, txn_time=day, txn_type=0, status=1, cash=500)
            for m, day in buys
        ],
    )
    result = jobs.machine_cash_forecast(spark, data_dir, date(2024, 1, 3))
    forecast = dict(collect_rows(result, "machine_id", "forecast"))
    assert forecast[2] == pytest.approx(500) and forecast[1] > forecast[3] == 0


def test_market_trend_fits_growth_on_full_history():
    growing = 1.01 ** np.arange(700)
    assert forecasts.fit_market_trend(growing, 14)[-1] == pytest.approx(
        1.01**14, rel=0.01
    )
    old_spike = growing + 1e9 * (np.arange(700) == 500)
    assert forecasts.fit_market_trend(old_spike, 14)[-1] < 1
