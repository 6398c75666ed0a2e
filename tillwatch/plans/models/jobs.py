"""Entry points for training, scoring and forecasting. Cutoff dates default to today."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.functions.dates import date_or_today
from tillwatch.plans.market import volume
from tillwatch.plans.models import classifiers, features, forecasts, peers
from tillwatch.plans.networks.identities import (
    extract_account_identifiers,
    hash_identifiers,
)
from tillwatch.plans.reviews.log import is_rejection, is_stacking
from tillwatch.session import checkpoint
from tillwatch.sources.store import TableStore, Table
from tillwatch.sources.tables import read_tables

MODEL = Table("model")
SEGMENT_CENTRES = Table("segment_centres")


def rejection_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_sheets: Sequence[str] = (),
) -> DataFrame:
    """Train and save a model of account rejection risk, and score every account.

    Accounts with a review in `held_out_sheets` are excluded from training, so they can be used for
    evaluation. `label` is null for accounts without a decided review.
    """
    features_df = features.build_account_features(
        *read_tables(spark, data_dir, "accounts", "txns")
    )
    return _train_and_score(
        spark, data_dir, out_dir, features_df, is_rejection(), held_out_sheets
    )


def stacker_triage_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_sheets: Sequence[str] = (),
) -> DataFrame:
    """Train and save a stacking classifier to reduce the one-hour rule's false positives.

    Works like `rejection_risk_model`, with additional features for shared phones and documents.
    """
    features_df = _load_account_features(spark, data_dir)
    return _train_and_score(
        spark, data_dir, out_dir, features_df, is_stacking(), held_out_sheets
    )


def score_accounts(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Score the accounts in `data_dir` with the model that a training job saved in `model_dir`."""
    score = classifiers.score(TableStore(spark, model_dir).read(MODEL))
    return _load_account_features(spark, data_dir).select(
        "account_pk", score.alias("score")
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_segments: int = peers.N_SEGMENTS,
) -> DataFrame:
    """Cluster customers into peer segments by machine usage, and write the cluster centres.

    Returns one row per account with transactions: its log-scaled transaction count, cash total,
    wallet count and machine count, and its `segment`.
    """
    segmented = peers.assign_segments(_load_usage_features(spark, data_dir), n_segments)
    TableStore(spark, out_dir).replace(
        {SEGMENT_CENTRES: peers.compute_segment_centres(segmented)}
    )
    return segmented


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each customer, to detect anomalies that the rules miss.

    Returns one row per account with transactions. `score` is the distance from the mean in standard
    deviations; about 2 is typical.
    """
    return peers.score_outliers(_load_usage_features(spark, data_dir))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Forecast two weeks of daily Bitcoin volume after `cutoff`, for us and each competitor.

    Returns one row per operator and day, with the `actual` volume and, as a `baseline`, the mean of
    the last four weeks.
    """
    cutoff = date_or_today(cutoff)
    txns, export = read_tables(spark, data_dir, "txns", "competitor_export")
    own_volume = volume.compute_own_daily_volume(
        txns, cutoff + timedelta(days=forecasts.VOLUME_HORIZON_DAYS)
    )
    operators = volume.union_operator_volumes(
        own_volume, volume.compute_competitor_daily_volume(export)
    )
    return forecasts.forecast_daily_volume(operators, cutoff)


def machine_cash_forecast(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Forecast every machine's cash intake in the week after `cutoff`, to schedule collections.

    Returns one row per registered machine, with its `actual` intake and `last_week` as a baseline.
    """
    txns, machines = read_tables(spark, data_dir, "txns", "machines")
    return forecasts.forecast_machine_cash(txns, machines, date_or_today(cutoff))


def _load_usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        features.usage_points(*read_tables(spark, data_dir, "txns", "accounts"))
    )


def _load_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    txns, accounts, documents, phones = read_tables(
        spark, data_dir, "txns", "accounts", "account_documents", "account_phones"
    )
    identifiers = checkpoint(
        hash_identifiers(extract_account_identifiers(accounts, documents, phones))
    )
    return features.build_account_features(accounts, txns, identifiers)


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    described: DataFrame,
    is_positive: Column,
    held_out_sheets: Sequence[str],
) -> DataFrame:
    """Fit a classifier on the features in `described`, save it, and score with the saved model."""
    accounts, case_log = read_tables(spark, data_dir, "accounts", "case_log")
    labels = classifiers.label_accounts(
        accounts, case_log, is_positive, held_out_sheets
    )
    examples = checkpoint(described.join(labels, "account_pk"))
    model = TableStore(spark, out_dir).publish(
        MODEL, classifiers.fit(examples, described.columns[1:])
    )
    return examples.select(*labels.columns, classifiers.score(model).alias("score"))
