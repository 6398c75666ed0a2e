"""Forecasts fitted on data up to a cutoff date and returned alongside the actual values."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.dates import is_on_or_before
from tillwatch.functions.money import CASH_TOTAL_TYPE, COIN_TOTAL_TYPE, coalesce_zero
from tillwatch.functions.txns import is_completed_buy
from tillwatch.session import checkpoint

VOLUME_HORIZON_DAYS = 14
BASELINE_DAYS = 28
# All days up to the cutoff are used, with exponentially decaying weights. These are the half-lives
# in days for estimating market growth and the level of each series.
GROWTH_HALF_LIFE = 14
LEVEL_HALF_LIFE = 14

# The weight of a week in a machine's history, relative to the week after it.
CASH_DECAY = 0.7


def fit_market_trend(
    totals: np.ndarray, horizon: int, half_life: int = GROWTH_HALF_LIFE
) -> np.ndarray:
    """Fit a market volume index for each day of `totals` and the next `horizon` days.

    The index is an exponential trend, relative to the last observed day, times weekday seasonality.
    A single series is too noisy to estimate either, so both are fitted on the sum of all series.
    The growth rate is the maximum-likelihood estimate of a Poisson regression with decaying
    weights, bounded so that the market at most doubles or halves in four weeks.
    """
    days = np.arange(1 - len(totals), horizon + 1)
    past_days = days[: len(totals)]
    weights = 0.5 ** (-past_days / half_life)
    if not weights @ totals > 0:
        return np.ones(len(days))

    def loss(rate: float) -> tuple[float, float]:
        log_expected = np.logaddexp.reduce(past_days * (rate + np.log(2) / half_life))
        return log_expected - rate * np.average(
            past_days, weights=weights * totals
        ), abs(rate)

    rate = min(np.linspace(-1, 1, 201) * np.log(2) / 28, key=loss)
    trend = np.exp(np.clip(rate * days, -30, 30))
    observed, expected = (
        np.bincount(past_days % 7, weights * volume, 7) / (weights @ volume)
        for volume in (totals, trend[: len(past_days)])
    )
    weekday_factors = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
    return trend * (1 + weekday_factors[days % 7]) / 2


def forecast_daily_volume(
    operators: DataFrame, cutoff: date, horizon: int = VOLUME_HORIZON_DAYS
) -> DataFrame:
    """Forecast daily volume after `cutoff` per series of `market.volume.union_operator_volumes`.

    Each forecast is the series' own level times the index from `fit_market_trend`. The level is a
    weighted median over the series' history, so that one very large transfer does not inflate two
    weeks of forecasts. Only the daily market totals are collected to the driver.
    """
    series_keys = ["operator", "is_own"]
    daily_volume = checkpoint(
        operators.filter(F.col("day") <= cutoff)
        .groupBy(*series_keys)
        .agg(
            F.sequence(F.min("day"), F.lit(cutoff + timedelta(days=horizon))).alias(
                "day"
            )
        )
        .withColumn("day", F.explode("day"))
        .join(operators, [*series_keys, "day"], "left")
        .withColumn("volume", coalesce_zero("volume", COIN_TOTAL_TYPE))
        .withColumn("age", F.datediff(F.lit(cutoff), "day"))
    )
    history = daily_volume.filter("age >= 0")
    totals_by_age = sorted(history.groupBy("age").sum("volume").collect(), reverse=True)
    totals = np.array([max(total, 0) for _, total in totals_by_age], float)
    trend = F.get(
        F.lit(fit_market_trend(totals, horizon)), len(totals) - 1 - F.col("age")
    )

    weight = F.floor(1e12 * trend * F.pow(0.5, F.col("age") / LEVEL_HALF_LIFE)) + 1
    level = F.percentile(F.col("volume").cast("double") / trend, 0.5, weight)
    recent_volume = F.when(F.col("age") < BASELINE_DAYS, F.col("volume"))
    levels = history.groupBy(*series_keys).agg(
        (F.sum(recent_volume).cast("double") / BASELINE_DAYS).alias("baseline"),
        F.greatest(level, F.lit(0.0)).alias("level"),
    )
    return (
        daily_volume.filter("age < 0")
        .join(levels, series_keys)
        .withColumn("forecast", F.col("level") * trend)
        .selectExpr(*series_keys, "day", "volume AS actual", "baseline", "forecast")
    )


def forecast_machine_cash(
    txns: DataFrame, machines: DataFrame, cutoff: date
) -> DataFrame:
    """Forecast each machine's cash from completed buys in the week after `cutoff`.

    Weekly cash is noisy for a single machine but stable across the fleet. The forecast therefore
    allocates the fleet's total for the last week in proportion to each machine's exponentially
    weighted history, which favours recent weeks.
    """
    weeks_back = F.floor(F.datediff(F.lit(cutoff), F.to_date("txn_time")) / 7)
    weighted_cash = f"double(cash) * pow({CASH_DECAY}, weeks_back)"
    intake = (
        txns.filter(
            is_completed_buy()
            & is_on_or_before("txn_time", cutoff + timedelta(weeks=1))
        )
        .groupBy("machine_id", weeks_back.alias("weeks_back"))
        .agg(F.sum("cash").alias("cash"))
        .groupBy("machine_id")
        .agg(
            F.expr("sum(cash) FILTER (WHERE weeks_back = 0) AS last_week"),
            F.expr("sum(cash) FILTER (WHERE weeks_back < 0) AS actual"),
            F.expr(
                f"collect_list({weighted_cash}) FILTER (WHERE weeks_back >= 0) AS weeks"
            ),
        )
    )
    fleet = checkpoint(
        machines.join(intake, "machine_id", "left").select(
            "machine_id",
            coalesce_zero("last_week", CASH_TOTAL_TYPE).alias("last_week"),
            coalesce_zero("actual", CASH_TOTAL_TYPE).alias("actual"),
            # Sum in sorted order here, and as decimals below, to keep the result deterministic.
            F.expr(
                "greatest(aggregate(sort_array(weeks), 0D, (a, b) -> a + b), 0) AS history"
            ),
        )
    )
    history_total = "double(sum(CAST(history AS decimal(28, 10))))"
    scale = fleet.selectExpr(
        f"try_divide(double(sum(greatest(last_week, 0))), {history_total})"
    )
    forecast = coalesce_zero(F.col("history") * scale.scalar(), "double")
    return fleet.withColumn("forecast", forecast).drop("history")
