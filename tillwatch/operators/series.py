"""Helpers for daily time series, whose length is bounded by the date range, not the data volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.session import checkpoint


def fill_missing_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a row of nulls for each missing `day` between the first and last day of each series."""
    daily = checkpoint(daily)
    date_spine = (
        daily.groupBy(*keys)
        .agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
        .select(*keys, F.explode("days").alias("day"))
    )
    return date_spine.join(daily, [*keys, "day"], "left")


def trailing_days_window(days: int, *keys: str) -> WindowSpec:
    """Return a trailing window of `days` calendar days, including the current row's `day`.

    Expects one row per key and day.
    """
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    )


def replicate_series(series: DataFrame, entities: DataFrame) -> DataFrame:
    """Replicate a single daily `series` for every row of `entities`, as a cross join would."""
    series_array = series.agg(F.collect_list(F.struct(*series.columns))).scalar()
    return entities.withColumn("_days", series_array).select(
        *entities.columns, F.inline("_days")
    )
