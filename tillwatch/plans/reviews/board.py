"""Aggregations for the board report.

Unless noted otherwise, functions take the output of `log.get_rejections` and aggregate by sheet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.money import cash_sum, safe_divide
from tillwatch.operators import ordered
from tillwatch.operators.groups import attach_totals
from tillwatch.operators.series import replicate_series
from tillwatch.plans.reviews.log import get_dated_decisions, is_rejection
from tillwatch.policy import TOTAL_LABEL
from tillwatch.session import checkpoint
from tillwatch.sources.store import Table

# Metrics reported for each grouping dimension, making up the board's ten KPI series.
METRICS_BY_DIMENSION = {
    "reason": (
        "count",
        "month_sum",
        "month_mean",
        "month_max",
        "life_sum",
        "life_mean",
        "life_max",
    ),
    "department": ("count", "month_sum", "life_sum"),
}

SUMMARY = Table("summary", partition="sheet", order=("sheet", "is_total", "reason"))


def build_board_report(rejections: DataFrame) -> dict[Table, DataFrame]:
    """Build the eleven report tables: the summary and one per KPI series, e.g. "reason_count"."""
    kpis = checkpoint(compute_rejection_kpis(rejections))
    tables = {SUMMARY: summarize_rejections(rejections)}
    for dimension, metrics in METRICS_BY_DIMENSION.items():
        for metric in metrics:
            table = Table(
                f"{dimension}_{metric}", partition="sheet", order=("sheet", "label")
            )
            tables[table] = kpis.filter(
                f"dimension = '{dimension}' AND metric = '{metric}'"
            )
    return tables


def _precise_mean(amount_col: str) -> Column:
    """Compute the mean as sum / count, since Spark's decimal `avg` keeps only six decimal places."""
    return safe_divide(F.sum(amount_col), F.count(amount_col))


def summarize_rejections(rejections: DataFrame) -> DataFrame:
    """Aggregate monthly cash by reason and add a total row. Blank reasons count only in the total."""
    return (
        rejections.groupingSets([["sheet", "reason"], ["sheet"]], "sheet", "reason")
        .agg(
            F.expr("count_if(month_amount <> 0) AS n_nonzero"),
            cash_sum("month_amount").alias("total"),
            _precise_mean("month_amount").alias("mean_amount"),
            F.max("month_amount").alias("max_amount"),
            (F.grouping("reason") == 1).alias("is_total"),
        )
        .filter("is_total OR reason <> ''")
        .fillna(TOTAL_LABEL, ["reason"])
    )


def compute_rejection_kpis(rejections: DataFrame) -> DataFrame:
    """Compute all metrics in `METRICS_BY_DIMENSION` in a single pass.

    Returns one `value` per `sheet`, `dimension`, `label` and `metric`.
    """
    metrics = {"count": F.count("*")}
    for period in ("month", "life"):
        metrics[f"{period}_sum"] = cash_sum(f"{period}_amount")
        metrics[f"{period}_mean"] = _precise_mean(f"{period}_amount")
        metrics[f"{period}_max"] = F.max(f"{period}_amount")
    dimension = F.when(F.grouping("reason") == 0, "reason").otherwise("department")
    is_reported = (F.col("dimension") == "reason") | F.col("metric").isin(
        *METRICS_BY_DIMENSION["department"]
    )
    return (
        rejections.groupingSets(
            [["sheet", name] for name in METRICS_BY_DIMENSION],
            "sheet",
            *METRICS_BY_DIMENSION,
        )
        .agg(
            dimension.alias("dimension"),
            *(
                agg_expr.cast("double").alias(name)
                for name, agg_expr in metrics.items()
            ),
        )
        .withColumn("label", F.coalesce(*METRICS_BY_DIMENSION))
        .unpivot(["sheet", "dimension", "label"], list(metrics), "metric", "value")
        .filter(is_reported)
    )


def compute_rejection_cash_share(rejections: DataFrame) -> DataFrame:
    """Compute each reason's share of the month's rejected cash."""
    totals = rejections.groupBy("sheet", "reason").agg(
        cash_sum("month_amount").alias("total")
    )
    return attach_totals(totals, ["sheet"], sheet_total=F.sum("total")).select(
        "sheet", "reason", "total", safe_divide("total", "sheet_total").alias("share")
    )


def count_reasons_after_first(rejections: DataFrame) -> DataFrame:
    """Count cases per reason, skipping the first reason in sort order, which is usually blank."""
    counts = rejections.groupBy("sheet", "reason").agg(F.count("*").alias("n_cases"))
    return (
        ordered.with_window_columns(
            counts, ["sheet"], ["reason"], place=ordered.row_number()
        )
        .filter("place > 1")
        .selectExpr("sheet", "place - 1 AS position", "reason", "n_cases")
    )


def compute_rejection_trend(case_log: DataFrame) -> DataFrame:
    """Count monthly reviews and rejections per department from the full log, zero-filling gaps."""
    counts = checkpoint(
        get_dated_decisions(case_log)
        .groupBy("month", "department")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_rejection()).alias("n_rejected"),
        )
    )
    months = counts.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH) AS months"
    )
    date_spine = replicate_series(
        months.selectExpr("explode(months) AS month"),
        counts.select("department").distinct(),
    )
    department_window = Window.partitionBy("department").orderBy("month")
    ytd_window = Window.partitionBy("department", F.year("month")).orderBy("month")
    return (
        date_spine.join(counts, ["month", "department"], "left")
        .fillna(0, ["n_reviews", "n_rejected"])
        .withColumns(
            {
                "rejection_rate": safe_divide("n_rejected", "n_reviews"),
                "rejected_change": F.col("n_rejected")
                - F.lag("n_rejected").over(department_window),
                "rejected_in_year": F.sum("n_rejected").over(ytd_window),
            }
        )
    )
