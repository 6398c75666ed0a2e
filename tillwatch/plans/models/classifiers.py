"""Logistic regression trained on past reviews.

A model is a small DataFrame of `feature` and `weight`. This makes it auditable, lets it be stored
alongside the scores, and makes scoring a column expression that also works on streaming data.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.plans.reviews.log import is_decided
from tillwatch.session import checkpoint

INTERCEPT = "(intercept)"
# L2 regularization strength. It is divided by the training set size, so more labels weaken it.
PRIOR_STRENGTH = 5.0


def label_accounts(
    accounts: DataFrame,
    case_log: DataFrame,
    is_positive: Column,
    held_out_sheets: Sequence[str],
) -> DataFrame:
    """Return `account_pk`, `label` and `held_out` for every account.

    The label is 1 if any decided review satisfies `is_positive`, 0 if none does, and null if there
    are no decided reviews. Any decided review in `held_out_sheets` excludes the account from training.
    """
    review_labels = (
        case_log.filter(is_decided())
        .groupBy("public_id")
        .agg(
            F.bool_or(is_positive).cast("int").alias("label"),
            F.bool_or(F.col("sheet").isin(list(held_out_sheets))).alias("held_out"),
        )
    )
    labelled = accounts.join(review_labels, "public_id", "left").fillna(
        False, ["held_out"]
    )
    return labelled.select("account_pk", "label", "held_out")


def fit(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit a model on the `examples` that have a `label` and are not `held_out`.

    If either class is missing, return an intercept-only model that predicts the smoothed base rate.
    """
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    labelled = examples.filter("label IS NOT NULL AND NOT held_out")
    training = checkpoint(assembler.transform(labelled).select("label", "features"))
    class_counts = training.selectExpr("count_if(label = 1)", "count_if(label = 0)")
    n_positive, n_negative = class_counts.first()
    weights = {INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
    if n_positive and n_negative:
        # With so few features, iteratively reweighted least squares needs far fewer passes than L-BFGS.
        reg_param = PRIOR_STRENGTH / (n_positive + n_negative)
        model = GeneralizedLinearRegression(family="binomial", regParam=reg_param).fit(
            training
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients)),
        }
    values_sql = ", ".join(
        f"('{name}', double('{float(weight)!r}'))" for name, weight in weights.items()
    )
    return examples.sparkSession.sql(
        f"VALUES {values_sql} AS model(feature, weight)"
    ).coalesce(1)


def score(model: DataFrame) -> Column:
    """Return the predicted probability of label 1 as an expression over the feature columns."""
    terms = [
        f"double('{weight!r}')" + ("" if feature == INTERCEPT else f" * `{feature}`")
        for feature, weight in sorted(model.collect())
    ]
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")
