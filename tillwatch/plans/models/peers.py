"""Peer segmentation and outlier scoring on the output of `features.usage_points`."""

from operator import itemgetter

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.plans.models.features import USAGE_FEATURES

N_SEGMENTS = 6
_SEED = 1
# The features are log-scaled, so a variance below this is floating-point noise.
_VARIANCE_EPSILON = 1e-12


def assign_segments(features: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Add each account's k-means `segment`, numbered from 0 in ascending order of cash."""
    centres = sorted(
        _fit_cluster_centres(features, n_segments),
        key=itemgetter(USAGE_FEATURES.index("log_cash")),
    )
    distances = F.array(
        *(
            F.expr(_build_squared_norm_expr(_build_offset_exprs(centre)))
            for centre in centres
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return features.withColumn("segment", nearest_index.cast("int"))


def _fit_cluster_centres(features: DataFrame, n_segments: int) -> list[np.ndarray]:
    # Spark's k-means fails with fewer distinct points than clusters, so use the points as centres.
    distinct_points = features.select(*USAGE_FEATURES).distinct().take(n_segments + 1)
    if len(distinct_points) <= n_segments:
        return [np.array(point) for point in sorted(distinct_points)] or [
            np.zeros(len(USAGE_FEATURES))
        ]
    vectors = VectorAssembler(
        inputCols=list(USAGE_FEATURES), outputCol="features"
    ).transform(features)
    kmeans = KMeans(k=n_segments, seed=_SEED, initSteps=5, maxIter=100, tol=0.02)
    return kmeans.fit(vectors).clusterCenters()


def compute_segment_centres(segmented: DataFrame) -> DataFrame:
    """Return the account count and centroid of each segment."""
    means = [F.avg(name).alias(name) for name in USAGE_FEATURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("n_accounts"), *means)


def score_outliers(features: DataFrame) -> DataFrame:
    """Add each account's Mahalanobis distance from the mean as `score`.

    The distance is the norm of the centred features projected onto the principal components, each
    scaled by its standard deviation. Components with near-zero variance are dropped.
    """
    moments = [f"avg({name})" for name in USAGE_FEATURES]
    moments += [
        f"covar_pop({left}, {right})"
        for left in USAGE_FEATURES
        for right in USAGE_FEATURES
    ]
    values = np.array([value or 0.0 for value in features.selectExpr(*moments).first()])
    mean = values[: len(USAGE_FEATURES)]
    covariance = values[len(USAGE_FEATURES) :].reshape(len(USAGE_FEATURES), -1)
    variances, eigenvectors = np.linalg.eigh(covariance)
    has_variance = variances > _VARIANCE_EPSILON
    whitening_matrix = (
        eigenvectors[:, has_variance] / np.sqrt(variances[has_variance])
    ).T
    projections = [
        " + ".join(
            f"{offset} * {_to_double_literal(factor)}"
            for offset, factor in zip(_build_offset_exprs(mean), axis)
        )
        for axis in whitening_matrix
    ]
    return features.withColumn(
        "score", F.expr(f"sqrt({_build_squared_norm_expr(projections)})")
    )


def _to_double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def _build_offset_exprs(centre: np.ndarray) -> list[str]:
    return [
        f"({name} - {_to_double_literal(value)})"
        for name, value in zip(USAGE_FEATURES, centre)
    ]


def _build_squared_norm_expr(coordinates: list[str]) -> str:
    return " + ".join(f"pow({coordinate}, 2)" for coordinate in coordinates) or "0D"
