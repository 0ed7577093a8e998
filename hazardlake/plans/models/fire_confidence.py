"""Predict a fire detection's confidence class from its measurements using linear discriminant analysis (LDA).

Training is one aggregation. Features are fixed-point integers summed as decimals, so the model is
bit-for-bit reproducible regardless of partitioning.
"""

from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.defaults import TRAINING_CUTOFF
from hazardlake.functions.columns import with_columns_evaluated_once
from hazardlake.functions.times import timestamp_literal
from hazardlake.plans.silver.fires import DETECTION_KEY, read_detections

FEATURES = ("bright_ti4", "bright_ti5", "frp", "scan", "track", "is_night")
NOMINAL = "n"

# Features are log-scaled, which bounds any finite double by 711, and stored as integer millionths.
_FIXED_POINT_SCALE = 1_000_000
_RIDGE = 1e-6


@dataclass(frozen=True)
class ConfidenceModel:
    """Linear classifier that scores each class using features centered on their training means."""

    means: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]
    offsets: dict[str, float]

    def predict(self, detections: DataFrame) -> DataFrame:
        """Add `predicted_confidence`, imputing missing features with their training means."""
        centered_features = {
            f"_{name}": F.coalesce(feature - mean, F.lit(0.0))
            for (name, feature), mean in zip(
                _features().items(), self.means, strict=True
            )
        }

        def score_class(label: str) -> Column:
            terms = (
                weight * F.col(name)
                for name, weight in zip(
                    centered_features, self.weights[label], strict=True
                )
            )
            return F.struct(
                (self.offsets[label] + sum(terms)).alias("score"),
                F.lit(label).alias("label"),
            )

        best_label = F.array_max(F.array(*map(score_class, self.weights)))["label"]
        return detections.withColumns(centered_features).select(
            *detections.columns, best_label.alias("predicted_confidence")
        )


def fit_confidence_model(detections: DataFrame) -> ConfidenceModel:
    """Fit on all detections, mean-imputing missing features. With no training rows, the model always predicts nominal."""
    training_df = with_columns_evaluated_once(detections, **_features()).select(
        "confidence", *FEATURES
    )
    imputation_means = training_df.agg(
        *(F.avg(F.col(name).cast("decimal(28, 0)")).cast("bigint") for name in FEATURES)
    ).first()
    training_df = training_df.fillna(
        {name: mean or 0 for name, mean in zip(FEATURES, imputation_means, strict=True)}
    )
    terms = [F.lit(1).cast("bigint"), *map(F.col, FEATURES)]
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    product_sums = [
        F.sum((terms[i] * terms[j]).cast("decimal(28, 0)")) for i, j in index_pairs
    ]
    class_sums = sorted(training_df.groupBy("confidence").agg(*product_sums).collect())
    if not class_sums:
        zeros = (0.0,) * len(FEATURES)
        return ConfidenceModel(zeros, {NOMINAL: zeros}, {NOMINAL: 0.0})

    moments = np.zeros((len(class_sums), len(terms), len(terms)))
    for column_index, (i, j) in enumerate(index_pairs, start=1):
        moments[:, i, j] = moments[:, j, i] = [
            float(row[column_index]) for row in class_sums
        ]
    counts = moments[:, 0, 0]
    priors = counts / counts.sum()
    class_means = moments[:, 0, 1:] / counts[:, None]
    means = priors @ class_means
    covariance = (
        moments[:, 1:, 1:].sum(axis=0) / counts.sum()
        - (class_means.T * priors) @ class_means
    )
    # Regularize: a feature with zero within-class variance would make the covariance matrix singular.
    covariance += np.diag(_RIDGE * covariance.diagonal() + 1)
    weights = np.linalg.solve(covariance, (class_means - means).T).T
    offsets = np.log(priors) - (weights * (class_means - means)).sum(axis=1) / 2
    labels = [row["confidence"] for row in class_sums]
    return ConfidenceModel(
        tuple(means.tolist()),
        dict(zip(labels, map(tuple, weights.tolist()), strict=True)),
        dict(zip(labels, offsets.tolist(), strict=True)),
    )


def fire_confidence_model(
    spark: SparkSession, data_dir: str, *, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on detections before `training_ends` and predict confidence for the rest, to spot likely label errors."""
    detections = read_detections(spark, data_dir)
    is_training = F.col("detected_at") < timestamp_literal(training_ends)
    predictions = fit_confidence_model(detections.filter(is_training)).predict(
        detections.filter(~is_training)
    )
    return predictions.select(
        "data_id", *DETECTION_KEY[:-1], "confidence", "predicted_confidence"
    )


def _features() -> dict[str, Column]:
    def to_log_fixed_point(value: Column) -> Column:
        return F.rint(
            F.signum(value) * F.log1p(F.abs(value)) * _FIXED_POINT_SCALE
        ).cast("bigint")

    is_night = (F.col("daynight") == "N").cast("double")
    return {
        name: to_log_fixed_point(is_night if name == "is_night" else F.col(name))
        for name in FEATURES
    }
