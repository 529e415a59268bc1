"""Measure feature drift between a model's training data and the live windows it scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
)

from siloscope.functions.risk import FEATURES
from siloscope.operators.risk import extract_spoilage_features
from siloscope.session import create_small_dataframe

_DECIMALS = 6

# Evenly spaced quantiles per distribution, enough to estimate the KS distance to within about 0.002.
_NUM_QUANTILES = 2_000
_RANK_ACCURACY = 10_000

_DRIFT_SCHEMA = (
    "feature_name STRING, train_rows BIGINT, live_rows BIGINT, train_mean DOUBLE, live_mean DOUBLE, "
    "outside_rows BIGINT, distance DOUBLE"
)


def compute_feature_drift(train: DataFrame, live: DataFrame) -> DataFrame:
    """Compute each feature's means, count of live rows outside the training range, and Kolmogorov-Smirnov distance.

    Each input is scanned once and reduced to mergeable quantile sketches, so no raw rows are shuffled or sorted.
    Features are compared to six decimal places. Metrics that need both inputs are null if either is empty.
    """
    value = F.round("value", _DECIMALS)
    feature_name = col("feature_name")
    train_stats = _summarize_features(
        train, F.min(value).alias("least"), F.max(value).alias("greatest")
    )
    is_out_of_range = lit(False)
    for feature, summary in train_stats.items():
        is_out_of_range |= (feature_name == feature) & ~value.between(
            summary.least, summary.greatest
        )
    live_stats = _summarize_features(live, count_if(is_out_of_range).alias("outside"))

    def compare_feature(feature: str) -> tuple:
        stats = [
            by_feature.get(feature, Row(rows=0, mean=None))
            for by_feature in (train_stats, live_stats)
        ]
        drift = (
            (stats[1].outside, _ks_distance(*(s.steps for s in stats)))
            if train_stats and live_stats
            else (None, None)
        )
        return feature, *(s.rows for s in stats), *(s.mean for s in stats), *drift

    return create_small_dataframe(
        train.sparkSession, map(compare_feature, FEATURES), _DRIFT_SCHEMA
    )


def _summarize_features(records: DataFrame, *extra_aggs: Column) -> dict[str, Row]:
    values = extract_spoilage_features(records).unpivot(
        [], None, "feature_name", "value"
    )
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES))})"
    )
    quantiles = percentile_approx(
        F.round("value", _DECIMALS), probabilities, _RANK_ACCURACY
    ).alias("steps")
    stats = values.groupBy("feature_name").agg(
        count("*").alias("rows"), avg("value").alias("mean"), quantiles, *extra_aggs
    )
    return {summary.feature_name: summary for summary in stats.collect()}


def _ks_distance(left: list[float], right: list[float]) -> float:
    """Estimate the KS distance between two quantile lists, using the fraction at or below each value as the CDF."""
    cdfs = [
        np.searchsorted(quantiles, left + right, "right") / _NUM_QUANTILES
        for quantiles in (left, right)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())
