"""Rule-based spoilage scoring of period records, with feature extraction, evaluation and episode detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from siloscope.functions.risk import (
    RISK_CATEGORIES,
    CRITICAL,
    HIGH,
    Conditions,
    get_category_attribute,
)
from siloscope.functions.times import seconds_between
from siloscope.operators.ordering import OrderedGroups
from siloscope.operators.projection import compute_once
from siloscope.session import built_once


def with_rule_risk(records: DataFrame) -> DataFrame:
    """Add the rule's ``branch``, ``risk_probability`` and ``risk_category``; input statistics are unchanged."""
    input_cols, score_cols, category_cols = _build_rule_columns()
    return (
        compute_once(records.withColumns(input_cols), **score_cols)
        .withColumns(category_cols)
        .drop(*input_cols)
    )


@built_once
def _build_rule_columns() -> tuple[dict[str, Column], ...]:
    input_cols = {
        f"_{name}": expr for name, expr in vars(Conditions.of_record()).items()
    }
    branch, probability = Conditions(*map(col, input_cols)).rule()
    category = get_category_attribute(col("risk_probability"))
    return (
        input_cols,
        {"branch": branch, "risk_probability": probability},
        {"risk_category": category},
    )


def with_advice(scored: DataFrame) -> DataFrame:
    """Add the colour ``marker`` and the ``advice`` corresponding to ``risk_probability``."""
    return scored.withColumns(
        {
            name: get_category_attribute(col("risk_probability"), name)
            for name in ("marker", "advice")
        }
    )


@built_once
def feature_columns() -> tuple[Column, ...]:
    """Return the aliased model feature columns in feature vector order."""
    return tuple(
        expr.alias(name) for name, expr in Conditions.of_record().features().items()
    )


def extract_spoilage_features(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the ten model features of each record."""
    return records.select(*passthrough_cols, *feature_columns())


def filter_labelled_samples(samples: DataFrame) -> DataFrame:
    """Keep samples with an observed outcome (``spoiled`` is 0 or 1)."""
    return samples.filter(col("spoiled").isin(0, 1))


def evaluate_rule(samples: DataFrame) -> DataFrame:
    """Compute each risk category's spoilage rate, and the precision and recall of flagging at or above it."""
    category_stats = (
        with_rule_risk(filter_labelled_samples(samples))
        .groupBy(col("risk_category").alias("given"))
        .agg(
            count("*").alias("rows"),
            F.sum("spoiled").alias("spoiled"),
            avg("risk_probability").alias("probability"),
            avg((col("risk_probability") - col("spoiled")) ** 2).alias("error"),
        )
    )
    labels = array(*(lit(category.label) for category in RISK_CATEGORIES))
    predicted_category = col("given")
    threshold_category = col("risk_category")
    is_same_category = predicted_category == threshold_category
    is_flagged = array_position(labels, predicted_category) <= array_position(
        labels, threshold_category
    )
    true_positives = F.sum(when(is_flagged, col("spoiled")))
    return (
        category_stats.withColumn("risk_category", explode(labels))
        .groupBy("risk_category")
        .agg(
            F.max(when(is_same_category, col("rows"))).alias("samples"),
            F.max(when(is_same_category, col("spoiled"))).alias("spoiled_samples"),
            F.max(when(is_same_category, col("spoiled") / col("rows"))).alias(
                "spoil_rate"
            ),
            F.max(when(is_same_category, col("probability"))).alias("mean_probability"),
            F.max(when(is_same_category, col("error"))).alias("squared_error"),
            try_divide(true_positives, F.sum(when(is_flagged, col("rows")))).alias(
                "flag_precision"
            ),
            try_divide(true_positives, F.sum("spoiled")).alias("flag_recall"),
        )
        .filter(col("samples").isNotNull())
    )


def find_high_risk_episodes(records: DataFrame) -> DataFrame:
    """Merge each silo's overlapping or adjacent periods of high or critical risk into episodes."""
    start = col("period_start")
    end = col("period_end")
    high_risk_periods = (
        with_rule_risk(records.filter(col("silo_id").isNotNull() & (end > start)))
        .filter(col("risk_category").isin(HIGH, CRITICAL))
        .select(
            "silo_id",
            "metric_id",
            "period_start",
            "period_end",
            "risk_probability",
            "risk_category",
        )
    )
    is_episode_start = col("reach").isNull() | (start > col("reach"))
    return (
        OrderedGroups.of(high_risk_periods, ["silo_id"], ["period_start", "metric_id"])
        .before(reach=(F.max, end))
        .so_far(started_at=(F.max, when(is_episode_start, start)))
        .rows.groupBy("silo_id", "started_at")
        .agg(
            F.max(end).alias("ended_at"),
            seconds_between("started_at", F.max(end)).alias("duration_s"),
            count("*").alias("records"),
            count_if(col("risk_category") == CRITICAL).alias("critical_records"),
            F.max("risk_probability").alias("peak_probability"),
        )
    )
