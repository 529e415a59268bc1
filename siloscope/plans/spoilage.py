"""Rule-based and model-based spoilage risk queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siloscope.jobs import scoring
from siloscope.models import drift, evaluation, logistic, regimes, spoilage
from siloscope.operators import risk, windows
from siloscope.plans.running import run_job
from siloscope.sources.scratch import scratch_folder
from siloscope.sources.tables import InputTables


def heuristic_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored record's rule-based risk with its category, colour marker and advice."""
    scored_records = risk.with_advice(
        risk.with_rule_risk(InputTables(spark, data_dir)["stored_metrics"])
    )
    return scored_records.select(
        "metric_id",
        "silo_id",
        "branch",
        "risk_probability",
        "risk_category",
        "marker",
        "advice",
    )


def spoilage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten model features for each stored record."""
    return risk.extract_spoilage_features(
        InputTables(spark, data_dir)["stored_metrics"], "metric_id"
    )


def high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each silo's contiguous periods of high or critical risk, with their durations."""
    return risk.find_high_risk_episodes(InputTables(spark, data_dir)["stored_metrics"])


def rule_risk_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based risk categories against observed outcomes."""
    return risk.evaluate_rule(InputTables(spark, data_dir)["spoilage_samples"])


def train_spoilage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then return each sample's split and predicted probability."""
    return run_job(
        spark, data_dir, scoring.train_model, f"{scratch_folder(spark)}/model"
    ).read("sample_scores")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then reload it to score each stored record."""
    model_dir = f"{scratch_folder(spark)}/model"
    scoring.train_and_save_model(InputTables(spark, data_dir), model_dir)
    return run_job(spark, data_dir, scoring.score_records, model_dir).read(
        "record_scores"
    )


def compare_spoilage_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the rule, random forest, boosted trees and logistic regression on held-out silos."""
    return evaluation.cross_validate(InputTables(spark, data_dir)["spoilage_samples"])


def spoilage_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the random forest."""
    return spoilage.compute_feature_importance(
        spoilage.get_training_samples(InputTables(spark, data_dir)["spoilage_samples"])
    )


def spoilage_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between training samples and current windows to detect when retraining is needed."""
    tables = InputTables(spark, data_dir)
    current_windows = windows.build_window_report(
        tables.parallel("sensor_history"), tables["devices"], tables["silos"]
    )
    return drift.compute_feature_drift(
        spoilage.get_training_samples(tables["spoilage_samples"]), current_windows
    )


def logistic_spoilage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on the ten features and return its coefficients."""
    return logistic.fit_logistic_coefficients(
        InputTables(spark, data_dir)["spoilage_samples"]
    )


def silo_condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group silos into five clusters by storage conditions and return each silo's assignment."""
    return regimes.cluster_silos(InputTables(spark, data_dir)["stored_metrics"])
