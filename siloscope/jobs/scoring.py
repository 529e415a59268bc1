"""Jobs that train the spoilage random forest and score stored records with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from siloscope.models.evaluation import evaluate_predictions
from siloscope.models.spoilage import (
    SpoilageScorer,
    get_training_samples,
    add_train_test_split,
)
from siloscope.sources.store import TableStore, TableWrite, replace
from siloscope.sources.tables import InputTables


def train_and_save_model(
    tables: InputTables, model_folder: str, partitions: int | None = None
) -> SpoilageScorer:
    """Fit the model on labelled samples from before the latest month and save it to a new folder."""
    scorer = SpoilageScorer.fit(
        get_training_samples(tables["spoilage_samples"]), partitions=partitions
    )
    scorer.save(model_folder)
    return scorer


def train_model(
    tables: InputTables,
    store: TableStore,
    model_folder: str,
    partitions: int | None = None,
) -> None:
    """Fit and save the model, then evaluate it with the latest month as the test set.

    Writes ``sample_scores``, and ``training_report`` with the sample count, ROC AUC and mean squared error of the
    'train', 'test' and 'unlabelled' splits.
    """

    def derive_training_report(written: dict[str, DataFrame]) -> list[TableWrite]:
        scores = written["sample_scores"]
        split_counts = scores.groupBy("data_split").agg(count("*").alias("samples"))
        return [
            replace(
                "training_report",
                split_counts.join(
                    evaluate_predictions(scores, "data_split"), "data_split"
                ),
            )
        ]

    scored = train_and_save_model(tables, model_folder, partitions).score(
        add_train_test_split(tables.parallel("spoilage_samples"))
    )
    sample_scores = scored.select(
        "sample_id", "data_split", "spoiled", "risk_probability"
    )
    store.commit(replace("sample_scores", sample_scores), derive=derive_training_report)


def score_records(tables: InputTables, store: TableStore, model_folder: str) -> None:
    """Write ``record_scores`` for every stored record using the saved model, falling back to rule-based scoring."""
    scored = SpoilageScorer.load(model_folder).score(tables.parallel("stored_metrics"))
    output_cols = (
        "metric_id",
        "silo_id",
        "scorer",
        "rule_probability",
        "risk_probability",
        "risk_category",
    )
    store.commit(replace("record_scores", scored.select(*output_cols)))
