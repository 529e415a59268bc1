"""Evaluate spoilage scorers on held-out samples."""

from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import fmean

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, pmod, try_divide

from siloscope.models.logistic import logistic
from siloscope.models.spoilage import SEED, SpoilageScorer, forest
from siloscope.operators.ordering import OrderedGroups
from siloscope.operators.risk import filter_labelled_samples
from siloscope.session import run_concurrently, create_small_dataframe, union_all
from siloscope.sources.scratch import cached, materialize

NUM_FOLDS = 3

_COMPARISON_SCHEMA = "model_name STRING, fold INT, train_rows BIGINT, test_rows BIGINT, auc DOUBLE, is_best BOOLEAN"


def boosted() -> GBTClassifier:
    """Create a gradient-boosted classifier. It uses a few shallow trees because they are trained sequentially."""
    return GBTClassifier(
        labelCol="spoiled",
        maxIter=15,
        maxDepth=3,
        stepSize=0.2,
        minInstancesPerNode=10,
        seed=SEED,
    )


def evaluate_predictions(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the exact ROC ``auc`` and mean ``squared_error`` of ``risk_probability`` against ``spoiled`` per group.

    The AUC is the fraction of (positive, negative) pairs that the score ranks correctly, with ties counting as
    half. It is computed from a cumulative count over the distinct scores, without generating the pairs, and is null
    unless the group contains both classes.
    """
    score = col("risk_probability")
    positives = col("spoiled_rows")
    negatives = col("sound_rows")
    counts_by_score = predictions.groupBy(*keys, score).agg(
        count_if(col("spoiled") == 1).cast("double").alias("spoiled_rows"),
        count_if(col("spoiled") == 0).cast("double").alias("sound_rows"),
    )
    concordant = F.sum(positives * (col("sound_so_far") - negatives / 2))
    mse = try_divide(
        F.sum(positives * (1 - score) ** 2 + negatives * score**2),
        F.sum(positives + negatives),
    )
    return (
        OrderedGroups.of(counts_by_score, keys, [score])
        .so_far(sound_so_far=(F.sum, negatives))
        .rows.groupBy(*keys)
        .agg(
            try_divide(concordant, F.sum(positives) * F.sum(negatives)).alias("auc"),
            mse.alias("squared_error"),
        )
    )


def cross_validate(samples: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Compute per-fold AUC for the rule-based scorer and three classifiers, flagging the best by mean AUC.

    Folds are grouped by silo, so no model is tested on a silo it was trained on.
    """
    spark = samples.sparkSession
    classifiers = {
        "forest": forest,
        "boosted": boosted,
        "logistic": logistic,
        "rule": None,
    }
    silo_fold = coalesce(pmod("silo_id", lit(num_folds)), lit(0)).cast("int")

    with cached(filter_labelled_samples(samples).withColumn("fold", silo_fold)) as df:
        count_rows = df.groupBy("fold", "spoiled").count().collect()
        counts = Counter({(fold, label): count for fold, label, count in count_rows})

        def count_train_labels(fold: int) -> list[int]:
            return [
                sum(counts[other, label] for other in range(num_folds) if other != fold)
                for label in (0, 1)
            ]

        def fit_and_score(trial: tuple[str, int]) -> DataFrame:
            name, fold = trial
            classifier = classifiers[name]
            scorer = (
                SpoilageScorer.fit(df.filter(col("fold") != fold), classifier())
                if classifier
                else SpoilageScorer()
            )
            scored = scorer.score(df.filter(col("fold") == fold))
            return materialize(
                scored.select(
                    lit(name).alias("model_name"), "fold", "spoiled", "risk_probability"
                )
            )

        trials = list(product(classifiers, range(num_folds)))
        predictions = union_all(run_concurrently(spark, fit_and_score, trials))

    aucs = {name: {} for name in classifiers}
    for row in evaluate_predictions(predictions, "model_name", "fold").collect():
        if row.auc is not None and all(count_train_labels(row.fold)):
            aucs[row.model_name][row.fold] = row.auc
    best = min(
        filter(aucs.get, aucs),
        key=lambda name: (-fmean(aucs[name].values()), name),
        default=None,
    )
    results = [
        (
            name,
            fold,
            sum(count_train_labels(fold)),
            counts[fold, 0] + counts[fold, 1],
            aucs[name].get(fold),
            name == best,
        )
        for name, fold in trials
    ]
    return create_small_dataframe(spark, results, _COMPARISON_SCHEMA)
