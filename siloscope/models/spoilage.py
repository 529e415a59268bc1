"""Predict spoilage within 24 hours using a random forest, with a rule-based fallback."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from siloscope.functions.risk import FEATURES, get_category_attribute
from siloscope.functions.times import SECONDS_PER_DAY, add_seconds
from siloscope.operators.risk import (
    feature_columns,
    extract_spoilage_features,
    with_rule_risk,
)
from siloscope.sources.scratch import cached

logger = logging.getLogger(__name__)

TEST_DAYS = 30
SEED = 42

_MIN_PARTITIONS = 8
_PARTITION_ROWS = 250_000


def forest() -> RandomForestClassifier:
    """Create the random forest classifier. Node IDs are cached to avoid sending the growing trees to every task."""
    return RandomForestClassifier(
        labelCol="spoiled",
        numTrees=100,
        maxDepth=10,
        minInstancesPerNode=2,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )


def add_train_test_split(samples: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Add ``data_split``. The latest days are held out because the model scores data newer than its training set."""
    is_recent = (
        col("observed_at")
        > samples.agg(
            add_seconds(F.max("observed_at"), -test_days * SECONDS_PER_DAY)
        ).scalar()
    )
    split = when(
        col("spoiled").isin(0, 1), when(is_recent, "test").otherwise("train")
    ).otherwise("unlabelled")
    return samples.withColumn("data_split", split)


def get_training_samples(samples: DataFrame) -> DataFrame:
    """Return the labelled samples from before the holdout period."""
    return add_train_test_split(samples).filter(col("data_split") == "train")


def build_feature_vector() -> Column:
    """Assemble the ten features of a period record into an MLlib vector."""
    return array_to_vector(array(*feature_columns()))


@dataclass(frozen=True)
class SpoilageScorer:
    """Scores records with a fitted scaler and classifier, falling back to the spoilage rule if no model is usable."""

    model: PipelineModel | None = None

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        classifier: Estimator | None = None,
        partitions: int | None = None,
    ) -> SpoilageScorer:
        """Fit the random forest, or ``classifier``, on labelled samples. Fall back to the rule if a class is missing.

        The forest draws bootstrap samples per partition, so rows are repartitioned and sorted by ``sample_id``, and
        the default number of ``partitions`` depends only on the row count. The same samples therefore produce the
        same model regardless of input partitioning or cluster.
        """
        partitions = partitions or max(
            _MIN_PARTITIONS, samples.count() // _PARTITION_ROWS
        )
        repartitioned = samples.repartition(
            partitions, "sample_id"
        ).sortWithinPartitions("sample_id")
        with cached(
            repartitioned.select("spoiled", build_feature_vector().alias("unscaled"))
        ) as train:
            if train.select("spoiled").distinct().count() < 2:
                logger.warning(
                    "the samples do not have both outcomes; the rule stays in use"
                )
                return cls()
            scaler = StandardScaler(
                inputCol="unscaled", outputCol="features", withMean=True
            )
            return cls(Pipeline(stages=[scaler, classifier or forest()]).fit(train))

    @classmethod
    def load(cls, model_dir: str) -> SpoilageScorer:
        """Load a saved model. On any failure, log a warning and fall back to the rule so that scoring can continue."""
        try:
            model = PipelineModel.load(str(model_dir))
            signature = (
                model.stages[0].getInputCol(),
                model.stages[-1].numFeatures,
                model.stages[-1].numClasses,
            )
            if signature != ("unscaled", len(FEATURES), 2):
                raise ValueError("not a spoilage model")
        except Exception as error:
            logger.warning(
                "no usable model in %s (%s); the rule stays in use",
                model_dir,
                type(error).__name__,
            )
            return cls()
        return cls(model)

    def save(self, model_dir: str) -> None:
        """Save the scaler and classifier pipeline to a new directory. This is a no-op for the rule-based scorer."""
        if self.model:
            self.model.save(str(model_dir))

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``scorer``, ``rule_probability``, ``risk_probability`` and ``risk_category``."""
        rule_scores = (
            with_rule_risk(records)
            .drop("branch")
            .withColumn("rule_probability", col("risk_probability"))
        )
        if not self.model:
            return rule_scores.withColumn("scorer", lit("rule"))
        return (
            self.model.transform(
                rule_scores.withColumn("unscaled", build_feature_vector())
            )
            .withColumn("risk_probability", vector_to_array(col("probability"))[1])
            .withColumn(
                "risk_category", get_category_attribute(col("risk_probability"))
            )
            .select(*rule_scores.columns, lit("model").alias("scorer"))
        )


def compute_feature_importance(train: DataFrame) -> DataFrame:
    """Fit the random forest and return each feature's impurity-based importance, rank and per-class means."""
    model = SpoilageScorer.fit(train).model
    importances = (
        model.stages[-1].featureImportances.toArray().tolist()
        if model
        else [0.0] * len(FEATURES)
    )
    ranked = sorted(
        zip(FEATURES, importances, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    rows = (
        struct(
            lit(name).alias("feature"),
            lit(importance).alias("importance"),
            lit(rank).alias("importance_rank"),
            avg(when(col("spoiled") == 1, col(name))).alias("mean_spoiled"),
            avg(when(col("spoiled") == 0, col(name))).alias("mean_sound"),
        )
        for rank, (name, importance) in enumerate(ranked, 1)
    )
    return (
        extract_spoilage_features(train, "spoiled")
        .agg(array(*rows).alias("rows"))
        .select(inline("rows"))
    )
