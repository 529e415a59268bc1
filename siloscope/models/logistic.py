"""An interpretable logistic regression model for spoilage."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from siloscope.functions.risk import FEATURES
from siloscope.models.scaling import compute_column_stats
from siloscope.operators.risk import filter_labelled_samples, extract_spoilage_features
from siloscope.session import create_small_dataframe
from siloscope.sources.scratch import cached

# L2 regularisation: the objective is the mean logistic loss plus this factor times the sum of squared weights.
WEIGHT_PENALTY = 0.005

_TERMS_SCHEMA = "term STRING, coefficient DOUBLE, feature_mean DOUBLE, feature_std DOUBLE, objective DOUBLE"


def logistic() -> LogisticRegression:
    """Create the estimator for already standardised features. ``regParam`` is doubled because MLlib halves it."""
    return LogisticRegression(
        labelCol="spoiled",
        regParam=2 * WEIGHT_PENALTY,
        standardization=False,
        maxIter=1_000,
        tol=1e-9,
    )


def fit_logistic_coefficients(samples: DataFrame) -> DataFrame:
    """Fit the model and return its intercept and standardised coefficients, or no rows if either class is missing."""
    terms = []
    with cached(
        extract_spoilage_features(filter_labelled_samples(samples), "spoiled")
    ) as train:
        label_stats, *feature_stats = compute_column_stats(
            train, ["spoiled", *FEATURES]
        )
        if label_stats.std:
            features = array_to_vector(
                array(*(stats.standardised for stats in feature_stats))
            )
            model = logistic().fit(train.select("spoiled", features.alias("features")))
            objective = model.summary.objectiveHistory[-1]
            terms.append(("intercept", model.intercept, None, None, objective))
            for stats, weight in zip(
                feature_stats, model.coefficients.toArray().tolist(), strict=True
            ):
                terms.append((stats.column, weight, stats.mean, stats.std, objective))
    return create_small_dataframe(samples.sparkSession, terms, _TERMS_SCHEMA)
