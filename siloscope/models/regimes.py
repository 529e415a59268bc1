"""Cluster silos by their mean conditions so that similar silos can share thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, sqrt

from siloscope.functions.numbers import null_if_missing
from siloscope.models.scaling import compute_column_stats
from siloscope.operators.skew import lookup_join
from siloscope.session import run_concurrently, create_small_dataframe
from siloscope.sources.scratch import materialize

NUM_REGIMES = 5

# k-means converges to a local optimum, so keep the best of several initialisations.
_NUM_INITIALIZATIONS = 4

_MEAN_SOURCE_COLUMNS = {
    "mean_temperature": "avg_temperature",
    "mean_humidity": "avg_humidity",
    "mean_co2_ppm": "avg_co2_ppm",
}


def compute_mean_conditions(records: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and CO2 per silo, dropping silos that lack any of the three."""
    means = (
        avg(null_if_missing(col(source))).alias(name)
        for name, source in _MEAN_SOURCE_COLUMNS.items()
    )
    return records.groupBy("silo_id").agg(*means).dropna()


def cluster_silos(records: DataFrame, num_clusters: int = NUM_REGIMES) -> DataFrame:
    """Run k-means on standardised mean conditions and return each silo's cluster and distance to its centroid.

    Clusters are numbered from 1 in order of their lowest silo ID.
    """
    spark = records.sparkSession
    silos = materialize(compute_mean_conditions(records))
    features = [
        stats.standardised
        for stats in compute_column_stats(silos, list(_MEAN_SOURCE_COLUMNS))
    ]
    points = silos.withColumn("features", array_to_vector(array(*features)))

    def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=4, maxIter=300, tol=1e-4
        ).fit(points)
        return (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
            model,
        )

    if points.isEmpty():
        assigned = points.withColumn("prediction", lit(0))
    else:
        *_, best = min(
            run_concurrently(spark, fit_kmeans, range(_NUM_INITIALIZATIONS)),
            key=lambda result: result[:2],
        )
        assigned = best.transform(points)

    centroids = assigned.groupBy("prediction").agg(
        F.min("silo_id").alias("first"), array(*map(avg, features))
    )
    ordered = sorted(centroids.collect(), key=lambda row: row.first)
    numbered = [
        (prediction, cluster_id, centroid)
        for cluster_id, (prediction, _, centroid) in enumerate(ordered, 1)
    ]
    clusters = create_small_dataframe(
        spark, numbered, "prediction INT, cluster_id INT, centre ARRAY<DOUBLE>"
    )
    distance = sqrt(
        sum(
            (feature - col("centre")[index]) ** 2
            for index, feature in enumerate(features)
        )
    )
    return lookup_join(assigned, clusters, "prediction").select(
        *silos.columns, "cluster_id", distance.alias("distance")
    )
