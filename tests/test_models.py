"""Tests for the fitted models, using holdout metrics and NumPy reference implementations."""

from pathlib import Path

import numpy
import pytest

from siloscope.functions.risk import CRITICAL, FEATURES, LOW
from siloscope.jobs import scoring
from siloscope.models.evaluation import evaluate_predictions
from siloscope.models.spoilage import (
    SpoilageScorer,
    compute_feature_importance,
    forest,
    add_train_test_split,
)
from siloscope.plans import conditions_sql, spoilage, spoilage_sql
from siloscope.session import create_small_dataframe
from siloscope.sources.store import TableStore
from siloscope.sources.tables import InputTables
from tests.support import at, collect_as_dicts, make_dataframe, run_sql, values

LABELLED_SAMPLES_SQL = "FROM spoilage_samples WHERE spoiled IN (0, 1)"
SECONDS_PER_DAY = 86_400


def pairwise_auc(scores_pdf):
    positives, negatives = (
        scores_pdf.risk_probability[scores_pdf.spoiled == label].to_numpy()
        for label in (1, 0)
    )
    return (numpy.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def squared_error(scores_pdf):
    return ((scores_pdf.risk_probability - scores_pdf.spoiled) ** 2).mean()


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    store = TableStore.scratch(spark)
    model_dir = tmp_path_factory.mktemp("models") / "forest"
    scoring.train_model(InputTables(spark, data_dir), store, model_dir)
    return store, model_dir


def test_random_forest_matches_or_beats_rule_baseline_on_holdout_month(
    trained, data_dir
):
    store, _ = trained
    scores_pdf = store.read("sample_scores").toPandas()
    assert scores_pdf.risk_probability.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.data_split == "test"]
    rule_pdf = run_sql(
        data_dir, spoilage_sql.with_rule_risk(LABELLED_SAMPLES_SQL)
    ).to_pandas()
    rule_pdf = rule_pdf[rule_pdf.sample_id.isin(test_pdf.sample_id)]
    assert pairwise_auc(test_pdf) >= pairwise_auc(rule_pdf) - 0.02
    assert squared_error(test_pdf) <= squared_error(rule_pdf)

    report = {
        row.pop("data_split"): row
        for row in collect_as_dicts(store.read("training_report"))
    }
    expected = {
        "samples": len(test_pdf),
        "auc": pairwise_auc(test_pdf),
        "squared_error": squared_error(test_pdf),
    }
    assert report["test"] == pytest.approx(expected)
    assert report["unlabelled"] == {
        "samples": scores_pdf.spoiled.isna().sum(),
        "auc": None,
        "squared_error": None,
    }


def test_reloaded_model_gives_same_scores(spark, trained, data_dir):
    store, model_dir = trained
    rescored_df = SpoilageScorer.load(model_dir).score(
        InputTables(spark, data_dir)["spoilage_samples"]
    )
    assert values(rescored_df, "sample_id", "risk_probability") == values(
        store.read("sample_scores"), "sample_id", "risk_probability"
    )


def test_random_forest_is_independent_of_input_partitioning(spark, data_dir):
    samples_df = InputTables(spark, data_dir)["spoilage_samples"].where(
        "spoiled IN (0, 1)"
    )
    original_scores, repartitioned_scores = (
        values(
            SpoilageScorer.fit(train_df, forest().setNumTrees(5)).score(samples_df),
            "sample_id",
            "risk_probability",
        )
        for train_df in (samples_df, samples_df.repartition(7))
    )
    assert original_scores == repartitioned_scores


def assert_agrees_with_the_rule(scores_df, rule_scores, *join_keys):
    joined_pdf = (
        scores_df.toArrow()
        .to_pandas()
        .merge(
            rule_scores.to_pandas(),
            on=list(join_keys),
            suffixes=("", "_by_rule"),
            validate="1:1",
        )
    )
    assert len(joined_pdf) == rule_scores.num_rows == scores_df.count()
    assert (joined_pdf.scorer == "model").all()
    assert joined_pdf.rule_probability.to_numpy() == pytest.approx(
        joined_pdf.risk_probability_by_rule.to_numpy()
    )
    assert (
        (joined_pdf.risk_category == CRITICAL) == (joined_pdf.risk_probability >= 0.8)
    ).all()
    means = joined_pdf.groupby("risk_category_by_rule").risk_probability.mean()
    assert 1 >= means[CRITICAL] > means[LOW] >= 0


def test_scores_stored_records_with_saved_model(spark, data_dir):
    scores_df = spoilage.score_with_saved_model(spark, data_dir)
    assert_agrees_with_the_rule(
        scores_df, run_sql(data_dir, spoilage_sql.HEURISTIC_RISK), "metric_id"
    )


@pytest.mark.parametrize("is_missing", [True, False])
def test_falls_back_to_rule_when_model_is_missing_or_corrupt(
    tables, store, tmp_path, is_missing
):
    if not is_missing:
        # Write deliberately corrupt model metadata.
        (tmp_path / "model/metadata").mkdir(parents=True)
        (tmp_path / "model/metadata/part-00000").write_text("{not a model")
    scoring.score_records(
        tables.put(stored_metrics=[{"metric_id": 1, "avg_humidity": 60}]),
        store,
        tmp_path / "model",
    )
    assert values(store.read("record_scores"), "scorer", "risk_probability") == [
        ("rule", 0.05)
    ]


def test_skips_training_on_single_class_samples(spark, tables, store, tmp_path):
    tables.put(
        spoilage_samples=[
            {
                "sample_id": day,
                "observed_at": at(day * SECONDS_PER_DAY),
                "spoiled": 0,
                "avg_humidity": 60,
            }
            for day in (0, 99)
        ]
    )
    scoring.train_model(tables, store, tmp_path / "model")
    assert values(store.read("sample_scores"), "risk_probability") == [0.05, 0.05]
    assert not Path(tmp_path / "model").exists()
    assert spoilage.logistic_spoilage_model(spark, tables.folder).isEmpty()
    assert (
        values(
            spoilage.spoilage_feature_importance(spark, tables.folder),
            "importance",
            "mean_spoiled",
        )
        == [(0, None)] * 10
    )
    assert (
        values(spoilage.compare_spoilage_models(spark, tables.folder), "auc", "is_best")
        == [(None, False)] * 12
    )


def test_train_test_split_is_time_based_and_excludes_unlabelled_samples(spark):
    labels = [(0, 1), (0.000001, 0), (30 * SECONDS_PER_DAY, None), (1, 2)]
    samples = [
        {"sample_id": sample_id, "observed_at": at(second), "spoiled": label}
        for sample_id, (second, label) in enumerate(labels)
    ]
    splits = values(
        add_train_test_split(make_dataframe(spark, "spoilage_samples", samples)),
        "sample_id",
        "data_split",
    )
    assert [split for _, split in splits] == [
        "train",
        "test",
        "unlabelled",
        "unlabelled",
    ]


def test_predictive_feature_has_highest_importance(spark):
    draws = numpy.random.default_rng(0).uniform(1, 9, (200, 2)).tolist()
    samples = [
        {"std_humidity": signal, "std_temperature": noise, "spoiled": int(signal > 5)}
        for signal, noise in draws
    ]
    first, second, *constant_features = collect_as_dicts(
        compute_feature_importance(
            make_dataframe(spark, "spoilage_samples", samples)
        ).orderBy("importance_rank")
    )
    assert (first["feature"], second["feature"]) == (
        "humid_variability",
        "temp_variability",
    )
    assert first["importance"] > 0.6
    assert first["importance"] + second["importance"] == pytest.approx(1)
    assert first["mean_spoiled"] == pytest.approx(
        numpy.mean([signal for signal, _ in draws if signal > 5])
    )
    assert [row["feature"] for row in constant_features] == sorted(
        row["feature"] for row in constant_features
    )


def test_logistic_coefficients_match_newtons_method(spark, data_dir):
    samples_pdf = run_sql(
        data_dir, spoilage_sql.build_features_sql(LABELLED_SAMPLES_SQL, "spoiled")
    ).to_pandas()
    features = samples_pdf[list(FEATURES)]
    labels = samples_pdf.spoiled.to_numpy()
    design_matrix = numpy.column_stack(
        [numpy.ones(len(labels)), (features - features.mean()) / features.std()]
    )
    penalty = numpy.diag([0] + [0.01] * len(FEATURES))
    weights = numpy.zeros(design_matrix.shape[1])
    for _ in range(25):
        predicted = 1 / (1 + numpy.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T
            * (predicted * (1 - predicted))
            @ design_matrix
            / len(labels)
            + penalty
        )
        weights -= numpy.linalg.solve(
            hessian,
            design_matrix.T @ (predicted - labels) / len(labels) + penalty @ weights,
        )
    margins = design_matrix @ weights
    objective = (
        numpy.mean(numpy.logaddexp(0, margins) - labels * margins)
        + 0.005 * (weights[1:] ** 2).sum()
    )

    terms_pdf = (
        spoilage.logistic_spoilage_model(spark, data_dir)
        .toPandas()
        .set_index("term")
        .loc[["intercept", *FEATURES]]
    )
    assert terms_pdf.coefficient.to_numpy() == pytest.approx(weights, abs=1e-3)
    assert terms_pdf.objective.to_numpy() == pytest.approx(objective, abs=1e-8)
    assert terms_pdf.feature_std.to_numpy()[1:] == pytest.approx(
        features.std().to_numpy()
    )


def test_auc_counts_ties_as_half(spark):
    scores = [
        ("mixed", 1, 0.9),
        ("mixed", 1, 0.5),
        ("mixed", 0, 0.5),
        ("mixed", 0, 0.1),
        ("sound", 0, 0.5),
    ]
    metrics_df = evaluate_predictions(
        create_small_dataframe(
            spark, scores, "part STRING, spoiled INT, risk_probability DOUBLE"
        ),
        "part",
    )
    assert values(metrics_df, "part", "auc", "squared_error") == [
        ("mixed", 0.875, pytest.approx(0.13)),
        ("sound", None, 0.25),
    ]


def test_cross_validation_on_unseen_silos(spark, data_dir):
    cv_pdf = spoilage.compare_spoilage_models(spark, data_dir).toPandas()
    rule_pdf = run_sql(
        data_dir, spoilage_sql.with_rule_risk(LABELLED_SAMPLES_SQL)
    ).to_pandas()
    for fold, test_pdf in rule_pdf.groupby(rule_pdf.silo_id.fillna(0) % 3):
        fold_pdf = cv_pdf[cv_pdf.fold == fold].set_index("model_name")
        assert sorted(fold_pdf.index) == ["boosted", "forest", "logistic", "rule"]
        assert set(zip(fold_pdf.train_rows, fold_pdf.test_rows)) == {
            (len(rule_pdf) - len(test_pdf), len(test_pdf))
        }
        assert fold_pdf.auc["rule"] == pytest.approx(pairwise_auc(test_pdf))
        assert (fold_pdf.auc >= fold_pdf.auc["rule"] - 0.05).all()
    assert (
        list(cv_pdf[cv_pdf.is_best].model_name)
        == [cv_pdf.groupby("model_name").auc.mean().idxmax()] * 3
    )


def min_clustering_cost(points, n_clusters, n_init=50):
    rng, costs = numpy.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(30):
            squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = numpy.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_silo_clustering_converges_with_low_cost(spark, data_dir):
    silos_pdf = (
        spoilage.silo_condition_clusters(spark, data_dir)
        .toPandas()
        .sort_values("silo_id")
    )
    means = silos_pdf[["mean_temperature", "mean_humidity", "mean_co2_ppm"]]
    points = (means - means.mean()) / means.std()
    centroids = points.groupby(silos_pdf.cluster_id).mean().to_numpy()
    distances = numpy.linalg.norm(points.to_numpy()[:, None] - centroids[None], axis=2)
    assert list(silos_pdf.cluster_id.unique()) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == silos_pdf.cluster_id).all()
    assert silos_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (silos_pdf.distance**2).sum() <= 1.5 * min_clustering_cost(
        points.to_numpy(), 5
    )


def test_cluster_count_is_capped_at_number_of_distinct_points(spark, tables):
    temperatures = {1: 30, 2: 10, 3: 30, 4: 20, 5: 0, None: 20}
    records = [
        {
            "silo_id": silo_id,
            "avg_temperature": t,
            "avg_humidity": 60.1,
            "avg_co2_ppm": 400,
        }
        for silo_id, t in temperatures.items()
    ]
    clusters_df = spoilage.silo_condition_clusters(
        spark, tables.put(stored_metrics=records).folder
    )
    assert values(clusters_df, "silo_id", "cluster_id", "distance") == [
        (1, 1, 0),
        (2, 2, 0),
        (3, 1, 0),
        (4, 3, 0),
    ]


def test_feature_drift_approximates_exact_ks_distance(spark, data_dir):
    train_filter = "observed_at <= (SELECT max(observed_at) FROM spoilage_samples) - INTERVAL 720 HOURS"
    train_pdf, live_pdf = (
        run_sql(
            data_dir, spoilage_sql.build_features_sql(source_sql, "silo_id")
        ).to_pandas()
        for source_sql in (
            f"{LABELLED_SAMPLES_SQL} AND {train_filter}",
            conditions_sql.WINDOW_REPORT,
        )
    )
    drift = {
        row.pop("feature_name"): row
        for row in collect_as_dicts(spoilage.spoilage_feature_drift(spark, data_dir))
    }
    for feature in FEATURES:
        train_values, live_values = (
            numpy.sort(pdf[feature].round(6)) for pdf in (train_pdf, live_pdf)
        )
        ecdfs = [
            numpy.searchsorted(sample, [*train_values, *live_values], "right")
            / len(sample)
            for sample in (train_values, live_values)
        ]
        assert drift[feature] == {
            "train_rows": len(train_pdf),
            "live_rows": len(live_pdf),
            "train_mean": pytest.approx(train_pdf[feature].mean()),
            "live_mean": pytest.approx(live_pdf[feature].mean()),
            "outside_rows": (
                (live_values < train_values[0]) | (live_values > train_values[-1])
            ).sum(),
            "distance": pytest.approx(abs(ecdfs[0] - ecdfs[1]).max(), abs=0.002),
        }
