"""Tests for the ML labelling models, using synthetic traders with known categories and sample data."""

from math import floor
from statistics import mode

import numpy as np
import pytest
from pyspark.sql.functions import desc

from chainloom.learning import classifier, features, queries
from chainloom.learning.anomalies import AnomalyModel
from chainloom.learning.classifier import CategoryClassifier
from chainloom.learning.clusters import TraderClusters
from chainloom.learning.store import ModelStore
from chainloom.sqlspec import build_statement
from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.made_up import address, make_df

SCHEMA = """trader STRING, n_trades BIGINT, n_pools BIGINT, n_active_hours BIGINT,
    volume_usd DOUBLE, median_trade_usd DOUBLE, buy_share DOUBLE"""

# Typical number of trades and typical trade size.
TRADER_PROFILES = {"retail": (3, 100), "fund": (6, 50_000), "bot": (400, 200)}


def generate_traders(size=600):
    rng = np.random.default_rng(0)
    traders, categories = [], {}
    for i in range(size):
        categories[address(i)] = category = str(
            rng.choice([*TRADER_PROFILES, "retail"])
        )
        n_trades, trade_usd = np.array(TRADER_PROFILES[category]) * rng.lognormal(
            0, 0.5, 2
        )
        counts = [int(count) + 1 for count in (n_trades, n_trades**0.4, n_trades**0.8)]
        traders.append(
            (
                address(i),
                *counts,
                n_trades * trade_usd,
                trade_usd,
                round(rng.random(), 1),
            )
        )
    return traders, categories


TRADERS, CATEGORIES = generate_traders()


def standardise_features(traders):
    values = np.array([trader[1:] for trader in traders], dtype=float)
    values[:, :5] = np.log1p(values[:, :5])
    return (values - values.mean(axis=0)) / values.std(axis=0)


@pytest.fixture
def traders(spark):
    return make_df(spark, SCHEMA, TRADERS)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path))


def label_traders(traders, categories):
    tags_df = make_df(
        traders.sparkSession,
        "address STRING, category STRING",
        list(categories.items()),
    )
    return classifier.add_category_and_split(traders, tags_df)


def assert_deciles_follow_rank(deciles_df, n_traders):
    rows = records(deciles_df)
    assert len(rows) == n_traders * len(features.FEATURES)
    for feature in features.FEATURES:
        pairs = sorted(
            (r["feature_value"], r["decile"]) for r in rows if r["feature"] == feature
        )
        values, deciles = map(np.array, zip(*pairs))
        assert len(set(pairs)) == len(set(values)) and all(np.diff(deciles) >= 0)
        for value, decile in set(pairs):
            share_below = np.mean(values < value)
            share_at_or_below = np.mean(values <= value)
            assert (
                floor(10 * (share_below - 0.01))
                <= decile
                <= floor(10 * (share_at_or_below + 0.01))
            )


def assert_tight_clusters(assignments_df, traders):
    _, clusters, sizes, distances = map(
        np.array, zip(*to_sorted_tuples(assignments_df))
    )
    vectors = standardise_features(traders)
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(vectors)), clusters], abs=1e-6
    )
    assert list(sizes) == list(np.bincount(clusters)[clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert (distances**2).sum() <= 0.6 * (vectors**2).sum()


def test_saved_cut_points_give_rank_ordered_deciles_with_ties(traders, store):
    store.save(features.fit_deciles(traders))
    assert_deciles_follow_rank(
        features.assign_deciles(traders, store.load()[0]), len(TRADERS)
    )


def test_clusters_are_tight_deterministic_and_persistable(traders, store):
    TraderClusters.fit(traders).save(store)
    assignments_df = TraderClusters.load(store).assign(traders)
    assert_tight_clusters(assignments_df, TRADERS)
    reordered_df = traders.orderBy(desc("trader")).repartition(3)
    assert_same_rows(
        TraderClusters.fit(reordered_df).assign(reordered_df), assignments_df
    )
    assert TraderClusters.load(store).converged
    assert not TraderClusters.fit(traders, max_iterations=1).converged


def test_classifier_is_accurate_on_test_split_without_label_leakage(traders, store):
    labelled_df = label_traders(traders, CATEGORIES)
    model = CategoryClassifier.fit(labelled_df)
    model.save(
        store, classifier.compute_accuracy_by_category(model.predict(labelled_df))
    )
    accuracy = store.load()[0]["accuracy"]
    assert (
        set(accuracy) == set(TRADER_PROFILES)
        and sum(metrics["n_test"] for metrics in accuracy.values()) > 100
    )
    assert all(metrics["accuracy"] > 0.9 for metrics in accuracy.values())

    corrupted_labels = {
        trader: "market_maker" if trader[-1] in "0123" else category
        for trader, category in CATEGORIES.items()
    }
    retrained_model = CategoryClassifier.fit(label_traders(traders, corrupted_labels))
    assert_same_rows(
        retrained_model.predict(traders),
        CategoryClassifier.load(store).predict(traders),
    )


@pytest.mark.parametrize(
    ("categories", "expected"),
    [
        ({address(0): "bot", address(5): "exchange"}, (None, None)),
        ({address(5): "fund"}, ("fund", 1)),
    ],
    ids=["no train rows", "one category"],
)
def test_classifier_handles_empty_or_single_class_training_set(
    traders, categories, expected
):
    predictions_df = CategoryClassifier.fit(label_traders(traders, categories)).predict(
        traders
    )
    assert set(
        to_sorted_tuples(predictions_df, "predicted_category", "probability")
    ) == {expected}


def test_injected_outliers_rank_first_and_identical_traders_score_equally(spark, store):
    # Each feature value is normal on its own, but 1,000 trades in one pool and one hour is anomalous.
    outliers = [(address(i), 1000, 1, 1, 100_000.0, 100.0, 0.5) for i in (900, 901)]
    traders_df = make_df(spark, SCHEMA, TRADERS + outliers)
    AnomalyModel.fit(traders_df).save(store)
    scored_df = AnomalyModel.load(store).score(traders_df)
    ranked_rows = to_sorted_tuples(
        scored_df, "anomaly_rank", "trader", "score", "is_anomaly"
    )
    ranks, addresses, scores, flags = zip(*ranked_rows)
    assert addresses[:2] == (address(900), address(901)) and scores[0] == scores[1]
    assert ranks == tuple(range(1, 603)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert flags == (True,) * 7 + (False,) * 595


@pytest.mark.parametrize("size", [0, 1, 4])
def test_models_handle_empty_input_and_constant_features(spark, size):
    traders_df = make_df(
        spark, SCHEMA, [(address(n), 1, 1, 1, 0.1, 0.1, 0.3) for n in range(size)]
    )
    assignments_df = TraderClusters.fit(traders_df).assign(traders_df)
    assert (
        to_sorted_tuples(assignments_df, "cluster", "cluster_size", "distance")
        == [(0, size, 0)] * size
    )
    assert (
        to_sorted_tuples(AnomalyModel.fit(traders_df).score(traders_df), "score")
        == [(0,)] * size
    )
    deciles_df = features.assign_deciles(traders_df, features.fit_deciles(traders_df))
    assert to_sorted_tuples(deciles_df, "decile") == [(0,)] * 6 * size


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sample_traders(large_dir):
    return [
        tuple(row.values())
        for row in records(run_sql(large_dir, build_statement("trader_features")))
    ]


def test_classifier_beats_majority_class_baseline_on_sample_data(
    spark, large_dir, tmp_path
):
    rows = records(queries.entity_classifier(spark, large_dir, str(tmp_path)))
    majority_class = mode(
        row["known_category"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    accuracy = np.mean(
        [row["known_category"] == row["predicted_category"] for row in test_rows]
    )
    assert (
        accuracy
        >= np.mean([row["known_category"] == majority_class for row in test_rows]) + 0.1
    )
    report = ModelStore(spark, str(tmp_path / "models" / "categories")).load()[0][
        "accuracy"
    ]
    assert (
        sum(metrics["n_test"] for metrics in report.values()) == len(test_rows) >= 100
    )
