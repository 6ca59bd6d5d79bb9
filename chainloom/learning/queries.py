"""ML labelling queries over an extract. Features and fitted models are saved under ``store``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chainloom.learning import classifier, features
from chainloom.learning.anomalies import AnomalyModel
from chainloom.learning.clusters import TraderClusters
from chainloom.learning.store import ModelStore
from chainloom.plans.models import Models
from chainloom.plans.warehouse import Warehouse
from chainloom.sources.extract import Source
from chainloom.sources.scratch import materialize
from chainloom.sources.tables import HashPartitionedTable

log = logging.getLogger(__name__)


def _load_features(spark: SparkSession, source: Source) -> DataFrame:
    return features.trader_features(Models.open(spark, source).trades)


def _open_model_store(
    spark: SparkSession, store: str | None, model_name: str
) -> ModelStore:
    return ModelStore(spark, Warehouse(spark, store).path(f"models/{model_name}"))


def trader_features(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Compute per-trader behavioural features, overwrite the feature table and return it."""
    table = HashPartitionedTable(
        spark, Warehouse(spark, store).path("trader_features"), ["trader"], shards=1
    )
    table.replace(_load_features(spark, source), rebalance=False)
    return table.read()


def feature_quantiles(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Return each trader's decile for each feature and save the cut points."""
    traders_df = materialize(_load_features(spark, source))
    cut_points = features.fit_deciles(traders_df)
    _open_model_store(spark, store, "deciles").save(cut_points)
    return features.assign_deciles(traders_df, cut_points)


def trader_clusters(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Cluster traders by behaviour, save the model and return the cluster assignments."""
    traders_df = materialize(_load_features(spark, source))
    model = TraderClusters.fit(traders_df)
    model.save(_open_model_store(spark, store, "clusters"))
    return model.assign(traders_df)


def entity_classifier(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Predict each trader's category and save the model with its test accuracy."""
    labels_df = Models.open(spark, source).labels
    traders_df = materialize(
        classifier.add_category_and_split(_load_features(spark, source), labels_df)
    )
    model = classifier.CategoryClassifier.fit(traders_df)
    predictions_df = model.predict(traders_df)
    accuracy = classifier.compute_accuracy_by_category(predictions_df)
    log.info("accuracy on held-out traders: %s", accuracy)
    model.save(_open_model_store(spark, store, "categories"), accuracy)
    return predictions_df.select(
        "trader", "split", "known_category", "predicted_category", "probability"
    )


def trader_anomaly_scores(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each trader and save the model."""
    traders_df = materialize(_load_features(spark, source))
    model = AnomalyModel.fit(traders_df)
    model.save(_open_model_store(spark, store, "anomalies"))
    return model.score(traders_df)
