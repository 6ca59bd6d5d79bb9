"""Unsupervised clustering of traders by behaviour."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, count, expr, lit

from chainloom.learning.features import (
    FEATURES,
    FeatureScaler,
    repartition_for_training,
)
from chainloom.learning.store import ModelStore

log = logging.getLogger(__name__)

SEED = 7
MAX_ITERATIONS = 50


@dataclass(frozen=True)
class TraderClusters:
    """K-means on standardised features. ``model`` is None if the training data was empty."""

    scaling: FeatureScaler
    model: KMeansModel | None
    converged: bool = True
    """Whether k-means converged before reaching the iteration limit."""

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        n_clusters: int = 5,
        max_iterations: int = MAX_ITERATIONS,
    ) -> TraderClusters:
        """Fit at most ``n_clusters`` clusters. The result is deterministic for a given input."""
        scaler = FeatureScaler.fit(features_df)
        if not scaler.n_traders:
            return cls(scaler, None)
        partitioned_df = repartition_for_training(
            features_df, scaler.n_traders, ["trader"]
        )
        # The block solver fails when there are fewer distinct traders than clusters.
        k_means = KMeans(
            predictionCol="cluster",
            k=n_clusters,
            maxIter=max_iterations,
            seed=SEED,
            solver="row",
        )
        train_df = partitioned_df.select(
            array_to_vector(scaler.vector()).alias("features")
        )
        model = k_means.fit(train_df)
        converged = model.summary.numIter < max_iterations
        if not converged:
            log.warning("k-means was stopped after %d iterations", max_iterations)
        return cls(scaler, model, converged)

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Return each trader's cluster, cluster size and distance to the cluster centroid.

        Centroids are recomputed from the assigned traders rather than taken from the model.
        """
        vectors_df = features_df.select("trader", self.scaling.vector().alias("vector"))
        if self.model:
            model_input_df = vectors_df.withColumn(
                "features", array_to_vector("vector")
            )
            assigned_df = self.model.transform(model_input_df)
        else:
            assigned_df = vectors_df.withColumn("cluster", lit(0))
        dims = range(len(FEATURES))
        centroids_df = assigned_df.groupBy("cluster").agg(
            count("*").alias("cluster_size"),
            array(*(expr(f"avg(vector[{dim}])") for dim in dims)).alias("centre"),
        )
        squared_distance = " + ".join(
            f"pow(vector[{dim}] - centre[{dim}], 2)" for dim in dims
        )
        # Safe to broadcast: there is one row per cluster, regardless of the number of traders.
        return assigned_df.join(broadcast(centroids_df), "cluster").selectExpr(
            "trader", "cluster", "cluster_size", f"sqrt({squared_distance}) AS distance"
        )

    def save(self, store: ModelStore) -> None:
        """Save the model with its scaler and convergence flag."""
        store.save(
            {"scaling": asdict(self.scaling), "converged": self.converged}, self.model
        )

    @classmethod
    def load(cls, store: ModelStore) -> TraderClusters:
        """Load the latest saved clustering model."""
        metadata, model = store.load()
        return cls(FeatureScaler(**metadata["scaling"]), model, metadata["converged"])
