"""Unsupervised anomaly detection for trader behaviour."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chainloom.learning.features import FEATURES, FeatureScaler
from chainloom.learning.store import ModelStore
from chainloom.operators.ordered import OrderedRows, group_sum, running_sum

# Regularisation added to the covariance diagonal. Some features are nearly collinear, so without
# it a tiny deviation from their correlation would outweigh even the most extreme values.
RIDGE = 0.2

SCORE_DECIMALS = 6


@dataclass(frozen=True)
class AnomalyModel:
    """Multivariate Gaussian model of the standardised features, scored by Mahalanobis distance.

    Modelling the covariance lets it detect unusual combinations, such as many trades in very few
    hours, as well as extreme values.
    """

    scaling: FeatureScaler
    whitening: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame) -> AnomalyModel:
        """Fit the model in two passes: one for the scaler, one for the covariance matrix."""
        scaler = FeatureScaler.fit(features)
        dims = range(len(FEATURES))
        products = (
            f"coalesce(avg(v[{row}] * v[{column}]), 0)"
            for row in dims
            for column in dims
        )
        moments = (
            features.select(scaler.vector().alias("v")).selectExpr(*products).first()
        )
        covariance = np.reshape(moments, (len(dims), len(dims))) + RIDGE * np.eye(
            len(dims)
        )
        return cls(scaler, np.linalg.inv(np.linalg.cholesky(covariance)).tolist())

    def score(self, features: DataFrame, top_percent: int = 1) -> DataFrame:
        """Score and rank traders, flagging the top ``top_percent`` (rounded up) as anomalies."""
        components = (
            " + ".join(f"{weight!r}D * v[{dim}]" for dim, weight in enumerate(weights))
            for weights in self.whitening
        )
        sum_sq = " + ".join(f"pow({component}, 2)" for component in components)
        scores = features.select("trader", self.scaling.vector().alias("v")).selectExpr(
            "trader",
            f"round(sqrt({sum_sq}), {SCORE_DECIMALS}) AS score",
            "-score AS normality",
        )
        ranked = OrderedRows.of(scores, [], ["normality", "trader"]).measure(
            anomaly_rank=running_sum(lit(1)), n_traders=group_sum(lit(1))
        )
        is_anomaly = (col("anomaly_rank") - 1) * 100 < col("n_traders") * top_percent
        return ranked.rows.select(
            "trader", "score", "anomaly_rank", is_anomaly.alias("is_anomaly")
        )

    def save(self, store: ModelStore) -> None:
        """Save the scaler and model parameters."""
        store.save(asdict(self))

    @classmethod
    def load(cls, store: ModelStore) -> AnomalyModel:
        """Load the latest saved model."""
        params, _ = store.load()
        return cls(FeatureScaler(**params["scaling"]), params["whitening"])
