"""Predict trader categories from the small subset of traders labelled by providers."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    substring,
    when,
)

from chainloom.learning.features import FeatureScaler
from chainloom.learning.store import ModelStore

# Categories that can be inferred from trading behaviour.
TRADING_CATEGORIES = ["retail", "fund", "bot", "market_maker"]

# Addresses ending in these hex digits (25% of all addresses) are held out for testing.
TEST_ADDRESS_SUFFIXES = ["0", "1", "2", "3"]

# Some labels are wrong; light regularisation keeps the model from overfitting to them.
REGULARIZATION = 0.01
TOLERANCE = 1e-4

PROBABILITY_DECIMALS = 6


def add_category_and_split(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add each trader's ``known_category`` and ``split`` (train, test or unlabelled)."""
    categories_df = labels_df.filter(
        col("category").isin(TRADING_CATEGORIES)
    ).selectExpr("address AS trader", "category AS known_category")
    split = (
        when(isnull("known_category"), "unlabelled")
        .when(substring("trader", -1, 1).isin(TEST_ADDRESS_SUFFIXES), "test")
        .otherwise("train")
    )
    return features_df.join(categories_df, "trader", "left").withColumn("split", split)


def compute_accuracy_by_category(
    predictions_df: DataFrame,
) -> dict[str, dict[str, float]]:
    """Return the test row count and test accuracy for each known category."""
    metrics_df = (
        predictions_df.filter("split = 'test'")
        .groupBy("known_category")
        .agg(count("*"), expr("avg(int(predicted_category <=> known_category))"))
    )
    return {
        category: {"n_test": n, "accuracy": acc}
        for category, n, acc in metrics_df.collect()
    }


def _with_model_inputs(df: DataFrame, scaler: FeatureScaler) -> DataFrame:
    expansion = PolynomialExpansion(degree=2, inputCol="vector", outputCol="features")
    return expansion.transform(
        df.withColumn("vector", array_to_vector(scaler.vector()))
    )


@dataclass(frozen=True)
class CategoryClassifier:
    """Multinomial logistic regression on degree-2 polynomial features.

    ``model`` is None if the training data has fewer than two categories.
    """

    scaling: FeatureScaler
    categories: list[str]
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> CategoryClassifier:
        """Fit the scaler and classifier on the training split only."""
        train_df = labelled_df.filter("split = 'train'")
        scaler = FeatureScaler.fit(train_df)
        categories = sorted(
            name for (name,) in train_df.select("known_category").distinct().collect()
        )
        if len(categories) < 2:
            return cls(scaler, categories, None)
        label = array_position(lit(categories), col("known_category")) - 1
        examples_df = _with_model_inputs(train_df, scaler).select(
            "features", label.alias("label")
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=REGULARIZATION, tol=TOLERANCE
        )
        return cls(scaler, categories, estimator.fit(examples_df))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its predicted ``probability``."""
        if self.model:
            scored_df = self.model.transform(
                _with_model_inputs(features_df, self.scaling)
            )
            category = get(lit(self.categories), col("prediction").cast("int"))
            probability = F.round(
                array_max(vector_to_array("probability")), PROBABILITY_DECIMALS
            )
        else:
            scored_df = features_df
            category = lit(self.categories[0] if self.categories else None).cast(
                "string"
            )
            probability = when(category.isNotNull(), 1.0)
        return scored_df.select(
            *features_df.columns,
            category.alias("predicted_category"),
            probability.alias("probability"),
        )

    def save(self, store: ModelStore, accuracy: dict[str, dict[str, float]]) -> None:
        """Save the model with its scaler, categories and test accuracy."""
        metadata = {
            "scaling": asdict(self.scaling),
            "categories": self.categories,
            "accuracy": accuracy,
        }
        store.save(metadata, self.model)

    @classmethod
    def load(cls, store: ModelStore) -> CategoryClassifier:
        """Load the latest saved classifier."""
        metadata, model = store.load()
        return cls(FeatureScaler(**metadata["scaling"]), metadata["categories"], model)
