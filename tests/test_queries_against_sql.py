"""Check which queries have a reference SQL statement that defines their expected output."""

import pytest

from chainloom.catalog import discover_queries
from chainloom.sqlspec import STATEMENT_NAMES, build_statement

QUERIES = {
    name: query for name, query in discover_queries().items() if name in STATEMENT_NAMES
}

APPROX_OR_ML_QUERIES = {
    "distinct_traders_approx",
    "label_cutoffs_approx",
    "load_lag_sli",
    "feature_quantiles",
    "trader_clusters",
    "entity_classifier",
    "trader_anomaly_scores",
}


def test_only_approximate_ml_and_catalog_queries_lack_reference_sql():
    assert set(discover_queries()) - set(QUERIES) == APPROX_OR_ML_QUERIES | {
        "model_catalog"
    }
