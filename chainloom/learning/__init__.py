"""Machine learning for trader labels: features, deciles, clusters, categories, anomaly scores."""
