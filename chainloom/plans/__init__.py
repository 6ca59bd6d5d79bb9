"""Model dependencies and the pipelines that refresh the model tables."""
