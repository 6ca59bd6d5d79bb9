"""Persist fitted models so that new traders are labelled consistently with existing ones."""

from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession

from chainloom.sources.journal import Journal, Record


class ModelStore:
    """Versioned storage for one model. Saving appends a version; loading returns the latest."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._fits = Journal(spark, f"{folder}/fits")

    def save(self, metadata: Record, model: Transformer | None = None) -> None:
        """Save ``metadata``, such as scaler parameters or metrics, and an optional Spark model."""
        model_dir = model and f"model-{uuid4().hex}"
        if model:
            PipelineModel([model]).save(f"{self._folder}/{model_dir}")
        self._fits.append({"model": model_dir, "facts": metadata})

    def load(self) -> tuple[Record, Transformer | None]:
        """Load the metadata and model of the latest version."""
        record = self._fits.latest()
        if record is None:
            raise FileNotFoundError(f"nothing has been fitted in {self._folder}")
        model = (
            record["model"]
            and PipelineModel.load(f"{self._folder}/{record['model']}").stages[0]
        )
        return record["facts"], model
