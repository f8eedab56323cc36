"""Persistence for trained models."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from skyledger.sources.files import SharedPath


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing model at `path`. Load it with `PipelineModel.load`."""
    SharedPath(spark, path).require_only(lambda name: name in ("metadata", "stages"))
    model.write().overwrite().save(path)
