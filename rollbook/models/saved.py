"""Model persistence, so that scoring can run without retraining."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rollbook.plans.outputs import OutputDir, resolve_output_root


def train_or_load_model(
    spark: SparkSession,
    output_dir: OutputDir,
    name: str,
    train: bool,
    fit_fn: Callable[[], PipelineModel],
) -> PipelineModel:
    """Fit a model and save it to ``models/{name}``, or load it from there if ``train`` is false."""
    model_path = f"{resolve_output_root(spark, output_dir)}/models/{name}"
    if not train:
        return PipelineModel.load(model_path)
    model = fit_fn()
    model.write().overwrite().save(model_path)
    return model
