"""Output locations for trained models and their quality reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.sources import files
from doorstep.sources.tables import save


def new_model_path(output_dir: str, name: str) -> str:
    """Return a timestamped path for a training run, so a model in use is never overwritten."""
    trained_at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return files.join(output_dir, f"{name}_model", trained_at)


def save_metrics(
    metrics: DataFrame, output_dir: str, name: str, model_path: str | None = None
) -> None:
    """Write holdout metrics to `<name>_quality`, including the model path if one is given."""
    if model_path:
        metrics = metrics.withColumn("model_path", F.lit(model_path))
    save(metrics, output_dir, f"{name}_quality")
