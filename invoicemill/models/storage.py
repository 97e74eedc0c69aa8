"""Persistence for models and their holdout evaluation metrics."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from invoicemill.sources import files

log = logging.getLogger(__name__)


class JsonModel:
    """Mixin that saves and loads small dataclass models as human-readable JSON."""

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, f"{model_dir}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(**files.read_json(spark, f"{model_dir}/model.json"))


def report_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
) -> None:
    """Log the metrics, and keep them beside the model as `quality.json`."""
    log.info("quality of %s: %s", model_dir, metrics)
    files.write_json(spark, f"{model_dir}/quality.json", metrics)
