"""Run all four pipeline stages in order, recording progress so an interrupted run can resume."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from invoicemill.functions import utc
from invoicemill.plans.aggregate import aggregate
from invoicemill.plans.preprocess import preprocess
from invoicemill.plans.publish import publish
from invoicemill.plans.validate import validate
from invoicemill.sources import files
from invoicemill.sources.layers import read_layer
from invoicemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class TooManyRejectedError(RuntimeError):
    """Raised when an export's rejection rate exceeds the threshold for publishing."""


@dataclass(frozen=True)
class Lake:
    """Paths to a run's data lake layers and progress file."""

    preprocessed: str
    processed: str
    quarantine: str
    gold: str
    progress: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the default directory layout under `root`."""
        return cls(
            preprocessed=f"{root}/silver/preprocessed",
            processed=f"{root}/silver/processed",
            quarantine=f"{root}/quarantine",
            gold=f"{root}/gold",
            progress=f"{root}/last_run.json",
        )


def run_all(
    spark: SparkSession,
    export: str,
    lake: Lake,
    warehouse: Warehouse,
    run_time: datetime,
    max_rejected_share: float = 1.0,
    by_key: bool = False,
) -> None:
    """Preprocess, validate, aggregate and publish an export.

    If the rejection rate exceeds `max_rejected_share`, the run aborts after validation, leaving
    the gold tables and the warehouse unchanged. `by_key` is forwarded to `validate`.
    """
    progress = {
        "export": export,
        "run_time": utc.to_utc(run_time).isoformat(),
        "max_rejected_share": max_rejected_share,
        "by_key": by_key,
        "finished": [],
    }
    files.write_json(spark, lake.progress, progress)
    resume(spark, lake, warehouse)


def resume(
    spark: SparkSession,
    lake: Lake,
    warehouse: Warehouse,
    accept_rejections: bool = False,
) -> None:
    """Resume the lake's last run from its first incomplete stage, using the original run time.

    Every stage overwrites its outputs, so partial output from an interrupted stage is harmless.
    Set `accept_rejections` to skip the rejection rate check.
    """
    if not files.exists(spark, lake.progress):
        raise FileNotFoundError(f"no run is recorded at {lake.progress}")
    progress = files.read_json(spark, lake.progress)
    export = progress["export"]
    run_time = datetime.fromisoformat(progress["run_time"])
    layer_paths = lake.preprocessed, lake.processed, lake.quarantine

    def check_rejections_and_aggregate() -> None:
        if not accept_rejections:
            _check_rejection_rate(spark, lake, progress["max_rejected_share"])
        aggregate(spark, lake.processed, lake.gold)

    stages = {
        "preprocess": lambda: preprocess(
            spark, export, lake.preprocessed, run_time=run_time
        ),
        "validate": lambda: validate(
            spark, *layer_paths, run_time, by_key=progress["by_key"]
        ),
        "aggregate": check_rejections_and_aggregate,
        "publish": lambda: publish(spark, lake.processed, lake.gold, warehouse),
    }
    for name, stage in stages.items():
        if name not in progress["finished"]:
            log.info("starting stage %s of the run of %s", name, progress["run_time"])
            stage()
            progress["finished"].append(name)
            files.write_json(spark, lake.progress, progress)


def _check_rejection_rate(spark: SparkSession, lake: Lake, threshold: float) -> None:
    if threshold >= 1:
        return
    total_count, valid_count = (
        read_layer(spark, path).count() for path in (lake.preprocessed, lake.processed)
    )
    if total_count - valid_count > threshold * total_count:
        raise TooManyRejectedError(
            f"{total_count - valid_count} of {total_count} rows were rejected; see the sets in {lake.quarantine}"
        )
