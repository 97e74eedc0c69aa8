"""Streaming upserts from the correction log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from invoicemill.maintenance.corrected_table import CorrectedTable
from invoicemill.operators.corrections import get_rejected_entries, get_valid_entries
from invoicemill.session import run_concurrently
from invoicemill.sources.quarantine import Quarantine
from invoicemill.streaming.runtime import batch_time, for_each_batch


def start_correcting(
    log: DataFrame,
    processed: str,
    table: str,
    quarantine: str,
    state: str,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming log entries into a layer's corrected table and quarantine invalid ones.

    The table orders entries by their change timestamps, so late or replayed batches are safe.
    """

    def apply_batch(entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        now = col("checked_at")
        corrected = CorrectedTable(spark, processed, table)
        rejected = get_rejected_entries(entries, now)
        run_concurrently(
            spark,
            [
                lambda: Quarantine(spark, quarantine).replace_batch(rejected, batch_id),
                lambda: corrected.merge(
                    get_valid_entries(entries, now).drop("checked_at")
                ),
            ],
        )

    timestamped_log = log.withColumn("checked_at", batch_time(run_time))
    return for_each_batch(timestamped_log, apply_batch, state, every)
