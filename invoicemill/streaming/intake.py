"""Append-mode streams that parse raw rows, deduplicate them and quarantine rule violations."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from invoicemill.functions.text import digest
from invoicemill.operators.preprocess import parse_invoices
from invoicemill.operators.rules import find_violations, build_row_rules
from invoicemill.schemas import RAW_COLUMNS
from invoicemill.session import with_default_conf
from invoicemill.sources.quarantine import LABEL_SCHEMA, run_date_column
from invoicemill.streaming.runtime import (
    ROCKSDB_STATE_CONF,
    batch_time,
    build_stream_writer,
)


def start_preprocessing(
    bronze: DataFrame,
    preprocessed: str,
    state: str,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Parse raw rows, keeping `received_at`, and append them to `preprocessed` exactly once."""
    parsed = parse_invoices(bronze, "received_at", run_time=batch_time(run_time))
    return build_stream_writer(parsed, state, every).start(
        preprocessed, format="parquet"
    )


def start_quarantining(
    invoices: DataFrame,
    quarantine: str,
    state: str,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append row-level rule violations exactly once to a quarantine dedicated to this stream."""
    now = batch_time(run_time)
    violations = find_violations(invoices, build_row_rules(now)).withColumn(
        "data_date", run_date_column(now)
    )
    writer = build_stream_writer(violations, state, every).partitionBy(
        LABEL_SCHEMA.names
    )
    return writer.start(quarantine, format="parquet")


def start_dropping_resent_rows(
    bronze: DataFrame, first_seen: str, state: str, every: str | None = None
) -> StreamingQuery:
    """Append raw rows deduplicated on all 17 columns, no matter how late a duplicate arrives.

    The state store (RocksDB unless the session configures another provider) holds a 32-byte digest
    per row, so the cost of a batch depends on its own size and not on the length of the history.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))

    hashed = bronze.select(*RAW_COLUMNS, digest(RAW_COLUMNS).alias("digest"))
    # Deduplicate map-side first: streaming `dropDuplicates` shuffles all copies to a single task.
    deduplicated = hashed.mapInArrow(
        deduplicate_arrow_batches, hashed.schema
    ).dropDuplicates(["digest"])
    with with_default_conf(bronze.sparkSession, ROCKSDB_STATE_CONF):
        return build_stream_writer(deduplicated.drop("digest"), state, every).start(
            first_seen, format="parquet"
        )
