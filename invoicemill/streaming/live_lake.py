"""Parsing, validation and category sales aggregation in a single streaming query.

An accepted invoice is retracted if its key appears again, no matter how much later. The state store
tracks each key's count and arrival times, so a batch never scans the full history: it writes its
own invoices, rewrites the files with retractions, and applies both as deltas to a sales ledger.
Each write depends only on completed earlier writes, so a batch can be retried after any failure.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from invoicemill.operators import ledger
from invoicemill.operators.frames import null_safe_join, filter_by_keys
from invoicemill.operators.preprocess import parse_invoices
from invoicemill.operators.rules import DUPLICATE_KEY, find_violations, build_row_rules
from invoicemill.operators.validation import filter_valid_invoices
from invoicemill.schemas import (
    INT,
    INVALID_KEY,
    INVOICE_COLUMNS,
    INVOICE_SCHEMA,
    KEY,
    LONG,
    concat_schemas,
    build_schema,
)
from invoicemill.session import run_concurrently, write_scratch_table, with_default_conf
from invoicemill.sources import files
from invoicemill.sources.layers import replace_partitions, write_layer
from invoicemill.sources.quarantine import Quarantine
from invoicemill.streaming.runtime import ROCKSDB_STATE_CONF, batch_time, for_each_batch

# The processed layer is partitioned by batch time in milliseconds, then by output file.
PARTITION_COLUMNS = ("arrival", "part")
_PARTITIONED_SCHEMA = concat_schemas(
    INVOICE_SCHEMA, build_schema(arrival=LONG, part=INT)
)


@dataclass(frozen=True)
class LiveLake:
    """Paths of the stream's layers and of the recovery data (`books`) to replay its last batch."""

    preprocessed: str
    quarantine: str
    processed: str
    category_sales: str
    books: str

    @classmethod
    def under(cls, root: str) -> "LiveLake":
        """Return the default directory layout under `root`."""
        return cls(
            preprocessed=f"{root}/silver/preprocessed",
            quarantine=f"{root}/quarantine",
            processed=f"{root}/silver/processed",
            category_sales=f"{root}/gold/total_sales_by_category",
            books=f"{root}/books",
        )


def start_live_lake(
    bronze: DataFrame,
    lake: LiveLake,
    state: str,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the quarantine, the processed layer and sales by category."""
    now = batch_time(run_time)
    time_columns = {"checked_at": now, "arrival": unix_millis(batch_time(None))}
    parsed = parse_invoices(bronze, run_time=now).withColumns(time_columns)
    key_counts = parsed.groupBy(KEY).agg(
        count("*").alias("sightings"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    updates = parsed.unionByName(key_counts, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _load_batch(write_scratch_table(batch_df), batch_id, lake)

    with with_default_conf(bronze.sparkSession, ROCKSDB_STATE_CONF):
        return for_each_batch(updates, process_batch, state, every, mode="update")


def _load_batch(updates: DataFrame, batch: int, lake: LiveLake) -> None:
    """Load a micro-batch holding parsed rows and the cumulative counts of their invoice keys."""
    spark = updates.sparkSession
    invoices = updates.filter(isnull("sightings")).select(
        *INVOICE_COLUMNS, "checked_at"
    )
    arrival = updates.agg(F.max("arrival")).first()[0] or 0
    batch_counts = invoices.groupBy(KEY).agg(
        count("*").alias("own"), F.max("checked_at").alias("checked_at")
    )
    # For a key seen in exactly one other batch: that batch's time, even if the clock moved back.
    other_arrival = col("first_arrival") + col("last_arrival") - arrival
    key_counts = updates.filter("sightings > 1").select(
        KEY, "sightings", other_arrival.alias("arrival")
    )
    duplicates = write_scratch_table(
        null_safe_join(key_counts, batch_counts, [KEY], "inner")
    )
    prior_count = col("sightings") - col("own")
    new_duplicates = duplicates.filter(prior_count <= 1).select(
        lit(DUPLICATE_KEY).alias("rule_name"), col(KEY).alias(INVALID_KEY), "checked_at"
    )
    rules = build_row_rules(col("checked_at"))
    quarantine = Quarantine(spark, lake.quarantine)

    def quarantine_violations() -> None:
        quarantine.replace_batch(find_violations(invoices, rules), batch)
        quarantine.replace_batch(new_duplicates, batch)

    accepted, retracted, *_ = run_concurrently(
        spark,
        [
            lambda: _write_valid_invoices(
                filter_valid_invoices(invoices, rules, duplicates.select(KEY)),
                arrival,
                lake,
            ),
            lambda: _retract_invoices(
                duplicates.filter((prior_count == 1) & isnotnull(KEY)), batch, lake
            ),
            lambda: write_layer(invoices, f"{lake.preprocessed}/batch={batch}"),
            quarantine_violations,
        ],
    )
    _sum_sales(
        ledger.to_signed_deltas(accepted, 1).union(
            ledger.to_signed_deltas(retracted, -1)
        ),
        batch,
        lake,
    )


def _write_valid_invoices(
    invoices: DataFrame, arrival: int, lake: LiveLake
) -> DataFrame:
    """Write a batch's valid invoices, one partition per task so each file can be replaced alone."""
    path = f"{lake.processed}/arrival={arrival}"
    writer = invoices.select(*INVOICE_COLUMNS, spark_partition_id().alias("part")).write
    writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite", "part")
    return invoices.sparkSession.read.schema(INVOICE_SCHEMA).parquet(path)


def _retract_invoices(invoice_keys: DataFrame, batch: int, lake: LiveLake) -> DataFrame:
    """Delete invoices identified by key and `arrival` from the processed layer and return them.

    Affected partitions are first backed up to `lake.books`; a replayed batch reads that backup.
    """
    spark = invoice_keys.sparkSession
    backup_path = f"{lake.books}/reopened"
    marker_path = f"{lake.books}/reopened/_batch_{batch}"
    reader = spark.read.schema(_PARTITIONED_SCHEMA)
    if not files.exists(spark, marker_path):
        arrivals = invoice_keys.select("arrival").distinct().collect()
        paths = [f"{lake.processed}/arrival={row.arrival}" for row in arrivals]
        if not paths:
            return reader.parquet()
        existing = spark.read.schema(_PARTITIONED_SCHEMA).option(
            "basePath", lake.processed
        )
        existing = existing.parquet(*paths)
        partition_key = concat_ws("/", *PARTITION_COLUMNS)
        affected = (
            filter_by_keys(existing, invoice_keys, KEY)
            .select(partition_key)
            .distinct()
            .collect()
        )
        write_layer(
            existing.filter(partition_key.isin([name for (name,) in affected])),
            backup_path,
        )
        files.write_json(spark, marker_path, {})
    backup = reader.parquet(backup_path)
    partitions = backup.select(*PARTITION_COLUMNS).distinct().collect()
    replace_partitions(
        backup.join(invoice_keys, KEY, "left_anti"),
        lake.processed,
        PARTITION_COLUMNS,
        partitions,
    )
    return backup.join(invoice_keys, KEY, "left_semi")


def _sum_sales(deltas: DataFrame, batch: int, lake: LiveLake) -> None:
    """Apply deltas to the ledger, which alternates between two paths, and write category sales."""
    keys = ["category"]
    lines = ledger.build_ledger_lines(deltas, keys)
    if batch:
        reader = deltas.sparkSession.read.schema(lines.schema)
        lines = lines.union(reader.parquet(f"{lake.books}/ledger-{(batch - 1) % 2}"))
    lines = write_layer(
        ledger.merge_ledger_lines(lines, keys), f"{lake.books}/ledger-{batch % 2}"
    )
    sales = ledger.compute_measures(lines, keys).select(
        *keys, "sales_total", "units", "num_orders"
    )
    renames = {"sales_total": "total_sales", "units": "total_quantity"}
    write_layer(sales.withColumnsRenamed(renames), lake.category_sales)
