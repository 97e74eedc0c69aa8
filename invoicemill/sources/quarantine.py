"""Quarantine storage for invalid rows, under `<root>/data_date=<run date>/rule_name=<rule>`."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    explode,
    isnull,
    lit,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from invoicemill.functions import utc
from invoicemill.schemas import (
    INVALID_KEY,
    INVALID_KEY_SCHEMA,
    INVOICE_SCHEMA,
    KEY,
    STRING,
    concat_schemas,
    build_schema,
)
from invoicemill.sources import files
from invoicemill.sources.layers import replace_partitions, write_layer, write_partitions

LABEL_SCHEMA = build_schema(data_date=STRING, rule_name=STRING)
_DELIVERIES_MARKER = "_holds_deliveries"


def run_date(run_time: datetime) -> str:
    """Format a run's UTC date with a two-digit year, e.g. 26-01-01."""
    return utc.to_utc(run_time).strftime("%y-%m-%d")


def run_date_column(run_time: utc.TimestampLike) -> Column:
    """Return `run_date` as a Column, for streams whose run time may vary between micro-batches."""
    return date_format(utc.day(utc.as_timestamp(run_time)), "yy-MM-dd")


@dataclass(frozen=True)
class Quarantine:
    """Invalid rows partitioned by run date and rule. Partitions are overwritten independently."""

    spark: SparkSession
    root: str
    delivery: str | None = None

    def of_delivery(self, delivery_df: DataFrame) -> "Quarantine":
        """Return a quarantine scoped to one delivery's own subpartitions.

        A delivery is identified by a checksum of its rows, regardless of their path. A full
        validation on the same date still overwrites entire partitions, as it does the entire layer.
        """
        row_hash = xxhash64(*delivery_df.columns, *map(isnull, delivery_df.columns))
        checksum = (
            delivery_df.agg(F.sum(row_hash.cast("decimal(38, 0)"))).first()[0] or 0
        )
        return self.part(f"d{int(checksum) % 2**64:016x}")

    def part(self, delivery_id: str) -> "Quarantine":
        """Return a quarantine scoped to the `delivery=<delivery_id>` subpartitions."""
        files.make_folder(self.spark, f"{self.root}/{_DELIVERIES_MARKER}")
        return replace(self, delivery=delivery_id)

    def day_path(self, run_time: datetime) -> str:
        return f"{self.root}/data_date={run_date(run_time)}"

    def set_path(self, run_time: datetime, rule_name: str) -> str:
        path = f"{self.day_path(run_time)}/rule_name={rule_name}"
        return f"{path}/delivery={self.delivery}" if self.delivery else path

    def set_names(self, run_time: datetime) -> list[str]:
        """List the rules that have a partition for the run date."""
        names = files.list_names(self.spark, self.day_path(run_time))
        partition_specs = (name.partition("=") for name in names)
        return sorted(
            value for column, _, value in partition_specs if column == "rule_name"
        )

    def replace_set(
        self, rows: DataFrame, run_time: datetime, rule_name: str
    ) -> DataFrame:
        """Overwrite one rule's partition for the run date and read it back."""
        return write_layer(rows, self.set_path(run_time, rule_name))

    def replace_sets(
        self, rows: DataFrame, run_time: datetime, rule_names: Iterable[str]
    ) -> None:
        """Overwrite the given `rule_name` partitions in one pass, emptying any that get no rows."""
        delivery_spec = {"delivery": self.delivery} if self.delivery else {}
        partitions = [(name, *delivery_spec.values()) for name in rule_names]
        rows = rows.withColumns(
            {column: lit(value) for column, value in delivery_spec.items()}
        )
        replace_partitions(
            rows, self.day_path(run_time), ["rule_name", *delivery_spec], partitions
        )

    def replace_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a streaming micro-batch, partitioned by the date of `checked_at` and `rule_name`.

        Each batch has its own subpartitions, which a replay overwrites. Use one root per stream.
        """
        partition_values = {
            "data_date": run_date_column(col("checked_at")),
            "batch": lit(batch_id),
        }
        batch_df = rows.withColumns(partition_values).drop("checked_at")
        write_partitions(batch_df, self.root, [*LABEL_SCHEMA.names, "batch"])

    def read_set(self, run_time: datetime, rule_name: str) -> DataFrame:
        """Read one rule's partition for the run date, with the schema it was written with."""
        return self.spark.read.parquet(
            self.set_path(run_time, rule_name), recursiveFileLookup=True
        )

    def read_columns(self, schema: StructType) -> DataFrame:
        """Read run date, rule and `schema` columns from all partitions; missing ones are null."""
        read_schema = concat_schemas(LABEL_SCHEMA, schema)
        if not files.exists(self.spark, f"{self.root}/{_DELIVERIES_MARKER}"):
            return (
                self.spark.read.schema(read_schema)
                .parquet(self.root)
                .select(read_schema.names)
            )
        # Partition discovery fails on mixed directory depths, but Spark can still prune by path.
        df = self.spark.read.schema(read_schema).parquet(
            self.root, recursiveFileLookup=True
        )
        pattern = r".*/data_date=([^/]*)/rule_name=([^/]*)/"
        data_date, rule_name = (
            regexp_extract("_metadata.file_path", pattern, group) for group in (1, 2)
        )
        return df.withColumns({"data_date": data_date, "rule_name": rule_name})

    def read_invoices(self) -> DataFrame:
        """Read all partitions as invoices. Key-only partitions populate just `pkid_invoice`."""
        df = self.read_columns(concat_schemas(INVOICE_SCHEMA, INVALID_KEY_SCHEMA))
        return df.withColumn(KEY, coalesce(KEY, INVALID_KEY)).drop(INVALID_KEY)

    def set_sizes(
        self, run_times: Iterable[datetime], rule_names: Iterable[str]
    ) -> DataFrame:
        """Return the `row_count` for each given run date and rule, or 0 if there are no rows."""
        run_dates = sorted({run_date(run_time) for run_time in run_times})
        requested_partitions = (
            self.spark.range(1, numPartitions=1)
            .select(explode(lit(run_dates)).alias("data_date"))
            .withColumn("rule_name", explode(lit(list(rule_names))))
        )
        partition_columns = LABEL_SCHEMA.names
        row_counts = self.read_columns(build_schema()).filter(
            col("data_date").isin(run_dates)
        )
        row_counts = row_counts.groupBy(partition_columns).agg(
            count("*").alias("row_count")
        )
        return requested_partitions.join(row_counts, partition_columns, "left").fillna(
            {"row_count": 0}
        )
