"""Copy-on-write upserts of corrections into published invoices, rewriting only affected files."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from invoicemill.operators import corrections
from invoicemill.operators.frames import union_all, filter_by_keys
from invoicemill.operators.rules import build_value_rules
from invoicemill.schemas import CORRECTION_SCHEMA, INVOICE_COLUMNS, KEY
from invoicemill.session import run_concurrently, scratch_scope, write_scratch_table
from invoicemill.sources import files, keyed
from invoicemill.sources.layers import read_layer, write_layer
from invoicemill.sources.quarantine import Quarantine
from invoicemill.sources.versions import VersionLog


@dataclass(frozen=True)
class CorrectedTable:
    """Copy-on-write table of corrections over the base layer at `origin`, which must not change.

    The table keeps each invoice's latest entry, including tombstones, so late-arriving older
    entries have no effect. A merge rewrites the affected files, with corrections applied, to a new
    directory under `path`. A version commit then atomically adds that directory and retires the old
    files, so an interrupted merge loses no data. Concurrent writers are not supported.
    """

    spark: SparkSession
    origin: str
    path: str

    def read(self) -> DataFrame:
        """Return the current invoices, bucketed by key if the base layer is."""
        entries = self._entries(self._contents())
        return entries.filter(~col("is_deleted")).select(*INVOICE_COLUMNS)

    def merge(self, entries: DataFrame) -> None:
        """Upsert entries that are newer than the stored version of their invoice."""
        manifest = self._contents()
        stored = self._entries(manifest)
        with scratch_scope(self.spark):
            latest = write_scratch_table(corrections.get_latest_entries(entries))
            # Scan only the large table's key and sequence columns to find the affected files.
            stored_versions = stored.select(KEY, "change_id", "changed_at", "file")
            matched = write_scratch_table(filter_by_keys(stored_versions, latest, KEY))
            upserts = corrections.get_newer_entries(latest, matched)
            affected_files = (
                upserts.join(matched, KEY, "left").select("file").distinct().collect()
            )
            if not affected_files:
                return
            retired = [row.file for row in affected_files if row.file]
            unchanged = stored.filter(col("file").isin(retired)).join(
                upserts, KEY, "left_anti"
            )
            folder = f"merge-{self._versions.number() + 1}"
            self._write(
                upserts.unionByName(unchanged.drop("file")), f"{self.path}/{folder}"
            )
        manifest["merges"].append(folder)
        manifest["retired"].extend(retired)
        self._versions.commit(manifest)

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/versions")

    def _contents(self) -> dict:
        """Return the manifest listing the directories of past `merges` and the `retired` files."""
        fingerprint = files.fingerprint(self.spark, self.origin)
        manifest = self._versions.latest() or {
            "origin": fingerprint,
            "merges": [],
            "retired": [],
        }
        if manifest.get("origin") != fingerprint:
            raise ValueError(f"{self.origin} has changed since {self.path} was begun")
        return manifest

    def _entries(self, manifest: dict) -> DataFrame:
        """Return each invoice's latest entry and source `file`, without opening retired files."""
        # Spark file names are unique, but the base layer may come from another writer.
        path = col("_metadata.file_path")
        name = col("_metadata.file_name")
        originals = read_layer(self.spark, self.origin).withColumn("file", path)
        parts = [corrections.to_log_entries(originals, "file")]
        folders = [f"{self.path}/{merge}" for merge in manifest["merges"]]
        if not folders or keyed.get_bucket_count(self.spark, self.origin):
            merged = [
                keyed.read(self.spark, folder, CORRECTION_SCHEMA) for folder in folders
            ]
        else:
            merged = [self.spark.read.schema(CORRECTION_SCHEMA).parquet(*folders)]
        parts += [df.withColumn("file", name) for df in merged]
        # Drop table qualifiers so Spark recognizes that the bucketed inputs are co-partitioned.
        entries = union_all(part.toDF(*part.columns) for part in parts)
        return entries.filter(~col("file").isin(manifest["retired"]))

    def _write(self, entries: DataFrame, folder: str) -> None:
        if num_buckets := keyed.get_bucket_count(self.spark, self.origin):
            keyed.replace(entries.repartition(num_buckets, KEY), folder, num_buckets)
        else:
            write_layer(entries, folder)


def upsert_corrections(
    spark: SparkSession,
    processed: str,
    log: str,
    table: str,
    quarantine: str,
    run_time: datetime,
) -> DataFrame:
    """Merge a correction log into a layer's corrected table and quarantine invalid entries.

    Each log's invalid entries are stored separately; replaying a log does not duplicate them.
    """
    files.require_no_overlap(spark, processed, table)
    entries = read_layer(spark, log, CORRECTION_SCHEMA)
    corrected = CorrectedTable(spark, processed, table)
    rejected = corrections.get_rejected_entries(entries, run_time)
    set_names = [
        corrections.REJECTED_PREFIX + rule.name for rule in build_value_rules(run_time)
    ]
    quarantine_store = Quarantine(spark, quarantine)
    run_concurrently(
        spark,
        [
            lambda: quarantine_store.of_delivery(entries).replace_sets(
                rejected, run_time, set_names
            ),
            lambda: corrected.merge(corrections.get_valid_entries(entries, run_time)),
        ],
    )
    return corrected.read()


def store_corrected(
    spark: SparkSession, processed: str, table: str, layer: str
) -> DataFrame:
    """Export a corrected table's current snapshot as a plain layer that any reader can load."""
    files.require_no_overlap(spark, processed, layer)
    files.require_no_overlap(spark, table, layer)
    return write_layer(CorrectedTable(spark, processed, table).read(), layer)
