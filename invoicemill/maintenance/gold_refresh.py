"""Incrementally refresh the gold tables after corrections, without reaggregating all invoices.

The tables are hash-bucketed by group key. Stored alongside them are identically bucketed ledgers
for the uncorrected layer and a journal of the invoices each refresh retracted and inserted. A
refresh reads and overwrites only the buckets containing affected groups.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from invoicemill.operators import corrections, ledger
from invoicemill.operators.frames import null_safe_join, filter_by_keys
from invoicemill.operators.gold import (
    GOLD_INPUTS,
    GOLD_TABLES,
    TABLES_BY_KEYS,
    GoldTable,
    with_group_keys,
)
from invoicemill.schemas import CORRECTION_SCHEMA, KEY
from invoicemill.session import (
    run_concurrently,
    scratch_scope,
    write_scratch_table,
    get_shuffle_partitions,
)
from invoicemill.sources import files, layers
from invoicemill.sources.versions import VersionLog

_ENTRY_COLUMNS = ("change_id", "changed_at", "is_deleted", KEY, *GOLD_INPUTS)


@dataclass(frozen=True)
class _RefreshState:
    """Source fingerprint and counts of journal pages committed (`pages`) and applied (`shown`)."""

    source: str
    buckets: int
    journal: str
    pages: int = 0
    shown: int = 0

    def bucket(self, keys: Sequence[str]) -> Column:
        return pmod(xxhash64(*keys), lit(self.buckets)).cast("int")


def build_refreshable_gold(spark: SparkSession, processed: str, gold: str) -> None:
    """Rebuild the five gold tables and their ledgers, and start an empty journal."""
    files.require_no_overlap(spark, processed, gold)
    deltas = ledger.to_signed_deltas(layers.read_layer(spark, processed), 1)
    fingerprint = files.fingerprint(spark, processed)
    state = _RefreshState(
        fingerprint, get_shuffle_partitions(spark), f"journal-{uuid.uuid4().hex}"
    )

    def build_tables(keys: tuple[str, ...]) -> None:
        def write_bucketed(df: DataFrame, path: str) -> DataFrame:
            return layers.write_buckets(
                df.withColumn("bucket", state.bucket(keys)), path
            )

        lines = write_bucketed(
            ledger.build_ledger_lines(deltas, keys), _ledger_path(gold, keys)
        )
        for table in TABLES_BY_KEYS[keys]:
            write_bucketed(
                table.select(ledger.compute_measures(lines, keys)),
                f"{gold}/{table.name}",
            )

    versions = VersionLog(spark, f"{gold}/ledgers/versions")
    versions.commit({})
    run_concurrently(spark, (partial(build_tables, keys) for keys in TABLES_BY_KEYS))
    versions.commit(asdict(state))


def refresh_gold(
    spark: SparkSession, processed: str, log: str, gold: str, run_time: datetime
) -> dict[str, DataFrame]:
    """Update the gold table groups that corrected invoices move into or out of.

    Logs may be consecutive, overlapping or replayed: an entry is applied only if it is newer than
    the current entry for its invoice. Also completes any interrupted refresh. Returns the stored
    tables, keyed by name.
    """
    versions = VersionLog(spark, f"{gold}/ledgers/versions")
    saved_state = versions.latest() or {}
    if saved_state.get("source") != files.fingerprint(spark, processed):
        raise ValueError(
            f"{gold} has no ledgers of the present {processed}; build them first"
        )
    state = _RefreshState(**saved_state)
    entries = corrections.get_valid_entries(
        layers.read_layer(spark, log, CORRECTION_SCHEMA), run_time
    )
    journal_path = f"{gold}/ledgers/{state.journal}"
    with scratch_scope(spark):
        latest = write_scratch_table(
            corrections.get_latest_entries(entries.select(*_ENTRY_COLUMNS))
        )
        reader = spark.read.schema(f"{latest.schema.toDDL()}, weight long, page int")
        files.make_folder(spark, journal_path)
        committed = reader.parquet(journal_path).filter(col("page") < state.pages)
        deltas = _compute_weighted_deltas(
            layers.read_layer(spark, processed), committed, latest
        )
        layers.write_layer(deltas, f"{journal_path}/page={state.pages}")
        state = replace(state, pages=state.pages + 1)
        versions.commit(asdict(state))
        _apply_pending_journal(reader.parquet(journal_path), gold, state)
    versions.commit(asdict(replace(state, shown=state.pages)))
    return {
        table.name: spark.read.schema(table.schema)
        .parquet(f"{gold}/{table.name}")
        .drop("bucket")
        for table in GOLD_TABLES
    }


def _ledger_path(gold: str, keys: Sequence[str]) -> str:
    return f"{gold}/ledgers/by_{'_and_'.join(keys)}"


def _compute_weighted_deltas(
    invoices: DataFrame, journal: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return newly effective entries with weight 1 and those they supersede with weight -1."""
    existing = corrections.to_log_entries(invoices).select(*_ENTRY_COLUMNS)
    existing = existing.union(journal.filter(col("weight") > 0).select(*_ENTRY_COLUMNS))
    entry = struct(*_ENTRY_COLUMNS)
    is_new = col("is_new")
    old_seq, new_seq = (
        when(side, corrections.sequence_key()) for side in (~is_new, is_new)
    )
    one = lit(1).cast("long")
    deltas = array(
        col("old").withField("weight", -one), col("new").withField("weight", one)
    )
    return (
        filter_by_keys(existing, latest, KEY)
        .withColumn("is_new", lit(False))
        .unionByName(latest.withColumn("is_new", lit(True)))
        .groupBy(KEY)
        .agg(
            max_by(entry, old_seq).alias("old"),
            max_by(entry, new_seq).alias("new"),
            (F.max(new_seq) <= F.max(old_seq)).alias("is_stale"),
        )
        .filter("is_stale IS NOT TRUE")
        .select(inline(array_compact(deltas)))
    )


def _apply_pending_journal(journal: DataFrame, gold: str, state: _RefreshState) -> None:
    """Apply the journal pages not yet reflected in the gold tables."""
    spark = journal.sparkSession
    deltas = with_group_keys(journal.filter(~col("is_deleted")))
    pending = deltas.filter(col("page") >= state.shown)
    affected_buckets = pending.agg(
        *(collect_set(state.bucket(k)) for k in TABLES_BY_KEYS)
    ).first()

    def update_table(table: GoldTable, buckets: list[int]) -> None:
        keys, path = table.keys, f"{gold}/{table.name}"
        changes = ledger.build_ledger_lines(
            deltas.filter(state.bucket(keys).isin(buckets)), keys
        )
        lines = layers.read_buckets(
            spark, _ledger_path(gold, keys), changes.schema, buckets
        )
        lines = lines.union(changes)
        if layers.is_update_in_progress(spark, path):
            rows = table.select(ledger.compute_measures(lines, keys))
        else:
            affected_keys = pending.select(*keys).distinct()
            stored = layers.read_buckets(spark, path, table.schema, buckets)
            updated = ledger.compute_measures(
                null_safe_join(lines, affected_keys, keys, "left_semi"), keys
            )
            rows = null_safe_join(stored, affected_keys, keys, "left_anti").union(
                table.select(updated)
            )
        rows = rows.withColumn("bucket", state.bucket(keys)).hint("rebalance", "bucket")
        with layers.changing(spark, path):
            layers.replace_partitions(rows, path, ["bucket"], zip(buckets))

    buckets_by_keys = dict(zip(TABLES_BY_KEYS, affected_buckets))
    stale_tables = [table for table in GOLD_TABLES if buckets_by_keys[table.keys]]
    run_concurrently(
        spark,
        (
            partial(update_table, table, buckets_by_keys[table.keys])
            for table in stale_tables
        ),
    )
