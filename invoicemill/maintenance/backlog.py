"""Load a backlog of deliveries in one run, with the same result as loading them sequentially.

A delivery is the set of raw rows sharing a `received_at`; nulls sort last. Rows are validated per
delivery, and each invoice number is loaded from the first delivery in which it is valid. This takes
two aggregations, so the number of Spark jobs is independent of the number of deliveries.

A run records each step in a write-ahead log. During `judging`, it writes only its own quarantine
and ledger directories, which a retry overwrites. Once it reaches `loading`, those outputs are
final, and a retry only appends the invoices still missing from the layer.
"""

import uuid
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from invoicemill.functions.amounts import finite_sum
from invoicemill.maintenance.deliveries import ALREADY_STORED, add_invoices
from invoicemill.operators.preprocess import parse_invoices
from invoicemill.operators.rules import (
    Rule,
    has_invalid_value,
    is_rejected,
    find_violations,
)
from invoicemill.operators.running import sum_before, with_running_aggregates
from invoicemill.operators.skew import salted_join
from invoicemill.operators.validation import build_all_rules
from invoicemill.schemas import (
    BRONZE_SCHEMA,
    DOUBLE,
    INVOICE_COLUMNS,
    INVOICE_SCHEMA,
    KEY,
    LONG,
    TIMESTAMP,
    TOTAL,
    build_schema,
)
from invoicemill.session import run_concurrently, scratch_scope, write_scratch_table
from invoicemill.sources import files
from invoicemill.sources.layers import IncompleteLayerError, read_layer, write_layer
from invoicemill.sources.quarantine import Quarantine
from invoicemill.sources.versions import VersionLog

DELIVERY_COLUMN = "received_at"
LEDGER_SCHEMA = build_schema(
    received_at=TIMESTAMP,
    row_count=LONG,
    rejected_rows=LONG,
    refused_rows=LONG,
    loaded_rows=LONG,
    loaded_sales=DOUBLE,
    layer_rows=LONG,
)
_JUDGING = "judging"
_LOADING = "loading"
_DONE = "done"
_BEFORE_ALL, _AFTER_ALL = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class _RunMetadata:
    """Persisted run state. Quarantine directories use `name`, under the date of `began`."""

    number: int = 0
    step: str = _DONE
    name: str = ""
    began: str = ""
    judged: str = ""


def catch_up(
    spark: SparkSession,
    backlog: str,
    processed: str,
    quarantine: str,
    ledger: str,
    run_time: datetime,
) -> DataFrame:
    """Load all raw deliveries not yet in the ledger, as if processed sequentially.

    New invoices are appended to the processed layer, which need not exist yet. Invalid rows are
    quarantined by rule, and valid rows with a previously loaded invoice number go to
    `already_stored`, each with its `received_at`. A delivery must be complete when first read. An
    interrupted run is resumed first. Returns the ledger, with one row per delivery.
    """
    files.require_disjoint_paths(spark, backlog, processed, quarantine, ledger)
    raw = read_layer(spark, backlog, BRONZE_SCHEMA)
    run_log = VersionLog(spark, f"{ledger}/_runs")

    def commit_run(run: _RunMetadata, **changes: str) -> _RunMetadata:
        run = replace(run, **changes)
        run_log.commit(asdict(run))
        return run

    run = _RunMetadata(**run_log.latest() or {})
    with scratch_scope(spark):
        if run.step == _LOADING:
            _resume_interrupted_load(raw, processed, ledger, run)
            run = commit_run(run, step=_DONE)
        if run.step == _DONE:
            run = commit_run(
                _RunMetadata(
                    run.number + 1, _JUDGING, uuid.uuid4().hex, run_time.isoformat()
                )
            )

        loaded_deliveries = _entries(spark, ledger, col("run") < run.number).select(
            DELIVERY_COLUMN
        )
        pending = salted_join(raw, loaded_deliveries, [DELIVERY_COLUMN], "left_anti")
        stored = _read_stored_invoices(spark, processed)
        rules = _build_load_rules(run_time)
        judged = write_scratch_table(judge(pending, stored, run_time))
        run_quarantine = Quarantine(spark, quarantine).part(f"backlog-{run.name}")
        started_at = datetime.fromisoformat(run.began)
        rule_names = [rule.name for rule in rules]
        run_concurrently(
            spark,
            [
                lambda: run_quarantine.replace_sets(
                    _get_rule_violations(judged, rules), started_at, rule_names
                ),
                lambda: write_layer(
                    build_ledger_entries(judged, stored.count()),
                    f"{ledger}/run={run.number}",
                ),
            ],
        )
        run = commit_run(run, step=_LOADING, judged=run_time.isoformat())
        _load_accepted_invoices(judged, processed)
        commit_run(run, step=_DONE)
    return _entries(spark, ledger, col("run") <= run.number)


def judge(raw: DataFrame, stored: DataFrame, run_time: datetime) -> DataFrame:
    """Parse raw rows, keeping `received_at`, and flag each row's outcome under sequential loading.

    `is_repeated`: the invoice number is duplicated within its delivery. `is_refused`: the row is
    valid, but its number is in `stored` or loaded by an earlier delivery. `is_loaded`: the row is
    valid and new.
    """
    invoices = parse_invoices(raw, DELIVERY_COLUMN, run_time=run_time)
    key_stats = write_scratch_table(
        invoices.filter(isnotnull(KEY))
        .groupBy(KEY, DELIVERY_COLUMN)
        .agg(
            count("*").alias("rows"),
            bool_or(has_invalid_value(run_time)).alias("faulty"),
        )
    )
    valid = key_stats.filter((col("rows") == 1) & ~col("faulty"))
    existing_keys = stored.join(valid, KEY, "left_semi").select(KEY, lit(_BEFORE_ALL))
    conflicts = (
        valid.select(KEY, _delivery_sort_key().alias("turn"))
        .union(existing_keys)
        .groupBy(KEY)
        .agg(F.min("turn").alias("first_turn"), count("*").alias("claims"))
        .filter(col("claims") > 1)
    )
    already_loaded = salted_join(valid, conflicts, [KEY]).filter(
        _delivery_sort_key() > col("first_turn")
    )
    # Join only the duplicate and already loaded keys back to the full rows.
    flagged_keys = key_stats.filter(col("rows") > 1).union(
        already_loaded.select(key_stats.columns)
    )
    row_count = zeroifnull("rows")
    return (
        salted_join(
            invoices, flagged_keys.drop("faulty"), [KEY, DELIVERY_COLUMN], "left"
        )
        .withColumns({"is_repeated": row_count > 1, "is_refused": row_count == 1})
        .withColumn("is_loaded", ~is_rejected(_build_load_rules(run_time)))
        .drop("rows")
    )


def build_ledger_entries(judged: DataFrame, stored_count: int) -> DataFrame:
    """Summarize `judge` output per delivery, for a layer that starts with `stored_count` rows."""
    is_loaded = col("is_loaded")
    is_refused = col("is_refused")
    deliveries = judged.groupBy(DELIVERY_COLUMN).agg(
        count("*").alias("row_count"),
        count_if(~is_loaded & ~is_refused).alias("rejected_rows"),
        count_if(is_refused).alias("refused_rows"),
        count_if(is_loaded).alias("loaded_rows"),
        finite_sum(when(is_loaded, col(TOTAL))).alias("loaded_sales"),
    )
    return (
        with_running_aggregates(
            deliveries, [], [_delivery_sort_key()], earlier=sum_before("loaded_rows")
        )
        .withColumn("layer_rows", stored_count + col("earlier") + col("loaded_rows"))
        .select(LEDGER_SCHEMA.names)
    )


def _delivery_sort_key() -> Column:
    return coalesce(unix_micros(DELIVERY_COLUMN), lit(_AFTER_ALL))


def _build_load_rules(run_time: datetime) -> list[Rule]:
    return [*build_all_rules(run_time), Rule(ALREADY_STORED, col("is_refused"))]


def _get_rule_violations(judged: DataFrame, rules: list[Rule]) -> DataFrame:
    return find_violations(judged, rules).select(
        "rule_name", *INVOICE_COLUMNS, DELIVERY_COLUMN
    )


def _load_accepted_invoices(judged: DataFrame, processed: str) -> None:
    add_invoices(judged.filter("is_loaded").select(*INVOICE_COLUMNS), processed)


def _entries(spark: SparkSession, ledger: str, of_runs: Column) -> DataFrame:
    stored = spark.read.schema(f"{LEDGER_SCHEMA.toDDL()}, run int").parquet(ledger)
    return stored.filter(of_runs).drop("run")


def _read_stored_invoices(spark: SparkSession, processed: str) -> DataFrame:
    if all(name.startswith(("_", ".")) for name in files.list_names(spark, processed)):
        return spark.read.schema(INVOICE_SCHEMA).parquet()
    return read_layer(spark, processed, finished=False)


def _resume_interrupted_load(
    raw: DataFrame, processed: str, ledger: str, run: _RunMetadata
) -> None:
    """Revalidate and load an interrupted run's deliveries, skipping invoices already stored."""
    spark = raw.sparkSession
    entries = _entries(spark, ledger, col("run") == run.number)
    rows = salted_join(
        raw, entries.select(DELIVERY_COLUMN), [DELIVERY_COLUMN], "left_semi"
    )
    if rows.count() != (entries.agg(F.sum("row_count")).first()[0] or 0):
        raise IncompleteLayerError(
            f"{processed} needs the deliveries of a stopped run, unchanged"
        )
    stored = _read_stored_invoices(spark, processed)
    _load_accepted_invoices(
        judge(rows, stored, datetime.fromisoformat(run.judged)), processed
    )
