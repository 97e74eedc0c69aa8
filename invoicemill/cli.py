"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from invoicemill import schemas
from invoicemill.catalog import discover_queries
from invoicemill.maintenance.backlog import catch_up
from invoicemill.maintenance.corrected_table import store_corrected, upsert_corrections
from invoicemill.maintenance.deliveries import (
    append_delivery,
    backfill,
    store_by_key,
    store_by_month,
)
from invoicemill.maintenance.gold_refresh import build_refreshable_gold, refresh_gold
from invoicemill.maintenance.rebalance import rebalance
from invoicemill.maintenance.replay import replay_rejected
from invoicemill.maintenance.retention import forget_lapsed
from invoicemill.models import scoring
from invoicemill.plans.aggregate import aggregate
from invoicemill.plans.configured_rules import check_configured_rules
from invoicemill.plans.full_run import Lake, TooManyRejectedError, resume, run_all
from invoicemill.plans.lineage import trace_drop
from invoicemill.plans.policies import compare_policies
from invoicemill.plans.preprocess import inspect_drop, preprocess, preprocess_drop
from invoicemill.plans.publish import publish
from invoicemill.plans.release import publish_release, roll_back_release
from invoicemill.plans.star_schema import build_star
from invoicemill.plans.suggested_rules import suggest_rules
from invoicemill.plans.validate import validate
from invoicemill.plans.verify import WarehouseMismatchError, verify_published
from invoicemill.reports.countries import build_country_history
from invoicemill.session import build_session
from invoicemill.sources.datasets import TABLE_SCHEMAS, table_path
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.layers import IncompleteLayerError, write_layer
from invoicemill.sources.releases import NoEarlierReleaseError
from invoicemill.sources.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    Warehouse,
)
from invoicemill.streaming import intake, totals
from invoicemill.streaming.corrections import start_correcting
from invoicemill.streaming.live_lake import LiveLake, start_live_lake
from invoicemill.streaming.prices import start_price_alerts
from invoicemill.streaming.runtime import read_parquet_stream, read_export_stream

JOBS = {
    "preprocess": preprocess,
    "validate": validate,
    "aggregate": aggregate,
    "publish": publish,
    "run": run_all,
    "resume": resume,
    "verify": verify_published,
    "release": publish_release,
    "roll-back": roll_back_release,
    "build-star": build_star,
    "build-country-history": build_country_history,
    "preprocess-drop": preprocess_drop,
    "inspect-drop": inspect_drop,
    "trace-drop": trace_drop,
    "suggest-rules": suggest_rules,
    "check-rules": check_configured_rules,
    "compare-policies": compare_policies,
    "append": append_delivery,
    "catch-up": catch_up,
    "store-by-key": store_by_key,
    "store-by-month": store_by_month,
    "backfill": backfill,
    "correct": upsert_corrections,
    "store-corrected": store_corrected,
    "replay": replay_rejected,
    "build-gold": build_refreshable_gold,
    "refresh-gold": refresh_gold,
    "rebalance": rebalance,
    "forget-lapsed": forget_lapsed,
    "score-returns": scoring.score_returns,
    "score-churn": scoring.score_churn,
    "estimate-shipping": scoring.estimate_shipping,
    "predict-categories": scoring.predict_categories,
    "assign-segments": scoring.assign_segments,
    "stream-preprocess": intake.start_preprocessing,
    "stream-drop-resent": intake.start_dropping_resent_rows,
    "stream-quarantine": intake.start_quarantining,
    "stream-monthly-sales": totals.start_monthly_sales,
    "stream-alerts": totals.start_quality_alerts,
    "stream-prices": start_price_alerts,
    "stream-lake": start_live_lake,
    "stream-correct": start_correcting,
}

# Data errors that exit the command with their message instead of a traceback.
HANDLED_ERRORS = (
    NoEarlierReleaseError,
    schemas.SchemaError,
    TooManyRejectedError,
    IncompleteLayerError,
    WarehouseMismatchError,
)

# Input stream schemas, keyed by parameter name.
STREAM_SCHEMAS = {
    "bronze": schemas.BRONZE_SCHEMA,
    "invoices": schemas.INVOICE_SCHEMA,
    "log": schemas.CORRECTION_SCHEMA,
}


def month(text: str) -> date:
    """Parse a YYYY-MM argument into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def assignment(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


# Argument parsers, keyed by parameter type annotation.
ARGUMENT_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    date: month,
    Lake: Lake.under,
    LiveLake: LiveLake.under,
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, text: str
) -> None:
    parser.add_argument(
        flag, type=assignment, action="append", default=[], metavar=metavar, help=text
    )


def _add_run_time_option(parser: argparse.ArgumentParser) -> None:
    help_text = (
        "the moment by which dates are judged, UTC unless it names a zone; default: now"
    )
    parser.add_argument("--run-time", type=datetime.fromisoformat, help=help_text)


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--prefix", default="", help="goes before each schema name")
    parser.add_argument(
        "--location", help="the folder for new tables of the Spark catalog"
    )
    parser.add_argument(
        "--connector", help="load through jdbc or another Spark connector instead"
    )
    parser.add_argument(
        "--create", action="store_true", help="let the connector make the tables"
    )
    _add_key_value_option(
        parser, "--option", "NAME=VALUE", "a setting of the connector"
    )
    _add_key_value_option(
        parser, "--secret", "NAME=VARIABLE", "one that an environment variable holds"
    )


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name = parameter.name
    annotation = parameter.annotation
    flag = "--" + name.replace("_", "-")
    if annotation is Warehouse:
        _add_warehouse_options(parser)
    elif name == "run_time":
        _add_run_time_option(parser)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is not parameter.empty:
        parser.add_argument(
            flag, type=ARGUMENT_PARSERS.get(annotation, str), default=parameter.default
        )
    elif annotation is not SparkSession:
        parser.add_argument(name, type=ARGUMENT_PARSERS.get(annotation, str))
    if name == "bronze":
        parser.add_argument(
            "--csv", action="store_true", help="read CSV exports, not Parquet"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "invoicemill", description="Sales invoices on Spark."
    )
    _add_key_value_option(parser, "--conf", "NAME=VALUE", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(job_parser, parameter)

    subparsers.add_parser(
        "queries", help="List the audits, reports, summaries and models."
    )
    query_parser = subparsers.add_parser(
        "query", help="Run one of them, and show or store its rows."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--dataset", help="a folder that holds the tables as <table>.parquet"
    )
    _add_key_value_option(
        query_parser,
        "--table",
        "TABLE=PATH",
        f"where one lies: {', '.join(TABLE_SCHEMAS)}",
    )
    query_parser.add_argument(
        "--output", help="replace this Parquet folder with the rows"
    )
    query_parser.add_argument(
        "--folder", help="where a query that learns a model keeps it"
    )
    _add_run_time_option(query_parser)
    return parser


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if not args.connector:
        return CatalogWarehouse(spark, args.prefix, args.location)
    secrets = {name: os.environ[env_var] for name, env_var in args.secret}
    options = dict(args.option) | secrets
    return ConnectorWarehouse(spark, options, args.connector, args.prefix, args.create)


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
):
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is Warehouse:
        return _build_warehouse(spark, args)
    value = getattr(args, parameter.name)
    if parameter.annotation is datetime:
        return value or datetime.now(UTC)
    if parameter.annotation is DataFrame:
        if getattr(args, "csv", False):
            return read_export_stream(spark, value)
        return read_parquet_stream(spark, value, STREAM_SCHEMAS[parameter.name])
    return value


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    tables = {
        name: table_path(args.dataset, name) for name in TABLE_SCHEMAS if args.dataset
    }
    tables |= dict(args.table)
    available_options = {
        "run_time": args.run_time or datetime.now(UTC),
        "folder": args.folder,
    }
    query_parameters = inspect.signature(query).parameters
    options = {
        name: value
        for name, value in available_options.items()
        if name in query_parameters
    }
    if not args.output:
        query(spark, tables, **options).show()
        return
    for path in tables.values():
        require_no_overlap(spark, path, args.output)
    write_layer(query(spark, tables, **options), args.output)


def execute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given Spark session and block until it finishes."""
    if args.command == "query":
        _run_query(spark, args)
        return
    job = JOBS[args.command]
    parameters = inspect.signature(job).parameters.values()
    result = job(
        *(_resolve_argument(spark, parameter, args) for parameter in parameters)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("invoicemill").setLevel(logging.INFO)
    with build_session(f"invoicemill {args.command}", dict(args.conf)) as spark:
        try:
            execute(spark, args)
        except HANDLED_ERRORS as error:
            raise SystemExit(f"invoicemill: {error}") from error
