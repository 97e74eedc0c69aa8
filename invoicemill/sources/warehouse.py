"""Warehouse sinks for publishing tables. A reload overwrites rows without dropping the table."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, length
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from invoicemill.functions.amounts import is_finite
from invoicemill.operators.rules import any_of
from invoicemill.schemas import SchemaError
from invoicemill.sources.files import qualify_path
from invoicemill.sources.layers import is_write_complete

log = logging.getLogger(__name__)

# Truncate instead of dropping on reload, and cap partitions to limit database connections.
JDBC_LOAD_DEFAULTS = {"truncate": "true", "numPartitions": "64", "batchsize": "10000"}


class Warehouse(Protocol):
    """Interface for loading and reading tables by schema and table name."""

    def prepare(self, rows: DataFrame, schema: str, table: str) -> None:
        """Prepare to load `rows`, raising if they cannot be loaded. Does not modify any table."""

    def replace_rows(self, rows: DataFrame, schema: str, table: str) -> None:
        """Overwrite the table with `rows`, creating it if it does not exist."""

    def read(self, schema: str, table: str) -> DataFrame:
        """Read the table as a DataFrame."""


def _align_columns(rows: DataFrame, target_df: DataFrame, table_name: str) -> DataFrame:
    """Select columns by name in the target's order, since inserts resolve columns by position."""
    source_columns = {column.lower(): column for column in rows.columns}
    missing = [
        column for column in target_df.columns if column.lower() not in source_columns
    ]
    if missing:
        raise SchemaError(
            f"{table_name} has columns that the source lacks: {', '.join(missing)}"
        )
    return rows.select([source_columns[column.lower()] for column in target_df.columns])


def _build_incompatibility_checks(
    source: StructField, target: StructField, table_name: str
) -> list[Column]:
    """Return predicates that match `source` values that cannot be stored in `target`."""
    value = col(source.name)
    data_types = (source.dataType, target.dataType)
    predicates = [] if target.nullable else [value.isNull()]
    declared_type = target.metadata.get(
        "__CHAR_VARCHAR_TYPE_STRING", target.dataType.simpleString()
    )
    if length_match := re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type):
        return [*predicates, length(value.cast("string")) > int(length_match[1])]
    if source.dataType == target.dataType or isinstance(target.dataType, StringType):
        return predicates
    if all(
        isinstance(data_type, TimestampType | TimestampNTZType)
        for data_type in data_types
    ):
        return predicates
    if not all(isinstance(data_type, NumericType) for data_type in data_types):
        raise SchemaError(
            f"{table_name}.{target.name} is {declared_type}, not {data_types[0].simpleString()}"
        )
    cast_value = value.try_cast(target.dataType)
    if isinstance(target.dataType, IntegralType):
        return [*predicates, ~cast_value.eqNullSafe(value)]
    return [*predicates, ~is_finite(cast_value).eqNullSafe(is_finite(value))]


def _require_compatible_values(
    rows: DataFrame, target_df: DataFrame, table_name: str
) -> None:
    """Raise if any value is incompatible with the target. Scans only columns that need checking."""
    rows = _align_columns(rows, target_df, table_name)
    checks = [
        bool_or(any_of(predicates)).alias(target_field.name)
        for source_field, target_field in zip(rows.schema, target_df.schema)
        if (
            predicates := _build_incompatibility_checks(
                source_field, target_field, table_name
            )
        )
    ]
    results = rows.agg(*checks).first().asDict() if checks else {}
    if incompatible_columns := [column for column, failed in results.items() if failed]:
        raise SchemaError(
            f"{table_name} cannot hold all values of {', '.join(incompatible_columns)}"
        )


@dataclass(frozen=True)
class CatalogWarehouse:
    """A warehouse backed by a Spark catalog.

    `prefix` is prepended to each schema name, e.g. `staging_` or `my_catalog.`. New schemas are
    created under `location`, or in the catalog's default location. A session without a metastore
    starts with an empty catalog and rediscovers existing tables from directories under `location`.
    """

    spark: SparkSession
    prefix: str = ""
    location: str | None = None

    def table_name(self, schema: str, table: str) -> str:
        return f"{self.prefix}{schema}.{table}"

    def prepare(self, rows: DataFrame, schema: str, table: str) -> None:
        if self._find(schema, table):
            _require_compatible_values(
                rows, self.read(schema, table), self.table_name(schema, table)
            )
        else:
            self.create_schema(schema)

    def replace_rows(self, rows: DataFrame, schema: str, table: str) -> None:
        name = self.table_name(schema, table)
        if self._find(schema, table):
            _align_columns(rows, self.read(schema, table), name).write.insertInto(
                name, overwrite=True
            )
        elif self.location:
            # The directory may contain partial output from an interrupted load.
            rows.write.saveAsTable(
                name, mode="overwrite", path=f"{self._folder(schema)}/{table}"
            )
        else:
            rows.write.saveAsTable(name)

    def read(self, schema: str, table: str) -> DataFrame:
        self._find(schema, table)
        return self.spark.table(self.table_name(schema, table))

    def _find(self, schema: str, table: str) -> bool:
        """Return whether a table exists, registering it if it is in storage but not the catalog."""
        name = self.table_name(schema, table)
        if self.spark.catalog.tableExists(name):
            return True
        if not (
            self.location
            and is_write_complete(self.spark, f"{self.location}/{schema}/{table}")
        ):
            return False
        self.create_schema(schema)
        self.spark.catalog.createTable(name, f"{self._folder(schema)}/{table}")
        return True

    def _folder(self, schema: str) -> str:
        # The catalog would resolve a relative path against its own warehouse directory.
        return qualify_path(self.spark, f"{self.location}/{schema}")

    def create_schema(self, schema: str) -> None:
        """Create a schema in the catalog if it does not exist."""
        if self.spark.catalog.databaseExists(self.prefix + schema):
            return
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
        arguments = {"name": self.prefix + schema}
        if self.location:
            statement += " LOCATION :location"
            arguments["location"] = self._folder(schema)
        self.spark.sql(statement, arguments)


@dataclass(frozen=True)
class ConnectorWarehouse:
    """A warehouse accessed through JDBC or any Spark connector with a `dbtable` option.

    `options` holds the connection settings and may override `JDBC_LOAD_DEFAULTS`. Other connectors
    need their own option to truncate a table instead of dropping it. Schemas must already exist.
    Connectors have no common missing-table error, so any read error fails the load. Set `create`
    to treat unreadable tables as new instead; use it only for the initial load.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connector: str = "jdbc"
    prefix: str = ""
    create: bool = False

    def prepare(self, rows: DataFrame, schema: str, table: str) -> None:
        if (target_df := self._existing(schema, table)) is not None:
            _require_compatible_values(rows, target_df, f"{schema}.{table}")

    def replace_rows(self, rows: DataFrame, schema: str, table: str) -> None:
        defaults = JDBC_LOAD_DEFAULTS if self.connector == "jdbc" else {}
        options = defaults | self._options(schema, table)
        if (target_df := self._existing(schema, table)) is not None:
            rows = _align_columns(rows, target_df, f"{schema}.{table}")
        rows.write.format(self.connector).options(**options).save(mode="overwrite")

    def read(self, schema: str, table: str) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**self._options(schema, table))
            .load()
        )

    def _existing(self, schema: str, table: str) -> DataFrame | None:
        try:
            return self.read(schema, table)
        except (Py4JJavaError, PySparkException):
            if not self.create:
                raise
            log.info("%s.%s cannot be read, and is taken to be new", schema, table)
            return None

    def _options(self, schema: str, table: str) -> dict[str, str]:
        return {**self.options, "dbtable": f"{self.prefix}{schema}.{table}"}
