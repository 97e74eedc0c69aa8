"""Atomic multi-table releases with rollback.

Each table has one partition per release, and a log records the current release. The catalog exposes
each table as a view filtered to that release. Appending one small file to the log therefore
switches all tables atomically, and uncommitted releases are never visible to readers.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, lit
from pyspark.sql.types import ArrayType

from invoicemill.schemas import (
    INT,
    STRING,
    TIMESTAMP,
    SchemaError,
    enforce_schema,
    build_schema,
)
from invoicemill.session import run_concurrently
from invoicemill.sources import files
from invoicemill.sources.layers import append_layer, write_layer
from invoicemill.sources.warehouse import CatalogWarehouse

log = logging.getLogger(__name__)

# `release` is the ID of the log entry that published it; `previous` is the release it replaced.
LOG_SCHEMA = build_schema(
    entry=INT, release=INT, previous=INT, tables=ArrayType(STRING), logged_at=TIMESTAMP
)


class NoEarlierReleaseError(RuntimeError):
    """Raised when there is no previous release to roll back to."""


@dataclass(frozen=True)
class ReleaseStore:
    """A single-writer store of releases under `root`. `prefix` is prepended to schema names."""

    spark: SparkSession
    root: str
    prefix: str = ""

    def history(self) -> DataFrame:
        """Return the release log, with one entry per publish or rollback."""
        paths = [self._log_path] if files.exists(self.spark, self._log_path) else []
        return self.spark.read.schema(LOG_SCHEMA).parquet(*paths)

    def current(self) -> int | None:
        """Return the current release ID, or None if nothing has been published."""
        last_entry = self._last_entry()
        return last_entry.release if last_entry else None

    def publish(self, tables: Mapping[tuple[str, str], DataFrame]) -> int:
        """Write `tables`, keyed by (schema, table), as a new release and make it current.

        Table names, columns and types must match the previous release. If any write fails, that
        release stays current and the next attempt overwrites the partial output.
        """
        last_entry = self._last_entry()
        table_names = sorted(map(".".join, tables))
        for name in tables:
            self._require_no_plain_table(*name)
        if last_entry:
            if table_names != last_entry.tables:
                raise SchemaError(
                    f"a release must hold the tables {', '.join(last_entry.tables)}"
                )
            checks = (
                partial(self._as_in, last_entry.release, rows, *name)
                for name, rows in tables.items()
            )
            tables = dict(zip(tables, run_concurrently(self.spark, checks)))
        release_id = last_entry.entry + 1 if last_entry else 1
        writes = (
            partial(write_layer, rows, f"{self._folder(*name)}/release={release_id}")
            for name, rows in tables.items()
        )
        run_concurrently(self.spark, writes)
        self._switch(
            release_id,
            release_id,
            last_entry.release if last_entry else None,
            table_names,
        )
        return release_id

    def roll_back(self) -> int:
        """Roll back to the previous release without reading or writing table data."""
        last_entry = self._last_entry()
        if not last_entry or last_entry.previous is None:
            raise NoEarlierReleaseError(
                f"{self.root} holds no release before the current one"
            )
        target = self.history().filter(col("entry") == last_entry.previous).first()
        self._switch(
            last_entry.entry + 1, target.release, target.previous, target.tables
        )
        return target.release

    def read(self, schema: str, table: str) -> DataFrame:
        """Read the current release of a table through its catalog view."""
        return self.spark.table(self._view(schema, table))

    @property
    def _catalog(self) -> CatalogWarehouse:
        return CatalogWarehouse(self.spark, self.prefix, f"{self.root}/tables")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/log"

    def _folder(self, schema: str, table: str) -> str:
        return f"{self.root}/tables/{schema}/{table}"

    def _last_entry(self) -> Row | None:
        return self.history().orderBy(desc("entry")).first()

    def _as_in(
        self, release_id: int, rows: DataFrame, schema: str, table: str
    ) -> DataFrame:
        release_df = self.spark.read.parquet(
            f"{self._folder(schema, table)}/release={release_id}"
        )
        return enforce_schema(rows, release_df.schema, f"{schema}.{table}")

    def _require_no_plain_table(self, schema: str, table: str) -> None:
        name = self._catalog.table_name(schema, table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "VIEW":
            raise SchemaError(
                f"{name} is a plain table, which a release cannot replace"
            )

    def _switch(
        self,
        entry_id: int,
        release_id: int,
        previous_id: int | None,
        table_names: list[str],
    ) -> None:
        values = (entry_id, release_id, previous_id, table_names, current_timestamp())
        columns = (
            lit(x).cast(f.dataType).alias(f.name) for x, f in zip(values, LOG_SCHEMA)
        )
        append_layer(self.spark.range(0, 1, 1, 1).select(*columns), self._log_path)
        log.info("release %d of %s is current", release_id, self.root)
        for name in table_names:
            self._view(*name.split("."))

    def _view(self, schema: str, table: str) -> str:
        """Return the table's view name, creating the view if it does not exist."""
        name = self._catalog.table_name(schema, table)
        if not self.spark.catalog.tableExists(name):
            data_path, log_path = (
                files.qualify_path(self.spark, path).replace("`", "``")
                for path in (self._folder(schema, table), self._log_path)
            )
            self._catalog.create_schema(schema)
            self.spark.sql(
                f"CREATE VIEW {name} AS SELECT * EXCEPT (release) FROM parquet.`{data_path}` "
                f"WHERE release = (SELECT max_by(release, entry) FROM parquet.`{log_path}`)"
            )
        return name
