"""Versioned manifests describing a table's contents. Writing a new manifest commits a change."""

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from invoicemill.sources import files


@dataclass(frozen=True)
class VersionLog:
    """A log of manifests in one directory. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def number(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        names = files.list_names(self.spark, self.folder)
        return max((int(name) for name in names if name.isdigit()), default=0)

    def latest(self) -> dict | None:
        """Return the latest fully written manifest, or None if there is none."""
        for version in range(self.number(), 0, -1):
            with suppress(json.JSONDecodeError):
                return files.read_json(self.spark, f"{self.folder}/{version}")
        return None

    def commit(self, manifest: dict) -> None:
        """Write `manifest` as the next version."""
        files.write_json(self.spark, f"{self.folder}/{self.number() + 1}", manifest)
