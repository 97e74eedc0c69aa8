"""Publish and roll back the six warehouse tables as a single atomic release."""

from pyspark.sql import SparkSession

from invoicemill.plans.publish import read_sources
from invoicemill.sources.files import require_no_overlap
from invoicemill.sources.releases import ReleaseStore


def publish_release(
    spark: SparkSession, processed: str, gold: str, releases: str, prefix: str = ""
) -> int:
    """Atomically publish the processed layer and the five gold tables.

    Returns the new release number.
    """
    require_no_overlap(spark, processed, releases)
    require_no_overlap(spark, gold, releases)
    return ReleaseStore(spark, releases, prefix).publish(
        read_sources(spark, processed, gold)
    )


def roll_back_release(
    spark: SparkSession, releases: str, prefix: str = "", release: int | None = None
) -> int | None:
    """Roll back the current release so that readers see the previous one.

    The previous release's source data is not required. If `release` is given, the call is a no-op
    unless that release is current, which makes it idempotent. Returns the current release number
    after the call.
    """
    store = ReleaseStore(spark, releases, prefix)
    current = store.current()
    return store.roll_back() if release in (None, current) else current
