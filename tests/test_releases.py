"""Tests that readers see a single consistent release across failures and rollbacks."""

import uuid

import pytest
from pyspark.sql.functions import lit, raise_error

from invoicemill.plans.release import roll_back_release
from invoicemill.schemas import SchemaError
from invoicemill.sources.releases import NoEarlierReleaseError, ReleaseStore
from invoicemill.sources.warehouse import CatalogWarehouse
from tests.comparing import assert_rows_equal

TABLE_NAMES = [("sales", "orders"), ("insights", "totals")]


def new_prefix() -> str:
    return f"test_{uuid.uuid4().hex}_"


@pytest.fixture
def releases(spark, tmp_path):
    return ReleaseStore(spark, str(tmp_path / "the releases"), new_prefix())


def make_tables_with_value(spark, value) -> dict:
    return dict.fromkeys(
        TABLE_NAMES, spark.range(0, 1, 1, 1).select(lit(value).alias("value"))
    )


def assert_published_value(releases: ReleaseStore, expected: int) -> None:
    for schema, table in TABLE_NAMES:
        assert_rows_equal(
            releases.spark.table(f"{releases.prefix}{schema}.{table}"), [(expected,)]
        )


def test_failed_publish_is_not_visible_to_readers(spark, releases):
    releases.publish(make_tables_with_value(spark, 10))
    failing_tables = make_tables_with_value(
        spark, raise_error(lit("made up for the test")).cast("int")
    )
    with pytest.raises(Exception, match="made up for the test"):
        releases.publish(
            make_tables_with_value(spark, 20)
            | {TABLE_NAMES[1]: failing_tables[TABLE_NAMES[1]]}
        )
    assert releases.current() == 1
    assert_published_value(releases, 10)
    releases.publish(make_tables_with_value(spark, 30))
    assert_published_value(releases, 30)


def test_rollback_restores_previously_active_releases(spark, releases):
    assert releases.current() is None
    assert [
        releases.publish(make_tables_with_value(spark, value)) for value in (10, 20, 30)
    ] == [1, 2, 3]
    for _ in range(2):
        assert roll_back_release(spark, releases.root, releases.prefix, release=3) == 2
    releases.publish(make_tables_with_value(spark, 40))
    for value in (20, 10):
        releases.roll_back()
        assert_published_value(releases, value)
    with pytest.raises(NoEarlierReleaseError):
        releases.roll_back()


def test_reads_prune_partitions_of_other_releases(spark, releases, tmp_path):
    for value in (10, 20):
        releases.publish(make_tables_with_value(spark, value))
    releases.roll_back()
    rolled_back_files = list(tmp_path.glob("*/tables/*/*/release=2/*.parquet"))
    for path in rolled_back_files:
        path.write_bytes(b"corrupted for the test")
    assert len(rolled_back_files) == len(TABLE_NAMES)
    assert_published_value(releases, 10)


def test_views_missing_from_catalog_are_recreated(spark, releases):
    releases.publish(make_tables_with_value(spark, 10))
    assert_rows_equal(
        ReleaseStore(spark, releases.root, new_prefix()).read(*TABLE_NAMES[0]), [(10,)]
    )


def test_publish_rejects_type_changes_and_missing_tables(spark, releases):
    releases.publish(make_tables_with_value(spark, 10))
    with pytest.raises(SchemaError, match="value is string, not int"):
        releases.publish(make_tables_with_value(spark, "text"))
    with pytest.raises(SchemaError, match="must hold the tables"):
        releases.publish(
            {TABLE_NAMES[0]: make_tables_with_value(spark, 20)[TABLE_NAMES[0]]}
        )
    assert_published_value(releases, 10)


def test_publish_rejects_name_conflict_with_unversioned_table(
    spark, releases, tmp_path
):
    warehouse = CatalogWarehouse(spark, releases.prefix, str(tmp_path / "plain"))
    warehouse.create_schema("sales")
    warehouse.replace_rows(spark.range(1), *TABLE_NAMES[0])
    with pytest.raises(SchemaError, match="plain table"):
        releases.publish(make_tables_with_value(spark, 10))
    assert releases.current() is None
