"""The sales cube on growing tables. All invoices here are made up for the tests."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count_distinct,
    grouping,
    when,
    year,
    zeroifnull,
)

from invoicemill.reports import sales
from invoicemill.schemas import CUSTOMER, TOTAL
from tests.comparing import assert_rows_equal


def generate_invoices(spark: SparkSession, count: int) -> DataFrame:
    """Generate invoices with repeat customers, a hot key on a third of the rows, and nulls in every column."""
    return spark.range(count).selectExpr(
        f"if(id % 3 = 0, 'market', string(nullif(id div 12, 0))) AS {CUSTOMER}",
        "make_timestamp(2020 + nullif(id % 4, 0), 6, 1, 0, 0, 0) AS date_of_invoice",
        "string(nullif(id % 5, 0)) AS category",
        "string(nullif(id % 7, 0)) AS country",
        "string(nullif(id % 2, 0)) AS slaes_channel",
        f"double(nullif(id % 11, 0)) AS {TOTAL}",
    )


@pytest.mark.parametrize("count", [2_000_000, 20_000_000])
def test_invoices_per_task_stay_bounded_as_table_grows(spark, capsys, count):
    sales.cube(generate_invoices(spark, count)).explain()
    shuffle_pattern = rf"hashpartitioning\({CUSTOMER}#\d+, (\d+)\), (\w+)"
    [(num_partitions, shuffle_origin)] = re.findall(
        shuffle_pattern, capsys.readouterr().out
    )
    assert count / int(num_partitions) <= 100_000
    # For any other shuffle origin, AQE coalesces partitions by their size before cube expansion.
    assert shuffle_origin == "REPARTITION_BY_NUM"


def test_counts_each_customer_once_regardless_of_partition_count(spark, monkeypatch):
    monkeypatch.setattr(sales, "CUBE_INVOICES_PER_TASK", 20)
    invoices_df = generate_invoices(spark, 600)
    grouped_dimensions = (
        when(grouping(name) == 0, name) for name in sales.CUBE_DIMENSIONS
    )
    expected_df = (
        invoices_df.withColumn("year", year("date_of_invoice"))
        .cube(*sales.CUBE_DIMENSIONS)
        .agg(
            concat_ws(",", *grouped_dimensions).alias("grouped_by"),
            F.count("*").alias("num_orders"),
            count_distinct(CUSTOMER).alias("customers"),
            zeroifnull(F.sum(TOTAL)).alias("total_sales"),
        )
    )
    cube_df = sales.cube(invoices_df)
    assert_rows_equal(cube_df, expected_df.select(cube_df.columns))
