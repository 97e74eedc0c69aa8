"""Streaming price outlier detection. The quality rules do not catch a misplaced decimal point."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from invoicemill.audits.prices import find_price_outliers, compute_price_quartiles
from invoicemill.schemas import KEY, PRODUCT
from invoicemill.sources.layers import read_layer, write_layer
from invoicemill.streaming.runtime import for_each_batch


def start_price_alerts(
    invoices: DataFrame,
    processed: str,
    alerts: str,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write one alert for each incoming invoice whose price is an outlier for its product.

    Price quartiles are computed from the processed layer each time the stream starts. Each batch is
    salted on its own hot product keys and writes a partition of `alerts` that a replay overwrites.
    """
    quartiles = compute_price_quartiles(read_layer(invoices.sparkSession, processed))

    def write_outliers(batch_df: DataFrame, batch_id: int) -> None:
        write_layer(
            find_price_outliers(batch_df, quartiles), f"{alerts}/batch={batch_id}"
        )

    return for_each_batch(
        invoices.select(KEY, PRODUCT, "unity_price"), write_outliers, state, every
    )
