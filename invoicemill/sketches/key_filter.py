"""A persisted Bloom filter of invoice numbers, for checking deliveries without scanning the layer.

This is a split-block filter (Putze, Sanders and Singler, 2007) with one table row per block. Each
key hashes to a block of eight 64-bit words and sets one bit per word. The filter is built with an
aggregation and probed with a join, so unlike an in-memory bit array it scales beyond one machine.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lit, pmod, xxhash64

from invoicemill.schemas import KEY, LONG, build_schema
from invoicemill.sources import files
from invoicemill.sources.layers import write_layer

WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
BLOCK_SCHEMA = build_schema(block=LONG, **dict.fromkeys(WORD_COLUMNS, LONG))
# Each word's bit position comes from a separate six-bit slice of the key's hash.
_BIT_POSITION_EXPRS = {
    word: f"int(shiftright(_hash, {6 * index}) & 63)"
    for index, word in enumerate(WORD_COLUMNS)
}


def _hash_keys(df: DataFrame, num_blocks: int) -> DataFrame:
    block_index = pmod(xxhash64(KEY), lit(num_blocks))
    return df.withColumns({"block": block_index, "_hash": xxhash64(lit("bits"), KEY)})


def write_bloom_filter(invoices: DataFrame, path: str, bits_per_key: int = 12) -> None:
    """Write a Bloom filter of invoice numbers. 12 bits per key give about 0.5% false positives."""
    num_blocks = max(1, math.ceil(invoices.count() * bits_per_key / BLOCK_BITS))
    word_aggs = [
        expr(f"bit_or(shiftleft(1L, {bit})) AS {word}")
        for word, bit in _BIT_POSITION_EXPRS.items()
    ]
    hashed_keys = _hash_keys(invoices.filter(isnotnull(KEY)), num_blocks)
    write_layer(hashed_keys.groupBy("block").agg(*word_aggs), path)
    files.write_json(
        invoices.sparkSession, f"{path}/_filter.json", {"blocks": num_blocks}
    )


def probe_bloom_filter(invoices: DataFrame, path: str) -> DataFrame:
    """Return each invoice number, its `row_count`, and whether the filter might contain it."""
    spark = invoices.sparkSession
    num_blocks = files.read_json(spark, f"{path}/_filter.json")["blocks"]
    key_counts = (
        invoices.filter(isnotnull(KEY)).groupBy(KEY).agg(count("*").alias("row_count"))
    )
    all_bits_set = expr(
        " AND ".join(
            f"getbit({word}, {bit}) <=> 1" for word, bit in _BIT_POSITION_EXPRS.items()
        )
    )
    return (
        _hash_keys(key_counts, num_blocks)
        .join(spark.read.schema(BLOCK_SCHEMA).parquet(path), "block", "left")
        .select(KEY, "row_count", all_bits_set.alias("maybe_published"))
    )
