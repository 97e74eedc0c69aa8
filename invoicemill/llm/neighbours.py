"""Approximate nearest neighbour search by cosine similarity, using random projection forests.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors
cannot cause skew. Each shard builds a forest and calibrates the number of leaves to probe against
a brute-force search. Queries are sent to every shard in blocks. Each shard reranks its candidates
by exact cosine similarity, and the per-shard top results are merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from invoicemill.llm import arrays
from invoicemill.llm.projection_forest import Forest

QUERIES_PER_BLOCK = 4_096
_SHARD_SCHEMA = (
    "shard int, dimension int, leaves int, trees int, ids array<long>, copies array<long>, "
    "vectors array<double>, directions array<double>, splits array<double>, members array<int>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True, eq=False)
class ForestIndex:
    """A sharded vector index. Each row of `table` holds one shard's vectors and forest."""

    table: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        recall: float = 0.98,
        neighbours: int = 5,
        num_trees: int = 48,
        leaf_size: int = 32,
        shard_size: int = 16_384,
        seed: int = 0,
    ) -> "ForestIndex":
        """Index each `embedding` by `vec_id`, targeting `recall` on the top `neighbours` results.

        Skips rows with a null id, and vectors that are null, all zero, or contain a null or
        non-finite component. Persist `table` to search it more than once.
        """
        if leaf_size < 2:
            raise ValueError("leaf_size must be 2 or more")
        num_shards = max(1, math.ceil(embeddings.count() / shard_size))

        def build_shard(rows: pa.Table) -> pa.Table:
            return _build_shard_index(
                rows, recall, neighbours, num_trees, leaf_size, seed
            )

        rows = _filter_valid_embeddings(embeddings).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        by_shard = rows.repartitionById(num_shards, "shard").groupBy(
            "shard", "dimension"
        )
        return cls(by_shard.applyInArrow(build_shard, _SHARD_SCHEMA), num_shards)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        Queries have the same schema and validity rules as embeddings. Candidates are all vectors
        with the query's dimension and a different id. `score` is double-precision cosine
        similarity, with ties broken by smaller id. Duplicate ids keep only their highest score.
        """
        num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
        valid_queries = _filter_valid_embeddings(queries).withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        tiles = [
            df.withColumn(name, explode(sequence(lit(0), lit(count - 1))))
            .withColumn("tile", col("shard").cast("long") * num_blocks + col("block"))
            .groupBy("tile", "dimension")
            for df, name, count in (
                (self.table, "block", num_blocks),
                (valid_queries, "shard", self.shards),
            )
        ]
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            tiles[0]
            .cogroup(tiles[1])
            .applyInArrow(
                partial(_search_shard, k), "query_id long, vec_id long, score double"
            )
            .repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimension"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _get_scaled_vectors(rows: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow, preserving cosines."""
    vectors = _flatten_column(rows, "vector").reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _build_shard_index(
    rows: pa.Table,
    recall: float,
    neighbours: int,
    num_trees: int,
    leaf_size: int,
    seed: int,
) -> pa.Table:
    """Build a shard's forest over deduplicated vectors, storing each one's ids in ascending order."""
    vectors, point_indices = np.unique(
        _get_scaled_vectors(rows), axis=0, return_inverse=True
    )
    point_indices, ids = np.unique(
        [point_indices.ravel(), rows["vec_id"].to_numpy()], axis=1
    )
    points = vectors / _norms(vectors)[:, None]
    forest = Forest.grow(points, num_trees, leaf_size, seed)
    array_columns = {
        "ids": ids,
        "copies": np.bincount(point_indices),
        "vectors": vectors,
    } | vars(forest)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dimension": rows["dimension"][:1],
            "leaves": pa.array(
                [forest.leaves_for_recall(points, neighbours, recall)], pa.int32()
            ),
            "trees": pa.array([num_trees], pa.int32()),
            **{
                name: pa.array([np.ravel(values)])
                for name, values in array_columns.items()
            },
        }
    )


def _search_shard(k: int, shard: pa.Table, queries: pa.Table) -> pa.Table:
    if not len(shard) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    num_trees, dimension, num_leaves = (
        shard[name][0].as_py() for name in ("trees", "dimension", "leaves")
    )
    forest = Forest(
        _flatten_column(shard, "directions").reshape(num_trees, -1, dimension),
        _flatten_column(shard, "splits").reshape(num_trees, -1).tolist(),
        _flatten_column(shard, "members").reshape(num_trees, -1),
    )
    vectors = _flatten_column(shard, "vectors").reshape(-1, dimension)
    query_vectors = _get_scaled_vectors(queries)
    ids = _flatten_column(shard, "ids")
    id_counts = _flatten_column(shard, "copies")
    norms = _norms(vectors)
    id_offsets = arrays.lengths_to_offsets(id_counts)
    results = []
    for query_id, query, norm in zip(
        queries["vec_id"].to_numpy(), query_vectors, _norms(query_vectors)
    ):
        candidates = forest.candidates(query / norm, num_leaves, k + 1)
        scores = np.einsum("ij,j->i", vectors[candidates], query) / (
            norms[candidates] * norm
        )
        # Keep the top k + 1, since the query's own id may be among them.
        is_top = scores >= np.sort(scores)[-(k + 1) :][0]
        counts = np.minimum(id_counts[candidates[is_top]], k + 1)
        neighbour_ids = ids[
            arrays.concat_ranges(id_offsets[candidates[is_top]], counts)
        ]
        scores = np.repeat(scores[is_top], counts)
        order = np.lexsort([neighbour_ids, -scores])
        top_k = order[neighbour_ids[order] != query_id][:k]
        results.append(
            (np.full(len(top_k), query_id), neighbour_ids[top_k], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )
