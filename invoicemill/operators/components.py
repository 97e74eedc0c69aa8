"""Connected components of a graph in which nodes are connected through shared links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from invoicemill.operators.skew import HotKeys, salted_join
from invoicemill.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign the same `component` to nodes that are transitively connected by shared links.

    `edges_df` has the non-null columns `node` and `link`. Nodes that share no link are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration a node
    merges into the neighbour with the smallest hash, which shrinks every component by a constant
    factor on average, so a chain of n nodes takes about log n iterations on shrinking data. Taking
    the minimum-hash node per link avoids generating all pairs of the link's nodes.
    """
    edges_df = checkpoint(edges_df.select("node", "link").distinct())
    hot_links = HotKeys.find(edges_df, ["link"])
    merge_dfs = []
    while True:
        priority = struct(xxhash64(lit(len(merge_dfs)), "node").alias("draw"), "node")
        link_min_df = (
            edges_df.groupBy("link")
            .agg(F.min(priority).alias("lot"), count("*").alias("nodes"))
            .filter(col("nodes") > 1)
            .drop("nodes")
        )
        shared_edges_df = checkpoint(hot_links.join(edges_df, link_min_df))
        merge_df = shared_edges_df.groupBy("node").agg(
            F.min("lot")["node"].alias("component")
        )
        if shared_edges_df.isEmpty():
            return _resolve_merges(merge_dfs) if merge_dfs else merge_df
        merge_dfs.append(merge_df)
        labelled_df = salted_join(shared_edges_df, merge_df, ["node"])
        edges_df = labelled_df.select(col("component").alias("node"), "link").distinct()


def _resolve_merges(merge_dfs: list[DataFrame]) -> DataFrame:
    """Map the original nodes to final components, working back from the last (smallest) iteration.

    Nothing relies on the partitioning of these joins, so Spark is free to split a skewed component.
    """
    *earlier_dfs, resolved_df = merge_dfs
    for merge_df in reversed(earlier_dfs):
        resolved_df = merge_df.join(
            resolved_df.toDF("component", "end"), "component", "left"
        ).select("node", coalesce("end", "component").alias("component"))
    return resolved_df
