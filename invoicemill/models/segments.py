"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    isnotnull,
    log1p,
    stddev_pop,
    zeroifnull,
)

from invoicemill.functions import utc
from invoicemill.functions.amounts import finite_or_null
from invoicemill.models.storage import JsonModel
from invoicemill.schemas import TOTAL
from invoicemill.session import checkpoint, run_concurrently

RFM_COLUMNS = ("recency_days", "num_orders", "total_revenue")
CELLS_PER_STDDEV = 10
NUM_INITIALIZATIONS = 4
# Standard deviations below this threshold are treated as floating-point noise.
EPSILON = 1e-9


def compute_customer_rfm(invoices_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute `RFM_COLUMNS` per customer from rows up to `as_of` with a finite total >= 0."""
    as_of_ts = utc.as_timestamp(as_of)
    is_eligible = isnotnull("fkid_customer") & (col("date_of_invoice") <= as_of_ts)
    return (
        invoices_df.filter(is_eligible & (finite_or_null(TOTAL) >= 0))
        .groupBy("fkid_customer")
        .agg(
            datediff(utc.day(as_of_ts), utc.day(F.max("date_of_invoice"))).alias(
                "recency_days"
            ),
            count("*").alias("num_orders"),
            F.sum(TOTAL).alias("total_revenue"),
        )
    )


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(name) - mean) * scale
        for name, mean, scale in zip(RFM_COLUMNS, means, scales)
    ]


@dataclass(frozen=True)
class Segmentation(JsonModel):
    """Cluster centroids and standardization parameters for the log1p-transformed RFM features."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_df: DataFrame, num_segments: int = 5) -> "Segmentation":
        """Cluster the customers. Segments are numbered in ascending order of revenue.

        Customers are binned into a fine grid, and k-means runs on the count-weighted cells with
        several seeds. The model with the lowest training cost is used.
        """
        means, stddevs = rfm_df.agg(
            array(*(zeroifnull(avg(log1p(name))) for name in RFM_COLUMNS)),
            array(*(zeroifnull(stddev_pop(log1p(name))) for name in RFM_COLUMNS)),
        ).first()
        scales = [1 / stddev if stddev > EPSILON else 0.0 for stddev in stddevs]
        if not any(scales):
            return cls(means, scales, [[0.0] * len(RFM_COLUMNS)])

        features = _standardize_features(means, scales)
        cells_df = checkpoint(
            rfm_df.groupBy(*(floor(feature * CELLS_PER_STDDEV) for feature in features))
            .agg(array(*map(avg, features)).alias("centre"), count("*").alias("weight"))
            .select(array_to_vector("centre").alias("features"), "weight")
        )
        estimators = [
            KMeans(
                k=num_segments, weightCol="weight", seed=seed, maxIter=100, tol=0.005
            )
            for seed in range(NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(
            rfm_df.sparkSession,
            (lambda kmeans=kmeans: kmeans.fit(cells_df) for kmeans in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centres = [centre.tolist() for centre in best_model.clusterCenters()]
        return cls(means, scales, sorted(centres, key=lambda centre: centre[::-1]))

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid."""
        features = dict(
            zip(("_x", "_y", "_z"), _standardize_features(self.means, self.scales))
        )
        distances = array(
            *(
                sum((col(name) - value) ** 2 for name, value in zip(features, centre))
                for centre in self.centres
            )
        )
        nearest = array_position(distances, array_min(distances)) - 1
        return (
            rfm_df.withColumns(features)
            .withColumn("segment", nearest.cast("int"))
            .drop(*features)
        )
