"""Ranking metrics for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from invoicemill.functions import ColumnOrName, as_column
from invoicemill.operators.running import sum_before, with_running_aggregates


def area_under_roc(
    df: DataFrame, score_col: ColumnOrName, label_col: str
) -> float | None:
    """Compute exact ROC AUC: the probability that a positive row scores above a negative one.

    Ties count as half. Returns None unless both classes are present.
    """
    class_counts = df.groupBy(as_column(score_col).alias("score")).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    ranked = with_running_aggregates(
        class_counts, [], ["score"], misses_below=sum_before("misses")
    )
    concordant_pairs = F.sum(col("hits") * (col("misses_below") + col("misses") / 2))
    total_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return ranked.agg(try_divide(concordant_pairs, total_pairs)).first()[0]
