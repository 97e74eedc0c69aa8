"""Daily order forecasts per category, based on trend, day of week and seasonality.

A Poisson regression is fitted to the overall daily total, which is far less noisy than any single
category. The forecast total is then allocated to categories by their recency-weighted share.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    explode,
    greatest,
    inline,
    last_day,
    lit,
    month,
    pmod,
    sequence,
    struct,
    trunc,
    try_divide,
    zeroifnull,
)

from invoicemill.functions import utc
from invoicemill.functions.text import normalize_text
from invoicemill.session import checkpoint

HALF_LIFE_DAYS = 540
SEASON_KNOTS = 26
# Clamp the trend for older dates so that one mistyped century cannot dominate the slope.
TREND_YEARS = 10
# Regularization weakens as the history grows past this length; short histories forecast their mean.
PRIOR_DAYS = 10
# Steady histories converge quickly. On sparse ones the first iteration overshoots; recovery is slow.
MAX_FITTING_STEPS = 200


def count_daily_orders(invoices: DataFrame) -> DataFrame:
    """Count `orders` per normalized `category` and UTC `day`, omitting days without orders."""
    orders = invoices.select(
        normalize_text("category"), utc.day("date_of_invoice")
    ).toDF("category", "day")
    return orders.dropna().groupBy("category", "day").agg(count("*").alias("orders"))


def _recency_weight(start: date) -> Column:
    return F.pow(0.5, datediff(lit(start), "day") / HALF_LIFE_DAYS)


def _calendar_features(start: date) -> Column:
    """Build the feature vector: one-hot weekday, trend, Black Friday flag and seasonal basis."""
    weekday = F.weekday("day")
    features = [weekday == i for i in range(7)]
    features.append(greatest(datediff("day", lit(start)) / 365.25, lit(-TREND_YEARS)))
    is_late_november = (month("day") == 11) & dayofmonth("day").between(23, 29)
    features.append(is_late_november & (weekday == 4))
    phase = dayofyear("day") * (SEASON_KNOTS / 366)
    half_period = SEASON_KNOTS / 2
    for knot in range(SEASON_KNOTS):
        distance = F.abs(
            pmod(phase - (knot - half_period), lit(SEASON_KNOTS)) - half_period
        )
        features.append(greatest(1 - distance, lit(0.0)))
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _forecast_totals(
    history: DataFrame, first_day: date, start: date, end: date
) -> DataFrame:
    """Forecast total orders as `prediction` for each `day` from `start` to `end`, inclusive."""
    forecast_days = history.sparkSession.range(
        (end - start).days + 1, numPartitions=1
    ).select(date_add(lit(start), col("id").cast("int")).alias("day"))
    # Zero-fill days without orders, but treat entirely empty months as missing data.
    zero_filled_days = (
        history.select(trunc("day", "month").alias("month"))
        .distinct()
        .select(explode(sequence("month", last_day("month"))).alias("day"), lit(0))
        .filter((col("day") >= first_day) & (col("day") < start))
    )
    totals = history.select("day", "orders").union(zero_filled_days)
    totals = totals.groupBy("day").agg(F.sum("orders").alias("label"))
    features = _calendar_features(start)
    weight = _recency_weight(start) + 1e-9
    training = checkpoint(totals.withColumns({"features": features, "weight": weight}))
    if not (num_training_days := training.count()):
        return forecast_days.withColumn("prediction", lit(0.0))
    regression = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=(PRIOR_DAYS / num_training_days) ** 2,
        tol=1e-3,
        maxIter=MAX_FITTING_STEPS,
    )
    model = regression.fit(training)
    return model.transform(forecast_days.withColumn("features", features)).drop(
        "features"
    )


def forecast_daily_orders(daily_orders: DataFrame, start: date, end: date) -> DataFrame:
    """Forecast orders from `start` to `end` using `count_daily_orders` output before `start`.

    Each row has `forecast_orders`, `baseline_orders` (the category's unweighted daily mean) and
    `actual_orders` (0 where `daily_orders` has no matching row).
    """
    history = daily_orders.filter(col("day") < start)
    weighted_orders = F.sum(col("orders") * _recency_weight(start))
    first_day, weighted_total = history.agg(F.min("day"), weighted_orders).first()
    first_day = first_day or start
    totals = _forecast_totals(history, first_day, start, end)
    horizon = totals.agg(collect_list(struct("day", "prediction"))).scalar()
    return (
        history.groupBy("category")
        .agg(
            zeroifnull(try_divide(weighted_orders, lit(weighted_total))).alias("share"),
            try_divide(F.sum("orders"), lit((start - first_day).days)).alias(
                "baseline_orders"
            ),
        )
        .withColumn("horizon", horizon)
        .select("category", "share", "baseline_orders", inline("horizon"))
        .join(daily_orders, ["category", "day"], "left")
        .select(
            "category",
            col("day").alias("forecast_day"),
            zeroifnull("orders").alias("actual_orders"),
            (col("share") * col("prediction")).alias("forecast_orders"),
            "baseline_orders",
        )
    )


def evaluate(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the mean absolute error of the forecast and of the baseline."""
    actual = col("actual_orders")
    errors = forecasts.agg(
        avg(F.abs(col("forecast_orders") - actual)).alias("mean_absolute_error"),
        avg(F.abs(col("baseline_orders") - actual)).alias("baseline_error"),
    )
    return errors.first().asDict()
