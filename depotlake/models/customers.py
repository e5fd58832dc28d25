"""Repeat purchase prediction and customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from depotlake.reports.customers import compute_customer_totals
from depotlake.sources.workspace import materialize

# Lookback windows for counting days with an order.
ACTIVITY_DAYS = (30, 91, 182, 365)

# Round fitted weights because their least significant bits depend on the order of a distributed sum.
WEIGHT_DECIMAL_PLACES = 4


def _build_snapshots(
    sales: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per customer and date, labelled ``ordered_again`` within the horizon."""
    age = datediff("as_of", "order_date")
    past_age = when(age > 0, age)
    recency = F.min(past_age)
    tenure = F.max(past_age)
    order_days = count(past_age)
    missed_orders = recency * order_days / (tenure - recency + horizon_days)
    activity = [count_if(past_age <= lookback_days) for lookback_days in ACTIVITY_DAYS]
    return (
        sales.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            recency.alias("recency_days"),
            array(
                *map(log1p, [recency, tenure, order_days, missed_orders, *activity])
            ).alias("features"),
            bool_or(age.between(1 - horizon_days, 0)).alias("ordered_again"),
        )
        .dropna(subset="recency_days")
    )


def _fit_logistic_model(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over ``features``.

    Falls back to the smoothed base rate unless both classes are present.
    """
    total, positives = examples.agg(count("*"), count_if("ordered_again")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    training_df = examples.select(
        array_to_vector("features").alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=20).fit(training_df)
    terms = [
        col("features")[i] * round(float(w), WEIGHT_DECIMAL_PLACES)
        for i, w in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-sum(terms, round(model.intercept, WEIGHT_DECIMAL_PLACES))))


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, horizon_days: int = 91, training_periods: int = 4
) -> DataFrame:
    """Predict the ``probability`` that each customer orders within ``horizon_days`` from ``cutoff``.

    The model is trained on earlier snapshots whose labels were known by the cutoff. There are
    ``training_periods`` snapshots, one horizon apart, which bounds the labelled rows per customer; their
    features cover the full history. The returned ``ordered_again`` is the actual outcome and is never
    used for training.
    """
    as_of_dates = [
        cutoff - timedelta(days=horizon_days * periods_back)
        for periods_back in range(training_periods + 1)
    ]
    snapshots = materialize(_build_snapshots(sales, as_of_dates, horizon_days))
    probability = _fit_logistic_model(snapshots.filter(col("as_of") < cutoff))
    return snapshots.filter(col("as_of") == cutoff).select(
        "customer_id", "recency_days", probability.alias("probability"), "ordered_again"
    )


def segment_customers(
    sales: DataFrame, report_date: date, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, orders and revenue (RFM).

    Segments are numbered from 0 in ascending order of revenue, so labels are comparable between runs.
    """
    customers = materialize(compute_customer_totals(sales, report_date))
    log_features = [
        log1p(greatest(name, lit(0))) for name in ("recency_days", "orders", "revenue")
    ]
    moments = [array(avg(value), stddev_pop(value)) for value in log_features]
    distinct_count, *feature_stats = customers.agg(
        approx_count_distinct(array(*log_features)), *moments
    ).first()
    if distinct_count < 2:
        return customers.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, feature_stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    model = KMeans(
        k=min(segments, distinct_count), seed=seed, maxIter=50, tol=0.005
    ).fit(features_df)
    revenues = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment = (
        array_position(lit(clusters_by_revenue), col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
