"""Product recommendations from clusters of customers with similar preferences.

Each customer belongs to one cluster, and each cluster has its own distribution over products: a
mixture of multinomials, fitted by alternately estimating the distributions and reassigning the
customers. Each iteration costs two joins and two aggregations over the purchases. There is no
customer-product or product-product cross join. Scores are summed as integers, so the result
does not depend on row order or partitioning.

Only product tables are broadcast, and only after a size check. Tables that grow with the number of
customers use shuffle joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    lit,
    ln,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
    zip_with,
)

from depotlake.operators.joins import broadcast_or_merge, lookup_join
from depotlake.operators.ordered import with_row_numbers
from depotlake.sources.workspace import materialize, materialize_to_table

# Smoothing prior: pseudo-counts per cluster, distributed over the products by overall popularity.
PRIOR_PURCHASES = 500

# Fixed-point scale for summing log-probabilities as integers.
LOG_SCALE = 1_000_000


def _compute_cluster_sizes(assignments: DataFrame, groups: int) -> list[int]:
    """Return the number of purchases in each cluster, including the prior."""
    purchase_counts = dict(assignments.groupBy("taste").agg(F.sum("bought")).collect())
    return [
        purchase_counts.get(cluster, 0) + PRIOR_PURCHASES for cluster in range(groups)
    ]


def _count_product_purchases(
    purchases: DataFrame, cluster_sizes: list[int]
) -> DataFrame:
    """Count each product's purchases per cluster as the array ``counts``, including its share of the prior."""
    prior = F.count("*") * (
        PRIOR_PURCHASES
        / max(sum(cluster_sizes) - len(cluster_sizes) * PRIOR_PURCHASES, 1)
    )
    counts = [
        count_if(col("taste") == cluster) + prior
        for cluster in range(len(cluster_sizes))
    ]
    return purchases.groupBy("product").agg(array(*counts).alias("counts"))


def _fixed_point_log(count: Column) -> Column:
    return floor(ln(count) * LOG_SCALE)


def _assign_clusters(purchases: DataFrame, cluster_sizes: list[int]) -> DataFrame:
    """Assign each customer to the cluster (``taste``) that maximizes the likelihood of their purchases.

    The current cluster is scored leave-one-out; otherwise customers would rarely change clusters.
    """
    products = materialize(
        _count_product_purchases(purchases, cluster_sizes).withColumn(
            "logs", transform("counts", _fixed_point_log)
        )
    )
    current_cluster = col("taste")
    purchase_count = col("bought")

    def log_likelihood(size: Column, cluster: Column) -> Column:
        leave_one_out = col("without_own") - purchase_count * _fixed_point_log(
            size - purchase_count
        )
        return when(cluster == current_cluster, leave_one_out).otherwise(
            get("sums", cluster) - purchase_count * _fixed_point_log(size)
        )

    return (
        lookup_join(purchases, broadcast_or_merge(products), ["product"])
        .groupBy("customer_id", current_cluster)
        .agg(
            F.count("*").alias("bought"),
            array(
                *[F.sum(col("logs")[cluster]) for cluster in range(len(cluster_sizes))]
            ).alias("sums"),
            F.sum(_fixed_point_log(get("counts", current_cluster) - 1)).alias(
                "without_own"
            ),
        )
        .withColumn("fits", transform(lit(cluster_sizes), log_likelihood))
        .select(
            "customer_id",
            purchase_count,
            (array_position("fits", array_max("fits")) - 1).cast("int").alias("taste"),
        )
    )


def _join_cluster_assignments(baskets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per customer and product, with the customer's current cluster as ``taste``."""
    joined = lookup_join(baskets, assignments.hint("merge"), ["customer_id"])
    return joined.select("customer_id", "taste", explode("basket").alias("product"))


def fit_preference_clusters(
    purchases: DataFrame, groups: int, passes: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit the mixture model to distinct ``customer_id, product`` rows.

    Returns each customer's cluster (``taste``), and each product's share of each cluster's purchases (``score``).
    """
    initial_cluster = (
        pmod(xxhash64(lit(seed), "customer_id"), lit(groups)).cast("int").alias("taste")
    )
    baskets = materialize_to_table(
        purchases.groupBy("customer_id").agg(collect_list("product").alias("basket"))
    )
    assignments = baskets.select(
        "customer_id", F.size("basket").cast("long").alias("bought"), initial_cluster
    )
    for _ in range(passes):
        cluster_sizes = _compute_cluster_sizes(assignments, groups)
        assignments = materialize_to_table(
            _assign_clusters(
                _join_cluster_assignments(baskets, assignments), cluster_sizes
            )
        )
    cluster_sizes = _compute_cluster_sizes(assignments, groups)
    counts = _count_product_purchases(
        _join_cluster_assignments(baskets, assignments), cluster_sizes
    )
    shares = zip_with("counts", lit(cluster_sizes), lambda count, size: count / size)
    return assignments, counts.select(
        "product", posexplode(shares).alias("taste", "score")
    )


def recommend_products(
    sales: DataFrame,
    cutoff: date,
    places: int = 10,
    groups: int = 16,
    passes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Recommend the top products in each customer's cluster, excluding those they bought before ``cutoff``.

    Sales on or after the cutoff are held out to compute ``bought_later``: whether the customer then bought the product.
    """
    pair_keys = ["customer_id", "product"]
    before_cutoff = col("order_date") < cutoff
    order_lines = (
        sales.select(*pair_keys, "order_date")
        .dropna()
        .withColumnRenamed("product", "name")
    )
    # Encode products as integer ids in name order to reduce shuffle size.
    product_index = broadcast_or_merge(
        materialize(
            with_row_numbers(
                order_lines.select("name").distinct(), [], ["name"], "product"
            )
        )
    )
    history = materialize(
        lookup_join(order_lines, product_index, ["name"])
        .groupBy(*pair_keys)
        .agg(
            bool_or(before_cutoff).alias("bought_before"),
            bool_or(~before_cutoff).alias("bought_later"),
        )
    )
    assignments, scores = fit_preference_clusters(
        history.filter("bought_before").select(*pair_keys), groups, passes, seed
    )
    rankings = with_row_numbers(
        scores.withColumn("falling", -col("score")),
        ["taste"],
        ["falling", "product"],
        "rank",
    )

    # Take the top (bought + places) ranks so that enough candidates remain after excluding past purchases.
    candidate_ranks = assignments.withColumn(
        "rank", explode(sequence(lit(1), col("bought") + places))
    )
    recommendations = (
        lookup_join(
            candidate_ranks,
            broadcast_or_merge(materialize(rankings.drop("falling"))),
            ["taste", "rank"],
        )
        .join(history.hint("merge"), pair_keys, "left")
        .fillna(False, ["bought_before", "bought_later"])
        .filter(~col("bought_before"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("customer_id").orderBy("rank")),
        )
        .filter(col("place") <= places)
    )
    with_names = lookup_join(recommendations, product_index, ["product"])
    return with_names.select(
        "customer_id", "place", col("name").alias("product"), "score", "bought_later"
    )
