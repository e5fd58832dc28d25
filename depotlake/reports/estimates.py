"""Metrics from sketches and samples, for queries that would otherwise shuffle the whole lake."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    get,
    grouping_id,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from depotlake.functions.money import revenue
from depotlake.functions.numbers import is_finite
from depotlake.operators.joins import broadcast_if_small, lookup_join
from depotlake.schema import PARTITION_KEYS
from depotlake.sources.workspace import materialize

# A sketch keeps 2**14 hashes, 128 kB at most. It is exact below that and has a standard error of 0.8% above.
SKETCH_BITS = 14

# Multiplied by ``one_in`` to get the hash bucket count. More buckets mean fewer false-positive heavy hitters.
COUNTERS_PER_SHARE = 16


def build_customer_sketches(sales: DataFrame) -> DataFrame:
    """Count ``lines`` and build a ``sketch`` of customer IDs per year, month and region.

    A theta sketch retains the smallest hashes, so it is unaffected by row order or duplicates.
    IDs are hashed beforehand because the sketch would ignore an empty string.
    """
    sketch = theta_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
    return (
        sales.dropna(subset=[*PARTITION_KEYS, "customer_id"])
        .groupBy(*PARTITION_KEYS, "region")
        .agg(count("*").alias("lines"), sketch.alias("sketch"))
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers using only the output of ``build_customer_sketches``.

    ``grain`` is region, month, year or all. Columns outside a row's grain are null. ``lines`` is exact.
    """
    grain = get(lit(["region", "month", "year", "all"]), bit_count(grouping_id()))
    customer_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        sketches.rollup(*PARTITION_KEYS, "region")
        .agg(
            grain.alias("grain"),
            F.sum("lines").alias("lines"),
            customer_count.alias("customers"),
        )
        .select("grain", *PARTITION_KEYS, "region", "lines", "customers")
    )


def approx_amount_quantiles(sales: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate line total percentiles per category and customer type, with rank error at most ``1 / accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("totalprice", list(probabilities.values()), accuracy)
    return (
        sales.filter(is_finite(col("totalprice")))
        .groupBy("category", "customer_type")
        .agg(
            count("*").alias("lines"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)]
        )
    )


def approx_heavy_customer_products(sales: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: customer-product pairs that account for at least ``1 / one_in`` of order lines.

    The first pass hashes all pairs into a fixed number of buckets. At most ``one_in`` buckets can reach
    the threshold, so these are broadcast, and the second pass counts only the pairs that hash to them.
    The counts are therefore exact, yet most pairs are never shuffled.
    """
    bucket = pmod(xxhash64("customer_id", "product"), lit(one_in * COUNTERS_PER_SHARE))
    pairs = (
        sales.select("customer_id", "product").dropna().withColumn("counter", bucket)
    )
    bucket_counts = materialize(pairs.groupBy("counter").count())
    total_lines = bucket_counts.agg(F.sum("count")).first()[0] or 0
    meets_threshold = col("count") * one_in >= total_lines
    return (
        pairs.join(
            broadcast(bucket_counts.filter(meets_threshold)), "counter", "left_semi"
        )
        .groupBy("customer_id", "product")
        .count()
        .filter(meets_threshold)
        .withColumnRenamed("count", "estimated_lines")
        .withColumn("total_lines", lit(total_lines).cast("long"))
    )


def sample_orders(sales: DataFrame, per_month: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``per_month`` orders from each month and return all their lines with a sampling ``weight``.

    The orders with the smallest seeded hashes are selected, so sampling is uniform within each month and
    independent of row order. Months with fewer orders are included in full.
    """
    order_keys = [*PARTITION_KEYS, "order_id"]
    orders = sales.select(*order_keys).dropna().distinct()
    sampling_window = Window.partitionBy(*PARTITION_KEYS).orderBy(
        xxhash64(lit(seed), *order_keys), "order_id"
    )
    sampled_orders = materialize(
        orders.withColumn("place", row_number().over(sampling_window))
        .filter(col("place") <= per_month)
        .join(orders.groupBy(*PARTITION_KEYS).count(), list(PARTITION_KEYS))
        .select(
            *order_keys, (col("count") / least("count", lit(per_month))).alias("weight")
        )
    )
    return lookup_join(sales, broadcast_if_small(sampled_orders), order_keys)


def summarize_sample(sample: DataFrame) -> DataFrame:
    """Aggregate the output of ``sample_orders`` to one row per order."""
    return sample.groupBy(*PARTITION_KEYS, "order_id").agg(
        count("*").alias("lines"), revenue(), F.max("weight").alias("weight")
    )
