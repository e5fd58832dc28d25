"""Data quality checks on stored sales rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    trunc,
    when,
)

from depotlake.functions.money import (
    cents,
    revenue_cents,
    sum_cents,
    sum_or_zero,
    to_amount,
)
from depotlake.functions.numbers import is_finite, line_total, ratio
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.operators.quantiles import lower_percentile, rank_values
from depotlake.schema import NUMBER_COLUMNS, PARTITION_KEYS, TEXT_COLUMNS


def total_mismatches(sales: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Find lines whose total does not match their price, quantity and discount. Loads do not validate this.

    Both amounts are rounded to cents, and ``difference`` is the stated total minus the expected total.
    Lines where either is null, NaN or implausibly large are skipped.
    """
    stated_cents = col("stated")
    expected_cents = col("expected")
    computed_total = line_total(col("unit_price"), col("quantity"), col("discount"))
    return (
        sales.withColumns(
            {"stated": cents(col("totalprice")), "expected": cents(computed_total)}
        )
        .filter(F.abs(stated_cents - expected_cents) > tolerance_cents)
        .select(
            "order_id",
            "product",
            "order_date",
            to_amount(stated_cents).alias("stated_total"),
            to_amount(expected_cents).alias("expected_total"),
            to_amount(stated_cents - expected_cents).alias("difference"),
        )
    )


def conflicting_orders(sales: DataFrame) -> DataFrame:
    """Find orders whose lines conflict on customer, customer type, region or date. Nulls never conflict.

    Multiple distinct counts multiply the number of shuffled rows, so they are computed only for the few
    orders where an attribute's min and max differ.
    """
    count_aliases = {
        "customer_id": "customers",
        "customer_type": "customer_types",
        "region": "regions",
        "order_date": "order_dates",
    }
    has_conflict = greatest(
        *[F.min(column) != F.max(column) for column in count_aliases]
    ).alias("disagrees")
    conflicts = (
        sales.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(has_conflict)
        .filter("disagrees")
    )
    return (
        lookup_join(
            sales,
            prepare_lookup_table(conflicts.select("order_id")),
            ["order_id"],
            "left_semi",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            count_distinct("loaded_at").alias("loads"),
            *[
                count_distinct(column).alias(alias)
                for column, alias in count_aliases.items()
            ],
        )
    )


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Summarize load lag and late-arriving revenue per order month.

    A line's lag is the number of days from its order date to its load date, and may be negative. A line
    is late if it was loaded in a later calendar month. ``p95_lag_days`` is the smallest lag that 95% of
    the lines do not exceed.
    """
    load_date = col("loaded_at").cast("date")
    amount_cents = cents(col("totalprice"))
    is_late = trunc(load_date, "month") > col("order_month")
    lines = sales.withColumns(
        {
            "order_month": trunc("order_date", "month"),
            "lag": datediff(load_date, "order_date"),
        }
    )
    lag_distribution = rank_values(
        lines,
        ["order_month"],
        "lag",
        count_if(is_late).alias("late_lines"),
        sum_cents(amount_cents).alias("cents"),
        sum_cents(when(is_late, amount_cents)).alias("late_cents"),
    )
    return lag_distribution.groupBy("order_month").agg(
        F.sum("frequency").alias("lines"),
        F.sum("late_lines").alias("late_lines"),
        to_amount(F.sum("cents")).alias("revenue"),
        to_amount(F.sum("late_cents")).alias("late_revenue"),
        lower_percentile("lag", 95).alias("p95_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


def revenue_restatements(sales: DataFrame) -> DataFrame:
    """Compute each order month's cumulative revenue as of the end of every month in which a load added to it.

    ``share_of_final`` indicates how long to wait before a month's revenue is reliable.
    """
    monthly_increments = (
        sales.dropna(subset="order_date")
        .groupBy(
            trunc("order_date", "month").alias("order_month"),
            trunc(col("loaded_at").cast("date"), "month").alias("load_month"),
        )
        .agg(count("*").alias("added_lines"), revenue_cents().alias("cents"))
    )
    month_window = Window.partitionBy("order_month")
    cumulative_cents = F.sum("cents").over(month_window.orderBy("load_month"))
    final_cents = F.sum("cents").over(month_window)
    return monthly_increments.select(
        "order_month",
        "load_month",
        "added_lines",
        to_amount(col("cents")).alias("added_revenue"),
        to_amount(cumulative_cents).alias("reported_revenue"),
        ratio(cumulative_cents, final_cents).alias("share_of_final"),
    )


def partition_column_stats(sales: DataFrame) -> DataFrame:
    """Profile each column per monthly partition to detect loads that dropped a column or introduced outliers.

    Null years and months form their own groups. Distinct counts are exact, with NaN counted as one value.
    Numeric columns report the min and max of their finite values, and text columns their maximum length.
    """
    columns_by_type = {
        "text": TEXT_COLUMNS,
        "number": NUMBER_COLUMNS,
        "day": ("order_date",),
    }
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            *[
                (col(name) if name in names else lit(None)).alias(value_type)
                for value_type, names in columns_by_type.items()
            ],
        )
        for columns in columns_by_type.values()
        for name in columns
    ]
    is_null = isnull("text") & isnull("number") & isnull("day")
    finite_value = when(is_finite(col("number")), col("number"))
    return (
        sales.select(*PARTITION_KEYS, inline(array(*column_structs)))
        .groupBy(*PARTITION_KEYS, "column_name", *columns_by_type)
        .count()
        .groupBy(*PARTITION_KEYS, "column_name")
        .agg(
            F.sum("count").alias("lines"),
            sum_or_zero(when(is_null, col("count"))).alias("null_values"),
            count_if(~is_null).alias("distinct_values"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def compute_median_prices(sales: DataFrame, min_prices: int = 10) -> DataFrame:
    """Compute the lower median of positive, finite prices for each product with at least ``min_prices`` of them."""
    price = col("unit_price")
    valid_sales = sales.filter(isnotnull("product") & (price > 0) & is_finite(price))
    return (
        rank_values(valid_sales, ["product"], "unit_price")
        .filter(col("group_size") >= min_prices)
        .groupBy("product")
        .agg(lower_percentile("unit_price", 50).alias("median_price"))
    )


def price_outliers(
    sales: DataFrame, factor: float = 10, min_prices: int = 10
) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below their product's median.

    This catches misparsed decimal commas. Zero and negative prices count as outliers; NaN and
    infinite prices do not.
    """
    price = col("unit_price")
    median = col("median_price")
    return (
        lookup_join(
            sales.filter(is_finite(price)),
            prepare_lookup_table(compute_median_prices(sales, min_prices)),
            ["product"],
        )
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "order_id",
            "product",
            "order_date",
            price,
            median,
            (price / median).alias("ratio"),
        )
    )
