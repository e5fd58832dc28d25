"""Revenue reports for the dashboard. Order lines are aggregated by period before window functions are applied."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    trunc,
    when,
    zeroifnull,
)

from depotlake.functions.money import (
    cents,
    revenue_cents,
    sum_cents,
    sum_or_zero,
    to_amount,
    units,
)
from depotlake.functions.numbers import ratio
from depotlake.operators.joins import broadcast_or_merge, lookup_join
from depotlake.operators.quantiles import interpolated_percentile, rank_values
from depotlake.operators.routing import filter_dated
from depotlake.sources.workspace import materialize

CUBE_DIMENSIONS = ("year", "region", "category", "customer_type")

# Target number of order lines per task when computing the cube's distinct counts.
CUBE_LINES_PER_TASK = 500_000


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per category with prior-month, prior-year and year-to-date figures.

    Lines need a year and a month from 1 to 12; null categories form their own group. Months without sales
    are omitted and count as 0 in later comparisons. ``yoy_growth`` is null unless revenue was positive in
    the same month of the prior year.
    """
    monthly_totals = (
        sales.filter(isnotnull("year") & col("month").between(1, 12))
        .groupBy("category", "year", "month")
        .agg(revenue_cents().alias("cents"))
    )
    month_window = Window.partitionBy("category").orderBy(
        col("year").cast("long") * 12 + col("month")
    )
    prior_month, prior_year = (
        zeroifnull(F.sum("cents").over(month_window.rangeBetween(-n, -n)))
        for n in (1, 12)
    )
    year_to_date = F.sum("cents").over(
        Window.partitionBy("category", "year").orderBy("month")
    )
    return monthly_totals.select(
        "category",
        "year",
        "month",
        to_amount(col("cents")).alias("revenue"),
        to_amount(prior_month).alias("previous_revenue"),
        to_amount(prior_year).alias("year_ago_revenue"),
        to_amount(year_to_date).alias("ytd_revenue"),
        ratio(col("cents") - prior_year, prior_year).alias("yoy_growth"),
    )


def _count_distinct_per_cell(
    df: DataFrame, cells: DataFrame, column: str, alias: str, num_tasks: int
) -> DataFrame:
    """Count a column's distinct values per cube cell, given the IDs of the finest-grain ``cells``.

    ``cube`` would expand each value to sixteen rows. Instead, each value's finest-grain cell IDs are
    collected into one set, bounded by the size of the cube. Values with the same set contribute to the
    same cells, so each set is rolled up only once, weighted by its number of values.
    """
    grouping_id = col("rolled_up")
    num_grouping_sets = 2 ** len(CUBE_DIMENSIONS)
    dimension_cols = [
        when(
            grouping_id.bitwiseAND(num_grouping_sets >> position) == 0, col(dimension)
        ).alias(dimension)
        for position, dimension in enumerate(CUBE_DIMENSIONS, start=1)
    ]
    value_cells = (
        lookup_join(df.dropna(subset=column), cells, CUBE_DIMENSIONS)
        .select(column, "_cell")
        .distinct()
    )
    cell_sets = (
        value_cells.repartition(num_tasks, column)
        .groupBy(column)
        .agg(sort_array(collect_list("_cell")).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("weight"))
    )
    keyed_sets = materialize(
        cell_sets.withColumn("set_no", monotonically_increasing_id())
    )
    members = keyed_sets.repartition(num_tasks, "set_no").select(
        "set_no", "weight", explode("cells").alias("_cell")
    )
    return (
        lookup_join(members, cells, ["_cell"])
        .withColumn("rolled_up", explode(sequence(lit(0), lit(num_grouping_sets - 1))))
        .select("set_no", "weight", grouping_id, *dimension_cols)
        .distinct()
        .groupBy(grouping_id, *CUBE_DIMENSIONS)
        .agg(F.sum("weight").alias(alias))
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate dated sales for every combination of the dashboard's filter dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8 year, 4 region, 2 category, 1 customer type),
    which distinguishes totals from null groups. ``orders`` and ``customers`` are exact distinct counts.
    Each measure is pre-aggregated at the finest grain before it is rolled up.
    """
    dated = filter_dated(sales)
    sums = [F.sum(name).alias(name) for name in ("lines", "units", "cents")]
    cell_totals = materialize(
        dated.groupBy(*CUBE_DIMENSIONS)
        .agg(count("*").alias("lines"), units(), revenue_cents().alias("cents"))
        .withColumn("_cell", monotonically_increasing_id())
    )
    cells = broadcast_or_merge(cell_totals.select(*CUBE_DIMENSIONS, "_cell"))
    total_lines = cell_totals.agg(sum_or_zero("lines")).first()[0]
    tasks = max(
        total_lines // CUBE_LINES_PER_TASK,
        sales.sparkSession.sparkContext.defaultParallelism,
    )
    cube = cell_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *sums
    )
    for column, name in (("order_id", "orders"), ("customer_id", "customers")):
        cube = cube.unionByName(
            _count_distinct_per_cell(dated, cells, column, name, tasks),
            allowMissingColumns=True,
        )
    return cube.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("lines", "orders", "customers", "units")
        ],
        to_amount(F.sum("cents")).alias("revenue"),
    )


def top_products_by_region(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return the top products per region and year, with their share of the group's total revenue.

    Only dated lines with a region and a product are included. Products are ranked by descending revenue,
    with ties broken by name. Spark limits each task to ``places`` products per group before the shuffle.
    """
    products = (
        sales.dropna(subset=["year", "month", "region", "product"])
        .groupBy("year", "region", "product")
        .agg(units(), revenue_cents().alias("cents"))
    )
    products = materialize(products)
    totals = products.groupBy("year", "region").agg(F.sum("cents").alias("total"))
    rank_window = Window.partitionBy("year", "region").orderBy(desc("cents"), "product")
    top_products = products.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return top_products.join(totals, ["year", "region"]).select(
        "year",
        "region",
        "place",
        "product",
        "units",
        to_amount(col("cents")).alias("revenue"),
        ratio(col("cents"), col("total")).alias("revenue_share"),
    )


def daily_moving_revenue(
    sales: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute daily revenue per region with 7-day and 28-day rolling sums.

    The date range is inclusive. A region with any sales in the range gets a row for every day, with 0 on
    days without sales. The rolling sums include sales from before ``first_day``.
    """
    lookback_start = first_day - timedelta(days=27)
    daily_totals = (
        sales.filter(
            isnotnull("region") & col("order_date").between(lookback_start, last_day)
        )
        .groupBy("region", col("order_date").alias("sales_date"))
        .agg(count("*").alias("lines"), revenue_cents().alias("cents"))
    )
    daily_totals = materialize(daily_totals)
    in_period = col("sales_date") >= first_day
    dates = explode(sequence(lit(lookback_start), lit(last_day)))
    date_spine = (
        daily_totals.filter(in_period)
        .select("region")
        .distinct()
        .withColumn("sales_date", dates)
    )

    def rolling_revenue(days: int) -> Column:
        window = (
            Window.partitionBy("region").orderBy("sales_date").rowsBetween(1 - days, 0)
        )
        return to_amount(zeroifnull(F.sum("cents").over(window)))

    return (
        date_spine.join(daily_totals, ["region", "sales_date"], "left")
        .select(
            "region",
            "sales_date",
            zeroifnull("lines").alias("lines"),
            to_amount(zeroifnull("cents")).alias("revenue"),
            rolling_revenue(7).alias("revenue_7d"),
            rolling_revenue(28).alias("revenue_28d"),
        )
        .filter(in_period)
    )


def order_value_distribution(sales: DataFrame) -> DataFrame:
    """Compute monthly order counts, mean lines per order, and the mean and exact percentiles of order value.

    An order's value is the revenue of all its lines, including undated ones. Orders are assigned to the
    month of their earliest date, or excluded if they have none. Percentiles interpolate between adjacent values.
    """
    orders = (
        sales.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            trunc(F.min("order_date"), "month").alias("order_month"),
            count("*").alias("lines"),
            revenue_cents().alias("cents"),
        )
        .dropna(subset="order_month")
    )
    order_count = F.sum("frequency")
    return (
        rank_values(orders, ["order_month"], "cents", F.sum("lines").alias("lines"))
        .groupBy("order_month")
        .agg(
            order_count.alias("orders"),
            (F.sum("lines") / order_count).alias("mean_lines"),
            (to_amount(F.sum(col("cents") * col("frequency"))) / order_count).alias(
                "mean_value"
            ),
            to_amount(interpolated_percentile("cents", 50)).alias("median_value"),
            to_amount(interpolated_percentile("cents", 90)).alias("p90_value"),
            to_amount(F.max("cents")).alias("max_value"),
        )
    )


def discount_band(discount: Column) -> Column:
    """Classify a discount as ``unknown``, ``invalid`` (outside 0 to 1), ``none``, ``low``, ``medium`` or ``high``."""
    return (
        when(discount.isNull(), "unknown")
        .when(~discount.between(0, 1), "invalid")
        .when(discount == 0, "none")
        .when(discount <= 0.05, "low")
        .when(discount <= 0.15, "medium")
        .otherwise("high")
    )


def discount_cost(sales: DataFrame) -> DataFrame:
    """Compute the cost of discounts by category, customer type and ``discount_band``.

    A line's list value is unit price times quantity. Lines, including returns, are counted if both their
    list value and total are valid amounts. ``effective_discount`` is the discount as a share of list value,
    or null if the list value is not positive.
    """
    amounts = {
        "listed": cents(col("unit_price") * col("quantity")),
        "paid": cents(col("totalprice")),
    }
    list_cents = sum_cents(col("listed"))
    paid_cents = sum_cents(col("paid"))
    return (
        sales.withColumns(amounts)
        .dropna(subset=list(amounts))
        .groupBy(
            "category", "customer_type", discount_band(col("discount")).alias("band")
        )
        .agg(
            count("*").alias("lines"),
            units(),
            to_amount(list_cents).alias("list_value"),
            to_amount(paid_cents).alias("revenue"),
            to_amount(list_cents - paid_cents).alias("given_away"),
            ratio(list_cents - paid_cents, list_cents).alias("effective_discount"),
        )
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year change in monthly revenue into volume and price effects.

    Lines need a positive quantity and a valid total, and a month needs such lines in both years.
    ``volume_effect`` is the change in units times the prior year's mean price, rounded to cents.
    ``price_effect`` is the remainder, so the two sum exactly to the revenue change.
    """
    monthly_totals = (
        sales.filter(col("quantity") > 0)
        .withColumn("cents", cents(col("totalprice")))
        .dropna(subset=["product", "year", "month", "cents"])
        .groupBy("product", "year", "month")
        .agg(units(), sum_cents(col("cents")).alias("cents"))
    )
    yoy_window = Window.partitionBy("product", "month").orderBy("year")
    prior_units = col("prior.units")
    prior_cents = col("prior.cents")
    # Compute half-cents by integer division, then halve and round away from zero to avoid floating-point error.
    half_cents = call_function(
        "div", (col("units") - prior_units) * prior_cents * 2, prior_units
    )
    volume_cents = F.round(half_cents.cast("decimal(20,0)") / 2)
    return (
        monthly_totals.withColumn(
            "prior", lag(struct("year", "units", "cents")).over(yoy_window)
        )
        .filter(col("prior.year").cast("long") + 1 == col("year"))
        .select(
            "product",
            "year",
            "month",
            "units",
            to_amount(col("cents")).alias("revenue"),
            prior_units.alias("prior_units"),
            to_amount(prior_cents).alias("prior_revenue"),
            to_amount(volume_cents).alias("volume_effect"),
            to_amount(col("cents") - prior_cents - volume_cents).alias("price_effect"),
        )
    )
