"""Product demand forecasting and price elasticity estimation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    ln,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    when,
    zeroifnull,
)

from depotlake.functions.money import sum_or_zero
from depotlake.functions.numbers import is_finite, ratio
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.operators.quantiles import lower_percentile, rank_values
from depotlake.quality.attributes import get_most_frequent_categories
from depotlake.sources.workspace import materialize

WEEKS_PER_YEAR = 52

# Number of weeks before the cutoff averaged to get a category's demand level.
LEVEL_WEEKS = 13

# Seasonality is estimated from all prior years and smoothed over this many weeks on either side.
SEASON_RADIUS_WEEKS = 2


def _forecast_by_category(weekly_df: DataFrame, horizon: int) -> DataFrame:
    """Return a ``forecasts`` array per category: its current level scaled by seasonal factors from prior years."""
    aligned_week = col("week") + col("years_back") * WEEKS_PER_YEAR
    units = col("units")
    in_level_window = aligned_week.between(-LEVEL_WEEKS, -1)
    smoothing_windows = [
        aligned_week.between(
            week_offset - SEASON_RADIUS_WEEKS, week_offset + SEASON_RADIUS_WEEKS
        )
        for week_offset in range(horizon)
    ]
    # A week contributes to each year in which it falls between the level window's start and the horizon's end.
    week_bounds = -LEVEL_WEEKS, horizon + SEASON_RADIUS_WEEKS
    min_years_back, max_years_back = (
        floor((bound - col("week")) / WEEKS_PER_YEAR) for bound in week_bounds
    )
    yearly_df = (
        weekly_df.filter(col("week") < 0)
        .groupBy("known_category", "week")
        .agg(F.sum(units).alias("units"))
        .withColumn("years_back", explode(sequence(min_years_back, max_years_back)))
        .groupBy("known_category", "years_back")
        .agg(
            count_if(in_level_window).alias("level_weeks"),
            sum_or_zero(when(in_level_window, units)).alias("level"),
            array(
                *[
                    sum_or_zero(when(in_window, units))
                    for in_window in smoothing_windows
                ]
            ).alias("ahead"),
        )
    )
    # Exclude years with incomplete history, where ramp-up would be mistaken for seasonality.
    is_comparable = (col("years_back") > 0) & (col("level_weeks") >= LEVEL_WEEKS - 1)
    level = sum_or_zero(when(col("years_back") == 0, col("level")))
    historical_level = F.sum(when(is_comparable, col("level"))) * (
        2 * SEASON_RADIUS_WEEKS + 1
    )
    seasonal_factors = [
        ratio(F.sum(when(is_comparable, col("ahead")[i])), historical_level)
        for i in range(horizon)
    ]
    forecasts = [
        level * coalesce(factor, lit(1 / LEVEL_WEEKS)) for factor in seasonal_factors
    ]
    return yearly_df.groupBy("known_category").agg(array(*forecasts).alias("forecasts"))


def forecast_weekly_demand(
    sales: DataFrame, cutoff: date, horizon: int = 8
) -> DataFrame:
    """Forecast weekly units per product starting at ``cutoff``, using only earlier sales.

    Product-level weekly sales are too noisy to estimate seasonality, so the forecast is made per category
    and allocated by each product's recency-weighted share of the last year's sales.
    ``actual_units`` and the seasonal naive ``baseline_units`` (52 weeks earlier) are included for backtesting.
    """
    week, units = col("week"), col("units")
    valid_sales = sales.dropna(subset=["product", "order_date"]).filter(
        col("quantity") > 0
    )
    valid_sales = valid_sales.withColumn(
        "week", floor(datediff("order_date", lit(cutoff)) / 7)
    )
    weekly_df = valid_sales.groupBy("product", "week").agg(
        F.sum("quantity").alias("units")
    )
    weekly_df = materialize(
        weekly_df.join(
            get_most_frequent_categories(valid_sales.filter(week < 0)),
            "product",
            "left",
        )
    )

    def sum_weekly_units(start_week: int) -> Column:
        return array(
            *[
                sum_or_zero(when(week == start_week + week_offset, units))
                for week_offset in range(horizon)
            ]
        )

    recency_weight = when(week.between(-WEEKS_PER_YEAR, -1), week + WEEKS_PER_YEAR + 1)
    products = (
        weekly_df.groupBy("product", "known_category")
        .agg(
            F.min(week).alias("first_week"),
            sum_or_zero(units * recency_weight).alias("weight"),
            sum_weekly_units(0).alias("actuals"),
            sum_weekly_units(-WEEKS_PER_YEAR).alias("baselines"),
        )
        .filter(col("first_week") < 0)
    )
    category_weights = weekly_df.groupBy("known_category").agg(
        F.sum(units * recency_weight).alias("category_weight")
    )
    categories = lookup_join(
        _forecast_by_category(weekly_df, horizon), category_weights, ["known_category"]
    )
    week_offset = col("ahead")
    share = zeroifnull(ratio(col("weight"), col("category_weight")))
    return (
        lookup_join(products, categories, ["known_category"])
        .select("*", posexplode("forecasts").alias("ahead", "category_units"))
        .select(
            "product",
            date_add(lit(cutoff), week_offset * 7).alias("week_start"),
            (share * col("category_units")).alias("forecast_units"),
            get("actuals", week_offset).alias("actual_units"),
            get("baselines", week_offset).alias("baseline_units"),
        )
    )


def price_elasticity(
    sales: DataFrame, min_lines: int = 30, misread_factor: float = 10
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) per product and customer type.

    The slope is the ``elasticity``. Lines must have a positive quantity and price; those priced above
    ``misread_factor`` times their group's lower median are excluded as misparsed. A group needs at least
    ``min_lines`` remaining lines and two distinct prices.
    """
    group_keys = ["product", "customer_type"]
    price = col("unit_price")
    quantity = col("quantity")
    valid_sales = sales.dropna(subset=group_keys).filter(
        (quantity > 0) & (price > 0) & is_finite(price)
    )
    medians = rank_values(valid_sales, group_keys, "unit_price").groupBy(*group_keys)
    medians = medians.agg(lower_percentile("unit_price", 50).alias("median_price"))
    y = ln(quantity)
    x = ln(price)
    quantity_varies = F.min(quantity) < F.max(quantity)
    return (
        lookup_join(valid_sales, prepare_lookup_table(medians), group_keys)
        .filter(price <= col("median_price") * misread_factor)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("lines"),
            when(quantity_varies, regr_slope(y, x)).otherwise(0.0).alias("elasticity"),
            regr_intercept(y, x).alias("intercept"),
            when(quantity_varies, regr_r2(y, x)).alias("r_squared"),
            (F.min(price) < F.max(price)).alias("has_two_prices"),
        )
        .filter((col("lines") >= min_lines) & col("has_two_prices"))
        .drop("has_two_prices")
    )
