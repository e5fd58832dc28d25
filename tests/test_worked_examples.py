"""Test reports against hand-calculated results on small datasets covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

from depotlake.operators.routing import distinct_partitions
from depotlake.quality import deliveries, rows
from depotlake.reports import customers, revenue
from tests.compare import assert_same_rows
from tests.rows import NAN, timestamp_at, make_raw_lines, make_sale, make_sales_df

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
MAY = date(2025, 5, 1)


def test_top_products_break_ties_by_code_point_and_are_limited_to_ten(spark):
    tied = [make_sale(product=name, totalprice=1.0) for name in "äjihgfedcbZ"]
    top_product_sales = [
        make_sale(product="top", totalprice=total, quantity=None)
        for total in (7.995, 1.0, NAN, 1e12)
    ]
    ignored = [make_sale(None), make_sale(region=None), make_sale(product=None)]
    sales_df = make_sales_df(
        spark,
        *tied,
        *top_product_sales,
        *ignored,
        make_sale(region="South", totalprice=-3.0, quantity=-1)
    )
    expected_ties = [
        (2025, "North", rank, name, 5, 1.0, 0.05)
        for rank, name in enumerate("Zbcdefghi", 2)
    ]
    expected_top = [
        (2025, "North", 1, "top", 0, 9.0, 0.45),
        (2025, "South", 1, "Cola", -1, -3.0, None),
    ]
    assert_same_rows(
        revenue.top_products_by_region(sales_df), expected_ties + expected_top
    )


def test_order_value_percentiles_are_interpolated_and_grouped_by_earliest_line_month(
    spark,
):
    multi_month_order = [
        make_sale(day, order_id="A") for day in (MAY, date(2025, 6, 1), None)
    ]
    single_line_orders = [
        make_sale(order_id=order_id, totalprice=total)
        for order_id, total in {"B": -10.0, "C": None, "D": 20.0}.items()
    ]
    sales_df = make_sales_df(
        spark,
        *multi_month_order,
        *single_line_orders,
        make_sale(None, order_id="undated"),
        make_sale(order_id=None)
    )
    assert_same_rows(
        revenue.order_value_distribution(sales_df),
        [(MAY, 4, 1.5, 10.0, 10.0, 27.0, 30.0)],
    )


def test_discount_bands_include_their_upper_bound(spark):
    discounts = [None, NAN, -0.1, 1.01, 0.0, 0.05, 0.0501, 0.15, 0.1501, 1.0]
    invalid_sales = [
        make_sale(unit_price=None),
        make_sale(totalprice=NAN),
        make_sale(unit_price=2e11),
    ]
    returned_sale = make_sale(category=None, quantity=-5, totalprice=-9.0)
    sales_df = make_sales_df(
        spark,
        *[make_sale(discount=discount, totalprice=8.0) for discount in discounts],
        *invalid_sales,
        returned_sale
    )
    line_counts = {
        "unknown": 1,
        "invalid": 3,
        "none": 1,
        "low": 1,
        "medium": 2,
        "high": 2,
    }
    expected = [
        ("Soft", "B2B", band, n, 5 * n, 10.0 * n, 8.0 * n, 2.0 * n, 0.2)
        for band, n in line_counts.items()
    ]
    assert_same_rows(
        revenue.discount_cost(sales_df),
        [*expected, (None, "B2B", "none", 1, -5, -10.0, -9.0, -1.0, None)],
    )


def test_cohorts_count_calendar_months_across_year_boundary(spark):
    dates_by_customer = {
        "A": [date(2024, 12, 31), JANUARY, JANUARY, None],
        "B": [date(2024, 12, 1), MAY],
        "a": [MAY],
        None: [MAY],
    }
    sales_df = make_sales_df(
        spark,
        *[
            make_sale(day, customer_id=customer)
            for customer in dates_by_customer
            for day in dates_by_customer[customer]
        ]
    )
    december = date(2024, 12, 1)
    expected = [
        (december, 0, 2, 2, 1.0, 20.0),
        (december, 1, 2, 1, 0.5, 20.0),
        (december, 5, 2, 1, 0.5, 10.0),
    ]
    assert_same_rows(
        customers.cohort_retention(sales_df), [*expected, (MAY, 0, 1, 1, 1.0, 10.0)]
    )


def test_reorder_is_overdue_only_after_twice_the_median_interval(spark):
    days_ago_by_product = {
        "on time": [10, 8, 8, 5, 0],
        "overdue": [11, 9, 6],
        "too few": [9, 9, 3],
        None: [3, 2, 1],
    }
    purchases = [
        make_sale(MAY - timedelta(days_ago), product=product)
        for product in days_ago_by_product
        for days_ago in days_ago_by_product[product]
    ]
    sales_df = make_sales_df(
        spark,
        *purchases,
        make_sale(JANUARY, product="too few", quantity=0),
        make_sale(None, product="too few")
    )
    expected = [
        ("on time", 3, date(2025, 4, 26), 2.5, 3, False),
        ("overdue", 3, date(2025, 4, 25), 2.5, 3, True),
    ]
    assert_same_rows(
        customers.reorder_intervals(sales_df, MAY).drop("customer_id"), expected
    )


def test_line_is_late_from_start_of_next_month(spark):
    month_end = date(2025, 1, 31)
    on_time = [make_sale(month_end, loaded_at=datetime(2025, 1, 31, 23, 59, 59))] * 19
    early = make_sale(MAY, loaded_at=datetime(2025, 4, 29), totalprice=None)
    late_and_early = [make_sale(month_end, loaded_at=datetime(2025, 2, 1)), early]
    expected = [(JANUARY, 20, 1, 200.0, 10.0, 0, 1), (MAY, 1, 0, 0.0, 0.0, -2, -2)]
    assert_same_rows(
        rows.late_arrivals(
            make_sales_df(spark, *on_time, *late_and_early, make_sale(None))
        ),
        expected,
    )


def test_restatements_are_cumulative_and_may_exceed_final_revenue(spark):
    loads = [(1, 30.0), (1, 20.0), (2, NAN), (5, -10.0)]
    january_sales = [
        make_sale(JANUARY, loaded_at=datetime(2025, month, 28), totalprice=total)
        for month, total in loads
    ]
    sales_df = make_sales_df(
        spark,
        *january_sales,
        make_sale(MAY, loaded_at=datetime(2025, 5, 2), totalprice=0.0),
        make_sale(None)
    )
    expected = [
        (JANUARY, JANUARY, 2, 50.0, 50.0, 1.25),
        (JANUARY, FEBRUARY, 1, 0.0, 50.0, 1.25),
        (JANUARY, MAY, 1, -10.0, 40.0, 1.0),
        (MAY, MAY, 1, 0.0, 0.0, None),
    ]
    assert_same_rows(rows.revenue_restatements(sales_df), expected)


def test_resent_orders_are_ordered_by_latest_line_timestamp_then_delivery_id(spark):
    records = [
        ("A", 9, 0, "10"),
        ("A", 2, -5, "1"),
        ("A", 2, 5, "2.5"),
        ("A", 3, 5, "NaN"),
        ("B", 2, 0, "1"),
    ]
    columns = "order_id", "delivery_id", "received_at", "total_price"
    lines = [
        dict(zip(columns, (order_id, delivery_id, timestamp_at(seconds), total)))
        for order_id, delivery_id, seconds, total in records
    ]
    raw_df = make_raw_lines(
        spark, *lines, {"order_id": None}, {"order_id": None, "delivery_id": 2}
    )
    assert_same_rows(
        deliveries.resent_order_changes(raw_df),
        [("A", 2, 9, 1, -6.5), ("A", 3, 2, -1, -3.5)],
    )


def test_partition_requires_both_keys_but_allows_invalid_month(spark):
    sales_df = make_sales_df(
        spark,
        make_sale(),
        make_sale(),
        make_sale(None, year=2024),
        make_sale(None, month=3),
        make_sale(None, year=2024, month=13),
    )
    assert_same_rows(distinct_partitions(sales_df), [(2025, 5), (2024, 13)])
