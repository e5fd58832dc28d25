"""Expected results of the exact queries in ``dashboard``, as DuckDB SQL over the input tables."""

from depotlake.plans.shared_sql import (
    IS_DATED,
    EXACT_REVENUE,
    REVENUE,
    TOTAL_UNITS,
    to_double_sql,
    to_money_sql,
)

MONTHLY_REVENUE_TREND = f"""
    WITH months AS (
        SELECT category, year, month, year::BIGINT * 12 + month AS n, {EXACT_REVENUE} AS exact
        FROM sales_history WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY category, year, month)
    SELECT m.category, m.year, m.month, {to_double_sql("m.exact")} AS revenue,
           {to_double_sql("coalesce(p.exact, 0)")} AS previous_revenue, {to_double_sql("coalesce(y.exact, 0)")} AS year_ago_revenue,
           {to_double_sql("sum(m.exact) OVER (PARTITION BY m.category, m.year ORDER BY m.month)")} AS ytd_revenue,
           IF(y.exact > 0, (m.exact - y.exact)::DOUBLE / y.exact::DOUBLE, NULL) AS yoy_growth
    FROM months m
    LEFT JOIN months p ON p.category IS NOT DISTINCT FROM m.category AND p.n = m.n - 1
    LEFT JOIN months y ON y.category IS NOT DISTINCT FROM m.category AND y.n = m.n - 12"""

SALES_CUBE = f"""
    SELECT grouping(year, region, category, customer_type)::INT AS rolled_up, year, region, category,
           customer_type, count(*) AS lines, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, {TOTAL_UNITS} AS units, {REVENUE} AS revenue
    FROM sales_history WHERE {IS_DATED} GROUP BY CUBE (year, region, category, customer_type) HAVING lines > 0"""

TOP_PRODUCTS_BY_REGION = f"""
    WITH products AS (
        SELECT year, region, product, {TOTAL_UNITS} AS units, {EXACT_REVENUE} AS exact,
               sum({EXACT_REVENUE}) OVER (PARTITION BY year, region) AS total
        FROM sales_history WHERE {IS_DATED} AND region IS NOT NULL AND product IS NOT NULL
        GROUP BY year, region, product)
    SELECT year, region, row_number() OVER (PARTITION BY year, region ORDER BY exact DESC, product)::INT AS place,
           product, units, {to_double_sql("exact")} AS revenue,
           IF(total > 0, exact::DOUBLE / total::DOUBLE, NULL) AS revenue_share
    FROM products QUALIFY place <= 10"""

DAILY_MOVING_REVENUE = f"""
    WITH sold AS (
        SELECT region, order_date, count(*) AS n, {EXACT_REVENUE} AS exact FROM sales_history
        WHERE region IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT region, unnest(generate_series(DATE '2023-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT DISTINCT region FROM sold WHERE order_date BETWEEN '2023-01-01' AND '2025-06-30'))
    SELECT d.region, day AS sales_date, coalesce(sum(n) FILTER (order_date = day), 0)::BIGINT AS lines,
           {to_double_sql("coalesce(sum(exact) FILTER (order_date = day), 0)")} AS revenue,
           {to_double_sql("coalesce(sum(exact) FILTER (order_date > day - 7), 0)")} AS revenue_7d,
           {to_double_sql("coalesce(sum(exact), 0)")} AS revenue_28d
    FROM days d LEFT JOIN sold s ON s.region = d.region AND order_date BETWEEN day - 27 AND day
    GROUP BY d.region, day"""

ORDER_VALUE_DISTRIBUTION = f"""
    WITH totals AS (
        SELECT date_trunc('month', min(order_date))::DATE AS order_month, count(*) AS n,
               {EXACT_REVENUE} AS exact_worth, {REVENUE} AS worth
        FROM sales_history WHERE order_id IS NOT NULL GROUP BY order_id)
    SELECT order_month, count(*) AS orders, avg(n) AS mean_lines, sum(exact_worth) / count(*) AS mean_value,
           quantile_cont(worth, 0.5) AS median_value, quantile_cont(worth, 0.9) AS p90_value,
           max(worth) AS max_value
    FROM totals WHERE order_month IS NOT NULL GROUP BY order_month"""

DISCOUNT_COST = f"""
    WITH priced AS (
        SELECT *, {to_money_sql("unit_price * quantity")} AS listed, {to_money_sql("totalprice")} AS paid FROM sales_history)
    SELECT category, customer_type,
           CASE WHEN discount IS NULL THEN 'unknown'
                WHEN isnan(discount) OR discount < 0 OR discount > 1 THEN 'invalid' WHEN discount = 0 THEN 'none'
                WHEN discount <= 0.05 THEN 'low' WHEN discount <= 0.15 THEN 'medium' ELSE 'high' END AS band,
           count(*) AS lines, {TOTAL_UNITS} AS units, {to_double_sql("sum(listed)")} AS list_value,
           {to_double_sql("sum(paid)")} AS revenue, {to_double_sql("sum(listed - paid)")} AS given_away,
           IF(list_value > 0, given_away / list_value, NULL) AS effective_discount
    FROM priced WHERE listed IS NOT NULL AND paid IS NOT NULL GROUP BY 1, 2, 3"""

PRICE_VOLUME_BRIDGE = f"""
    WITH months AS (
        SELECT product, year, month, {TOTAL_UNITS} AS units, ({EXACT_REVENUE} * 100)::HUGEINT AS cents
        FROM sales_history WHERE quantity > 0 AND {to_money_sql("totalprice")} IS NOT NULL GROUP BY ALL),
    paired AS (
        SELECT m.*, p.units AS prior_units, p.cents AS prior_cents, (m.units - p.units) * p.cents AS scaled,
               sign(scaled) * ((2 * abs(scaled) + p.units) // (2 * p.units)) AS volume
        FROM months m JOIN months p ON p.product = m.product AND p.month = m.month AND p.year::BIGINT + 1 = m.year)
    SELECT product, year, month, units, cents / 100 AS revenue, prior_units, prior_cents / 100 AS prior_revenue,
           volume / 100 AS volume_effect, (cents - prior_cents - volume) / 100 AS price_effect
    FROM paired"""

CUSTOMER_RFM = f"""
    WITH totals AS (
        SELECT customer_id, (DATE '2025-07-01' - max(order_date))::INT AS recency_days,
               count(DISTINCT order_id) AS orders, {REVENUE} AS revenue
        FROM sales_history WHERE customer_id IS NOT NULL AND order_date < '2025-07-01' GROUP BY customer_id)
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
    FROM totals"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
    WITH totals AS (
        SELECT customer_id, {EXACT_REVENUE} AS exact FROM sales_history WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING exact > 0),
    ranked AS (
        SELECT *, row_number() OVER falling AS place, sum(exact) OVER falling AS so_far, sum(exact) OVER () AS total
        FROM totals WINDOW falling AS (ORDER BY exact DESC, customer_id))
    SELECT customer_id, place, {to_double_sql("exact")} AS revenue, so_far::DOUBLE / total::DOUBLE AS running_share,
           CASE WHEN (so_far - exact) * 100 < total * 80 THEN 'A'
                WHEN (so_far - exact) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

COHORT_RETENTION = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
        FROM sales_history WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
           {REVENUE} AS revenue
    FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3"""

REORDER_INTERVALS = """
    WITH gaps AS (
        SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id, product ORDER BY order_date) AS gap
        FROM (SELECT DISTINCT customer_id, product, order_date FROM sales_history
              WHERE customer_id IS NOT NULL AND product IS NOT NULL AND quantity > 0 AND order_date < '2025-07-01'))
    SELECT customer_id, product, count(*) AS purchase_days, max(order_date) AS last_date,
           median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days,
           DATE '2025-07-01' - last_date > 2 * median_gap_days AS overdue
    FROM gaps GROUP BY customer_id, product HAVING purchase_days >= 3"""

MATCH_RETURNS = """
    WITH returned AS (
        SELECT customer_id, product, order_date AS return_date, -sum(quantity)::BIGINT AS returned_units
        FROM sales_history WHERE quantity < 0 GROUP BY ALL)
    SELECT customer_id, product, return_date, returned_units,
           max(order_date) FILTER (quantity > 0) AS purchase_date, sum(quantity)::BIGINT AS net_units,
           CASE WHEN purchase_date IS NULL THEN 'no_purchase' WHEN net_units < 0 THEN 'more_than_bought'
                ELSE 'ok' END AS finding
    FROM returned JOIN sales_history USING (customer_id, product) WHERE order_date <= return_date
    GROUP BY 1, 2, 3, 4"""

HEAVY_CUSTOMER_PRODUCTS = """
    SELECT customer_id, product, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM sales_history WHERE customer_id IS NOT NULL AND product IS NOT NULL GROUP BY customer_id, product
    QUALIFY estimated_lines * 1000 >= total_lines"""

_BASKETS_CTE = """
    items AS (
        SELECT DISTINCT order_id, product FROM sales_history WHERE order_id IS NOT NULL AND product IS NOT NULL),
    total AS (SELECT count(DISTINCT order_id) AS n FROM items)"""

BASKET_PAIRS = f"""
    WITH {_BASKETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS holding FROM items)
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets,
           baskets / a.holding AS confidence_ab, baskets / b.holding AS confidence_ba,
           count(*) * (SELECT n FROM total) / (a.holding * b.holding) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product < b.product
    GROUP BY a.product, b.product, a.holding, b.holding HAVING baskets >= 5"""

FREQUENT_BASKETS = f"""
    WITH RECURSIVE {_BASKETS_CTE},
    grown(order_id, members) AS (
        SELECT order_id, [product] FROM items
        UNION ALL
        SELECT order_id, list_append(members, product) AS larger
        FROM grown JOIN items USING (order_id) WHERE product > members[-1]
        QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(5, (SELECT n FROM total) / 1000)),
    found AS (SELECT members, count(*) AS baskets FROM grown WHERE len(members) > 1 GROUP BY members)
    SELECT array_to_string(members, chr(10)) AS products, len(members)::INT AS set_size, baskets,
           baskets / (SELECT n FROM total) AS support,
           NOT EXISTS (FROM found o WHERE len(o.members) > len(f.members) AND list_has_all(o.members, f.members))
               AS maximal
    FROM found f"""
