"""Expected result of the only closed-form model in ``learning``, as DuckDB SQL over the input tables."""

PRICE_ELASTICITY = """
    WITH priced AS (SELECT * FROM sales_history WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price)),
    medians AS (
        SELECT product, customer_type, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY ALL)
    SELECT product, customer_type, count(*) AS lines,
           IF(count(DISTINCT quantity) > 1, regr_slope(ln(quantity), ln(unit_price)), 0) AS elasticity,
           regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
           IF(count(DISTINCT quantity) > 1, pow(corr(ln(quantity), ln(unit_price)), 2), NULL) AS r_squared
    FROM priced JOIN medians USING (product, customer_type) WHERE unit_price <= 10 * median_price
    GROUP BY product, customer_type HAVING lines >= 30 AND count(DISTINCT unit_price) > 1"""
