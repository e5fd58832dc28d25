"""What the runs in ``maintenance`` return, in DuckDB SQL over the input tables."""

from depotlake.jobs.repair import LABEL_COLUMNS
from depotlake.plans.shared_sql import (
    CLEANED_CTE,
    IS_DATED,
    FILES_CTE,
    FOLDER,
    DELIVERY_FORMATS_CTE,
    LOADED_CTE,
    REVENUE,
    SALES_SELECT_LIST,
    NORMALIZED_DECIMAL_COLUMNS,
    build_cleaned_cte,
    extract_date_text_sql,
    candidate_dates_sql,
    round_sql,
)

_REGISTERED_PARTITIONS_CTE = (
    "known AS (SELECT * FROM catalog_partitions WHERE table_name = 'processed_sales')"
)
_PARTITION_PATH_SQL = "'processed/year=' || year || '/month=' || month || '/'"

REGISTER_PARTITIONS = f"""
    WITH {CLEANED_CTE}, {_REGISTERED_PARTITIONS_CTE}
    SELECT year, month, coalesce(rtrim(known.location_path, '/') || '/', {_PARTITION_PATH_SQL}) AS location_path,
           table_name IS NULL AS added
    FROM known FULL JOIN (SELECT DISTINCT year, month FROM cleaned WHERE {IS_DATED}) USING (year, month)"""

REPAIR_CATALOG = f"""
    WITH {_REGISTERED_PARTITIONS_CTE}, stored AS (SELECT year, month, count(*) AS n FROM sales_history WHERE {IS_DATED} GROUP BY ALL)
    SELECT year, month, coalesce(n, 0) AS lines, location_path AS old_location,
           IF(n IS NULL, NULL, {_PARTITION_PATH_SQL}) AS new_location,
           CASE WHEN n IS NULL THEN 'empty' WHEN location_path IS NULL THEN 'missing'
                WHEN rtrim(location_path, '/') || '/' <> new_location THEN 'misplaced' ELSE 'ok' END AS finding
    FROM stored FULL JOIN known USING (year, month)"""

REPLACE_REUPLOADED_FILES = f"""
    WITH {LOADED_CTE}, {FILES_CTE},
    newest AS (
        SELECT upload_id FROM files WHERE upload_id NOT IN (SELECT upload_id FROM headers WHERE rejected)
        QUALIFY row_number() OVER (
            PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1)
    SELECT upload_id, {SALES_SELECT_LIST} FROM loaded JOIN newest USING (upload_id)"""

UPSERT_RESENT_ORDERS = f"""
    WITH {CLEANED_CTE},
    winners AS (
        SELECT * FROM cleaned QUALIFY order_id IS NULL OR delivery_id = first(delivery_id) OVER (
            PARTITION BY order_id ORDER BY received_at DESC, delivery_id DESC))
    SELECT {SALES_SELECT_LIST}, 'kept' AS origin FROM sales_history ANTI JOIN winners USING (order_id)
    UNION ALL SELECT {SALES_SELECT_LIST}, 'replaced' FROM winners SEMI JOIN sales_history USING (order_id)
    UNION ALL SELECT {SALES_SELECT_LIST}, 'inserted' FROM winners ANTI JOIN sales_history USING (order_id)"""

RELOAD_MISREAD_DELIVERIES = f"""
    WITH {DELIVERY_FORMATS_CTE},
    corrected AS (SELECT * REPLACE (meant::VARCHAR AS order_date, {NORMALIZED_DECIMAL_COLUMNS}) FROM habits),
    {build_cleaned_cte("corrected")}
    SELECT line_id, {SALES_SELECT_LIST} FROM cleaned"""

REMOVE_DOUBLED_LOADS = f"""
    SELECT {SALES_SELECT_LIST}, loaded_at FROM sales_history QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY {SALES_SELECT_LIST})"""

RECOVER_UNDATED_ROWS = f"""
    WITH {CLEANED_CTE},
    undated AS (SELECT line_id, {extract_date_text_sql("raw_order_date")} AS written FROM cleaned WHERE order_date IS NULL),
    readings AS (SELECT line_id, {candidate_dates_sql("written")} AS dates FROM undated)
    SELECT line_id, ['unreadable', 'recovered', 'ambiguous'][len(dates) + 1] AS outcome,
           IF(len(dates) = 1, dates[1], NULL) AS order_date,
           year(order_date)::INT AS year, month(order_date)::INT AS month
    FROM readings"""

# The totals that compaction must leave unchanged. SQL cannot state the numbers of files.
MONTH_TOTALS = f"""
    SELECT year, month, count(*) AS lines, count(DISTINCT order_id) AS orders, {REVENUE} AS revenue
    FROM sales_history WHERE {IS_DATED} GROUP BY ALL"""

REFRESH_MONTHLY_SUMMARY = f"""
    WITH {CLEANED_CTE},
    lake AS (SELECT {SALES_SELECT_LIST}, false AS added FROM sales_history UNION ALL SELECT {SALES_SELECT_LIST}, true FROM cleaned)
    SELECT year, month, region, category, count(*) AS lines, count(DISTINCT customer_id) AS customers,
           {REVENUE} AS revenue, bool_or(bool_or(added)) OVER (PARTITION BY year, month) AS refreshed
    FROM lake WHERE {IS_DATED} GROUP BY year, month, region, category"""

DATE_ROWS_BY_ORDER = f"""
    WITH orders AS (
        SELECT order_id, min(order_date) AS day FROM sales_history
        GROUP BY order_id HAVING count(DISTINCT order_date) = 1),
    repaired AS (
        SELECT totalprice, NOT {IS_DATED} AND day IS NOT NULL AS moved,
               IF(moved, year(day), h.year)::INT AS year, IF(moved, month(day), h.month)::INT AS month
        FROM sales_history h LEFT JOIN orders USING (order_id))
    SELECT {FOLDER}, count(*) AS lines, count(*) FILTER (moved) AS moved_lines, {REVENUE} AS revenue
    FROM repaired GROUP BY 1, 2"""

WITHDRAW_DELIVERIES = f"""
    WITH {CLEANED_CTE}
    SELECT line_id, delivery_id, year, month,
           2 * count(order_date) OVER delivery < count(*) OVER delivery AS withdrawn
    FROM cleaned WINDOW delivery AS (PARTITION BY delivery_id)"""

CORRECT_HUNDREDFOLD_PRICES = f"""
    WITH medians AS (
        SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM sales_history WHERE unit_price > 0 AND isfinite(unit_price) GROUP BY product HAVING count(*) >= 10),
    judged AS (
        SELECT *, coalesce(unit_price % 1 = 0 AND unit_price / 100 / median_price BETWEEN 0.5 AND 2, false) AS corrected
        FROM sales_history LEFT JOIN medians USING (product)),
    fitted AS (
        SELECT *, unit_price / 100 * quantity * (1 - coalesce(discount, 0)) AS due,
               list_filter([1, 10, 100], lambda d: totalprice / d / nullif(due, 0) BETWEEN 0.5 AND 2)[1] AS divisor
        FROM judged),
    repaired AS (
        SELECT * REPLACE (IF(corrected, unit_price / 100, unit_price) AS unit_price,
            IF(corrected AND divisor > 1, {round_sql("totalprice / divisor", 2)}, totalprice) AS totalprice)
        FROM fitted)
    SELECT {SALES_SELECT_LIST}, corrected, corrected AND totalprice IS NOT NULL AND divisor IS NULL AS total_in_doubt
    FROM repaired"""

EXPORT_SALES_CSV = f"SELECT {SALES_SELECT_LIST} FROM sales_history"


def _canonical_label_sql(column: str) -> str:
    return f"(SELECT usual FROM spellings WHERE column_name = '{column}' AND label = {column}) AS {column}"


# DuckDB has no NFKC, so this holds for text without ligatures, wide letters and the like.
UNIFY_LABELS = rf"""
    WITH labels AS (UNPIVOT sales_history ON {", ".join(LABEL_COLUMNS)} INTO NAME column_name VALUE label),
    spellings AS (
        SELECT column_name, label, first(label) OVER (
            PARTITION BY column_name, trim(regexp_replace(lower(nfc_normalize(label)), '[\s\p{{Zs}}]+', ' ', 'g'), ' ')
            ORDER BY count(*) DESC, label) AS usual
        FROM labels GROUP BY column_name, label)
    SELECT * EXCLUDE (loaded_at) REPLACE ({", ".join(map(_canonical_label_sql, LABEL_COLUMNS))}) FROM sales_history"""
