"""DuckDB reference queries that compute the expected results of the ``steps`` plans from the input tables."""

from depotlake.plans.shared_sql import (
    CLASSIFIED_CTE,
    CLEANED_CTE,
    IS_DATED,
    IMPUTED_TOTAL,
    HEADERS_CTE,
    LOADED_CTE,
    SALES_SELECT_LIST,
)

NORMALIZE_HEADERS = f"WITH {HEADERS_CTE} SELECT raw_name, normal_name, count(*) AS fields FROM header_fields GROUP BY ALL"

RESOLVE_ALIASES = f"""
    WITH {HEADERS_CTE} SELECT normal_name, target, count(*) AS fields FROM header_fields WHERE NOT rejected GROUP BY ALL"""

DEFAULT_PARTITION_KEYS = f"""
    WITH {LOADED_CTE} SELECT upload_id, year, month, count(*) AS lines
    FROM loaded WHERE NOT list_contains(targets, 'order_date') GROUP BY ALL"""

CONFORM_SCHEMA = f"SELECT {SALES_SELECT_LIST} FROM sales_history"

PARSE_AMOUNT = (
    f"WITH {CLEANED_CTE} SELECT line_id, unit_price, total_price FROM cleaned"
)

PARSE_QUANTITY = f"WITH {CLEANED_CTE} SELECT line_id, quantity FROM cleaned"

PARSE_DISCOUNT = (
    "SELECT line_id, try_cast(discount AS DOUBLE) AS discount FROM raw_order_lines"
)

NORMALIZE_DISCOUNT = f"WITH {CLEANED_CTE} SELECT line_id, discount FROM cleaned"

PARSE_DATE = f"WITH {CLEANED_CTE} SELECT line_id, order_date FROM cleaned"

DERIVE_YEAR_MONTH = (
    f"WITH {CLEANED_CTE} SELECT line_id, order_date, year, month FROM cleaned"
)

IMPUTE_TOTAL = (
    f"WITH {CLEANED_CTE} SELECT line_id, {IMPUTED_TOTAL} AS totalprice FROM cleaned"
)

ROUND_TOTAL = f"WITH {CLEANED_CTE} SELECT line_id, totalprice FROM cleaned"

DATED_LINES = f"WITH {CLEANED_CTE} SELECT line_id, delivery_id, {SALES_SELECT_LIST} FROM cleaned WHERE {IS_DATED}"

UNDATED_LINES = f"WITH {CLEANED_CTE} SELECT line_id, delivery_id, {SALES_SELECT_LIST} FROM cleaned WHERE NOT {IS_DATED}"

ROUTE_COUNTS = f"""
    WITH {CLEANED_CTE}
    SELECT count(*) FILTER ({IS_DATED}) AS dated_rows, count(*) FILTER (NOT {IS_DATED}) AS undated_rows FROM cleaned"""

HAS_UNDATED = f"WITH {CLEANED_CTE} SELECT delivery_id, bool_or(NOT {IS_DATED}) AS has_undated FROM cleaned GROUP BY ALL"

DISTINCT_PARTITIONS = (
    f"WITH {CLEANED_CTE} SELECT DISTINCT year, month FROM cleaned WHERE {IS_DATED}"
)

INGEST_FILES = f"WITH {LOADED_CTE} SELECT {SALES_SELECT_LIST} FROM loaded"

EXPLODE_NOTIFICATIONS = f"""
    WITH {CLASSIFIED_CTE} SELECT message_id, record_no, bucket AS bucket_name, encoded_key FROM announced"""

DECODE_OBJECT_URI = f"""
    WITH {CLASSIFIED_CTE}
    SELECT message_id, record_no, bucket AS bucket_name, encoded_key,
           's3://' || bucket || '/' || decoded_key AS object_uri
    FROM announced"""
