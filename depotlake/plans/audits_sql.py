"""DuckDB reference queries that compute the expected results of ``audits`` from the input tables."""

from depotlake.plans.loading_sql import LOAD_NOTIFIED_UPLOADS
from depotlake.plans.shared_sql import (
    CLASSIFIED_CTE,
    CLEANED_CTE,
    CSV_LINES_CTE,
    WAIT_DECISIONS_CTE,
    EXACT_REVENUE,
    FILES_CTE,
    DELIVERY_FORMATS_CTE,
    HEADERS_CTE,
    REVENUE,
    parse_amount_sql,
    to_double_sql,
    to_money_sql,
    normalize_decimal_sql,
)
from depotlake.schema import NUMBER_COLUMNS, TEXT_COLUMNS

MALFORMED_CSV_RECORDS = f"""
    WITH {CSV_LINES_CTE}
    SELECT upload_id, line_no,
           CASE WHEN line_text = header_text THEN 'repeated_header' WHEN list_max(fields) = '' THEN 'empty'
                WHEN len(fields) < width THEN 'short' WHEN len(fields) > width THEN 'long' END AS problem,
           width::INT AS expected_fields, len(fields)::INT AS found_fields, line_text
    FROM csv_lines WHERE NOT is_header AND problem IS NOT NULL"""

HEADER_DRIFT = f"""
    WITH {HEADERS_CTE},
    sent AS (SELECT *, split_part(object_key, '/', 1) AS sender FROM uploads JOIN headers USING (upload_id)),
    paired AS (
        SELECT *, lag(upload_id) OVER sender_order AS previous_upload_id, lag(names) OVER sender_order AS earlier
        FROM sent WINDOW sender_order AS (PARTITION BY bucket_name, sender ORDER BY uploaded_at, upload_id))
    SELECT upload_id, bucket_name, sender, previous_upload_id,
           list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(earlier, n)))) AS added_names,
           list_sort(list_distinct(list_filter(earlier, lambda n: NOT list_contains(names, n)))) AS removed_names
    FROM paired WHERE names <> earlier"""

DUPLICATE_UPLOADS = """
    WITH contents AS (
        SELECT upload_id, string_agg(line_text, chr(10) ORDER BY line_no) AS content, count(*) AS lines
        FROM upload_lines GROUP BY upload_id)
    SELECT upload_id, first(upload_id) OVER copies AS original_upload_id,
           [bucket_name, object_key] = first([bucket_name, object_key]) OVER copies AS same_object, lines
    FROM uploads JOIN contents USING (upload_id)
    WINDOW copies AS (PARTITION BY content ORDER BY uploaded_at, upload_id)
    QUALIFY upload_id <> original_upload_id"""

DETECT_DATE_ORDER = f"""
    WITH {DELIVERY_FORMATS_CTE} SELECT line_id, delivery_id, month_first, default_date, meant AS order_date FROM habits"""

DETECT_DECIMAL_COMMAS = f"""
    WITH {DELIVERY_FORMATS_CTE}
    SELECT line_id, delivery_id, decimal_comma,
           {parse_amount_sql("unit_price")} AS default_price, {parse_amount_sql(normalize_decimal_sql("unit_price"))} AS unit_price,
           {parse_amount_sql("total_price")} AS default_total, {parse_amount_sql(normalize_decimal_sql("total_price"))} AS total_price
    FROM habits"""

_REINTERPRETED = {
    "unit_price": "contains(r.unit_price, ',')",
    "quantity": "contains(r.quantity, '.')",
    "discount": "try_cast(r.discount AS DOUBLE) > 1 AND NOT isnan(c.discount)",
    "total_price": "contains(r.total_price, ',')",
    "order_date": "r.order_date NOT LIKE '____-__-__'",
}

CLEANING_LOSS_PROFILE = f"WITH {CLEANED_CTE} " + " UNION ALL ".join(
    f"""SELECT r.delivery_id, '{name}' AS field_name,
               count(*) FILTER (coalesce(trim(r.{name}, ' '), '') = '') AS missing,
               count(*) - missing - count(c.{name}) AS unreadable, count(c.{name}) AS readable,
               count(c.{name}) FILTER ({predicate}) AS reinterpreted,
               count(c.totalprice) FILTER ('{name}' = 'total_price' AND c.total_price IS NULL) AS imputed
        FROM raw_order_lines r JOIN cleaned c USING (line_id) GROUP BY r.delivery_id"""
    for name, predicate in _REINTERPRETED.items()
)

OVERLAPPING_DELIVERY_GROUPS = """
    WITH RECURSIVE holdings AS (SELECT DISTINCT delivery_id, order_id FROM raw_order_lines),
    links AS (
        SELECT a.delivery_id, b.delivery_id AS other, order_id
        FROM holdings a JOIN holdings b USING (order_id) WHERE a.delivery_id <> b.delivery_id),
    reached(delivery_id, origin) AS (
        SELECT delivery_id, delivery_id FROM holdings
        UNION SELECT other, origin FROM reached JOIN (SELECT DISTINCT delivery_id, other FROM links)
            USING (delivery_id) WHERE origin < other),
    members AS (SELECT delivery_id, min(origin) AS group_id FROM reached GROUP BY delivery_id),
    sizes AS (
        SELECT group_id, count(DISTINCT delivery_id) AS group_deliveries, count(*) AS group_lines
        FROM raw_order_lines JOIN members USING (delivery_id) GROUP BY group_id)
    SELECT delivery_id, group_id, group_deliveries, group_lines, count(DISTINCT order_id) AS shared_orders
    FROM members JOIN sizes USING (group_id) LEFT JOIN links USING (delivery_id) GROUP BY ALL"""

TOTAL_MISMATCHES = f"""
    WITH totals AS (
        SELECT *, {to_money_sql("totalprice")} AS stated, {to_money_sql("unit_price * quantity * (1 - discount)")} AS expected
        FROM sales_history)
    SELECT order_id, product, order_date, {to_double_sql("stated")} AS stated_total,
           {to_double_sql("expected")} AS expected_total, {to_double_sql("stated - expected")} AS difference
    FROM totals WHERE abs(stated - expected) >= 0.02"""

CONFLICTING_ORDERS = """
    SELECT order_id, count(*) AS lines, count(DISTINCT loaded_at) AS loads,
           count(DISTINCT customer_id) AS customers, count(DISTINCT customer_type) AS customer_types,
           count(DISTINCT region) AS regions, count(DISTINCT order_date) AS order_dates
    FROM sales_history WHERE order_id IS NOT NULL GROUP BY order_id
    HAVING greatest(customers, customer_types, regions, order_dates) > 1"""

LATE_ARRIVALS = f"""
    WITH lags AS (
        SELECT totalprice, date_trunc('month', order_date)::DATE AS order_month,
               (loaded_at::DATE - order_date)::INT AS days, loaded_at::DATE > last_day(order_date) AS late,
               100 * count(*) OVER (PARTITION BY order_month ORDER BY days)
                   >= 95 * count(*) OVER (PARTITION BY order_month) AS covers
        FROM sales_history WHERE order_date IS NOT NULL)
    SELECT order_month, count(*) AS lines, count(*) FILTER (late) AS late_lines, {REVENUE} AS revenue,
           {to_double_sql(f"coalesce(sum({to_money_sql('totalprice')}) FILTER (late), 0)")} AS late_revenue,
           min(days) FILTER (covers) AS p95_lag_days, max(days) AS max_lag_days
    FROM lags GROUP BY order_month"""

REVENUE_RESTATEMENTS = f"""
    WITH steps AS (
        SELECT date_trunc('month', order_date)::DATE AS order_month, date_trunc('month', loaded_at)::DATE AS load_month,
               count(*) AS added_lines, {EXACT_REVENUE} AS added
        FROM sales_history WHERE order_date IS NOT NULL GROUP BY 1, 2),
    summed AS (
        SELECT s.*, sum(o.added) FILTER (o.load_month <= s.load_month) AS so_far, sum(o.added) AS final
        FROM steps s JOIN steps o USING (order_month) GROUP BY ALL)
    SELECT order_month, load_month, added_lines, {to_double_sql("added")} AS added_revenue,
           {to_double_sql("so_far")} AS reported_revenue, IF(final > 0, so_far::DOUBLE / final::DOUBLE, NULL) AS share_of_final
    FROM summed"""


def _column_stats_sql(name: str) -> str:
    numeric_expr = (
        f"IF(isfinite({name}), {name}, NULL)" if name in NUMBER_COLUMNS else "NULL"
    )
    return f"""
        SELECT year, month, '{name}' AS column_name, count(*) AS lines, count(*) - count({name}) AS null_values,
               count(DISTINCT {name}) AS distinct_values, min({numeric_expr})::DOUBLE AS min_value,
               max({numeric_expr})::DOUBLE AS max_value,
               max({f"length({name})" if name in TEXT_COLUMNS else "NULL"})::INT AS max_length
        FROM sales_history GROUP BY year, month"""


PARTITION_COLUMN_STATS = " UNION ALL ".join(
    map(_column_stats_sql, (*TEXT_COLUMNS, *NUMBER_COLUMNS, "order_date"))
)

PRICE_OUTLIERS = """
    WITH priced AS (SELECT * FROM sales_history WHERE isfinite(unit_price)),
    medians AS (
        SELECT product, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
        FROM priced WHERE unit_price > 0 GROUP BY product HAVING count(*) >= 10)
    SELECT order_id, product, order_date, unit_price, median_price, unit_price / median_price AS ratio
    FROM priced JOIN medians USING (product)
    WHERE unit_price > 10 * median_price OR unit_price * 10 < median_price"""

CUSTOMER_ATTRIBUTE_HISTORY = """
    WITH days AS (
        SELECT customer_id, order_date, customer_type, region FROM sales_history
        WHERE COLUMNS(['customer_id', 'order_date', 'customer_type', 'region']) IS NOT NULL
        GROUP BY 1, 2, 3, 4 QUALIFY row_number() OVER (
            PARTITION BY customer_id, order_date ORDER BY count(*) DESC, customer_type, region) = 1),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
                - row_number() OVER (PARTITION BY customer_id, customer_type, region ORDER BY order_date) AS run
        FROM days)
    SELECT customer_id, min(order_date) AS valid_from,
           lead(min(order_date)) OVER (PARTITION BY customer_id ORDER BY min(order_date)) AS valid_to,
           customer_type, region, count(*) AS order_days
    FROM runs GROUP BY customer_id, customer_type, region, run"""


def _latest_value_join_sql(name: str) -> str:
    return f"""ASOF LEFT JOIN (
        SELECT customer_id, loaded_at, min({name}) AS known FROM sales_history WHERE {name} IS NOT NULL GROUP BY ALL
    ) {name}s ON s.customer_id = {name}s.customer_id AND s.loaded_at >= {name}s.loaded_at"""


FILL_MISSING_ATTRIBUTES = f"""
    WITH usual AS (
        SELECT product, category AS known FROM sales_history WHERE category IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1),
    completed AS (
        SELECT s.order_id, s.customer_id, s.product, s.loaded_at, [category, customer_type, region] AS given,
               [coalesce(category, usual.known), coalesce(customer_type, customer_types.known),
                coalesce(region, regions.known)] AS found
        FROM sales_history s LEFT JOIN usual ON s.product = usual.product
        {_latest_value_join_sql("customer_type")} {_latest_value_join_sql("region")})
    SELECT order_id, customer_id, product, loaded_at, found[1] AS category, found[2] AS customer_type,
           found[3] AS region, (list_count(found) - list_count(given))::INT AS filled
    FROM completed WHERE list_count(given) < 3"""

LOAD_RUN_HEALTH = """
    WITH runs AS (
        SELECT *, run_state = 'SUCCEEDED' AS ok,
               row_number() OVER (PARTITION BY object_uri, run_state ORDER BY started_at, run_id) AS attempt,
               IF(ended_at > started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) / 1e6 AS seconds,
               (SELECT count(*) FROM load_runs o
                WHERE o.started_at <= r.started_at AND r.started_at < o.ended_at) AS under_way
        FROM load_runs r)
    SELECT started_at::DATE AS run_date, count(*) AS runs, count(*) FILTER (ok) AS succeeded,
           count(*) FILTER (run_state IN ('FAILED', 'STOPPED', 'TIMEOUT')) AS failed,
           count(*) FILTER (ok AND attempt > 1) AS reloads, median(seconds) AS median_seconds,
           coalesce(max(under_way) FILTER (seconds > 0), 0) AS peak_runs
    FROM runs GROUP BY run_date"""

TRACE_UPLOADS = f"""
    WITH {FILES_CTE}, {CLASSIFIED_CTE},
    versions AS (
        SELECT *, lead(uploaded_at, 1, 'infinity') OVER (PARTITION BY object_uri ORDER BY uploaded_at, upload_id)
                      AS replaced_at
        FROM files),
    happened AS (
        SELECT object_uri, started_at AS moment, run_state, ended_at FROM load_runs
        UNION ALL SELECT object_uri, received_at, NULL, NULL FROM classified WHERE status = 'started')
    SELECT upload_id, v.object_uri, count(moment) - count(run_state) AS notifications, count(run_state) AS runs,
           count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
           min(epoch_us(ended_at) - epoch_us(uploaded_at)) FILTER (run_state = 'SUCCEEDED') / 1e6 AS seconds_to_load,
           CASE WHEN succeeded > 1 THEN 'loaded_again' WHEN succeeded = 1 THEN 'loaded'
                WHEN bool_or(run_state = 'RUNNING') THEN 'running' WHEN runs > 0 THEN 'failed'
                WHEN notifications > 0 THEN 'not_started' ELSE 'unannounced' END AS finding
    FROM versions v LEFT JOIN happened h
        ON h.object_uri = v.object_uri AND moment >= uploaded_at AND moment < replaced_at
    GROUP BY upload_id, v.object_uri"""

PREMATURE_LOADS = f"""
    WITH {WAIT_DECISIONS_CTE},
    waits AS (SELECT wait_id, object_uri, min(observed_at) AS began FROM size_readings GROUP BY ALL),
    judged AS (
        SELECT r.*, wait_id FROM load_runs r LEFT JOIN waits w ON w.object_uri = r.object_uri AND began <= started_at
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY began DESC, wait_id DESC) = 1)
    SELECT run_id, object_uri, run_state, wait_id,
           CASE WHEN wait_id IS NULL THEN 'unchecked' WHEN deciding IS NULL THEN 'open'
                WHEN NOT deciding.settles THEN 'timed_out'
                WHEN deciding.observed_at > started_at THEN 'too_early' END AS finding,
           IF(finding = 'too_early', epoch_us(deciding.observed_at) - epoch_us(started_at), NULL) / 1e6 AS seconds_early
    FROM judged LEFT JOIN decisions USING (wait_id, object_uri) WHERE finding IS NOT NULL"""

NEEDLESS_LOAD_REQUESTS = f"""
    WITH {CLASSIFIED_CTE}
    SELECT message_id, record_no, object_uri,
           CASE WHEN (record ->> 'eventName') LIKE 'ObjectRemoved%' THEN 'removal'
                WHEN (body ->> '$.object.size') = '0' THEN 'empty'
                WHEN NOT regexp_matches(lower(object_uri), '[.]csv([.]gz|[.]bz2)?$') THEN 'not_csv'
                WHEN row_number() OVER (PARTITION BY object_uri, sequencer
                                        ORDER BY received_at, message_id, record_no) > 1 THEN 'repeat' END AS reason
    FROM classified WHERE status = 'started' QUALIFY reason IS NOT NULL"""

PARTLY_REPEATED_UPLOADS = f"""
    WITH {CSV_LINES_CTE},
    owned AS (
        SELECT upload_id, first(upload_id) OVER (PARTITION BY line_text ORDER BY uploaded_at, upload_id) AS source
        FROM csv_lines JOIN uploads USING (upload_id) WHERE NOT is_header),
    sources AS (SELECT upload_id, source, count(*) AS n FROM owned GROUP BY ALL)
    SELECT upload_id, sum(n)::BIGINT AS records, (sum(n) FILTER (source <> upload_id))::BIGINT AS repeated_records,
           first(source ORDER BY n DESC, source) FILTER (source <> upload_id) AS source_upload_id
    FROM sources GROUP BY upload_id HAVING repeated_records * 2 >= records"""

DIFF_REUPLOADED_FILES = f"""
    WITH {CSV_LINES_CTE}, {FILES_CTE},
    steps AS (
        SELECT upload_id, lag(upload_id) OVER (
            PARTITION BY bucket_name, object_key ORDER BY uploaded_at, upload_id) AS previous_upload_id
        FROM files QUALIFY previous_upload_id IS NOT NULL),
    records AS (
        SELECT upload_id AS file, line_text, row_number() OVER (PARTITION BY upload_id, line_text) AS copy
        FROM csv_lines WHERE NOT is_header),
    new AS (SELECT upload_id, file, line_text, copy FROM steps JOIN records ON file = upload_id),
    old AS (SELECT upload_id, file, line_text, copy FROM steps JOIN records ON file = previous_upload_id)
    SELECT upload_id, previous_upload_id, count(in_new + in_old) AS kept_records,
           count(in_new) - kept_records AS added_records, count(in_old) - kept_records AS removed_records
    FROM steps LEFT JOIN (
        SELECT upload_id, new.copy AS in_new, old.copy AS in_old
        FROM new FULL JOIN old USING (upload_id, line_text, copy)) USING (upload_id)
    GROUP BY upload_id, previous_upload_id"""

SENDER_SILENCES = f"""
    WITH {FILES_CTE},
    days AS (SELECT DISTINCT split_part(object_key, '/', 1) AS sender, uploaded_at::DATE AS last_upload_on FROM files),
    gaps AS (
        SELECT *, lead(last_upload_on) OVER (PARTITION BY sender ORDER BY last_upload_on) AS resumed_on FROM days)
    SELECT *, (coalesce(resumed_on, max(last_upload_on) OVER ()) - last_upload_on)::INT AS gap_days,
           median(resumed_on - last_upload_on) OVER (PARTITION BY sender) AS median_gap_days,
           count(*) OVER (PARTITION BY sender) AS upload_days
    FROM gaps QUALIFY upload_days >= 5 AND gap_days > 3 * median_gap_days"""

RECONCILE_UPLOADS = f"""
    WITH {HEADERS_CTE},
    loads AS (SELECT upload_id, count(*) AS n FROM ({LOAD_NOTIFIED_UPLOADS}) WHERE outcome = 'loaded' GROUP BY ALL)
    SELECT upload_id, count(*) AS records, records * coalesce(n, 0) AS stored_rows,
           CASE WHEN rejected THEN 'rejected' WHEN n = 1 THEN 'complete' WHEN n > 1 THEN 'too_many'
                ELSE 'not_loaded' END AS finding
    FROM csv_lines JOIN headers USING (upload_id) LEFT JOIN loads USING (upload_id)
    WHERE NOT is_header GROUP BY upload_id, rejected, n"""

RESENT_ORDER_CHANGES = f"""
    WITH {CLEANED_CTE},
    versions AS (
        SELECT order_id, delivery_id, max(received_at) AS received_at, count(*) AS n, {EXACT_REVENUE} AS exact
        FROM cleaned WHERE order_id IS NOT NULL GROUP BY order_id, delivery_id)
    SELECT order_id, delivery_id, lag(delivery_id) OVER sent AS previous_delivery_id,
           n - lag(n) OVER sent AS lines_change, {to_double_sql("exact - lag(exact) OVER sent")} AS revenue_change
    FROM versions WINDOW sent AS (PARTITION BY order_id ORDER BY received_at, delivery_id)
    QUALIFY previous_delivery_id IS NOT NULL"""
