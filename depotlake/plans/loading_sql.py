"""Expected results of the plans in ``loading``, as DuckDB SQL over the input tables."""

from depotlake.plans.shared_sql import (
    CLASSIFIED_CTE,
    CLEANED_CTE,
    CSV_LINES_CTE,
    IS_DATED,
    WAIT_DECISIONS_CTE,
    DIALECTS_CTE,
    FILES_CTE,
    FOLDER,
    HEADERS_CTE,
    KNOWN_HEADER_COUNT,
    LOADED_CTE,
    LOADED_SEMICOLON_CTE,
    LOADED_BY_DIALECT_CTE,
    REVENUE,
    SALES_SELECT_LIST,
    TOTAL_UNITS,
    UPLOAD_TOTALS_CTE,
)

LOAD_SALES = f"WITH {LOADED_CTE} SELECT IF({IS_DATED}, 'dated', 'undated') AS route, {SALES_SELECT_LIST} FROM loaded"

INGEST_ON_ARRIVAL = f"""
    WITH {LOADED_CTE}, {FILES_CTE}
    SELECT {FOLDER}, count(*) AS lines, count(DISTINCT order_id) AS orders, {TOTAL_UNITS} AS units, {REVENUE} AS revenue
    FROM loaded JOIN files USING (upload_id) GROUP BY 1, 2"""

INGEST_ON_NOTIFICATION = f"""
    WITH {LOADED_CTE}, {FILES_CTE}, {CLASSIFIED_CTE}, {WAIT_DECISIONS_CTE}, {UPLOAD_TOTALS_CTE},
    objects AS (SELECT object_uri, count(*) AS announcements FROM classified WHERE status = 'started' GROUP BY ALL),
    stored AS (
        SELECT * FROM files
        QUALIFY row_number() OVER (PARTITION BY object_uri ORDER BY uploaded_at DESC, upload_id DESC) = 1),
    judged AS (
        SELECT object_uri, announcements, upload_id, given,
               CASE WHEN upload_id IS NULL THEN 'missing'
                    WHEN NOT EXISTS (SELECT * FROM decisions d WHERE d.object_uri = stored.object_uri
                                     AND deciding.observed_at >= uploaded_at) THEN 'waiting'
                    WHEN rejected THEN 'failed' ELSE 'loaded' END AS outcome
        FROM objects LEFT JOIN stored USING (object_uri) LEFT JOIN headers USING (upload_id))
    SELECT object_uri, announcements, j.upload_id, outcome,
           IF(outcome = 'failed', 'The header repeats ' || array_to_string(list_sort(list_distinct(
               list_filter(given, lambda n, i: list_position(given, n) < i))), ', '), NULL) AS error_text,
           coalesce(dated, 0) AS dated_rows, coalesce(undated, 0) AS undated_rows, coalesce(revenue, 0) AS revenue
    FROM judged j LEFT JOIN totals t ON t.upload_id = j.upload_id AND outcome = 'loaded'"""

LOAD_NOTIFIED_UPLOADS = f"""
    WITH {LOADED_CTE}, {FILES_CTE}, {CLASSIFIED_CTE}, {UPLOAD_TOTALS_CTE},
    requests AS (
        SELECT message_id, record_no, c.object_uri, upload_id
        FROM classified c LEFT JOIN files f ON f.object_uri = c.object_uri AND uploaded_at <= received_at
        WHERE status = 'started'
        QUALIFY row_number() OVER (PARTITION BY message_id, record_no ORDER BY uploaded_at DESC, upload_id DESC) = 1)
    SELECT message_id, record_no, object_uri, upload_id,
           CASE WHEN upload_id IS NULL THEN 'missing' WHEN rejected THEN 'rejected' ELSE 'loaded' END AS outcome,
           coalesce(dated, 0) AS dated_rows, coalesce(undated, 0) AS undated_rows, coalesce(revenue, 0) AS revenue
    FROM requests LEFT JOIN headers USING (upload_id) LEFT JOIN totals USING (upload_id)"""

RESUME_UNLOADED_UPLOADS = f"""
    WITH {LOADED_CTE}, {FILES_CTE}, {UPLOAD_TOTALS_CTE},
    newest AS (
        SELECT * FROM files QUALIFY row_number() OVER (
            PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1),
    pending AS (
        SELECT upload_id, n.object_uri, count(run_id) AS earlier_runs
        FROM newest n LEFT JOIN load_runs r ON r.object_uri = n.object_uri AND started_at >= uploaded_at
        GROUP BY ALL HAVING count(*) FILTER (run_state IN ('SUCCEEDED', 'RUNNING')) = 0)
    SELECT upload_id, object_uri, earlier_runs, coalesce(rejected, false) AS rejected,
           coalesce(dated, 0) AS dated_rows, coalesce(undated, 0) AS undated_rows
    FROM pending LEFT JOIN headers USING (upload_id) LEFT JOIN totals USING (upload_id)"""

APPEND_SALES = f"""
    WITH {CLEANED_CTE},
    lake AS (SELECT {SALES_SELECT_LIST}, false AS added FROM sales_history UNION ALL SELECT {SALES_SELECT_LIST}, true FROM cleaned)
    SELECT {FOLDER}, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
           count(*) AS rows_after, {REVENUE} AS revenue
    FROM lake GROUP BY 1, 2"""

SCAN_MONTH = (
    f"SELECT {SALES_SELECT_LIST} FROM sales_history WHERE year = 2025 AND month = 5"
)

QUERY_SALES = f"""
    SELECT year, month, category, count(*) AS lines, {TOTAL_UNITS} AS units, {REVENUE} AS revenue
    FROM sales_history WHERE {IS_DATED} GROUP BY ALL"""

CSV_SCAN = f"""
    WITH {CSV_LINES_CTE}
    SELECT upload_id, line_no, is_header,
           list_transform(list_resize(fields, width), lambda f: nullif(f, '')) AS fields
    FROM csv_lines"""

RESOLVE_HEADERS = f"WITH {HEADERS_CTE} SELECT * FROM header_fields"

CLEAN_SEMICOLON_FILES = f"""
    WITH at_commas AS (WITH {HEADERS_CTE} SELECT upload_id, {KNOWN_HEADER_COUNT} AS known FROM headers), {LOADED_SEMICOLON_CTE}
    SELECT upload_id, {SALES_SELECT_LIST} FROM loaded JOIN headers USING (upload_id) JOIN at_commas USING (upload_id)
    WHERE {KNOWN_HEADER_COUNT} > known"""

DETECT_FILE_DIALECTS = f"WITH {DIALECTS_CTE} SELECT * FROM dialects"

LOAD_MIXED_DIALECTS = (
    f"WITH {LOADED_BY_DIALECT_CTE} SELECT upload_id, {SALES_SELECT_LIST} FROM loaded"
)

CLEAN_SALES = f"WITH {CLEANED_CTE} SELECT line_id, {SALES_SELECT_LIST} FROM cleaned"

SCREEN_DELIVERIES = f"""
    WITH {CLEANED_CTE}
    SELECT delivery_id, count(order_date) AS dated_rows, count(*) - dated_rows AS undated_rows,
           undated_rows > 0 AS has_undated, count(DISTINCT year * 100 + month) AS partitions,
           undated_rows > dated_rows AS held
    FROM cleaned GROUP BY delivery_id"""

QUARANTINE_UNDATED = f"""
    WITH {CLEANED_CTE}
    SELECT line_id, delivery_id, order_id, totalprice, raw_order_date,
           CASE WHEN coalesce(trim(raw_order_date, ' '), '') = '' THEN 'missing'
                WHEN regexp_replace(raw_order_date, '[0-9]', '9', 'g')
                    IN ('9999-99-99', '99/99/9999', '99-99-9999') THEN 'impossible'
                ELSE 'other_format' END AS reason
    FROM cleaned WHERE order_date IS NULL"""

PARTITION_MANIFEST = f"""
    WITH {CLEANED_CTE}
    SELECT delivery_id, year, month, count(*) AS lines, min(order_date) AS first_date,
           max(order_date) AS last_date, 'processed/year=' || year || '/month=' || month || '/' AS location_path
    FROM cleaned WHERE {IS_DATED} GROUP BY delivery_id, year, month"""

CLASSIFY_NOTIFICATIONS = f"""
    WITH {CLASSIFIED_CTE}
    SELECT message_id, record_no, status, bucket_name, object_key, object_uri FROM classified"""

NOTIFICATION_REPLIES = f"""
    WITH {CLASSIFIED_CTE},
    replies AS (
        SELECT message_id, count(*)::INT AS n, string_agg(status, ',' ORDER BY record_no) AS statuses,
               coalesce(string_agg(object_uri, chr(10) ORDER BY record_no) FILTER (status = 'started'), '')
                   AS started_uris
        FROM classified GROUP BY message_id)
    SELECT message_id, IF(n IS NULL, 400, 200) AS status_code, IF(n IS NULL, 'no records', NULL) AS message,
           coalesce(n, 0) AS records, statuses, started_uris
    FROM upload_notifications LEFT JOIN replies USING (message_id)"""

QUARANTINE_NOTIFICATIONS = f"""
    WITH {CLASSIFIED_CTE}
    SELECT message_id, 0 AS record_no, received_at,
           CASE WHEN coalesce(trim(payload, ' '), '') = '' THEN 'no_payload'
                WHEN json_valid(payload) THEN 'no_records' ELSE 'not_json' END AS reason, payload
    FROM lists WHERE coalesce(len(list), 0) = 0
    UNION ALL
    SELECT message_id, record_no, a.received_at,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object' WHEN body IS NULL THEN 'no_body'
                WHEN bucket IS NULL THEN 'no_bucket' ELSE 'no_key' END, payload
    FROM announced a JOIN upload_notifications USING (message_id) WHERE bucket IS NULL OR encoded_key IS NULL"""

SETTLED_OBJECTS = f"""
    WITH {WAIT_DECISIONS_CTE}
    SELECT wait_id, object_uri, coalesce(deciding.settles, false) AS settled,
           IF(settled, deciding.observed_at, NULL) AS settled_at,
           IF(settled, deciding.size_bytes, NULL) AS size_bytes,
           coalesce(deciding.position, all_readings) AS readings
    FROM decisions"""
