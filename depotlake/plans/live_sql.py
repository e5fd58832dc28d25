"""Expected final tables of the streaming jobs in ``live``, as DuckDB batch queries over the input tables."""

from depotlake.plans.shared_sql import (
    CLASSIFIED_CTE,
    CLEANED_CTE,
    WAIT_DECISIONS_CTE,
    FILES_CTE,
    REVENUE,
)

DAILY_REVENUE = f"""
    WITH {CLEANED_CTE}
    SELECT order_date, region, count(*) AS lines,
           count(*) FILTER (received_at::DATE - order_date > 7) AS late_lines, {REVENUE} AS revenue
    FROM cleaned GROUP BY order_date, region"""

CURRENT_ORDERS = f"""
    WITH {CLEANED_CTE},
    latest AS (
        SELECT order_id, first(delivery_id ORDER BY received_at DESC, delivery_id DESC) AS delivery_id,
               count(DISTINCT delivery_id) AS versions
        FROM cleaned GROUP BY order_id)
    SELECT order_id, delivery_id, versions, count(*) AS lines, min(order_date) AS order_date, {REVENUE} AS revenue
    FROM cleaned JOIN latest USING (order_id, delivery_id) GROUP BY 1, 2, 3"""

LOAD_REQUESTS = f"""
    WITH {CLASSIFIED_CTE}
    SELECT DISTINCT object_uri, sequencer, bucket_name, object_key FROM classified WHERE status = 'started'"""

STATUS_PER_HOUR = f"""
    WITH {CLASSIFIED_CTE}
    SELECT date_trunc('hour', n.received_at) AS hour_start, count(DISTINCT message_id) AS messages,
           count(*) FILTER (status IS NULL) AS empty_messages, count(*) FILTER (status = 'started') AS started,
           count(*) FILTER (status = 'ignored') AS ignored, count(*) FILTER (status = 'skipped') AS skipped,
           count(*) FILTER (status = 'error') AS errors
    FROM upload_notifications n LEFT JOIN classified USING (message_id) GROUP BY hour_start"""

WAIT_STATES = f"""
    WITH {WAIT_DECISIONS_CTE}
    SELECT wait_id, object_uri,
           CASE WHEN deciding.settles THEN 'settled' WHEN deciding.late THEN 'timed_out' ELSE 'open' END
               AS wait_state,
           deciding.observed_at AS decided_at, IF(deciding.settles, deciding.size_bytes, NULL) AS size_bytes
    FROM decisions"""

UPLOAD_RUN_MATCHES = f"""
    WITH {FILES_CTE}
    SELECT upload_id, run_id, f.object_uri, (epoch_us(started_at) - epoch_us(uploaded_at)) / 1e6 AS delay_seconds
    FROM files f LEFT JOIN load_runs r
        ON r.object_uri = f.object_uri AND started_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 15 MINUTES"""
