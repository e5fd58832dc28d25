"""Upload handler: validate object store notifications and request a load for each file they reference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from depotlake.operators.notifications import (
    with_classified_records,
    get_started_records,
    summarize_notifications,
    get_invalid_notifications,
)
from depotlake.sources.tables import append_if_not_empty
from depotlake.sources.workspace import materialize


def dispatch_notifications(
    messages: DataFrame, requests_path: str, output_root: str
) -> DataFrame:
    """Append one load request per started record to ``requests_path`` and return the response for each message."""
    classified_df = materialize(with_classified_records(messages))
    requests = get_started_records(classified_df).select(
        "message_id",
        "record_no",
        "received_at",
        "object_uri",
        lit(output_root).alias("output_root"),
    )
    append_if_not_empty(requests, requests_path)
    return summarize_notifications(classified_df)


def quarantine_notifications(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid notifications for repair and replay, and return the quarantine table. Idempotent."""
    return append_if_not_empty(
        get_invalid_notifications(messages), quarantine_path, skip_stored=True
    )
