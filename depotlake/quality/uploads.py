"""Data quality checks across uploads: resent records, upload gaps and row count reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    datediff,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    median,
    min_by,
    nullif,
    sha2,
    struct,
    unhex,
    when,
)

from depotlake.functions.objects import extract_sender
from depotlake.operators.headers import infer_file_layouts
from depotlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prepare_lookup_table,
)
from depotlake.operators.ordered import with_ordered_window_columns
from depotlake.operators.records import extract_file_headers, extract_file_records
from depotlake.operators.versions import (
    OBJECT_KEY_COLUMNS,
    VERSION_COLUMNS,
    get_uploaded_files,
)
from depotlake.sources.workspace import materialize


def _count_records_by_digest(lines: DataFrame) -> DataFrame:
    """Count occurrences of each record per upload, keyed by the SHA-256 ``digest`` of the record's text."""
    headers = prepare_lookup_table(
        extract_file_headers(lines, "upload_id").select("upload_id", "header_no")
    )
    digest = unhex(sha2("line_text", 256)).alias("digest")
    return (
        extract_file_records(lines, headers, "upload_id")
        .groupBy("upload_id", digest)
        .count()
    )


def partly_repeated_uploads(
    uploads: DataFrame, lines: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Find uploads where at least ``min_share`` of the records were sent before, such as corrected or extended copies.

    Each record is attributed to the earliest upload containing its exact text, which avoids pairwise comparison.
    ``source_upload_id`` is the source of the most repeated records, with ties going to the lowest id.
    """
    versions = prepare_lookup_table(uploads.select(*VERSION_COLUMNS))
    record_counts = materialize(
        lookup_join(_count_records_by_digest(lines), versions, ["upload_id"])
    )
    shared_digests = (
        record_counts.groupBy("digest")
        .agg(
            F.min(struct(*VERSION_COLUMNS))["upload_id"].alias("source"),
            count("*").alias("uploads"),
        )
        .filter(col("uploads") > 1)
    )
    source_upload_id = nullif(col("source"), col("upload_id")).alias("source")
    repeated_count = when(isnotnull("source"), col("count"))
    return (
        lookup_join(record_counts, shared_digests, ["digest"], "left")
        .groupBy("upload_id", source_upload_id)
        .agg(F.sum("count").alias("count"))
        .groupBy("upload_id")
        .agg(
            F.sum("count").alias("records"),
            F.sum(repeated_count).alias("repeated_records"),
            min_by("source", struct(isnull("source"), -repeated_count, "source")).alias(
                "source_upload_id"
            ),
        )
        .filter(col("repeated_records") >= col("records") * min_share)
    )


def diff_reuploaded_files(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the records kept, added and removed between consecutive versions of each object.

    Records are compared as text, ignoring order and counting duplicates. A modified record counts as
    both removed and added.
    """
    versions = get_uploaded_files(uploads).select(*OBJECT_KEY_COLUMNS, *VERSION_COLUMNS)
    version_pairs = with_ordered_window_columns(
        versions,
        OBJECT_KEY_COLUMNS,
        VERSION_COLUMNS,
        previous={"previous_upload_id": "upload_id"},
    )
    version_pairs = materialize(
        version_pairs.select("upload_id", "previous_upload_id").dropna()
    )
    # An upload appears in at most two pairs: as the new version in one and the old version in the next.
    is_new_by_upload = create_map(
        "upload_id", lit(True), "previous_upload_id", lit(False)
    )
    pair_members = version_pairs.select(
        col("upload_id").alias("step"),
        explode(is_new_by_upload).alias("upload_id", "is_new"),
    )
    pair_members = broadcast_if_small(pair_members)
    new_count, old_count = col("new"), col("old")
    changes = (
        lookup_join(
            _count_records_by_digest(
                lookup_join(lines, pair_members, ["upload_id"], "left_semi")
            ),
            pair_members,
            ["upload_id"],
        )
        .groupBy("step", "digest")
        .agg(
            F.sum(when(col("is_new"), col("count")).otherwise(0)).alias("new"),
            F.sum(when(col("is_new"), 0).otherwise(col("count"))).alias("old"),
        )
        .groupBy(col("step").alias("upload_id"))
        .agg(
            F.sum(least(new_count, old_count)).alias("kept_records"),
            F.sum(new_count - least(new_count, old_count)).alias("added_records"),
            F.sum(old_count - least(new_count, old_count)).alias("removed_records"),
        )
    )
    return version_pairs.join(changes, "upload_id", "left").fillna(0)


def sender_silences(
    uploads: DataFrame, factor: float = 3, min_days: int = 5
) -> DataFrame:
    """Find upload gaps longer than ``factor`` times the sender's median gap, which may indicate missing sales.

    Senders with uploads on fewer than ``min_days`` days have no baseline yet and are skipped. ``resumed_on``
    is null for an ongoing gap, which is measured up to the latest upload from any sender. The window
    functions process only one row per sender and day.
    """
    upload_days = materialize(
        get_uploaded_files(uploads)
        .select(
            extract_sender(col("object_key")).alias("sender"),
            col("uploaded_at").cast("date").alias("last_upload_on"),
        )
        .distinct()
    )
    latest_day = lit(
        upload_days.agg(F.max("last_upload_on").cast("string")).first()[0]
    ).cast("date")
    sender_window = Window.partitionBy("sender")
    return (
        upload_days.withColumn(
            "resumed_on",
            lead("last_upload_on").over(sender_window.orderBy("last_upload_on")),
        )
        .withColumns(
            {
                "gap_days": datediff(
                    coalesce("resumed_on", latest_day), "last_upload_on"
                ),
                "median_gap_days": median(
                    datediff("resumed_on", "last_upload_on")
                ).over(sender_window),
                "upload_days": count("*").over(sender_window),
            }
        )
        .filter(
            (col("upload_days") >= min_days)
            & (col("gap_days") > col("median_gap_days") * factor)
        )
    )


def reconcile_uploads(lines: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Reconcile source record counts (``records``) with stored row counts (``stored_rows``) per ``upload_id``.

    ``finding`` is ``complete`` if the counts match, and otherwise ``rejected``, ``not_loaded``, ``too_few``
    or ``too_many`` (for example, after a duplicate load).
    """
    layouts = infer_file_layouts(extract_file_headers(lines, "upload_id"))
    layouts = prepare_lookup_table(layouts.select("upload_id", "header_no", "rejected"))
    source_counts = (
        extract_file_records(lines, layouts, "upload_id")
        .groupBy("upload_id", "rejected")
        .agg(count("*").alias("records"))
    )
    stored_counts = (
        stored_df.dropna(subset="upload_id")
        .groupBy("upload_id")
        .agg(count("*").alias("stored_rows"))
    )
    records = col("records")
    stored_rows = col("stored_rows")
    finding = (
        when(stored_rows == records, "complete")
        .when(col("rejected"), "rejected")
        .when(stored_rows == 0, "not_loaded")
        .when(stored_rows < records, "too_few")
        .otherwise("too_many")
    )
    joined_counts = source_counts.join(stored_counts, "upload_id", "full").fillna(0)
    return joined_counts.select(
        "upload_id", records, stored_rows, finding.alias("finding")
    )
