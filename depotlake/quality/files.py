"""Data quality checks on uploaded files: malformed records, header drift and duplicate content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    conv,
    count,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from depotlake.functions.objects import extract_sender
from depotlake.functions.text import split_fields
from depotlake.operators.headers import infer_file_layouts
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.operators.ordered import with_row_numbers, with_ordered_window_columns
from depotlake.operators.records import extract_file_headers, extract_file_records
from depotlake.operators.versions import OBJECT_KEY_COLUMNS, VERSION_COLUMNS
from depotlake.sources.workspace import materialize


def malformed_csv_records(lines: DataFrame) -> DataFrame:
    """Find records that a load would silently pad, truncate or mistake for data.

    ``problem`` is the first match among ``repeated_header``, ``empty`` (all fields are empty),
    ``short`` and ``long``. Files that a load would reject are checked too.
    """
    headers = extract_file_headers(lines, "upload_id")
    headers = prepare_lookup_table(
        headers.withColumn("expected_fields", size(split_fields(col("header_text"))))
    )
    line_text = col("line_text")
    expected_fields = col("expected_fields")
    found_fields = col("found_fields")
    problem = (
        when(line_text == col("header_text"), "repeated_header")
        .when(line_text.rlike(r'^(?:"")?+(?:,(?:"")?+)*+\z'), "empty")
        .when(found_fields < expected_fields, "short")
        .when(found_fields > expected_fields, "long")
    )
    return (
        extract_file_records(
            lines.withColumn("found_fields", size(split_fields(line_text))),
            headers,
            "upload_id",
        )
        .select(
            "upload_id",
            "line_no",
            problem.alias("problem"),
            expected_fields,
            found_fields,
            line_text,
        )
        .dropna(subset="problem")
    )


def header_drift(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find uploads whose normalized header differs from that of the sender's previous upload to the bucket.

    ``added_names`` and ``removed_names`` are sorted; both are empty if only column order or duplicate
    columns changed. Uploads without a header are skipped.
    """
    headers = uploads.join(
        infer_file_layouts(extract_file_headers(lines, "upload_id")), "upload_id"
    ).select(
        "bucket_name",
        extract_sender(col("object_key")).alias("sender"),
        *VERSION_COLUMNS,
        struct("upload_id", "names").alias("header"),
    )
    current_names = col("header.names")
    previous_names = col("before.names")
    return (
        with_ordered_window_columns(
            headers,
            ["bucket_name", "sender"],
            VERSION_COLUMNS,
            previous={"before": "header"},
        )
        .filter(current_names != previous_names)
        .select(
            "upload_id",
            "bucket_name",
            "sender",
            col("before.upload_id").alias("previous_upload_id"),
            sort_array(array_except(current_names, previous_names)).alias(
                "added_names"
            ),
            sort_array(array_except(previous_names, current_names)).alias(
                "removed_names"
            ),
        )
    )


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Find uploads that share an order-independent checksum with another, without shuffling the lines."""
    checksum = F.sum(xxhash64("line_text").cast("decimal(20,0)")).alias("checksum")
    upload_checksums = materialize(lines.groupBy("upload_id").agg(checksum))
    duplicate_checksums = (
        upload_checksums.groupBy("checksum").count().filter(col("count") > 1)
    )
    return lookup_join(
        upload_checksums, duplicate_checksums, ["checksum"], "left_semi"
    ).select("upload_id")


def compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute each upload's line count (``lines``) and an order-sensitive 240-bit ``digest`` of its content.

    Each line is hashed with its position and the hashes are summed, so a file of any size is
    hashed in parallel and gaps in ``line_no`` do not affect the result.
    """
    line_hashes = lines.select(
        "upload_id", "line_no", unhex(sha2("line_text", 256)).alias("hash")
    )
    positional_hashes = with_row_numbers(
        line_hashes, ["upload_id"], ["line_no"], "position"
    )
    positional_hashes = positional_hashes.withColumn(
        "hash", sha2(concat("hash", col("position").cast("string").cast("binary")), 256)
    )
    hash_chunks = [
        conv(substring("hash", start, 15), 16, 10).cast("decimal(20,0)")
        for start in (1, 16, 31, 46)
    ]
    return positional_hashes.groupBy("upload_id").agg(
        count("*").alias("lines"), array(*map(F.sum, hash_chunks)).alias("digest")
    )


def duplicate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier uploads, under any name, which would double-count sales if loaded.

    The original is the earliest upload with the same lines in the same order. ``same_object`` indicates
    whether both have the same bucket and key. Uploads without lines are ignored.
    """
    candidate_lines = lookup_join(
        lines,
        prepare_lookup_table(_find_duplicate_candidates(lines)),
        ["upload_id"],
        "left_semi",
    )
    upload_digests = materialize(
        uploads.join(compute_content_digests(candidate_lines), "upload_id")
    )
    originals = upload_digests.groupBy("digest").agg(
        F.min(
            struct(*VERSION_COLUMNS, struct(*OBJECT_KEY_COLUMNS).alias("object"))
        ).alias("first")
    )
    return (
        lookup_join(upload_digests, originals, ["digest"])
        .filter(col("upload_id") != col("first.upload_id"))
        .select(
            "upload_id",
            col("first.upload_id").alias("original_upload_id"),
            (struct(*OBJECT_KEY_COLUMNS) == col("first.object")).alias("same_object"),
            "lines",
        )
    )
