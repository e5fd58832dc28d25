"""Parse the object store's JSON upload notifications and decide which records trigger a load.

Payloads are parsed one level at a time, with every value kept as text, so a malformed record does not affect
the others. As text, the string "7" would look like the number 7, so all strings are first prefixed with a marker.
For duplicate keys, the last value is used. All steps are independent of session settings and also work on streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    sha2,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from depotlake.functions.objects import decode_key, is_folder, object_uri
from depotlake.functions.text import is_blank

# Event metadata other than the object's location. These fields do not affect the record's status.
EVENT_DETAIL_FIELDS = ("sequencer", "event_name", "size_bytes")

_STRING_MARKER = "_"
# Captures a JSON string after its opening quote. The optional closing quote keeps matching linear on truncated input.
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _extract_json_fields(value: Column, *names: str) -> Column:
    """Return the named fields of a JSON object as a struct, or null for any other value."""
    marked_schema = ", ".join(f"{_STRING_MARKER}{name} string" for name in names)
    output_schema = ", ".join(f"{name}: string" for name in names)
    return when(
        value.startswith("{"),
        from_json(value, marked_schema).cast(f"struct<{output_schema}>"),
    )


def _elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return from_json(value, "array<string>", _STRICT_JSON_OPTIONS)


def _extract_json_string(value: Column) -> Column:
    """Return the content of a JSON string without its marker, or null for any other value."""
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def _parse_json_payload(payload: Column) -> Column:
    """Parse the payload into a one-element array. The result is empty or null unless it is exactly one JSON value.

    The parser ignores trailing content, so the payload is wrapped in an array with its own hash as a sentinel.
    A payload cannot contain its own hash, so the sentinel is the second element only if there is exactly one value.
    """
    sentinel = sha2(payload, 256)
    marked_payload = regexp_replace(
        payload, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    parsed = array(
        _elements(concat(lit("["), marked_payload, lit(',"'), sentinel, lit('"]')))
    )
    return transform(
        F.filter(parsed, lambda pair: get(pair, 1) == sentinel), lambda pair: pair[0]
    )


def _extract_records(payload: Column) -> Column:
    """Return the payload's top-level ``Records`` array, or null if there is none."""
    return get(
        transform(
            _parse_json_payload(payload),
            lambda value: _elements(_extract_json_fields(value, "Records")["Records"]),
        ),
        0,
    )


def _parse_record(record: Column) -> Column:
    # Spark resolves field names case-insensitively by default, so extract "s3" and "S3" separately.
    bodies = array(*[_extract_json_fields(record, name)[name] for name in ("s3", "S3")])
    non_empty_bodies = F.filter(
        bodies, lambda body: ~body.rlike(rf"^({_STRING_MARKER}|[\[{{]\s*[\]}}])\z")
    )
    return struct(
        coalesce(record.startswith("{"), lit(False)).alias("is_object"),
        _extract_json_fields(record, "eventName")["eventName"].alias("event_name"),
        get(non_empty_bodies, 0).alias("body"),
    )


def _parse_record_body(record: Column) -> Column:
    return record.withField(
        "parts", _extract_json_fields(record["body"], "bucket", "object")
    )


def _parse_bucket_and_object(record: Column) -> Column:
    with_bucket = record.withField(
        "bucket", _extract_json_fields(record["parts"]["bucket"], "name")
    )
    return with_bucket.withField(
        "object",
        _extract_json_fields(record["parts"]["object"], "key", "sequencer", "size"),
    )


def _extract_record_fields(record: Column) -> Column:
    bucket_name = _extract_json_string(record["bucket"]["name"])
    key = _extract_json_string(record["object"]["key"])
    size = record["object"]["size"]
    error_code = (
        when(~record["is_object"], "not_object")
        .when(record["body"].isNull(), "no_body")
        .when(bucket_name.isNull(), "no_bucket")
        .when(key.isNull(), "no_key")
    )
    return struct(
        error_code.alias("fault"),
        bucket_name.alias("bucket_name"),
        key.alias("encoded_key"),
        _extract_json_string(record["object"]["sequencer"]).alias("sequencer"),
        _extract_json_string(record["event_name"]).alias("event_name"),
        coalesce(_extract_json_string(size), size)
        .try_cast("bigint")
        .alias("size_bytes"),
    )


def _decode_record_key(record: Column) -> Column:
    return record.withField("object_key", decode_key(record["encoded_key"]))


def _classify_record(record: Column) -> Column:
    bucket_name = record["bucket_name"]
    key = record["object_key"]
    has_location = bucket_name.isNotNull() & key.isNotNull()
    status = (
        when(record["fault"] == "no_body", "skipped")
        .when(~has_location, "error")
        .when(is_folder(key), "ignored")
        .otherwise("started")
    )
    return struct(
        status.alias("status"),
        when(has_location, bucket_name).alias("bucket_name"),
        when(has_location, key).alias("object_key"),
        object_uri(bucket_name, key).alias("object_uri"),
        *[record[name].alias(name) for name in ("fault", *EVENT_DETAIL_FIELDS)],
    )


def parse_notification_records(payload: Column) -> Column:
    """Parse a payload's records, in order, into ``fault, bucket_name, encoded_key`` and ``EVENT_DETAIL_FIELDS``.

    ``fault`` is the first matching error of ``not_object``, ``no_body``, ``no_bucket`` and ``no_key``, or null.
    """
    records = _extract_records(payload)
    for step in (
        _parse_record,
        _parse_record_body,
        _parse_bucket_and_object,
        _extract_record_fields,
    ):
        records = transform(records, step)
    return records


def classify_notification_records(payload: Column) -> Column:
    """Return records in order, as ``status, bucket_name, object_key, object_uri, fault`` and ``EVENT_DETAIL_FIELDS``.

    The status is ``skipped`` for a record without a body, ``error`` for one that is not a JSON object or lacks
    a bucket or key, ``ignored`` for a folder, and otherwise ``started``, regardless of event type or file extension.
    """
    return transform(
        transform(parse_notification_records(payload), _decode_record_key),
        _classify_record,
    )


def with_classified_records(messages: DataFrame) -> DataFrame:
    """Replace each message's ``payload`` with a ``records`` array from ``classify_notification_records``.

    Already classified messages are returned unchanged, so downstream steps can reuse one materialized result.
    """
    if "payload" not in messages.columns:
        return messages
    return messages.withColumn(
        "records", classify_notification_records(col("payload"))
    ).drop("payload")


def _explode_records(messages: DataFrame) -> DataFrame:
    passthrough_columns = [
        name for name in messages.columns if name not in ("payload", "records")
    ]
    exploded = messages.select(
        *passthrough_columns, posexplode_outer("records").alias("index", "record")
    )
    # With a non-outer explode, Spark would add a filter for empty arrays that parses every payload a second time.
    return exploded.dropna(subset="index").select(
        *passthrough_columns, (col("index") + 1).alias("record_no"), "record.*"
    )


def explode_notifications(messages: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per record, numbered from 1, using ``parse_notification_records``."""
    return _explode_records(
        messages.withColumn("records", parse_notification_records(col("payload")))
    )


def classify_notifications(messages: DataFrame) -> DataFrame:
    """Explode ``payload`` into one row per record, numbered from 1, using ``classify_notification_records``."""
    return _explode_records(with_classified_records(messages))


def get_started_records(messages: DataFrame) -> DataFrame:
    """Return the records that trigger a file load."""
    return (
        classify_notifications(messages)
        .filter(col("status") == "started")
        .drop("status")
    )


def get_invalid_notifications(messages: DataFrame) -> DataFrame:
    """Return one message row per invalid record, with its ``record_no`` and its error code as ``reason``.

    A message without records yields one row numbered 0, with reason ``no_payload``, ``not_json`` or ``no_records``.
    """
    payload = col("payload")
    records = messages.select(
        "*",
        posexplode_outer(parse_notification_records(payload)["fault"]).alias(
            "index", "fault"
        ),
    )
    reason = (
        when(isnotnull("index"), col("fault"))
        .when(is_blank(payload), "no_payload")
        .when(array_size(_parse_json_payload(payload)) == 1, "no_records")
        .otherwise("not_json")
    )
    return records.filter(isnull("index") | isnotnull("fault")).select(
        "message_id",
        zeroifnull(col("index") + 1).alias("record_no"),
        "received_at",
        reason.alias("reason"),
        payload,
    )


def summarize_notifications(messages: DataFrame) -> DataFrame:
    """Build each message's response: 400 without records, otherwise 200 with per-record statuses, even if all fail."""
    records = col("records")
    has_records = coalesce(array_size(records) > 0, lit(False))
    started_records = F.filter(records, lambda record: record["status"] == "started")
    return with_classified_records(messages).select(
        "message_id",
        when(has_records, 200).otherwise(400).alias("status_code"),
        when(~has_records, "no records").alias("message"),
        zeroifnull(array_size(records)).alias("records"),
        when(has_records, array_join(records["status"], ",")).alias("statuses"),
        when(has_records, array_join(started_records["object_uri"], "\n")).alias(
            "started_uris"
        ),
    )
