"""Column expressions for object keys and URIs in the landing store."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substring_index,
    try_url_decode,
)

# URI scheme prefix of the object store.
STORE_SCHEME = "s3://"


def decode_key(encoded: Column) -> Column:
    """URL-decode a form-encoded key once. An unescaped ``%`` is preserved, and invalid UTF-8 becomes U+FFFD."""
    escaped = regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM emits one replacement character for an encoded surrogate, whereas Unicode recommends one per byte.
    return try_url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def object_uri(bucket_name: Column, object_key: Column) -> Column:
    """Build an object URI from a bucket name and an unencoded key."""
    return concat(lit(STORE_SCHEME), bucket_name, lit("/"), object_key)


def is_folder(object_key: Column) -> Column:
    """Check whether a key is a directory marker, which has no data to load."""
    return object_key.endswith("/")


def extract_sender(object_key: Column) -> Column:
    """Extract the sender (uploader) from the first path segment of an object key."""
    return substring_index(object_key, "/", 1)
