"""Shared DuckDB SQL fragments that reimplement the library's rules for the reference queries that verify its results.

They favor readability over scalability and deliberately use different techniques from the Spark code:
windows over entire groups, self-joins and string-based decimal conversion.
"""

from depotlake.schema import HEADER_ALIASES, SALES_COLUMNS, SEPARATORS

SALES_SELECT_LIST = """order_id, customer_id, customer_type, product, category, unit_price, quantity, discount,
    totalprice, region, order_date, year, month"""

IS_DATED = "(year IS NOT NULL AND month IS NOT NULL)"

FOLDER = f"CASE WHEN {IS_DATED} THEN year END AS year, CASE WHEN {IS_DATED} THEN month END AS month"

TOTAL_UNITS = "coalesce(sum(quantity), 0)::BIGINT"


def to_double_sql(decimal: str) -> str:
    """Return SQL that converts a decimal to the nearest double."""
    return f"({decimal})::VARCHAR::DOUBLE"


def to_money_sql(amount: str) -> str:
    """Return SQL that casts an amount to a decimal rounded to two places, or null if it is NaN or out of range."""
    decimal_expr = f"try_cast(({amount})::VARCHAR AS DECIMAL(38, 22))"
    return f"CASE WHEN abs({amount}) < 1e12 THEN round({decimal_expr}, 2) END"


def round_sql(number: str, scale: int) -> str:
    """Return SQL that rounds a double's shortest decimal form half away from zero. NaN and huge values pass through."""
    rounded_expr = to_double_sql(
        f"round(try_cast(({number})::VARCHAR AS DECIMAL(38, 22)), {scale})"
    )
    return f"coalesce({rounded_expr}, {number})"


EXACT_REVENUE = f"coalesce(sum({to_money_sql('totalprice')}), 0)"
REVENUE = to_double_sql(EXACT_REVENUE)


def parse_amount_sql(text: str) -> str:
    return f"try_cast(replace({text}, ',', '') AS DOUBLE)"


def parse_quantity_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN
        try_cast(regexp_extract({text}, '[+-]') || '0' || regexp_extract({text}, '^[ +-]*(\d*)', 1) AS INT) END"""


def parse_integer_sql(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast({text} AS INT) END"


def parse_date_format_sql(text: str, pattern: str, date_format: str) -> str:
    """Return SQL that parses a date with a ``strptime`` format, or null if it is invalid or does not match ``pattern``."""
    parsed = f"try_strptime({text}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def order_date(text: str) -> str:
    date_formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d\d/\d\d/\d{4}": "%d/%m/%Y",
        r"\d\d-\d\d-\d{4}": "%d-%m-%Y",
    }
    return f"coalesce({', '.join(parse_date_format_sql(text, pattern, date_format) for pattern, date_format in date_formats.items())})"


_DISCOUNT = "try_cast(discount AS DOUBLE)"
_TYPED_COLUMNS = f"""{parse_amount_sql("unit_price")} AS unit_price, {parse_quantity_sql("quantity")} AS quantity,
    {round_sql(f"IF({_DISCOUNT} > 1, {_DISCOUNT} / 100, {_DISCOUNT})", 4)} AS discount,
    {parse_amount_sql("total_price")} AS total_price, {order_date("order_date")} AS order_date"""

IMPUTED_TOTAL = "coalesce(total_price, unit_price * quantity * (1 - discount))"


def build_cleaned_cte(raw_table: str) -> str:
    """Build the ``cleaned`` CTE, which parses a table of raw order lines into the sales columns."""
    return f"""
        typed AS (SELECT * REPLACE ({_TYPED_COLUMNS}), r.order_date AS raw_order_date FROM {raw_table} r),
        cleaned AS (
            SELECT *, {round_sql(IMPUTED_TOTAL, 2)} AS totalprice,
                   year(order_date)::INT AS year, month(order_date)::INT AS month
            FROM typed)"""


CLEANED_CTE = build_cleaned_cte("raw_order_lines")

_SLASH_DATE_PATTERN = r"\d\d?/\d\d?/\d{4}"

_RECOVERY_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d\d?\.\d\d?\.\d{4}", "%d.%m.%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (_SLASH_DATE_PATTERN, "%d/%m/%Y"),
    (_SLASH_DATE_PATTERN, "%m/%d/%Y"),
)


def extract_date_text_sql(text: str) -> str:
    return f"split_part(replace(trim({text}, ' '), 'T', ' '), ' ', 1)"


def candidate_dates_sql(text: str) -> str:
    return f"list_distinct([{', '.join(parse_date_format_sql(text, *format_spec) for format_spec in _RECOVERY_FORMATS)}])"


def _slash_date_candidates_sql(text: str) -> str:
    return f"""{parse_date_format_sql(text, _SLASH_DATE_PATTERN, "%m/%d/%Y")} AS month_day,
        {parse_date_format_sql(text, _SLASH_DATE_PATTERN, "%d/%m/%Y")} AS day_month"""


def _has_decimal_separator_sql(decimal_separator: str, text: str) -> str:
    thousands_separator = ",.".replace(decimal_separator, "")
    return rf"coalesce(regexp_full_match({text}, ' *[+-]?[\d{thousands_separator}]*[{decimal_separator}]\d\d? *'), false)"


def normalize_decimal_sql(text: str) -> str:
    """Return SQL that normalizes a numeric string from the ``habits`` CTE to use a decimal point."""
    return f"IF(decimal_comma AND {_has_decimal_separator_sql(',', text)}, replace(replace({text}, '.', ''), ',', '.'), {text})"


NORMALIZED_DECIMAL_COLUMNS = ", ".join(
    f"{normalize_decimal_sql(name)} AS {name}"
    for name in ("unit_price", "discount", "total_price")
)

_DECIMAL_SEPARATOR_COUNTS = f"""
    {_has_decimal_separator_sql(",", "unit_price")}::INT + {_has_decimal_separator_sql(",", "total_price")}::INT AS commas,
    {_has_decimal_separator_sql(".", "unit_price")}::INT + {_has_decimal_separator_sql(".", "total_price")}::INT AS points"""

# ``habits``: raw order lines with their delivery's inferred date and number formats, and the corrected date.
DELIVERY_FORMATS_CTE = f"""
    evidence AS (
        SELECT *, {order_date("order_date")} AS default_date, {_slash_date_candidates_sql("order_date")}, {_DECIMAL_SEPARATOR_COUNTS}
        FROM raw_order_lines),
    votes AS (
        SELECT delivery_id, sum(commas) > sum(points) AS decimal_comma,
               count(month_day) FILTER (day_month IS NULL) > count(day_month) FILTER (month_day IS NULL) AS month_first
        FROM evidence GROUP BY delivery_id),
    habits AS (
        SELECT *, IF(month_first AND regexp_full_match(order_date, '{_SLASH_DATE_PATTERN}'), month_day, default_date) AS meant
        FROM evidence JOIN votes USING (delivery_id))"""


def _build_csv_lines_cte(separator: str) -> str:
    """Build the ``csv_lines`` CTE, which splits each upload's header and records into fields."""
    return rf"""
        unmarked AS (
            SELECT upload_id, line_no,
                   IF(line_no = min(line_no) OVER (PARTITION BY upload_id) AND starts_with(line_text, chr(65279)),
                      line_text[2:], line_text) AS line_text
            FROM upload_lines),
        split_lines AS (
            SELECT *, list_transform(
                regexp_extract_all(line_text || '{separator}', '("(?:[^"\\]|\\.)*"|[^{separator}]*)[{separator}]', 1),
                lambda f: replace(IF(regexp_full_match(f, '"(?:[^"\\]|\\.)*"'), f[2:-2], f), '\"', '"')) AS fields
            FROM unmarked WHERE trim(line_text, ' ') <> ''),
        csv_lines AS (
            SELECT *, row_number() OVER file = 1 AS is_header, first(len(fields)) OVER file AS width,
                   first(line_text) OVER file AS header_text
            FROM split_lines WINDOW file AS (PARTITION BY upload_id ORDER BY line_no))"""


CSV_LINES_CTE = _build_csv_lines_cte(",")

# ``headers``: one row per file with its normalized column names. ``header_fields``: one row per header field.
_HEADER_RESOLUTION_CTE = r"""
    named AS (
        SELECT upload_id, fields, list_transform(fields, lambda f:
            replace(lower(regexp_replace(f, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')) AS names
        FROM csv_lines WHERE is_header),
    headers AS (
        SELECT *, list_filter(names, lambda n: n <> '') AS given, list_unique(given) < len(given) AS rejected
        FROM named),
    header_fields AS (
        SELECT upload_id, i::INT AS field_no, fields[i] AS raw_name, names[i] AS normal_name,
               CASE WHEN rejected THEN NULL
                    WHEN names[i] IN ('order_id', 'customer_id', 'customer_type', 'product', 'category',
                        'unit_price', 'quantity', 'discount', 'totalprice', 'region', 'order_date') THEN names[i]
                    WHEN names[i] = 'total_price' AND NOT list_contains(names, 'totalprice') THEN 'totalprice'
                    WHEN names[i] = 'unitprice' AND NOT list_contains(names, 'unit_price') THEN 'unit_price'
                    WHEN names[i] IN ('year', 'month') AND NOT list_contains(names, 'order_date') THEN names[i]
               END AS target, rejected
        FROM (SELECT *, unnest(range(1, len(names) + 1)) AS i FROM headers))"""

HEADERS_CTE = f"{CSV_LINES_CTE}, {_HEADER_RESOLUTION_CTE}"


def _field_value_sql(target_col: str) -> str:
    return f"nullif(fields[list_position(targets, '{target_col}')], '')"


_FIELD_SELECT_LIST = ", ".join(
    f"{_field_value_sql(name)} AS {name}"
    for name in SALES_SELECT_LIST.replace(",", " ").split()
    if name != "totalprice"
)

# ``file_text``: each accepted upload's records mapped to the sales columns, as unparsed strings.
_FILE_TEXT_CTE = f"""
    layouts AS (
        SELECT upload_id, list(target ORDER BY field_no) AS targets FROM header_fields
        WHERE NOT rejected GROUP BY upload_id),
    file_text AS (
        SELECT upload_id, targets, {_FIELD_SELECT_LIST}, {_field_value_sql("totalprice")} AS total_price
        FROM csv_lines JOIN layouts USING (upload_id) WHERE NOT is_header)"""


def _build_loaded_cte(source_table: str) -> str:
    """Build the ``loaded`` CTE, which parses each upload's rows from a table with the ``file_text`` columns."""
    return f"""
        file_values AS (SELECT * REPLACE ({_TYPED_COLUMNS}) FROM {source_table}),
        loaded AS (
            SELECT * REPLACE (coalesce(year(order_date), {parse_integer_sql("year")})::INT AS year,
                              coalesce(month(order_date), {parse_integer_sql("month")})::INT AS month),
                   IF(list_has_all(targets, ['unit_price', 'quantity', 'discount', 'totalprice']),
                      {round_sql(IMPUTED_TOTAL, 2)}, total_price) AS totalprice
            FROM file_values)"""


def _build_csv_parsing_cte(separator: str) -> str:
    return (
        f"{_build_csv_lines_cte(separator)}, {_HEADER_RESOLUTION_CTE}, {_FILE_TEXT_CTE}"
    )


LOADED_CTE = f"{_build_csv_parsing_cte(',')}, {_build_loaded_cte('file_text')}"
LOADED_SEMICOLON_CTE = (
    f"{_build_csv_parsing_cte(';')}, {_build_loaded_cte('file_text')}"
)

# ``totals``: row counts and revenue for each upload in ``loaded``.
UPLOAD_TOTALS_CTE = f"""
    totals AS (
        SELECT upload_id, count(*) FILTER ({IS_DATED}) AS dated, count(*) FILTER (NOT {IS_DATED}) AS undated,
               {REVENUE} AS revenue
        FROM loaded GROUP BY upload_id)"""

# Number of recognized sales column names, including aliases, in a row of ``headers``.
KNOWN_HEADER_COUNT = f"len(list_intersect(names, {[*SALES_COLUMNS, *HEADER_ALIASES]}))"


def _union_over_separators(columns: str, table: str) -> str:
    return " UNION ALL ".join(
        f"(WITH {_build_csv_parsing_cte(separator)} SELECT '{separator}' AS separator, {priority} AS place, {columns} FROM {table})"
        for priority, separator in enumerate(SEPARATORS)
    )


# ``dialects``: each upload's detected CSV dialect. ``written``: its records, split on the detected separator.
DIALECTS_CTE = f"""
    separators AS (
        SELECT upload_id, first(separator ORDER BY known DESC, place) AS separator
        FROM ({_union_over_separators(f"upload_id, {KNOWN_HEADER_COUNT} AS known", "headers")}) GROUP BY upload_id),
    written AS (
        SELECT *, {extract_date_text_sql("order_date")} AS day_text, {candidate_dates_sql("day_text")} AS dates,
               {_slash_date_candidates_sql("day_text")}, {_DECIMAL_SEPARATOR_COUNTS}
        FROM ({_union_over_separators("*", "file_text")}) JOIN separators USING (upload_id, separator)),
    dialects AS (
        SELECT upload_id, separator, count(*) AS records,
               CASE sign(count(month_day) FILTER (day_month IS NULL) - count(day_month) FILTER (month_day IS NULL))
                    WHEN 1 THEN 'month_first' WHEN -1 THEN 'day_first' END AS date_order,
               sum(commas) > sum(points) AS decimal_comma
        FROM written GROUP BY upload_id, separator)"""

LOADED_BY_DIALECT_CTE = f"""{DIALECTS_CTE},
    standard_text AS (
        SELECT * REPLACE ({NORMALIZED_DECIMAL_COLUMNS},
            CASE WHEN len(dates) = 1 THEN dates[1]::VARCHAR WHEN len(dates) = 0 OR date_order IS NULL THEN order_date
                 ELSE IF(date_order = 'month_first', month_day, day_month)::VARCHAR END AS order_date)
        FROM written JOIN dialects USING (upload_id)),
    {_build_loaded_cte("standard_text")}"""

# ``files``: uploads with their object URI, excluding directory markers.
FILES_CTE = """
    files AS (
        SELECT *, 's3://' || bucket_name || '/' || object_key AS object_uri FROM uploads
        WHERE NOT ends_with(object_key, '/'))"""

# Patterns for percent-encoded UTF-8: well-formed byte sequences and their truncated prefixes.
_UTF8_CONTINUATION = "%[89ab][0-9a-f]"
_UTF8_THREE_BYTE_PREFIX = (
    f"(?:%e0%[ab][0-9a-f]|%ed%[89][0-9a-f]|%e[1-9abcef]{_UTF8_CONTINUATION})"
)
_UTF8_FOUR_BYTE_PREFIX = (
    f"(?:%f0%[9ab][0-9a-f]|%f4%8[0-9a-f]|%f[123]{_UTF8_CONTINUATION})"
)
_UTF8_VALID_SEQUENCE = f"%[0-7][0-9a-f]|%(?:c[2-9a-f]|d[0-9a-f]){_UTF8_CONTINUATION}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION})?|{_UTF8_THREE_BYTE_PREFIX}|%[0-9a-f][0-9a-f]"
_DECODED_KEY = f"""IF(encoded_key = '', '', array_to_string(list_transform(
    regexp_extract_all(replace(encoded_key, '+', ' '), '(?is){_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}|.'),
    lambda t: CASE WHEN len(t) = 1 THEN t
                   WHEN regexp_full_match(t, '(?i){_UTF8_VALID_SEQUENCE}') THEN url_decode(t) ELSE chr(65533) END), ''))"""


def _json_field_sql(name: str) -> str:
    field_expr = f"record -> '{name}'"
    return f"""CASE WHEN ({field_expr})::VARCHAR NOT IN ('null', '{{}}', '[]', '""') THEN {field_expr} END"""


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN body ->> '{path}' END"


# ``announced``: one row per raw notification record. ``classified``: the same records with their status.
CLASSIFIED_CTE = f"""
    lists AS (
        SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.Records[*]') AS list
        FROM upload_notifications),
    bodies AS (
        SELECT *, coalesce({_json_field_sql("s3")}, {_json_field_sql("S3")}) AS body
        FROM (SELECT message_id, received_at, unnest(list) AS record,
                     generate_subscripts(list, 1)::INT AS record_no FROM lists)),
    announced AS (
        SELECT *, {_DECODED_KEY} AS decoded_key
        FROM (SELECT *, {_json_string_sql("$.bucket.name")} AS bucket, {_json_string_sql("$.object.key")} AS encoded_key,
                     {_json_string_sql("$.object.sequencer")} AS sequencer FROM bodies)),
    classified AS (
        SELECT message_id, received_at, record_no, record, body, sequencer,
               's3://' || bucket || '/' || decoded_key AS object_uri,
               CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'error'
                    WHEN body IS NULL THEN 'skipped'
                    WHEN object_uri IS NULL THEN 'error'
                    WHEN ends_with(decoded_key, '/') THEN 'ignored' ELSE 'started' END AS status,
               IF(object_uri IS NULL, NULL, bucket) AS bucket_name,
               IF(object_uri IS NULL, NULL, decoded_key) AS object_key
        FROM announced)"""

# ``decisions``: one row per wait, with the first reading at which the size stabilized or the wait timed out, if any.
WAIT_DECISIONS_CTE = """
    checks AS (
        SELECT *, row_number() OVER wait AS position,
               coalesce(size_bytes > 0 AND size_bytes = lag(size_bytes IGNORE NULLS) OVER wait, false) AS settles,
               observed_at > first(observed_at) OVER wait + INTERVAL 30 SECONDS AS late
        FROM (SELECT DISTINCT * FROM size_readings)
        WINDOW wait AS (PARTITION BY wait_id, object_uri ORDER BY observed_at, reading_id)),
    decisions AS (
        SELECT wait_id, object_uri, count(*) AS all_readings,
               first(checks ORDER BY position) FILTER (settles OR late) AS deciding
        FROM checks GROUP BY wait_id, object_uri)"""
