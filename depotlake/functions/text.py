"""CSV field parsing and header name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    split,
    substr,
    try_element_at,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a comma followed by a fully quoted field (group 1) or an unquoted field (group 2).
# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_CSV_FIELD_PATTERN = r'(?s),(?:"((?:[^"\\]++|\\.)*+)"(?=,|\z)|([^,]*+))'

# Matches the same whitespace as ``str.strip``. The lookbehind avoids rescanning interior runs of whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)^{0}++|(?<!{0}){0}++\z".format(r"[\s\x1c-\x1f]")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (ltrim(text) == "")


def split_fields(line: Column, separator: Column | str = ",") -> Column:
    """Split a CSV line into a variable-length array of fields, removing enclosing quotes.

    The separator must be a single non-alphanumeric character and may vary by row. Inside quotes,
    separators are literal and a backslash escapes a quote. Lines never contain a line feed, so it is safe
    to use as an intermediate delimiter. Lines without quotes skip the field regex and are split directly.
    """
    separator = lit(separator)
    sep_regex = concat(lit("\\"), separator)
    delimited = regexp_replace(
        concat(separator, line),
        replace(lit(_CSV_FIELD_PATTERN), lit(","), sep_regex),
        "\n$1$2",
    )
    unescaped = replace(substr(delimited, lit(2)), lit('\\"'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(
        split(line, sep_regex)
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of bounds."""
    return nullif(try_element_at(fields, position), lit(""))


def normal_name(name: Column) -> Column:
    """Normalize a header name: trim whitespace, convert to lowercase and replace each space with an underscore."""
    stripped = regexp_replace(name, _OUTER_WHITESPACE_PATTERN, "")
    return replace(lower(stripped), lit(" "), lit("_"))
