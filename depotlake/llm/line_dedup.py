"""Removes later occurrences of repeated runs of lines, using only DataFrame operations.

Every line that occurs more than once gets an id. A unique line cannot be part of a repeated run, so it
only separates sequences of ids. In the suffix array of those sequences, all occurrences of a run of n lines
form one interval whose longest common prefixes (LCP) are at least n. The first occurrence in each interval is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from depotlake.llm.documents import document_key, key_by_document, store
from depotlake.llm.suffix_array import build_suffix_array
from depotlake.operators.joins import broadcast_if_small, lookup_join
from depotlake.operators.ordered import with_ordered_window_columns


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return ``document``, ``position``, ``chars`` and the id ``symbol`` for each line that occurs more than once."""
    lines = docs.select(document_key(), "text").select(
        "document", posexplode(split("text", "\n")).alias("position", "line")
    )
    # Use two hashes, because 64 bits alone would collide among billions of lines.
    key_columns = {
        "low": xxhash64("line"),
        "high": xxhash64(lit(1), "line"),
        "chars": length("line") + 1,
    }
    lines = store(lines.withColumns(key_columns).drop("line").distinct())
    duplicates = lines.groupBy(*key_columns).count().filter(col("count") > 1)
    line_ids = store(
        duplicates.select(*key_columns, monotonically_increasing_id().alias("symbol"))
    )
    return lookup_join(lines, line_ids, list(key_columns)).select(
        "document", "position", "chars", "symbol"
    )


def _build_line_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Group adjacent lines into sequences. ``payload`` is the range of candidate run lengths starting at each line.

    A run is a candidate if it reaches ``min_chars`` but would fall short without its first or without its last line.
    There are at most two candidates per line, and every longer run is exactly the union of the candidates inside it.
    Checking every run instead would be quadratic for a text that repeats a single line.
    """
    document_window = Window.partitionBy("document").orderBy("position")
    lines = lines.withColumns(
        {
            "stretch": col("position") - row_number().over(document_window),
            "offset": F.sum("chars").over(document_window) - col("chars"),
        }
    )
    sequence_window = Window.partitionBy("document", "stretch")
    offset_window = sequence_window.orderBy("offset")
    too_short = (
        F.max(col("offset") + col("chars")).over(sequence_window) - col("offset")
        < min_chars
    )
    # If the rest of a sequence is too short, a run would need at least one more line than remains.
    min_lines = count("*").over(offset_window.rangeBetween(0, min_chars - 1)).cast(
        "int"
    ) + too_short.cast("int")
    lines = lines.withColumns({"too_short": too_short, "needed": min_lines})
    max_lines = greatest("needed", lead("needed").over(offset_window))
    payload = when(
        ~col("too_short"), struct(col("needed").alias("least"), max_lines.alias("most"))
    ).alias("payload")
    return lines.select(
        struct("document", "stretch").alias("sequence"), "position", "symbol", payload
    )


def _find_later_occurrences(suffixes: DataFrame) -> DataFrame:
    """Return ``document``, ``position`` and ``length`` for all candidate runs but the earliest in each LCP interval."""
    runs = suffixes.select(
        struct("sequence.document", "position").alias("place"),
        "slot",
        "lcp",
        explode(sequence("payload.least", "payload.most")).alias("length"),
    )
    runs = runs.withColumn("opens", (col("lcp") < col("length")).cast("int"))
    runs = with_ordered_window_columns(
        runs, [], ["length", "slot"], running={"interval": "opens"}
    )
    runs = store(runs.select("interval", "place", "length"))
    first_occurrences = runs.groupBy("interval").agg(F.min("place").alias("earliest"))
    return (
        lookup_join(runs, first_occurrences, ["interval"])
        .filter(col("place") != col("earliest"))
        .select("place.*", "length")
    )


def find_repeated_runs(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Return the maximal runs that ``delete_repeated_runs`` deletes: ``document``, ``first_line`` and ``last_line``."""
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    duplicates = _find_later_occurrences(
        build_suffix_array(
            _build_line_sequences(_find_duplicate_lines(docs), min_chars)
        )
    )
    end = col("position") + col("length")
    document_window = Window.partitionBy("document").orderBy("position", "length")
    max_previous_end = F.max(end).over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    duplicates = duplicates.withColumn("after_gap", col("position") > max_previous_end)
    duplicates = duplicates.withColumn(
        "run", count_if("after_gap").over(document_window)
    )
    run_bounds = F.min("position").alias("first_line"), (F.max(end) - 1).alias(
        "last_line"
    )
    return duplicates.groupBy("document", "run").agg(*run_bounds).drop("run")


def _build_deletion_mask(runs: Column) -> Column:
    """Build a boolean array marking the lines inside a run, up to the end of the last run."""

    def build_segment(run: Column, previous_end: Column) -> Column:
        gap_length = run["first_line"] - previous_end - 1
        run_length = run["last_line"] - run["first_line"] + 1
        return concat(
            array_repeat(lit(False), gap_length), array_repeat(lit(True), run_length)
        )

    return flatten(
        array_compact(
            zip_with(runs, array_prepend(runs["last_line"], -1), build_segment)
        )
    )


def delete_repeated_runs(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Delete every run of whole lines that has at least ``min_chars`` characters and an occurrence starting earlier.

    Lines are split on ``\\n`` and compared exactly. Each counts as its length plus one, including blank lines.
    Occurrences are ordered by document id (nulls first), then by a hash of the text to break ties, then by line
    position. The first occurrence of every line is therefore kept, as are short coincidental repeats.

    Returns every input row with the deduplicated ``text``, ``deleted_lines`` and ``deleted_runs`` (zero-based line
    numbers), which replace existing columns of those names, matched case-insensitively. A null text stays null, and
    a fully duplicated text becomes empty. Rows with the same id and text count as one document and get the same
    result. Texts and runs may have any length. Empty input produces empty output.
    """
    sorted_runs = array_sort(collect_list(struct("first_line", "last_line"))).alias(
        "runs"
    )
    deletions = store(
        find_repeated_runs(docs, min_chars).groupBy("document").agg(sorted_runs)
    )
    docs_with_runs = key_by_document(docs).join(
        broadcast_if_small(deletions), "document", "left"
    )
    deletion_mask = _build_deletion_mask(col("runs"))
    retained_lines = zip_with(
        split("row.text", "\n"),
        deletion_mask,
        lambda line, is_deleted: when(~is_deleted.eqNullSafe(True), line),
    )
    result_columns = {
        "text": when(isnull("runs"), col("row.text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "deleted_lines": zeroifnull(array_size(array_remove(deletion_mask, False))),
        "deleted_runs": coalesce("runs", array()),
    }
    input_columns = {
        name.lower() if name.lower() in result_columns else name: col("row")[name]
        for name in docs.columns
    }
    return docs_with_runs.select(
        *[
            column.alias(name)
            for name, column in (input_columns | result_columns).items()
        ]
    )
