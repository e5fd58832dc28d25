"""Build a generalized suffix array with longest common prefix (LCP) lengths using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, "Suffix Arrays", 1993). Level k ranks each suffix
by its first 2^k symbols, using the ranks of the two halves at level k - 1. A sequence is excluded from further
iterations once a level covers its full length, so later levels only process the long sequences.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    count,
    element_at,
    expr,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from depotlake.llm.documents import store
from depotlake.operators.joins import lookup_join
from depotlake.operators.ordered import with_ordered_window_columns
from depotlake.sources.workspace import temp_directory

# Rank for positions past the end of a sequence. It sorts before every symbol.
_END_SENTINEL = -1


def _double_prefix_ranks(level: DataFrame, width: int) -> DataFrame:
    """Rank each suffix by its first ``2 * width`` symbols and append the result to ``ranks``.

    Only distinct rank pairs are sorted, so even a very common prefix contributes just one row to the sort.
    The new ranks are ordered but not consecutive, which avoids counting rows across partitions.
    """
    rank = element_at("ranks", -1)
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    half_ranks = level.withColumns(
        {"head": rank, "tail": lead(rank, width, _END_SENTINEL).over(sequence_window)}
    )
    pairs = half_ranks.select("head", "tail").distinct().orderBy("head", "tail")
    ranked = lookup_join(
        half_ranks,
        pairs.withColumn("rank", monotonically_increasing_id()),
        ["head", "tail"],
    )
    return ranked.withColumn("ranks", array_append("ranks", col("rank"))).drop(
        "head", "tail", "rank"
    )


def _extend_matches(pairs: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Extend ``lcp`` by each power of two, largest first, for which both suffixes continue to match."""
    for exponent, level in reversed(list(enumerate(levels))):
        for side in ("suffix", "before"):
            ranks = level.select(
                col("sequence").alias("within"),
                col("position").alias("at"),
                element_at("ranks", -1).alias(f"{side}_rank"),
            )
            join_keys = {
                "within": col(f"{side}.sequence"),
                "at": col(f"{side}.position") + col("lcp"),
            }
            pairs = (
                pairs.withColumns(join_keys)
                .join(ranks, list(join_keys), "left")
                .drop(*join_keys)
            )
        step = when(col("suffix_rank") == col("before_rank"), 2**exponent).otherwise(0)
        pairs = pairs.withColumn("lcp", least(col("lcp") + step, "shorter")).drop(
            "suffix_rank", "before_rank"
        )
    return pairs


def _with_lcp(adjacent_suffixes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Add ``lcp``. For most adjacent suffixes, the number of levels with equal ranks is enough to determine it."""
    same_rank = zip_with(
        "suffix.ranks", "before.ranks", lambda left, right: left == right
    )
    matching_levels = zeroifnull(
        array_size(F.filter(same_rank, lambda is_equal: is_equal))
    )
    pairs = adjacent_suffixes.withColumns(
        {
            "shared": matching_levels,
            "shorter": least("suffix.remaining", "before.remaining"),
        }
    )
    lower_bound = when(
        col("shared") > 0, least(expr("shiftleft(1, shared - 1)"), "shorter")
    ).otherwise(0)
    pairs = pairs.withColumn("lcp", lower_bound)
    may_be_longer = (col("shared") > 1) & (col("lcp") < col("shorter"))
    return pairs.filter(~may_be_longer).unionByName(
        _extend_matches(pairs.filter(may_be_longer), levels[:-2])
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a suffix array from sequences given as one row per symbol.

    ``sequence`` may be of any orderable type, ``position`` must be consecutive, and ``symbol`` must be a
    non-negative long. Each row is returned with its ``payload``, plus ``slot``, the 1-based sort position of the
    suffix starting there, and ``lcp``, the length of its longest common prefix with the preceding suffix.
    """
    sequence_window = Window.partitionBy("sequence")
    first_level = symbols.select(
        "sequence",
        "position",
        "payload",
        array("symbol").alias("ranks"),
        count("*").over(sequence_window).alias("length"),
        (F.max("position").over(sequence_window) - col("position") + 1).alias(
            "remaining"
        ),
    )
    with temp_directory(symbols.sparkSession) as temp_dir:
        levels = [store(first_level, temp_dir)]
        finished = []
        max_length = levels[0].agg(F.max("length")).first()[0] or 1
        for exponent in range((max_length - 1).bit_length()):
            is_covered = col("length") <= 2**exponent
            finished.append(levels[-1].filter(is_covered))
            levels.append(
                store(
                    _double_prefix_ranks(levels[-1].filter(~is_covered), 2**exponent),
                    temp_dir,
                )
            )

        # Rank arrays compare lexicographically, so a suffix that finished early sorts before those it is a prefix of.
        suffixes = reduce(DataFrame.unionByName, finished, levels[-1]).select(
            struct("ranks", "sequence", "position", "remaining").alias("suffix"),
            "payload",
            lit(1).alias("one"),
        )
        adjacent_suffixes = with_ordered_window_columns(
            suffixes,
            [],
            ["suffix"],
            running={"slot": "one"},
            previous={"before": "suffix"},
        )
        lcp_df = _with_lcp(store(adjacent_suffixes, temp_dir), levels)
        return store(
            lcp_df.select(
                "suffix.sequence", "suffix.position", "payload", "slot", "lcp"
            )
        )
