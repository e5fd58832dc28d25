"""Bitmaps of row positions, with one bit per stored row.

Rewriting files to drop rows needs no shuffle if every task knows which rows to drop. Their keys quickly become too
large to broadcast, whereas a bitmap takes about 1 MB per six million stored rows, however many are marked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from depotlake.operators import joins
from depotlake.session import temporary_default_settings
from depotlake.sources.workspace import materialize

# Each file's bitmap is split into blocks of this many 64-bit words. Blocks with no bits set are omitted.
WORDS_PER_BLOCK = 128

# Row positions compress so well in a shuffle that default-sized tasks would spill while sorting them.
_SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 * 2**20)
}

_FILE_KEY_COLUMNS = ["file", "file_bytes"]


def _block_index() -> Column:
    return expr(f"row_no div {64 * WORDS_PER_BLOCK}")


def _word_index() -> Column:
    return expr(f"int(row_no div 64 % {WORDS_PER_BLOCK})")


def _bit_mask() -> Column:
    return expr("shiftleft(1L, int(row_no % 64))")


def find_matching_positions(
    rows_with_positions: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the positions of rows matching a large set of ``keys``. Only ``on`` and two integers are shuffled."""
    files = (
        rows_with_positions.select(*_FILE_KEY_COLUMNS)
        .distinct()
        .withColumn("_file_no", monotonically_increasing_id())
    )
    files = joins.prepare_lookup_table(files)
    projected = rows_with_positions.join(files, _FILE_KEY_COLUMNS).select(
        *on, "_file_no", "row_no"
    )
    return (
        joins.lookup_join(projected, keys, on, "left_semi")
        .join(files, "_file_no")
        .select(*_FILE_KEY_COLUMNS, "row_no")
    )


class RowBitmap:
    """A bitmap of row ``positions``, as returned by ``PartitionedTable.locate``.

    ``blocks`` holds the bitmap blocks, each with its ``file`` and ``file_bytes``. If they are small enough to
    ``broadcast``, filtering rows by the bitmap needs no shuffle.
    """

    def __init__(self, positions: DataFrame):
        words = positions.groupBy(
            *_FILE_KEY_COLUMNS,
            _block_index().alias("_block"),
            _word_index().alias("word"),
        ).agg(bit_or(_bit_mask()).alias("bits"))
        sparse_blocks = words.groupBy(*_FILE_KEY_COLUMNS, "_block").agg(
            map_from_entries(collect_list(struct("word", "bits"))).alias("bits")
        )
        word_indices = sequence(lit(0), lit(WORDS_PER_BLOCK - 1))
        dense_words = transform(
            word_indices, lambda index: coalesce(try_element_at("bits", index), lit(0))
        )
        with temporary_default_settings(positions.sparkSession, _SMALL_TASK_SETTINGS):
            self.blocks = materialize(
                sparse_blocks.select(
                    *_FILE_KEY_COLUMNS, "_block", dense_words.alias("_words")
                )
            )
        estimated_bytes = self.blocks.agg(
            F.sum(octet_length("file") + 8 * (WORDS_PER_BLOCK + 16))
        ).first()[0]
        self.broadcast = (estimated_bytes or 0) <= joins.MAX_BROADCAST_BYTES

    def pick(self, rows_with_positions: DataFrame, marked: bool) -> DataFrame:
        """Return the rows whose bit is set if ``marked`` is true, otherwise those whose bit is unset."""
        blocks = self.blocks.drop("file_bytes").hint(
            "broadcast" if self.broadcast else "shuffle_hash"
        )
        is_marked = (
            zeroifnull(get("_words", _word_index())).bitwiseAND(_bit_mask()) != 0
        )
        joined = rows_with_positions.withColumn("_block", _block_index()).join(
            blocks, ["file", "_block"], "left"
        )
        return joined.filter(is_marked if marked else ~is_marked).select(
            *rows_with_positions.columns
        )
