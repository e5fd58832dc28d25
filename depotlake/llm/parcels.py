"""Shuffles large numbers of tiny rows, such as a corpus's words, in compressed columnar batches.

As a Spark row, a word costs several times its own size on disk and a microsecond in every shuffle. Instead, a
task packs all its rows for one receiver into a *message*: a single Spark row that holds a small Parquet table.
Spark shuffles and groups the messages as usual. The receivers are *blocks* of documents and hash *shards*
of words, each sized to fit in a task's memory.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from depotlake.llm.batches import rebatch_by_size
from depotlake.llm.documents import store
from depotlake.sources.workspace import unique_shared_path

# A task splits its rows into at most 2 ** HOP_BITS messages. A larger fan-out takes multiple shuffles.
HOP_BITS = 9

_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "topic": pa.string(),
        "receiver": pa.int64(),
        "rows": pa.int64(),
        "totals": pa.list_(pa.int64()),
        "content": pa.binary(),
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)

_NUMERIC_TYPES = pa.int32(), pa.int64(), pa.uint64(), pa.float32()

# Writer options for rows that are large and already compressed.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

# The rows of all messages for one receiver, keyed by topic.
Inbox = dict[str, pa.Table]
MessageHandler = Callable[[int, Inbox], Iterable[pa.RecordBatch]]


def pack_message(
    topic: str, receiver: int, rows: pa.Table, totals: Sequence[int] = ()
) -> pa.RecordBatch:
    """Serialize rows into a message for one receiver. Spark can aggregate ``totals`` without deserializing the rows."""
    encodings = {
        field.name: "DELTA_BYTE_ARRAY"
        for field in rows.schema
        if pa.types.is_string(field.type)
    }
    encodings |= {
        field.name: "BYTE_STREAM_SPLIT"
        for field in rows.schema
        if field.type in _NUMERIC_TYPES
    }
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        rows, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    values = topic, receiver, len(rows), list(totals), sink.getvalue().to_pybytes()
    return pa.record_batch([[value] for value in values], schema=_MESSAGE_ARROW_SCHEMA)


def _unpack_messages(*groups: pa.Table) -> Inbox:
    tables_by_topic: dict[str, list[pa.Table]] = {}
    for group in groups:
        for topic, content in zip(group["topic"].to_pylist(), group["content"]):
            parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            tables_by_topic.setdefault(topic, []).append(
                parquet_file.read(use_threads=False)
            )
    return {
        topic: pa.concat_tables(tables).combine_chunks()
        for topic, tables in tables_by_topic.items()
    }


def columns(rows: pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy() for name in names]


def apply_per_receiver(
    messages: DataFrame,
    handler: MessageHandler,
    schema: StructType = MESSAGE_SCHEMA,
    residents: DataFrame | None = None,
) -> DataFrame:
    """Call ``handler`` once per receiver, with its incoming messages and its stored messages from ``residents``."""
    arrow_schema = to_arrow_schema(schema)

    def run_handler(key: tuple, *groups: pa.Table) -> pa.Table:
        results = handler(key[0].as_py(), _unpack_messages(*groups))
        batches = [
            batch if batch.schema == arrow_schema else batch.cast(arrow_schema)
            for batch in results
        ]
        # An idle worker would otherwise retain its peak memory allocation between tasks.
        pa.default_memory_pool().release_unused()
        table = pa.Table.from_batches(batches, arrow_schema)
        return (
            table.combine_chunks() if arrow_schema == _MESSAGE_ARROW_SCHEMA else table
        )

    if residents is None:
        return messages.groupBy("receiver").applyInArrow(
            lambda key, group: run_handler(key, group), schema
        )
    # Assign new attribute ids to avoid ambiguous columns, because both sides may be read from the same table.
    residents = residents.toDF(*residents.columns)
    cogrouped = messages.groupBy("receiver").cogroup(residents.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda key, incoming, stored: run_handler(key, incoming, stored), schema
    )


def _split_by_next_hop(
    topic: str, rows: pa.Table, receivers: np.ndarray, remaining_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message per next hop. Rows that need further hops get a column with their final receiver id."""
    next_hops = receivers >> remaining_bits
    if not len(next_hops):
        return
    # NumPy radix-sorts 16-bit integers in linear time.
    order = np.argsort(
        next_hops.astype(np.uint16) if np.ptp(next_hops) < 2**16 else next_hops,
        kind="stable",
    )
    rows = (
        rows.append_column("receiver", [receivers]) if remaining_bits else rows
    ).take(order)
    next_hops = next_hops[order]
    for start, end in pairwise(
        np.flatnonzero(np.diff(next_hops, prepend=-1, append=-1))
    ):
        yield pack_message(topic, next_hops[start], rows.slice(start, end - start))


def _relay_messages(
    messages: DataFrame, num_salts: int, remaining_bits: int
) -> DataFrame:
    """Merge each hop's messages in salted, receiver-sized groups, then split them by the next receiver id bits."""

    def repack(group: pa.Table) -> pa.Table:
        batches = []
        for topic, rows in _unpack_messages(group).items():
            batches += _split_by_next_hop(
                topic,
                rows.drop_columns("receiver"),
                rows["receiver"].to_numpy(),
                remaining_bits,
            )
        return pa.Table.from_batches(batches, _MESSAGE_ARROW_SCHEMA)

    salted = messages.withColumn("lane", pmod(xxhash64("content"), lit(num_salts)))
    return salted.groupBy("receiver", "lane").applyInArrow(repack, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan for ``count`` receivers whose ids are uniformly distributed over ``stops[-1]`` bits.

    Sent directly to millions of receivers, messages would shrink to single rows. Instead, each shuffle partitions
    the rows by a longer prefix of their receiver id; ``stops`` holds the prefix length in bits at each hop.
    """

    count: int
    stops: tuple[int, ...]

    @classmethod
    def to_shards(cls, rows: int, rows_per_shard: int) -> "Route":
        bits = (max(rows - 1, 0) // rows_per_shard).bit_length()
        return cls(2**bits, (*range(HOP_BITS, bits, HOP_BITS), bits))

    @classmethod
    def to_blocks(cls, count: int) -> "Route":
        return cls(count, (*range(HOP_BITS, count.bit_length(), HOP_BITS), 63))

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(1)).astype(np.int64) >> (63 - self.stops[-1])

    def send(
        self, topic: str, receivers: np.ndarray, rows: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Pack rows into messages for the first hop toward their receivers. Runs inside a task."""
        return _split_by_next_hop(
            topic, rows, receivers, self.stops[-1] - self.stops[0]
        )

    def carry(self, messages: DataFrame) -> DataFrame:
        """Relay the output of ``send`` through all hops but the last, so that each message has a single receiver."""
        for current_bits, next_bits in zip(self.stops, self.stops[1:]):
            messages = _relay_messages(
                messages, max(self.count >> current_bits, 1), self.stops[-1] - next_bits
            )
        return messages


@dataclass(frozen=True)
class CorpusBlocks:
    """A corpus split into words and stored in blocks. Each block holds messages for three topics.

    ``documents`` has the input columns except the text, plus each document's ``length`` in words. ``words`` is
    the block's dictionary of distinct words; a word's index in it is its slot. ``positions`` has the ``slot`` at
    each position of the block's texts.
    """

    parcels: DataFrame
    route: Route
    positions: int
    words: int


def store_messages(messages: DataFrame, parent: str | None = None) -> DataFrame:
    return store(messages, parent, **_UNCOMPRESSED_WRITE_OPTIONS)


def _store_bucketed(messages: DataFrame) -> DataFrame:
    """Store messages bucketed by receiver so that grouping avoids a shuffle. Requires a temporary catalog entry."""
    spark = messages.sparkSession
    table_name = f"corpus_blocks_{uuid.uuid4().hex}"
    writer = messages.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "receiver"
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=unique_shared_path(spark, "blocks"),
        **_UNCOMPRESSED_WRITE_OPTIONS,
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _assign_slots(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and each word's slot, with slots ordered by log frequency, then word, for compression."""
    encoded = words.dictionary_encode()
    indices = encoded.indices.to_numpy()
    sort_keys = pa.table(
        {"frequency": np.frexp(np.bincount(indices))[1], "word": encoded.dictionary}
    )
    order = pc.sort_indices(
        sort_keys, [("frequency", "descending"), ("word", "ascending")]
    ).to_numpy()
    return encoded.dictionary.take(order), np.argsort(order).astype(np.int32)[indices]


def store_blocks(
    docs: DataFrame,
    tokenize: Callable[[pa.StringArray], pa.ListArray],
    block_bytes: int,
) -> CorpusBlocks:
    """Tokenize each ``text`` and store its words and their positions in blocks of about ``block_bytes`` of text.

    The blocks are materialized, so they stay the same after an executor loss even if the input order is nondeterministic.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(rebatch_by_size(batches, block_bytes)):
            block = (
                xxhash.xxh3_64_intdigest(
                    f"{TaskContext.get().partitionId()} {batch_index}".encode()
                )
                >> 1
            )
            words = tokenize(batch["text"])
            distinct_words, slots = _assign_slots(words.flatten())
            documents = batch.drop_columns("text").append_column(
                "length", words.value_lengths()
            )
            yield pack_message("documents", block, pa.table(documents))
            yield pack_message("words", block, pa.table({"word": distinct_words}))
            yield pack_message("positions", block, pa.table({"slot": slots}))
        pa.default_memory_pool().release_unused()

    messages = _store_bucketed(docs.mapInArrow(build_blocks, MESSAGE_SCHEMA))
    row_counts = [
        zeroifnull(F.sum(when(col("topic") == topic, col("rows"))))
        for topic in ("positions", "words")
    ]
    num_blocks, num_positions, num_words = messages.agg(
        count_if(col("topic") == "documents"), *row_counts
    ).first()
    return CorpusBlocks(messages, Route.to_blocks(num_blocks), num_positions, num_words)


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.where(col("topic").isin(*topics))


def build_lookup_requests(
    block: int, **values: np.ndarray | pa.ChunkedArray
) -> pa.Table:
    """Build a table of values to look up, each tagged with the ``block`` and ``slot`` to route its response to."""
    rows = pa.table(values)
    return pa.table(
        {
            **values,
            "block": np.full(len(rows), block),
            "slot": np.arange(len(rows), dtype=np.int32),
        }
    )
