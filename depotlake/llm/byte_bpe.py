"""Distributed byte-level BPE tokenization using a global shuffle of distinct words.

Texts are exploded into pre-tokens ("words") and their positions. Words are hash-partitioned so that each
distinct word in the corpus is encoded exactly once. The token ids are joined back to the document blocks
that contain the word, and each block reassembles its documents by position. Blocks deduplicate their words
before the shuffle and store positions separately, so even very frequent words do not cause skew.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from depotlake.llm.batches import (
    to_list_array,
    hash_strings,
    list_lengths,
    lengths_to_offsets,
)
from depotlake.llm.documents import text_or_empty
from depotlake.llm.parcels import (
    Inbox,
    Route,
    filter_by_topic,
    apply_per_receiver,
    build_lookup_requests,
    store_blocks,
)
from depotlake.llm.pretokens import SPLIT_PATTERN, make_splitter

BLOCK_BYTES = 8 * 2**20
WORDS_PER_SHARD = 750_000
WORDS_PER_STEP = 4096
DOCUMENTS_PER_STEP = 256


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to merge rank (also the token id), plus the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def token_table(self) -> pa.BinaryArray:
        """Return the token bytes indexed by id, with a trailing null entry for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
        )


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

    A heap keeps the runtime near linear in the word length. Stale entries are skipped when popped.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # For each byte offset: the end of the token starting there (0 if none) and the start of the token ending there.
    ends = [*range(1, size + 1), 0]
    starts = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(word[starts[start] : end])) is not None:
                heappush(merge_heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _apply_bpe_merges(
    words: pa.BinaryArray, ranks: Mapping[bytes, int]
) -> pa.ListArray:
    """Encode words as token ids in chunks, since Python objects use several times the memory of Arrow arrays."""
    chunks = (
        words.slice(start, WORDS_PER_STEP).to_pylist()
        for start in range(0, len(words), WORDS_PER_STEP)
    )
    ids = [
        pa.array([merge_bytes(word, ranks) for word in chunk], pa.list_(pa.int32()))
        for chunk in chunks
    ]
    return pa.concat_arrays(ids)


def _reassemble_documents(block: Inbox) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Rebuild each document's token sequence from its word positions, yielding batches of (doc ids, token ids)."""
    ids = pa.array([], pa.list_(pa.int32()))
    if "ids" in block:
        ids = block["ids"].sort_by("slot")["ids"].combine_chunks()
    ids_per_slot = list_lengths(ids)
    slots = block["positions"]["slot"].to_numpy()
    for batch in block["documents"].to_batches(DOCUMENTS_PER_STEP):
        offsets = lengths_to_offsets(batch["length"].to_numpy())
        batch_slots = slots[: offsets[-1]]
        slots = slots[offsets[-1] :]
        yield batch["doc_id"], to_list_array(
            ids.take(batch_slots).flatten(),
            np.diff(lengths_to_offsets(ids_per_slot[batch_slots])[offsets]),
        )


def _decode_token_ids(
    id_lists: pa.ListArray, token_table: pa.BinaryArray
) -> pa.BinaryArray:
    """Look up each id in the token table and concatenate the bytes for each list."""
    unknown_id = len(token_table) - 1
    flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_table.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    return pc.if_else(
        id_lists.is_valid(),
        pc.binary_join(to_list_array(tokens, list_lengths(id_lists)), b""),
        None,
    )


def _encode_words(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int, words_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of per-block messages: the words' token ids, and the documents and word positions."""
    splitter = make_splitter(vocabulary.pattern)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    blocks = store_blocks(
        docs.select(col("doc_id").cast("long"), text_or_empty()), splitter, block_bytes
    )
    shard_route = Route.to_shards(blocks.words, words_per_shard)
    block_route = blocks.route

    def send_words(block: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        words = inbox["words"]["word"]
        return shard_route.send(
            "words",
            shard_route.shard_of(hash_strings(words)),
            build_lookup_requests(block, word=words),
        )

    def encode_distinct_words(shard: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        requests = inbox["words"]
        words = requests["word"].combine_chunks().cast(pa.binary()).dictionary_encode()
        ids = _apply_bpe_merges(words.dictionary, broadcast_ranks.value)
        responses = pa.table({"slot": requests["slot"], "ids": ids.take(words.indices)})
        return block_route.send("ids", requests["block"].to_numpy(), responses)

    requests_df = shard_route.carry(
        apply_per_receiver(filter_by_topic(blocks.parcels, "words"), send_words)
    )
    return block_route.carry(
        apply_per_receiver(requests_df, encode_distinct_words)
    ), filter_by_topic(blocks.parcels, "documents", "positions")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    Null or empty text yields an empty list. Texts and words may have any length. Duplicate rows and rows with
    null or duplicate ids are preserved, other columns are ignored, and empty input produces empty output.
    ``block_bytes`` and ``words_per_shard`` bound per-task memory and do not affect the result.
    """

    def build_output_batches(block: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"doc_id": doc_ids, "ids": id_lists})
            for doc_ids, id_lists in _reassemble_documents(inbox)
        )

    ids_df, positions_df = _encode_words(docs, vocabulary, block_bytes, words_per_shard)
    return apply_per_receiver(
        ids_df,
        build_output_batches,
        StructType.fromDDL("doc_id long, ids array<int>"),
        positions_df,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to bytes, or to null if the list is null or contains a null or unknown id.

    This is a map-side join with the token table, which is broadcast because the vocabulary has a fixed size.
    """
    token_table = SparkSession.active().sparkContext.broadcast(vocabulary.token_table())

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        chunks = (
            id_lists.slice(start, DOCUMENTS_PER_STEP)
            for start in range(0, len(id_lists), DOCUMENTS_PER_STEP)
        )
        return pa.concat_arrays(
            [_decode_token_ids(chunk, token_table.value) for chunk in chunks]
        )

    return decoded(ids)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode`` and ``decode`` in one pass, returning ``doc_id``, ``packed_ids`` and the ``decoded`` bytes.

    Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs read.
    """
    token_table = docs.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    def build_output_batches(block: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        for doc_ids, id_lists in _reassemble_documents(inbox):
            packed_ids = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists],
                pa.binary(),
            )
            decoded = _decode_token_ids(id_lists, token_table.value)
            yield pa.record_batch(
                {"doc_id": doc_ids, "packed_ids": packed_ids, "decoded": decoded}
            )

    ids_df, positions_df = _encode_words(docs, vocabulary, BLOCK_BYTES, WORDS_PER_SHARD)
    return apply_per_receiver(
        ids_df,
        build_output_batches,
        StructType.fromDDL("doc_id long, packed_ids binary, decoded binary"),
        positions_df,
    )
