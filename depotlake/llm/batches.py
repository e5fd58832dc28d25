"""Array helpers for the work inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# What a row counts for beside its text, so that a batch of empty texts is bounded too.
ROW_BYTES = 64


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows so that each batch's ``text`` exceeds ``max_bytes`` by its last row at most."""
    held, room = [], max_bytes
    for batch in batches:
        edges = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(edges, edges[start] + room)), len(batch))
            held.append(batch.slice(start, stop - start))
            room -= edges[stop] - edges[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], max_bytes
    if held:
        yield pa.concat_batches(held)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each item of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def dictionary_encode_words(
    pieces: pa.ListArray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """From split texts: the distinct words, each word's index among those, and the text that it stands in."""
    words = pieces.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    return (
        coded.dictionary,
        coded.indices.to_numpy()[real],
        lengths_to_parent_indices(list_lengths(pieces))[real],
    )


def to_code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and how many each text has."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    return points, pc.utf8_length(texts).to_numpy()


def build_character_table(
    points: np.ndarray,
) -> tuple[list[str], Callable[[Iterable, type], np.ndarray]]:
    """The distinct characters among code points, and a function that lays out a value for each by code point."""
    present = np.flatnonzero(np.bincount(points))

    def table(values: Iterable, dtype: type) -> np.ndarray:
        by_point = np.zeros(present.max(initial=0) + 1, dtype)
        by_point[present] = list(values)
        return by_point

    return list(map(chr, present)), table


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
