"""Language-independent metrics and features for lines of text."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from depotlake.llm.batches import (
    build_character_table,
    to_code_points,
    list_lengths,
    dictionary_encode_words,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL = _CLASSES = range(
    8
)
_PUNCTUATION = {
    _STOP: ".?…。？",
    _PAUSE: ",;:'\"()-–—‘’“”«»¿、，",
    _EXCLAMATION: "!¡！",
}

# One fraction per character class, plus nine other metrics.
NUM_METRICS = len(_CLASSES) + 9
# Each metric's effect is piecewise linear between these knots.
_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85, 1], np.float32)
_SHORT_WORD_BYTES = 3

LINES_PER_BLOCK = 4096


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return next(
        (
            char_class
            for char_class, marks in _PUNCTUATION.items()
            if character in marks
        ),
        _SYMBOL,
    )


def _log_scale(values: np.ndarray, max_value: float) -> np.ndarray:
    return np.minimum(np.log1p(values) / np.log1p(max_value), 1)


def _compute_character_metrics(lines: pa.StringArray) -> list[np.ndarray]:
    code_points, char_counts = to_code_points(lines)
    characters, build_lookup = build_character_table(code_points)
    classes = build_lookup(map(_character_class, characters), np.int8)[code_points]
    class_counts = np.bincount(
        lengths_to_parent_indices(char_counts) * len(_CLASSES) + classes,
        minlength=len(lines) * len(_CLASSES),
    )
    ends_sentence = (char_counts > 0) & (
        np.r_[np.int8(_SPACE), classes][char_counts.cumsum()] == _STOP
    )
    return [
        *(class_counts.reshape(-1, len(_CLASSES)).T / np.maximum(char_counts, 1)),
        ends_sentence,
    ]


def _compute_word_metrics(
    lines: pa.StringArray, occurrences: np.ndarray
) -> list[np.ndarray]:
    """Compute word-level metrics for each line.

    All ``occurrences`` of a line in its text count as one long line, so line breaks do not affect repetition metrics.
    """
    dictionary, word_ids, line_indices = dictionary_encode_words(
        pc.ascii_split_whitespace(lines)
    )
    word_sizes = pc.binary_length(dictionary).to_numpy()[word_ids]
    word_counts = np.bincount(line_indices, minlength=len(lines))
    line_word_keys = line_indices << 32 | word_ids
    sorted_keys = np.sort(line_word_keys)

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            line_indices[len(line_indices) - len(values) :], values, len(lines)
        ) / np.maximum(word_counts, 1)

    def repetition_ratio(is_repeat: np.ndarray) -> np.ndarray:
        """Return each line's fraction of repeated words, counting every word in its extra occurrences as a repeat."""
        return 1 - (1 - mean_per_line(is_repeat)) / occurrences

    return [
        _log_scale(word_counts * occurrences, 200),
        _log_scale(mean_per_line(word_sizes), 30),
        mean_per_line(word_sizes <= _SHORT_WORD_BYTES),
        mean_per_line(
            pc.utf8_is_alpha(dictionary).to_numpy(zero_copy_only=False)[word_ids]
        ),
        repetition_ratio(sorted_keys[1:] == sorted_keys[:-1]),
        repetition_ratio(line_word_keys[1:] == line_word_keys[:-1]),
        repetition_ratio(line_word_keys[2:] == line_word_keys[:-2]),
    ]


def compute_line_metrics(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``NUM_METRICS`` values in [0, 1] per line, the character count per line, and the line count per text.

    The metrics are the word count and mean word size; the fractions of words that are short, are alphabetic,
    appear earlier in the line, or equal the word one or two positions back; the fraction of each character class;
    whether the line ends a sentence; and whether it is duplicated in its text. An empty text has one empty line.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_counts = list_lengths(lines_by_text)
    text_line_keys = (
        lengths_to_parent_indices(line_counts) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse, occurrences = np.unique(
        text_line_keys, return_inverse=True, return_counts=True
    )
    char_counts = pc.utf8_length(lines).to_numpy()
    occurrences = np.where(char_counts > 0, occurrences[inverse], 1)
    metrics = [
        *_compute_word_metrics(lines, occurrences),
        *_compute_character_metrics(lines),
        occurrences > 1,
    ]
    return np.stack(metrics, axis=1, dtype=np.float32), char_counts, line_counts


def build_line_features(
    metrics: np.ndarray, line_counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each line's features: its own metrics, those of the adjacent lines, and first/last-line flags.

    Fractions are noisy for lines with few words, so all but the raw metrics are weighted by their line's length.
    Rows are yielded in blocks because the features are ten times as wide as the metrics.
    """
    is_first, is_last = np.zeros((2, len(metrics), 1), np.float32)
    offsets = lengths_to_offsets(line_counts)
    is_first[offsets[:-1]], is_last[offsets[1:] - 1] = 1, 1
    weights = metrics[:, :1]
    for indices in np.split(
        np.arange(len(metrics)), range(LINES_PER_BLOCK, len(metrics), LINES_PER_BLOCK)
    ):
        block_metrics = metrics[indices]
        prev_indices = indices - 1
        next_indices = (indices + 1) % len(metrics)
        ramps = np.clip(
            (block_metrics[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1
        ) - np.float32(0.5)
        ramps = (
            ramps.reshape(len(indices), NUM_METRICS * (len(_KNOTS) - 1))
            * weights[indices]
        )
        prev_features = (
            metrics[prev_indices] * weights[prev_indices] * (1 - is_first[indices])
        )
        next_features = (
            metrics[next_indices] * weights[next_indices] * (1 - is_last[indices])
        )
        yield np.hstack(
            [
                np.ones_like(weights[indices]),
                is_first[indices],
                is_last[indices],
                block_metrics,
                ramps,
                prev_features,
                next_features,
            ]
        )
