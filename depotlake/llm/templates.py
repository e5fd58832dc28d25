"""Tokenize texts into hashed words and build templates with typed slots for numbers, names and units."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from depotlake.llm.batches import build_character_table, lengths_to_offsets, mix64

PLAIN, NUMBER, NAME, UNIT = range(4)

# English number words, unit words, and function words that are not names even when capitalised.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen"""
UNIT_WORDS = """% ° percent degree degrees cent cents dollar dollars euro euros pound pounds yen
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles mph kph acre acres
    mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years"""
FUNCTION_WORDS = """a after all an and as at before but by calculate each every find for from given how i if in it its
    of on so suppose that the their then there these they this to what when where which while who why with"""

_SEPARATOR, _LETTER, _DIGIT, _SIGN, _CURRENCY = range(5)
# Must be odd to be invertible modulo 2 ** 64.
_RADIX = 0x9E3779B97F4A7C15


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc":
        return _CURRENCY
    # In scripts that are written without spaces, each character counts as a word.
    if (
        character in "%°"
        or category == "Lo"
        and unicodedata.east_asian_width(character) == "W"
    ):
        return _SIGN
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SEPARATOR)


class RollingHash:
    """Polynomial rolling hash over a sequence of 64-bit integers. Hashes any slice in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverses = (
            np.full(len(values), radix, np.uint64).cumprod()
            for radix in (_RADIX, pow(_RADIX, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (values * powers).cumsum()]
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class Words(NamedTuple):
    """Flattened words of a batch of texts. ``text`` is the text index and ``position`` the word index within it."""

    text: np.ndarray
    position: np.ndarray
    value: np.ndarray
    kind: np.ndarray

    @classmethod
    def read(cls, texts: list[str]) -> "Words":
        """Tokenize on whitespace, punctuation and digit/letter boundaries. Classify words by first character only."""
        texts = [
            unicodedata.normalize("NFKC", text).replace("ß", "ss") + " "
            for text in texts
        ]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        characters, build_lookup = build_character_table(code_points)
        classes = build_lookup(map(_character_class, characters), np.int8)[code_points]
        case_folded = build_lookup(
            (ord(character.upper().lower()[0]) for character in characters), np.uint64
        )
        is_upper = build_lookup((character.isupper() for character in characters), bool)

        boundaries = np.flatnonzero(
            (np.diff(classes, prepend=np.int8(_SEPARATOR)) != 0) | (classes >= _SIGN)
        )
        is_word = classes[boundaries[:-1]] != _SEPARATOR
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) for text in texts])
        )
        text_ids = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
        kind_conditions = [
            classes[starts] == _DIGIT,
            classes[starts] == _CURRENCY,
            is_upper[code_points[starts]],
        ]
        hashes = RollingHash(case_folded[code_points]).of(starts, ends)
        return cls(
            text_ids,
            np.arange(len(text_ids)) - word_offsets[text_ids],
            hashes,
            np.select(kind_conditions, [NUMBER, UNIT, NAME], PLAIN),
        )

    def verbatim(self) -> "Words":
        """Mark every word as plain so that it is matched literally, ignoring case."""
        return self._replace(kind=np.full(len(self.kind), PLAIN))

    def template(self, lexicon: "Lexicon") -> "Words":
        """Convert numbers, names and units to slots, merging adjacent slots of the same kind (*Mary Ann*, *3.5*)."""
        lexicon_indexes = np.searchsorted(lexicon.values, self.value) % len(
            lexicon.values
        )
        lexicon_kind = np.where(
            lexicon.values[lexicon_indexes] == self.value,
            lexicon.kinds[lexicon_indexes],
            -1,
        )
        kind = np.where(
            (lexicon_kind == PLAIN) | (lexicon_kind == NUMBER), lexicon_kind, self.kind
        )
        has_previous = self.position > 0
        kind[(lexicon_kind == UNIT) & (np.roll(kind, 1) == NUMBER) & has_previous] = (
            UNIT
        )
        starts = np.flatnonzero(
            (kind == PLAIN) | (kind != np.roll(kind, 1)) | ~has_previous
        )
        return Words(
            self.text[starts],
            self.position[starts],
            np.add.reduceat(self.value, starts),
            kind[starts],
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each ``size``-word window in a text with at least half its words plain.

        Slots are hashed by kind rather than by value.
        """
        starts = np.arange(max(len(self.text) - size + 1, 0))
        slots_before = lengths_to_offsets(self.kind != PLAIN)
        within_slot_limit = (
            2 * (slots_before[size:] - slots_before[: len(starts)]) <= size
        )
        starts = starts[
            (self.text[: len(starts)] == self.text[size - 1 :]) & within_slot_limit
        ]
        symbols = np.where(self.kind == PLAIN, self.value, self.kind.astype(np.uint64))
        return starts, RollingHash(symbols).of(starts, starts + size)

    def slot_values(self, starts: np.ndarray, size: int) -> pa.ListArray:
        """Return the hashes of the slot values in each window."""
        word_indexes = starts[:, None] + np.arange(size)
        is_slot = self.kind[word_indexes] != PLAIN
        offsets = pa.array(lengths_to_offsets(is_slot.sum(axis=1)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.value[word_indexes[is_slot]].view(np.int64)
        )


class Lexicon(NamedTuple):
    """Sorted hashes and kinds of words that cannot be classified by spelling alone."""

    values: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(
        cls,
        numbers: str = NUMBER_WORDS,
        units: str = UNIT_WORDS,
        function_words: str = FUNCTION_WORDS,
    ) -> "Lexicon":
        """Build a lexicon from whitespace-separated word lists."""
        words = Words.read([numbers, units, function_words])
        order = np.argsort(words.value, kind="stable")
        return cls(
            words.value[order], np.array([NUMBER, UNIT, PLAIN])[words.text[order]]
        )
