"""Splits texts into the words ("pre-tokens") that byte-level BPE encodes independently.

What counts as a letter or number depends on the regex engine's Unicode version. Rank files are built for tiktoken's
engine, so a character that ``regex`` classifies differently is matched using a substitute from the correct class.
"""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from depotlake.llm.batches import to_list_array

# The standard pattern for byte-level vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters that every Unicode version classifies as a letter, a number and neither, respectively.
_CLASS_REPRESENTATIVES = {
    r"\p{L}": "\N{HEBREW LETTER ALEF}",
    r"\p{N}": "\N{VULGAR FRACTION ONE HALF}",
}
_OTHER_CLASS_REPRESENTATIVE = "\N{REPLACEMENT CHARACTER}"
_SURROGATES = range(0xD800, 0xE000)


@cache
def _build_substitution_table() -> dict[int, str]:
    """Map each code point that the two engines classify differently to a character of the class tiktoken assigns it."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    characters = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for class_pattern, representative in _CLASS_REPRESENTATIVES.items():
        # A tiktoken encoding skips any text that its pattern does not match.
        encoding = tiktoken.Encoding(
            class_pattern,
            pat_str=class_pattern,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_matches = set(bytes(encoding.encode_ordinary(characters)).decode())
        regex_matches = set(regex.findall(class_pattern, characters))
        regex_only |= dict.fromkeys(
            regex_matches - tiktoken_matches, _OTHER_CLASS_REPRESENTATIVE
        )
        tiktoken_only |= dict.fromkeys(tiktoken_matches - regex_matches, representative)
    return str.maketrans(regex_only | tiktoken_only)


def make_splitter(
    pattern: str = SPLIT_PATTERN,
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Return a function, for use in tasks, that lists the pattern's matches in each text. Texts must not be null."""
    compiled = regex.compile(pattern)
    substitutions = _build_substitution_table()
    substitution_pattern = (
        f"[{_OTHER_CLASS_REPRESENTATIVE}{''.join(map(chr, sorted(substitutions)))}]"
    )

    def find_matches(text: str, needs_substitution: bool) -> list[str]:
        if not needs_substitution:
            return compiled.findall(text)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(text.translate(substitutions))
        ]

    def split(texts: pa.StringArray) -> pa.ListArray:
        substitution_flags = pc.match_substring_regex(
            texts, substitution_pattern
        ).to_pylist()
        words = [
            pa.array(find_matches(text.as_py(), flag), pa.string())
            for text, flag in zip(texts, substitution_flags)
        ]
        return to_list_array(pa.concat_arrays(words), np.fromiter(map(len, words), int))

    return split
