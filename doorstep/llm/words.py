"""Split batches of texts into words, and hash words and n-grams.

Words are dictionary-encoded, so per-word computations run once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from doorstep.llm.batches import RaggedArray, prefix_sums, concat_ranges

# Odd multipliers with well-distributed bits: the golden ratio and a SplitMix64 constant.
_FIRST_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SECOND_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: `codes` holds one row of `vocabulary` indices per text."""

    vocabulary: pa.Array
    codes: RaggedArray

    def mapped(self, lookup: np.ndarray) -> RaggedArray:
        """Return the texts with each word replaced by its entry in `lookup`."""
        return self.codes.with_values(lookup[self.codes.values])

    def hashes(self) -> RaggedArray:
        return self.mapped(hash_strings(self.vocabulary))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    offsets = prefix_sums(is_nonempty)[parts.offsets.to_numpy()]
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)
    )


def split_tokens(texts: pa.Array, pattern: str) -> TokenizedTexts:
    """Extract the matches of an RE2 `pattern` within each word, discarding unmatched text."""
    words = split_words(texts)
    tokens = split_words(
        pc.replace_substring_regex(words.vocabulary, f"({pattern})|.", r"\1 ")
    )
    return TokenizedTexts(tokens.vocabulary, words.codes.expand(tokens.codes))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _FIRST_HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _SECOND_HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding(rows: RaggedArray, width: int, combine=mix) -> RaggedArray:
    """Reduce each sliding window of `width` values in a row, by default to its n-gram hash.

    Each pass up to doubles the window size by combining two adjacent or overlapping windows.
    """
    values = rows.values
    for step in _doubling_steps(width):
        values = combine(values[:-step], values[step:])
    counts = np.maximum(rows.lengths - width + 1, 0)
    return RaggedArray.of_lengths(
        values[concat_ranges(rows.offsets[:-1], counts)], counts
    )


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        yield step
