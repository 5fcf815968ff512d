"""Encode batches of texts as token ids using a `tokenizers` definition file."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from doorstep.llm.batches import RaggedArray
from doorstep.llm.words import split_words

TOKEN_ID = np.dtype("<u4")


class TextEncoder:
    """Encodes whole texts without adding special tokens. Works with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._encode_strings(texts.to_pylist())

    def _encode_strings(self, texts: Sequence[str]) -> RaggedArray:
        rows = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        ids = np.fromiter(chain.from_iterable(rows), TOKEN_ID)
        return RaggedArray.of_lengths(ids, [len(row) for row in rows])


class WordEncoder(TextEncoder):
    """Caches the token ids of each distinct word, which is several times faster.

    Matches `TextEncoder` only if the tokenizer drops whitespace and never merges across it.
    """

    MOST_REMEMBERED_WORDS = 2_000_000
    WORDS_PER_CALL = 128

    def __init__(self, definition: str):
        super().__init__(definition)
        # Words never contain a newline, so it can be a special token that delimits each word's ids.
        self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self._word_end = self._tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if len(self._known) > self.MOST_REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts)
        cache_indices = (
            pc.index_in(words.vocabulary, self._known).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._known) + np.arange(is_cache_miss.sum())
        self._learn(words.vocabulary.filter(is_cache_miss))
        return words.mapped(cache_indices).expand(self._ids)

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids = RaggedArray.of_lengths(np.empty(0, TOKEN_ID), [])

    def _learn(self, words: pa.Array) -> None:
        strings = words.to_numpy(zero_copy_only=False)
        step = self.WORDS_PER_CALL
        chunks = [
            "\n".join(strings[i : i + step]) + "\n"
            for i in range(0, len(strings), step)
        ]
        ids = self._encode_strings(chunks).values
        is_delimiter = ids == self._word_end
        lengths = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        self._known = pa.concat_arrays([self._known, words.cast(pa.string())])
        self._ids = RaggedArray.of_lengths(
            np.append(self._ids.values, ids[~is_delimiter]),
            np.append(self._ids.lengths, lengths),
        )
