"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into
groups, and each group is packed independently by first-fit decreasing. Each group approximates the
corpus's length distribution, so it packs about as efficiently as the whole corpus would, and large
sources or duplicate texts cannot cause skew.

    tokenize_and_split -> place_pieces -> assemble_sequences
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    RaggedArray,
    map_batches,
    map_groups,
    concat_ranges,
    slice_batches,
)
from doorstep.llm.corpus import select_texts
from doorstep.llm.tokens import TOKEN_ID, TextEncoder, WordEncoder

SEQUENCE_TOKENS = 2048
GROUP_DOCUMENTS = 4096
SLICE_BYTES = 8 << 20


class BinTree:
    """A tournament tree over bins: each node holds the maximum free capacity in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits; return the bin index and the item's offset."""
        if size > self._capacity:
            raise ValueError(f"A piece of {size} tokens cannot fit in {self._capacity}")
        if self._room[1] < size:
            self._double()
        max_free, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (max_free[2 * node] < size)
        placement = node - self._leaves, self._capacity - max_free[node]
        max_free[node] -= size
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._room = max_free = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row of `docs`, append `end_id`, and split it every `capacity` tokens.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and `ids` (packed
    little-endian uint32). An empty text yields one piece containing only `end_id`. `tokenizer_path`
    is a `tokenizers` file on the driver. Set `by_word` if that tokenizer discards whitespace.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def get_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache persist.
        cache = tokenizer_broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = (WordEncoder if by_word else TextEncoder)(
                cache["definition"]
            )
        return cache["encoder"]

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            encoded = get_encoder().encode(batch["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            doc_tokens = encoded.lengths + 1
            n_pieces = (doc_tokens + capacity - 1) // capacity
            doc_rows = np.repeat(np.arange(len(batch)), n_pieces)
            starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
            lengths = np.minimum(doc_tokens[doc_rows] - starts, capacity)
            pieces = RaggedArray.of_lengths(ids, lengths).to_binary()
            yield batch["doc_id"].take(doc_rows), starts, lengths, doc_tokens[
                doc_rows
            ], pieces

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(select_texts(docs), split_documents, schema)


def count_groups(docs: DataFrame, docs_per_group: int = GROUP_DOCUMENTS) -> int:
    """Return the number of groups needed for about `docs_per_group` documents each.

    Larger groups lose less to partially filled final sequences.
    """
    return max(1, math.ceil(docs.count() / docs_per_group))


def place_pieces(
    pieces: DataFrame, n_groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each piece (doc_id, start, length) a `sequence_id` and an `offset` in that sequence.

    Pieces are contiguous from offset 0. Ties in length are broken by `doc_id` and `start`, so the
    result depends only on the rows, `n_groups` and `seed`. Sequence ids are unique but not
    consecutive. Existing `sequence_id` and `offset` columns are replaced; others pass through.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = pieces.schema.toDDL() + ", sequence_id long, offset long"
    # Until a piece is placed, `sequence_id` holds its group's base sequence id.
    group_id = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start"), F.lit(n_groups))
    grouped = pieces.withColumn("sequence_id", F.shiftleft(group_id, 32))
    sort_order = [F.desc("length"), "doc_id", "start"]
    first_fit = partial(_first_fit, capacity=capacity)
    return map_groups(grouped, ["sequence_id"], first_fit, schema, sort_order, n_groups)


def assemble_sequences(
    placements: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `input_ids`, and piece `doc_ids` and `lengths`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """

    def concat_ids(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for sequence_id, pieces in zip(
                batch["sequence_id"].to_pylist(), batch["pieces"]
            ):
                _, doc_ids, lengths, ids = (
                    field.to_pylist() for field in pieces.values.flatten()
                )
                yield [sequence_id], [_concat_and_pad(ids, pad_id, capacity)], [
                    doc_ids
                ], [lengths]

    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    schema = "sequence_id long, input_ids array<int>, doc_ids array<long>, lengths array<int>"
    return map_batches(
        placements.groupBy("sequence_id").agg(pieces.alias("pieces")),
        concat_ids,
        schema,
    )


def _first_fit(batches: Batches, capacity: int) -> Iterator[Columns]:
    bins = BinTree(capacity)
    for batch in batches:
        bin_indices, offsets = zip(*map(bins.place, batch["length"].to_pylist()))
        yield *batch.columns[:-1], batch[
            "sequence_id"
        ].to_numpy() + bin_indices, offsets


def _concat_and_pad(pieces: Iterable[bytes], pad_id: int, capacity: int) -> np.ndarray:
    ids = np.frombuffer(b"".join(pieces), TOKEN_ID).astype(np.int32)
    if len(ids).bit_count() == 1:
        return ids
    return np.pad(ids, (0, capacity - len(ids)), constant_values=pad_id)
