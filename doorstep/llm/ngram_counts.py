"""Build hash-partitioned n-gram count tables and join them with the documents' n-grams.

One Spark row per n-gram is too expensive at corpus scale, so documents are processed in *blocks*
of about a million words. Each block deduplicates its n-gram keys before any shuffle, which also
reduces skew from frequent n-grams, and packs its keys into a single row per hash *bucket*.

    blocks --count--> table (bucket, keys, counts)
    blocks --explode, join on bucket--> matches (block, bucket, counts) --join on block--> documents

Within a bucket, a key is identified by a 48-bit fingerprint of its hash. A bucket holds about a
million keys, so about one lookup in 250 million collides and returns another n-gram's count. This
holds up to about 65 billion words; beyond that, the full 64-bit hash is the limiting factor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    RaggedArray,
    map_batches,
    map_groups,
    run_offsets,
    slice_batches,
)
from doorstep.llm.steps import SaveFn
from doorstep.llm.words import hash_strings, split_words
from doorstep.operators.combine import union_all

BLOCK_BYTES = 8 << 20
KEYS_PER_BUCKET = 1_000_000
FINGERPRINT_BYTES = 6
# Counts are stored as one byte. The few that reach this value are stored in full in `large_counts`.
LARGE_COUNT = 255

_COUNTS_SCHEMA = "counts binary, large_counts array<long>"

# Maps each document's word hashes to the n-gram keys to count.
NgramExtractor = Callable[[RaggedArray], RaggedArray]


@dataclass(frozen=True)
class WordBlocks:
    """A materialized table of dictionary-encoded documents, one row per block."""

    rows: DataFrame
    n_words: int
    n_buckets: int


@dataclass(frozen=True)
class CountTable:
    """A materialized table of sorted keys and their counts, one row per bucket."""

    rows: DataFrame
    n_buckets: int
    explode: NgramExtractor


@dataclass(frozen=True)
class BlockCounts:
    """A block's n-grams by document, as `codes` indexing its distinct `keys` and their `counts`."""

    codes: RaggedArray
    keys: np.ndarray
    counts: np.ndarray


def build_word_blocks(
    texts: DataFrame, save: SaveFn, lower_case: bool = False
) -> WordBlocks:
    """Split `texts` (doc_id, text) into words once for all passes; `lower_case` is ASCII-only."""

    def encode_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", BLOCK_BYTES):
            words = split_words(
                pc.ascii_lower(batch["text"]) if lower_case else batch["text"]
            )
            arrays = (
                batch["doc_id"].to_numpy(),
                words.codes.offsets,
                words.codes.values,
                hash_strings(words.vocabulary),
            )
            yield [[len(words.codes.values)], *([array.tobytes()] for array in arrays)]

    schema = (
        "n_words long, doc_ids binary, offsets binary, codes binary, vocabulary binary"
    )
    encoded = map_batches(texts, encode_blocks, schema)
    blocks_df = save(encoded.withColumn("block", F.monotonically_increasing_id()))
    n_words = blocks_df.agg(F.sum("n_words")).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return WordBlocks(
        blocks_df, n_words, max(math.ceil(n_words / KEYS_PER_BUCKET), 4 * parallelism)
    )


def build_count_table(
    blocks: WordBlocks, explode: NgramExtractor, min_count: int, save: SaveFn
) -> CountTable:
    """Count keys across all documents, keeping those that occur at least `min_count` times."""
    n_buckets = blocks.n_buckets

    def count_per_block(batches: Batches) -> Iterator[Columns]:
        for _, _, words in _decode_blocks(batches):
            keys, counts = np.unique(explode(words).values, return_counts=True)
            buckets, by_bucket = _split_by_bucket(keys, n_buckets)
            yield buckets, _pack_keys(by_bucket), *_pack_counts(
                by_bucket.with_values(counts)
            )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            unmerged_counts = np.append(counts, _unpack_counts(batch))
            keys, codes = np.unique(
                np.append(keys, _unpack_keys(batch["keys"])), return_inverse=True
            )
            counts = np.bincount(codes, unmerged_counts).astype(np.int64)
        frequent_keys = RaggedArray.of_lengths(keys, [len(keys)]).where(
            counts >= min_count
        )
        frequent_counts = frequent_keys.with_values(counts[counts >= min_count])
        yield batch["bucket"][:1], _pack_keys(frequent_keys), *_pack_counts(
            frequent_counts
        )

    schema = f"bucket long, keys binary, {_COUNTS_SCHEMA}"
    partial_counts = map_batches(blocks.rows, count_per_block, schema)
    total_counts = map_groups(
        partial_counts, ["bucket"], merge_counts, schema, n_groups=n_buckets
    )
    return CountTable(save(total_counts), n_buckets, explode)


def join_counts(
    blocks: WordBlocks,
    tables: Sequence[CountTable],
    summarize: Callable[[np.ndarray, list[BlockCounts]], Columns],
    columns: str,
    save: SaveFn,
) -> DataFrame:
    """Look up the counts of every document's n-grams and call `summarize` on each block.

    `summarize` receives the block's document ids and one `BlockCounts` per table, and returns the
    output columns. Missing keys have a count of 0.
    """
    extractors = [table.explode for table in tables]
    matches = [
        save(_lookup_counts(blocks, table)).withColumn("table", F.lit(table_index))
        for table_index, table in enumerate(tables)
    ]

    def summarize_block(batches: Batches) -> Iterator[Columns]:
        rows = pa.Table.from_batches(batches)
        ((_, doc_ids, words),) = _decode_blocks(rows.slice(0, 1).to_batches())
        block_counts = []
        for table_index, extract_ngrams in enumerate(extractors):
            ngrams = extract_ngrams(words)
            keys, codes = np.unique(ngrams.values, return_inverse=True)
            counts = _unpack_counts(rows.filter(pc.equal(rows["table"], table_index)))
            block_counts.append(BlockCounts(ngrams.with_values(codes), keys, counts))
        yield summarize(doc_ids, block_counts)

    # Buckets are key ranges, so sorting by bucket aligns the counts with the sorted keys.
    combined = union_all([blocks.rows, *matches])
    return map_groups(
        combined,
        ["block"],
        summarize_block,
        columns,
        ["table", "bucket"],
        blocks.n_buckets,
    )


def _lookup_counts(blocks: WordBlocks, table: CountTable) -> DataFrame:
    """Return the table's counts for each block's distinct keys, one row per block and bucket."""
    n_buckets = table.n_buckets
    extract_ngrams = table.explode

    def extract_distinct_keys(batches: Batches) -> Iterator[Columns]:
        for block_id, _, words in _decode_blocks(batches):
            keys = np.sort(extract_ngrams(words).values)
            buckets, by_bucket = _split_by_bucket(
                keys[run_offsets(keys)[:-1]], n_buckets
            )
            yield np.full(len(buckets), block_id), buckets, _pack_keys(by_bucket)

    def probe_bucket(batches: Batches) -> Iterator[Columns]:
        table_keys = None
        for batch in batches:
            if table_keys is None:
                # The count table's row, if any, has a null block and sorts first. A sentinel key
                # keeps the binary search results in bounds.
                n_table_rows = batch["block"].null_count
                table_keys = np.append(
                    _unpack_keys(batch["keys"][:n_table_rows]), ~np.uint64(0)
                )
                table_counts = np.append(
                    _unpack_counts(batch.slice(0, n_table_rows)), 0
                )
                batch = batch.slice(n_table_rows)
            probe_keys = _unpack_keys(batch["keys"])
            positions = np.searchsorted(table_keys, probe_keys)
            counts = np.where(
                table_keys[positions] == probe_keys, table_counts[positions], 0
            )
            lengths = pc.binary_length(batch["keys"]).to_numpy() // FINGERPRINT_BYTES
            yield batch["block"], batch["bucket"], *_pack_counts(
                RaggedArray.of_lengths(counts, lengths)
            )

    # Replicate a smaller corpus's table and salt the lookups so they spread over enough tasks.
    n_replicas = math.ceil(blocks.n_buckets / n_buckets)
    replicated = table.rows.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    block_keys = map_batches(
        blocks.rows, extract_distinct_keys, "block long, bucket long, keys binary"
    )
    combined = union_all(
        [
            replicated,
            block_keys.withColumn("copy", F.pmod(F.hash("block"), F.lit(n_replicas))),
        ]
    )
    schema = f"block long, bucket long, {_COUNTS_SCHEMA}"
    return map_groups(
        combined,
        ["bucket", "copy"],
        probe_bucket,
        schema,
        ["block"],
        n_buckets * n_replicas,
    )


def _decode_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray, RaggedArray]]:
    """Yield each block's id, document ids and word hashes."""
    dtypes = {
        "doc_ids": np.int64,
        "offsets": np.int64,
        "codes": np.int32,
        "vocabulary": np.uint64,
    }
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            doc_ids, offsets, codes, vocabulary = (
                np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in dtypes.items()
            )
            yield block_id, doc_ids, RaggedArray(vocabulary[codes], offsets)


def _split_by_bucket(
    sorted_keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, RaggedArray]:
    shift = np.uint64(32)
    buckets = (((sorted_keys >> shift) * np.uint64(n_buckets)) >> shift).view(np.int64)
    offsets = run_offsets(buckets)
    return buckets[offsets[:-1]], RaggedArray(sorted_keys, offsets)


def _pack_keys(keys: RaggedArray) -> pa.Array:
    low_bytes = (
        keys.values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES]
    )
    return RaggedArray(low_bytes.ravel(), keys.offsets * FINGERPRINT_BYTES).to_binary()


def _unpack_keys(packed: pa.Array) -> np.ndarray:
    low_bytes = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    padded = np.zeros((len(low_bytes) // FINGERPRINT_BYTES, 8), np.uint8)
    padded[:, :FINGERPRINT_BYTES] = low_bytes.reshape(-1, FINGERPRINT_BYTES)
    return padded.view("<u8").ravel()


def _pack_counts(counts: RaggedArray) -> tuple[pa.Array, pa.Array]:
    capped = counts.with_values(np.minimum(counts.values, LARGE_COUNT).astype(np.uint8))
    positions = np.flatnonzero(capped.values == LARGE_COUNT)
    large_counts = RaggedArray(
        counts.values[positions], np.searchsorted(positions, counts.offsets)
    )
    return capped.to_binary(), large_counts.to_arrow()


def _unpack_counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    capped = np.frombuffer(
        b"".join(rows["counts"].to_numpy(zero_copy_only=False)), np.uint8
    )
    counts = capped.astype(np.int64)
    counts[capped == LARGE_COUNT] = pc.list_flatten(rows["large_counts"]).to_numpy()
    return counts
