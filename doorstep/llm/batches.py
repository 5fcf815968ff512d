"""Utilities for processing Arrow batches inside tasks with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]
# The columns of a result batch in schema order, as lists, NumPy arrays or Arrow arrays.
Columns = Sequence

SLICE_BYTES = 4 << 20
RESULT_BATCH_BYTES = 1 << 20
GROUPS_PER_TASK = 16


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in one flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(list_array).to_numpy()
        return cls.of_lengths(pc.list_flatten(list_array).to_numpy(), lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(values)]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, computed independently of the other rows."""
        totals = np.zeros(len(self), np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        return RaggedArray(self.values[mask], prefix_sums(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value v with all values in row v of `lookup`."""
        expanded = lookup.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = prefix_sums(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all `columns`, plus the end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `target_bytes` of a text column, exceeding it by at most one row."""
    for batch in batches:
        byte_offsets = prefix_sums(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // target_bytes).tolist()):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Wrap `mapInArrow` for a function that yields plain columns, typed using `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(batches):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(result, arrow_schema.types)
            ]
            if not arrays or not len(arrays[0]):
                continue
            buffer.append(pa.record_batch(arrays, schema=arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size() + 1000
            if buffered_bytes >= RESULT_BATCH_BYTES:
                yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)
        # Workers are reused and would otherwise hold this task's peak memory while idle or
        # running another step.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema_ddl: str,
    order_by: Sequence[Column | str] = (),
    n_groups: int = 0,
) -> DataFrame:
    """Group by the integer `keys` and call `func` on each group's rows, sorted by `order_by`.

    Rows are streamed in batches, so a group need not fit in memory. `n_groups` is the estimated
    number of groups, assuming a few megabytes each. It scales the partition count beyond the
    session's shuffle partitions, keeping the data sorted per task constant as the corpus grows.
    """

    def split_by_group(batches: Batches) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_arrays).tolist()):
                yield [column[start] for column in key_arrays], batch.slice(
                    start, end - start
                )

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(split_by_group(batches), itemgetter(0)):
            yield from func(batch for _, batch in group)

    n_partitions = math.ceil(n_groups / GROUPS_PER_TASK)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = (
        df.repartition(n_partitions, *keys)
        if n_partitions > shuffle_partitions
        else df.repartition(*keys)
    )
    return map_batches(
        partitioned.sortWithinPartitions(*keys, *order_by),
        process_partition,
        schema_ddl,
    )
