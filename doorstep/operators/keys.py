"""Generate surrogate keys without a global sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.errors import DataQualityError

ID_BUCKETS = 1 << 20
# IDs are allocated in blocks of 2**BLOCK_BITS. One call needs at most half a block.
BLOCK_BITS = 52


def find_surrogate_key_offset(df: DataFrame, id_col: str) -> int:
    """Return an offset for `with_surrogate_key` that avoids overflow and ID collisions with `df`.

    This is the maximum existing ID, unless there are IDs near the end of the range.
    """
    max_id_by_block = dict(
        df.groupBy(F.shiftright(id_col, BLOCK_BITS)).agg(F.max(id_col)).collect()
    )
    block_limit = 1 << (63 - BLOCK_BITS)
    for block in (*range(block_limit), *range(-block_limit, 0)):
        block_start = block << BLOCK_BITS
        max_id = max_id_by_block.get(block, block_start)
        if max_id - block_start < 1 << (BLOCK_BITS - 1):
            return max_id
    raise DataQualityError(f"No range of {id_col} is free for new rows")


def with_surrogate_key(
    df: DataFrame, id_col: str, natural_key: Sequence[str], above: int = 0
) -> DataFrame:
    """Prepend a unique ID greater than `above`. Rows must be unique by `natural_key`.

    A 64-bit hash would collide at a few billion rows, and a global row number needs a global
    sort. Instead, rows are numbered within hash buckets and IDs are interleaved across buckets.
    IDs are not consecutive, but are deterministic for the same input across clusters and retries.
    Each partition is sorted by natural key so that range scans can skip pages.
    """
    bucket_window = Window.partitionBy("_lane").orderBy(*natural_key)
    relative_id = (F.row_number().over(bucket_window) - 1).cast(
        "long"
    ) * ID_BUCKETS + F.col("_lane")
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*natural_key), F.lit(ID_BUCKETS))
    )
    keyed = bucketed.select((relative_id + F.lit(above) + 1).alias(id_col), *df.columns)
    return keyed.sortWithinPartitions(*natural_key)
