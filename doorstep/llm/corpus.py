"""Helpers for reading corpus tables and filtering documents by operator results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.llm.steps import save_result
from doorstep.operators.combine import MOST_BROADCAST_ROWS
from doorstep.sources.feeds import input_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def select_texts(
    rows: DataFrame, key: str = "doc_id", text: str = "text", *extra_cols: str
) -> DataFrame:
    """Select `key`, `text` (empty if null) and `extra_cols` from rows with a non-null `key`."""
    return rows.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias(text),
        *(F.col(name).cast("string") for name in extra_cols),
    )


def apply_join_hint(rows: DataFrame, n_entries: int) -> DataFrame:
    """Add a hint for joining `rows`, holding `n_entries` ids or spans in total, to the documents.

    Small inputs are broadcast to avoid shuffling the text. Larger ones use a shuffle hash join to
    avoid sorting it.
    """
    return rows.hint(
        "broadcast" if n_entries <= MOST_BROADCAST_ROWS else "shuffle_hash"
    )


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids`, unchanged."""
    return _filter_by_id(docs, ids, "left_semi")


def drop_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is neither null nor in `ids`, unchanged."""
    return _filter_by_id(docs.where(F.col("doc_id").isNotNull()), ids, "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row with the lexicographically greatest text."""
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    return (
        docs.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def sample_by_hash(rows: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows, taking those with the smallest hash of `key`.

    Pre-filtering on the hash avoids having every partition send `max_rows` rows to the final merge.
    """
    unit_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    return (
        rows.where(unit_hash * rows.count() <= 2 * max_rows + 100)
        .orderBy(unit_hash, key)
        .limit(max_rows)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return `name`, appending underscores as needed to avoid colliding with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join with `ids` encoded as a sparse bitmap, where each row covers 64 consecutive ids."""
    doc_id = F.col("doc_id").cast("long")
    bucket = F.shiftright(doc_id, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    bucket_col = unique_column_name(docs, "cell")
    bits_col = unique_column_name(docs, "bits")
    bitmap = save_result(
        ids.groupBy(bucket.alias(bucket_col)).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    join_condition = (bucket == F.col(bucket_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return docs.join(apply_join_hint(bitmap, bitmap.count()), join_condition, how)
