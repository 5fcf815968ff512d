"""Helpers for building synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    start end size count key kind digest shard block table edit place cell bits id offset length
    sequence_id text_hash is_good selected payload header address spans runs copy rank score
""".split()


def random_words(seed: int, n_words: int, vocabulary: int = 2000) -> list[str]:
    """Generate random lower-case words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return [
        "w" + str(n).translate(str.maketrans("0123456789", "abcdefghij"))
        for n in word_ids
    ]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(3)}"
        words[pos : pos + 1] = rng.choice(
            [[new_word], [words[pos], new_word], words[pos:][:2]]
        )
    return words


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0 and the conflicting columns."""
    rows = [(doc_id, text, f"owner{doc_id}/repo") for doc_id, text in enumerate(texts)]
    return with_conflicting_columns(make_dataframe(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).to_view(table)
    return connection.sql(sql)
