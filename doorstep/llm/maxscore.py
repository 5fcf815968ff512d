"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Vectors are sparse: `id`, `terms` and their signed integer `weights`. They are hash-partitioned into
shards, and each shard builds posting lists and evaluates a block of queries:

1. Each query term gets an upper bound on its score contribution in this shard.
2. The terms with the smallest bounds, whose sum is below the current k-th best score, are
   *non-essential*. The posting lists of the other, *essential* terms are traversed in full.
3. The non-essential lists are only probed, and only for vectors that can still enter the top k.

The per-shard top-k results are then merged for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.batches import Batches, Columns, RaggedArray, map_groups, run_offsets

SHARD_POSTINGS = 1_000_000
BLOCK_POSTINGS = 250_000

_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize `embeddings` (vec_id, embedding) to vectors: term i has weight floor(scale * x[i]).

    A row is dropped if its id or vector is null, or if a component is null, not finite, or too
    large for a 64-bit weight. Shorter vectors are treated as zero-padded.
    """
    vector = F.col("embedding").cast("array<double>")
    fits_int64 = F.forall(vector, lambda x: F.abs(x * scale) < 2.0**63)
    return embeddings.where(F.col("vec_id").isNotNull() & fits_int64).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform(vector, lambda _, index: index.cast("long")).alias("terms"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("weights"),
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_postings: int = SHARD_POSTINGS,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query: `query_id`, 1-based `rank`, `id`, `score`.

    Ties are broken by ascending id. A vector that shares no term with a query scores 0, and scores
    are clamped to the int64 range. `skip_own_id` excludes vectors with the query's id. Duplicate
    vectors are returned separately; queries with the same id share one ranking. Rows must not
    contain duplicate terms or nulls. Shard and block sizes do not affect the result.
    """
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = _count_partitions(vectors, shard_postings)
    n_blocks = max(
        _count_partitions(queries, block_postings),
        math.ceil(4 * parallelism / n_shards),
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            F.pmod(F.hash("id"), F.lit(n_partitions)).alias(partition_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
            F.lit(partition_col == "block").alias("is_query"),
            F.col("id").cast("long"),
            *(F.col(name).cast("array<long>") for name in ("terms", "weights")),
        )

    distinct_queries = queries.select("id", "terms", "weights").distinct()
    combined = partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).unionByName(
        partition_and_replicate(distinct_queries, "block", n_blocks, "shard", n_shards)
    )
    search = partial(_search_shard, k=k, skip_own_id=skip_own_id)
    schema = "query_id long, id long, score long"
    hits = map_groups(
        combined, ["shard", "block"], search, schema, ["id"], n_shards * n_blocks
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
    )
    return ranked.where(F.col("rank") <= k)


class PostingList:
    """The sorted indices of the rows that contain a term, with their weights."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, n_rows: int):
        self.rows, self.weights = rows, weights
        self._is_full = len(rows) == n_rows
        self._extremes = int(weights.min()), int(weights.max())

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on the term's score contribution for `query_weight`."""
        return max(
            0, query_weight * self._extremes[0], query_weight * self._extremes[1]
        )

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        rows = slice(None) if self._is_full else self.rows
        scores[rows] += self.weights.astype(scores.dtype, copy=False) * query_weight

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight in each of `rows`, or 0 where the term is absent."""
        if self._is_full:
            return self.weights[rows]
        positions = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return np.where(self.rows[positions] == rows, self.weights[positions], 0)


class Shard:
    """An inverted index over vectors sorted by ascending id."""

    def __init__(self, ids: np.ndarray, terms: RaggedArray, weights: np.ndarray):
        self.ids = ids
        order = np.argsort(terms.values, kind="stable")
        offsets = run_offsets(terms.values[order])
        postings = zip(
            RaggedArray(terms.row_numbers()[order], offsets),
            RaggedArray(weights[order], offsets),
        )
        self._lists = {
            term: PostingList(rows, row_weights, len(ids))
            for term, (rows, row_weights) in zip(
                terms.values[order[offsets[:-1]]].tolist(), postings
            )
        }

    def search(
        self, query: dict[int, int], k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores for a query that maps terms to weights."""
        terms = [
            (self._lists[t], weight) for t, weight in query.items() if t in self._lists
        ]
        terms.sort(key=lambda term: -term[0].bound(term[1]))
        bounds = [postings.bound(weight) for postings, weight in terms]
        # Suffix sums: entry i is an upper bound on the total contribution of terms[i:].
        remaining_bounds = list(accumulate(reversed(bounds), initial=0))[::-1]
        score_range = sum(
            postings.bound(weight) + postings.bound(-weight)
            for postings, weight in terms
        )
        scores = np.zeros(
            len(self.ids), np.int64 if score_range < _INT64_INFO.max // 2 else object
        )
        rows = np.flatnonzero(self.ids != excluded_id)

        def estimate_threshold(n_traversed: int) -> int:
            """Return a lower bound on the k-th best score by fully scoring the current top k."""
            top_rows = rows[np.argpartition(scores[rows], -k)[-k:]]
            full_scores = scores[top_rows]
            for postings, weight in terms[n_traversed:]:
                full_scores += (
                    postings.probe(top_rows).astype(scores.dtype, copy=False) * weight
                )
            return full_scores.min()

        # A term is essential while a row absent from all traversed lists could still enter the
        # top k. The threshold rises as scores accumulate, which makes more terms non-essential.
        threshold, n_traversed = -math.inf, 0
        while n_traversed < len(terms) and remaining_bounds[n_traversed] >= threshold:
            postings, weight = terms[n_traversed]
            postings.traverse(weight, scores)
            n_traversed += 1
            if len(rows) > k and n_traversed in (1, len(terms) // 4, len(terms) // 2):
                threshold = max(threshold, estimate_threshold(n_traversed))

        partial_scores = scores[rows]
        for (postings, weight), max_gain in zip(
            terms[n_traversed:], remaining_bounds[n_traversed:]
        ):
            is_competitive = partial_scores + max_gain >= threshold
            rows, partial_scores = rows[is_competitive], partial_scores[is_competitive]
            partial_scores += (
                postings.probe(rows).astype(scores.dtype, copy=False) * weight
            )
        meets_threshold = partial_scores >= threshold
        rows, full_scores = rows[meets_threshold], partial_scores[meets_threshold]
        top_k = np.argsort(-full_scores, kind="stable")[:k]
        return self.ids[rows[top_k]], np.clip(
            full_scores[top_k], _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)


def _search_shard(batches: Batches, k: int, skip_own_id: bool) -> Iterator[Columns]:
    table = pa.Table.from_batches(batches)
    ids = table["id"].to_numpy()
    is_query = table["is_query"].to_numpy()
    terms = RaggedArray.from_arrow(table["terms"])
    weights = RaggedArray.from_arrow(table["weights"])
    vector_rows = np.flatnonzero(~is_query)
    query_rows = np.flatnonzero(is_query)
    if not len(query_rows):
        return
    shard = Shard(
        ids[vector_rows], terms.take(vector_rows), weights.take(vector_rows).values
    )
    for query_id, query_terms, query_weights in zip(
        ids[query_rows], terms.take(query_rows), weights.take(query_rows)
    ):
        query = dict(zip(query_terms.tolist(), query_weights.tolist()))
        hit_ids, scores = shard.search(query, k, query_id if skip_own_id else None)
        yield np.full(len(hit_ids), query_id), hit_ids, scores


def _count_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    n_postings = vectors.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return math.ceil(n_postings / postings_per_partition)
