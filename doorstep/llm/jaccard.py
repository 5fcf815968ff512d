"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

The join is size-aware (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018) and uses prefix filtering. With shingles sorted by ascending frequency, similar
sets share at least one shingle in their prefixes, or two if the prefixes are extended by one.

* *Small* sets use all two-shingle subsets of the prefix as signatures. There are few of these, and
  they rarely match by chance, even when both shingles are common.
* *Large* sets would produce too many subsets, so they use an inverted index of single shingles.
* The *boundary* between them is the set size that minimises the estimated total cost.

Posting lists are never expanded into all pairs. Each member is compared with the list's *pivot*,
the set with the highest mean shingle frequency, which resolves a near-duplicate group in linear
time. Only members that do not match the pivot are compared with the others, in bounded-size tiles,
by counting overlaps with an inverted index. There are no false negatives. Shingles are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    RaggedArray,
    map_groups,
    concat_ranges,
    run_offsets,
)
from doorstep.llm.corpus import keep_ids, deduplicate_by_id, select_texts
from doorstep.llm.ngram_counts import (
    BlockCounts,
    build_count_table,
    join_counts,
    build_word_blocks,
)
from doorstep.llm.steps import SaveFn, save_result, working_tables
from doorstep.llm.words import sliding
from doorstep.operators.combine import join_skewed
from doorstep.operators.graphs import connected_components

# Approximate cost of shuffling one subset, relative to scanning one posting list entry.
SUBSET_COST = 8
SIZE_CLASSES_PER_DOUBLING = 4
# Target number of shingles on each side of a tile, including a fixed overhead per set.
TILE_SHINGLES = 250_000
SET_OVERHEAD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard settings: two shingle sets match when 100 * intersection >= `percent` * union.

    Words are split on ASCII whitespace, with A-Z lower-cased. A document with fewer than
    `shingle_words` words has a single shingle of all its words; one with no words has no shingles.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be from 51 to 100"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    size_boundary: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    `component_id` is the smallest id in the document's connected component. Documents with no words
    never match. `size_boundary` is the minimum size of a large set, and defaults to a cost-based
    estimate. Neither it nor `tile_shingles` affects the result.
    """
    with working_tables() as save:
        members, edges = _similarity_join(
            docs, config, size_boundary, tile_shingles, False, save
        )
        components = connected_components(edges).select(
            F.col("node").alias("class_id"), "group_id"
        )
        grouped = join_skewed(members, components, "class_id", "left")
        component_id = F.coalesce("group_id", "class_id").alias("component_id")
        return save_result(grouped.select("doc_id", "n_shingles", component_id))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return class members (`doc_id`, `n_shingles`, `class_id`) and all edges (`source` < `target`).

    Documents with identical shingle sets form a class, identified by its smallest id, and edges
    connect similar classes. The edge count is quadratic in the number of near duplicates of a text;
    `find_near_duplicate_groups` avoids this cost.
    """
    with working_tables() as save:
        members, edges = _similarity_join(docs, config, None, TILE_SHINGLES, True, save)
        pairs = edges.where(F.col("source") < F.col("target")).distinct()
        return save_result(members), save_result(pairs)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each group unchanged.

    Ties on that id are broken by the greatest text; only the tied rows are sorted.
    """
    representatives = (
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), F.max("component_id").alias("component_id"))
        .where(F.col("doc_id") == F.col("component_id"))
    )
    unique_docs = keep_ids(docs, representatives.where(F.col("n_rows") == 1))
    duplicate_ids = representatives.where(F.col("n_rows") > 1)
    return (
        unique_docs
        if duplicate_ids.isEmpty()
        else unique_docs.union(deduplicate_by_id(keep_ids(docs, duplicate_ids)))
    )


def _similarity_join(
    docs: DataFrame,
    config: SimilarityConfig,
    size_boundary: int | None,
    tile_shingles: int,
    all_links: bool,
    save: SaveFn,
) -> tuple[DataFrame, DataFrame]:
    """Return class members and edges: all if `all_links`, otherwise enough to preserve connectivity."""
    percent = config.percent
    doc_sets = _build_shingle_sets(docs, config, save)
    class_columns = ("size", "shared", "typicality", "list_entries")
    sets = save(
        doc_sets.where(F.size("shared") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("class_id"),
            *(F.first(c).alias(c) for c in class_columns),
        )
    )
    members = doc_sets.select("doc_id", "size", "digest").join(
        sets.select("digest", "class_id"), "digest", "left"
    )

    if size_boundary is None:
        size_boundary = choose_size_boundary(sets, percent)
    pivot_assignments = save(
        _assign_pivots(_generate_signatures(sets, percent, size_boundary))
    )
    comparisons = save(_compare_with_pivots(pivot_assignments, sets, percent))
    needs_probe = F.lit(True) if all_links else ~F.col("linked")
    pivot_edges = (
        comparisons.where("linked")
        .select("class_id", "pivot_id")
        .toDF("source", "target")
    )
    scan = partial(_scan_tile, percent=percent, all_links=all_links)
    tiles = _build_tiles(comparisons, needs_probe, tile_shingles)
    return (
        members.select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
        ),
        pivot_edges.unionByName(
            map_groups(tiles, ["tile"], scan, "source long, target long")
        ),
    )


def _build_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, save: SaveFn
) -> DataFrame:
    """Compute the `size`, `digest` and join metadata of each document's shingle set.

    `shared` lists the shingles that also occur in another document, by ascending frequency. It is
    empty if there are too few to meet the similarity threshold, which prunes most of a corpus.
    """
    schema = (
        "doc_id long, size long, digest binary, shared array<long>, typicality double,"
        " list_entries long"
    )
    with working_tables() as save_temp:
        blocks = build_word_blocks(select_texts(docs), save_temp, lower_case=True)
        extract_shingles = partial(_distinct_shingles, width=config.shingle_words)
        frequencies = build_count_table(blocks, extract_shingles, 2, save_temp)
        summarize = partial(_summarize_sets, percent=config.percent)
        return save(join_counts(blocks, [frequencies], summarize, schema, save_temp))


def _distinct_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Return each document's distinct shingle hashes, ascending. Short documents are zero-padded."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    shingles = sliding(
        RaggedArray.of_lengths(padded, words.lengths + pad_lengths), width
    )
    for row in shingles:
        row.sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[run_offsets(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def _summarize_sets(
    doc_ids: np.ndarray, counted: list[BlockCounts], percent: int
) -> Columns:
    (shingles,) = counted
    keys = shingles.codes.with_values(
        shingles.keys[shingles.codes.values].view(np.int64)
    )
    frequencies = keys.with_values(shingles.counts[shingles.codes.values])
    n_shared = keys.with_values(frequencies.values > 1).sums()
    min_overlap = (percent * keys.lengths + 99) // 100

    shared = [np.empty(0, np.int64)] * len(keys)
    list_entries = np.zeros(len(keys), np.int64)
    for row in np.flatnonzero((n_shared >= min_overlap) & (n_shared > 0)):
        start, end = keys.offsets[row : row + 2]
        order = (
            start
            + np.argsort(frequencies.values[start:end], kind="stable")[-n_shared[row] :]
        )
        shared[row] = keys.values[order]
        list_entries[row] = frequencies.values[
            order[: n_shared[row] - min_overlap[row] + 1]
        ].sum()
    digests = [xxhash.xxh3_128_digest(row.tobytes()) for row in keys]
    mean_frequency = frequencies.sums() / np.maximum(keys.lengths, 1)
    return doc_ids, keys.lengths, digests, shared, mean_frequency, list_entries


def _prefix_length(percent: int, overlap: int) -> Column:
    """Return the `shared` prefix length covering the first `overlap` shingles common to any match."""
    min_overlap = F.ceil(F.col("size") * percent / 100)
    return F.least(F.size("shared") - min_overlap + overlap, F.size("shared")).cast(
        "int"
    )


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Return the size below which enumerating subsets is cheaper overall than scanning posting lists."""
    prefix_length = _prefix_length(percent, 2).cast("double")
    size_classes = (
        sets.groupBy(F.floor(F.log2("size") * SIZE_CLASSES_PER_DOUBLING))
        .agg(
            F.max("size").alias("largest"),
            F.sum(
                prefix_length * (prefix_length - 1) / 2 * SUBSET_COST
                - F.col("list_entries")
            ).alias("extra"),
        )
        .select("largest", "extra")
        .collect()
    )
    costs = [(0.0, 0)]
    for max_size, cost_delta in sorted(size_classes):
        costs.append((costs[-1][0] + cost_delta, max_size + 1))
    return min(costs)[1]


def _generate_signatures(
    sets: DataFrame, percent: int, size_boundary: int
) -> DataFrame:
    """Return one posting row per set and signature.

    `reach` is a positional filter: the size of the largest set that can still match if this is the
    first signature the two share. Small sets that could match a large set are also added to the
    single-shingle posting lists, with `active` set to false.
    """

    def build_postings(
        df: DataFrame, signature: Column, max_overlap: Column, active: Column
    ):
        max_match_size = F.floor(
            max_overlap.cast("long") * (100 + percent) / percent
        ) - F.col("size")
        return df.select(
            signature.alias("signature"),
            "digest",
            "size",
            "typicality",
            max_match_size.alias("reach"),
            active.alias("active"),
        )

    def explode_prefix(df: DataFrame, overlap: int) -> DataFrame:
        prefix = F.slice("shared", 1, _prefix_length(percent, overlap))
        with_prefix = df.withColumns({"prefix": prefix, "n_shared": F.size("shared")})
        return with_prefix.select("*", F.posexplode("prefix").alias("place", "shingle"))

    n_remaining = F.col("n_shared") - F.col("place")
    is_large = F.col("size") >= size_boundary
    subsets = explode_prefix(sets.where(~is_large), 2).withColumn(
        "earlier", F.explode(F.slice("prefix", 1, F.col("place")))
    )
    single_shingles = explode_prefix(
        sets.where(F.col("size") * 100 >= size_boundary * percent), 1
    )
    return build_postings(
        subsets, F.xxhash64("earlier", "shingle"), n_remaining + 1, F.lit(True)
    ).unionByName(
        build_postings(single_shingles, F.col("shingle"), n_remaining, is_large)
    )


def _assign_pivots(signatures: DataFrame) -> DataFrame:
    """Return distinct (`pivot`, `digest`) rows such that any two matching sets share a pivot."""
    posting_stats = (
        signatures.groupBy("signature")
        .agg(
            F.max(F.struct("typicality", "digest"))["digest"].alias("pivot"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
            ((F.count("*") > 1) & F.bool_or("active")).alias("has_pairs"),
        )
        .where("has_pairs")
    )
    return (
        join_skewed(signatures, posting_stats.hint("merge"), "signature")
        .where(
            (F.col("reach") >= F.col("smallest")) & (F.col("size") <= F.col("farthest"))
        )
        .select("pivot", "digest")
        .distinct()
    )


def _compare_with_pivots(
    pivot_assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compute whether each set matches its pivot, and their symmetric difference (`changes`)."""
    candidates = sets.select("digest", "class_id", "size", "shared")
    pivots = candidates.toDF("pivot", "pivot_id", "pivot_size", "pivot_shared")
    symmetric_diff = F.concat(
        F.array_except("shared", "pivot_shared"),
        F.array_except("pivot_shared", "shared"),
    )
    overlap = (F.size("shared") + F.size("pivot_shared") - F.size("changes")) / 2
    return (
        pivot_assignments.join(candidates, "digest")
        .join(pivots, "pivot")
        .withColumn("changes", symmetric_diff)
        .select(
            "pivot",
            "pivot_id",
            "class_id",
            "size",
            F.size("shared").alias("n_shared"),
            "changes",
            _meets_threshold(
                overlap, F.col("size") + F.col("pivot_size"), percent
            ).alias("linked"),
        )
    )


def _meets_threshold(overlap, size_sum, percent: int):
    return 100 * overlap >= percent * (size_sum - overlap)


def _build_tiles(
    comparisons: DataFrame, needs_probe: Column, tile_shingles: int
) -> DataFrame:
    """Hash-partition each pivot's probe sets and all its sets; a tile pairs one bucket of each."""
    weight = F.size("changes") + SET_OVERHEAD
    grids = (
        comparisons.groupBy("pivot")
        .agg(
            F.ceil(F.sum(F.when(needs_probe, weight)) / tile_shingles).alias("rows"),
            F.ceil(F.sum(weight) / tile_shingles).alias("columns"),
        )
        .where(F.col("rows") > 0)
    )
    with_grid = join_skewed(comparisons, grids, "pivot")

    def replicate_to_tiles(
        df: DataFrame, hash_axis: str, replica_axis: str, is_probe: bool
    ) -> DataFrame:
        buckets = {
            hash_axis: F.pmod(F.xxhash64("class_id"), hash_axis) + 1,
            replica_axis: F.col("part"),
        }
        return df.withColumn(
            "part", F.explode(F.sequence(F.lit(1), replica_axis))
        ).select(
            F.xxhash64("pivot", buckets["rows"], buckets["columns"]).alias("tile"),
            F.lit(is_probe).alias("probes"),
            *("class_id", "size", "n_shared", "changes"),
        )

    probe_side = replicate_to_tiles(
        with_grid.where(needs_probe), "rows", "columns", True
    )
    return probe_side.unionByName(
        replicate_to_tiles(with_grid, "columns", "rows", False)
    )


def _scan_tile(batches: Batches, percent: int, all_links: bool) -> Iterator[Columns]:
    """Build an inverted index on one side of a tile and probe it with the other to count overlaps.

    Only the small diffs against the pivot are indexed: two sets differ exactly where their diffs do.
    """
    tile = pa.Table.from_batches(batches)
    ids, sizes, n_shared = (
        tile[name].to_numpy() for name in ("class_id", "size", "n_shared")
    )
    diffs = RaggedArray.from_arrow(tile["changes"])
    base_overlap = n_shared - diffs.lengths
    is_probe = tile["probes"].to_numpy()
    probe_rows = np.flatnonzero(is_probe)
    build_rows = np.flatnonzero(~is_probe)

    build_diffs = diffs.take(build_rows)
    order = np.argsort(build_diffs.values)
    shingles = build_diffs.values[order]
    postings = build_diffs.row_numbers()[order]
    groups = build_rows.copy()
    for probe, probe_diff in zip(probe_rows, diffs.take(probe_rows)):
        starts, ends = (
            np.searchsorted(shingles, probe_diff, side) for side in ("left", "right")
        )
        diff_overlap = np.bincount(
            postings[concat_ranges(starts, ends - starts)], minlength=len(build_rows)
        )
        overlap = (base_overlap[probe] + base_overlap[build_rows]) // 2 + diff_overlap
        matched_groups = np.unique(
            groups[_meets_threshold(overlap, sizes[probe] + sizes[build_rows], percent)]
        )
        if len(matched_groups) > 1 and not all_links:
            groups[np.isin(groups, matched_groups)] = matched_groups[0]
        targets = ids[matched_groups][ids[matched_groups] != ids[probe]]
        yield np.full(len(targets), ids[probe]), targets
