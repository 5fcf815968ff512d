"""Deduplicate long passages that also appear in an earlier document, using suffix automata.

Documents are streamed through the suffix automata of *reference shards*. The matching statistics
give the longest earlier match at every word, and maximal spans of at least `min_words` are removed.

The reference is the corpus itself, so streaming everything through every shard would be quadratic.
Instead each window of `min_words` has an *anchor*, the minimum hash of its n-grams, which identical
windows share. Anchors that occur in only one document are pruned. Each remaining anchor identifies
the one shard in which the window can match. Hashes are only used for routing; the automata compare
the actual words.

Hot shards are broadcast, up to a size limit, so their probe passages are matched without a shuffle.
Every other shard is sent only to the tasks that have probes for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    run_offsets,
    slice_batches,
)
from doorstep.llm.corpus import apply_join_hint, keep_ids, select_texts
from doorstep.llm.steps import SaveFn, save_result, working_tables
from doorstep.llm.suffix_automaton import SuffixAutomaton
from doorstep.llm.words import sliding, split_words
from doorstep.operators.combine import join_skewed

MIN_WORDS = 50
# Each shard covers about this many words of the document in which they first occur.
SHARD_WORDS = 2048
MAX_BROADCAST_SHARDS = 1024

_SPAN_SCHEMA = "doc_id long, start int, end int"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class ShardingConfig:
    """Configuration for partitioning the work; no setting changes the result.

    A hot anchor, one with more than `crowd` occurrences (e.g. at the edge of boilerplate), is split
    into its individual windows. A shard needs only the first occurrence of each, which bounds its
    size. A shard is replicated for every `probes_per_task` occurrences. `broadcast_bytes` limits
    the total reference text in the broadcast automata.
    """

    crowd: int = 32
    probes_per_task: int = 1024
    broadcast_bytes: int = 1 << 20


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    config: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return word spans (`doc_id`, `start`, exclusive `end`) that cover all duplicate windows.

    A window is `min_words` consecutive words, split on ASCII whitespace and compared exactly. It is
    a duplicate if it appears in a document with a smaller id; repeats within a document do not
    count. Spans may overlap.
    """
    with working_tables() as save:
        passages = _find_candidate_passages(select_texts(docs), min_words, config, save)
        return save_result(_match_passages(passages, min_words, config.broadcast_bytes))


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    config: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, the original `n_words` and `n_removed` per row.

    Windows are compared on the original input, before any removal. Each word is removed with its
    trailing whitespace, and the rest of the text is unchanged. Rows with the same id are not
    deduplicated against each other, and positions found for any of them are removed from all.
    """
    spans = find_duplicate_spans(docs, min_words, config)
    spans_per_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    joined = select_texts(docs).join(
        apply_join_hint(spans_per_doc, spans.count()), "doc_id", "left"
    )
    return map_batches(
        joined, _remove_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def _find_candidate_passages(
    texts: DataFrame, min_words: int, config: ShardingConfig, save: SaveFn
) -> DataFrame:
    """Return candidate duplicate passages, each with its shard and role (reference or probe)."""
    find_ngram_runs = partial(
        _find_anchor_runs, min_words=min_words, anchor_words=(min_words + 2) // 3
    )
    find_window_runs = partial(
        _find_anchor_runs, min_words=min_words, anchor_words=min_words
    )
    run_schema = "anchor long, " + _SPAN_SCHEMA
    is_hot_anchor = F.col("occurrences") > config.crowd

    full_texts = texts.withColumn("start", F.lit(0))
    shared_runs = save(
        _assign_shards(
            save(map_batches(full_texts, find_ngram_runs, run_schema)), config
        )
    )
    candidate_docs = save(keep_ids(texts, shared_runs.select("doc_id").distinct()))

    single_group_columns = {
        "shard": F.lit(0).cast("long"),
        "copies": F.lit(1),
        "is_probe": F.lit(True),
    }
    hot_passages = _extract_passages(
        candidate_docs,
        shared_runs.where(is_hot_anchor).withColumns(single_group_columns),
    )
    window_runs = _assign_shards(
        save(map_batches(hot_passages, find_window_runs, run_schema)), config
    )

    # An n-gram anchor may match any earlier document; a full-window anchor needs only the first.
    runs = _assign_run_roles(
        shared_runs.where(~is_hot_anchor), F.col("doc_id") < F.col("last_doc")
    ).unionByName(_assign_run_roles(window_runs, F.col("doc_id") == F.col("first_doc")))
    return save(_extract_passages(candidate_docs, runs))


def _find_anchor_runs(
    batches: Batches, min_words: int, anchor_words: int
) -> Iterator[Columns]:
    """Emit one row per run of consecutive windows with the same anchor, with its word span."""
    for batch in slice_batches(batches, "text"):
        ngrams = sliding(split_words(batch["text"]).hashes(), anchor_words)
        anchors = sliding(ngrams, min_words - anchor_words + 1, np.minimum)
        rows = anchors.row_numbers()
        boundaries = run_offsets(anchors.values, rows)
        first_idx = boundaries[:-1]
        rows = rows[boundaries[:-1]]
        starts = batch["start"].to_numpy()[rows] + first_idx - anchors.offsets[rows]
        ends = starts + np.diff(boundaries) + min_words - 1
        yield anchors.values[first_idx].view(np.int64), batch["doc_id"].take(
            rows
        ), starts, ends


def _assign_shards(runs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Keep the runs whose anchor occurs in multiple documents, and assign each a shard.

    The shard key is derived from the anchor's first occurrence, so a long duplicate stays together.
    """
    n_replicas = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("occurrences") / config.probes_per_task)))
    )
    anchor_stats = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.floor(F.min("start") / SHARD_WORDS).alias("section"),
        )
        .where(F.col("first_doc") < F.col("last_doc"))
        .withColumn("copies", n_replicas.cast("int"))
    )
    shared_runs = join_skewed(runs, anchor_stats, "anchor")
    return shared_runs.withColumn(
        "shard", F.xxhash64("first_doc", "section", "copies")
    ).drop("anchor")


def _assign_run_roles(runs: DataFrame, is_reference: Column) -> DataFrame:
    """Explode each run into one row per role. A run can be a reference, a probe, or both."""
    roles = F.array(
        F.when(is_reference, False), F.when(F.col("doc_id") > F.col("first_doc"), True)
    )
    return runs.withColumn("is_probe", F.explode(roles)).where(
        F.col("is_probe").isNotNull()
    )


def _extract_passages(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the runs' text, merging adjacent or overlapping runs per document, shard and role."""

    def extract(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            passages = []
            doc_ids = batch["doc_id"].to_pylist()
            for doc_id, text, doc_runs in zip(doc_ids, batch["text"], batch["runs"]):
                words = text.as_buffer().to_pybytes().split()
                run_rows = doc_runs.values.flatten().to_numpy().reshape(-1, 5).tolist()
                for (shard, n_replicas, is_probe), rows in groupby(
                    sorted(run_rows), itemgetter(0, 1, 2)
                ):
                    for start, end in _merge_spans(row[3:] for row in rows):
                        passage = b" ".join(words[start:end])
                        passages.append(
                            (shard, n_replicas, bool(is_probe), doc_id, start, passage)
                        )
            yield list(zip(*passages))

    run_list = F.collect_list(
        F.array("shard", "copies", F.col("is_probe").cast("int"), "start", "end")
    )
    runs_per_doc = (
        runs.repartition("doc_id").groupBy("doc_id").agg(run_list.alias("runs"))
    )
    schema = (
        "shard long, copies int, is_probe boolean, doc_id long, start int, text string"
    )
    return map_batches(texts.join(runs_per_doc, "doc_id"), extract, schema)


def _match_passages(
    passages: DataFrame, min_words: int, broadcast_bytes: int
) -> DataFrame:
    is_hot_shard = F.col("shard").isin(_select_hot_shards(passages, broadcast_bytes))
    return _match_broadcast(passages.where(is_hot_shard), min_words).unionByName(
        _match_routed(passages.where(~is_hot_shard), min_words)
    )


def _select_hot_shards(passages: DataFrame, max_bytes: int) -> list[int]:
    """Return the top shards by probe-to-reference size ratio, up to `max_bytes` of reference text."""
    size = F.octet_length("text")
    top_shards = (
        passages.groupBy("shard")
        .agg(
            F.sum(F.when(~F.col("is_probe"), size)).alias("own"),
            F.sum(size).alias("all"),
        )
        .where(F.col("own").between(1, max_bytes))
        .orderBy((F.col("all") / F.col("own")).desc(), "shard")
        .take(MAX_BROADCAST_SHARDS)
    )
    cumulative_bytes = accumulate(row.own for row in top_shards)
    return [
        row.shard
        for row, total in zip(top_shards, cumulative_bytes)
        if total <= max_bytes
    ]


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_automaton(batches: Batches) -> Iterator[Columns]:
        builder = _ShardBuilder()
        for batch in batches:
            builder.add(batch)
        yield batch["shard"][:1], [cloudpickle.dumps(builder.automaton)]

    references = passages.where(~F.col("is_probe"))
    automata_df = map_groups(
        references,
        ["shard"],
        build_automaton,
        "shard long, automaton binary",
        ["doc_id"],
    )
    pickled = {shard: bytes(automaton) for shard, automaton in automata_df.collect()}
    broadcast = passages.sparkSession.sparkContext.broadcast(pickled)

    def match_probes(batches: Batches) -> Iterator[Columns]:
        automata = {}
        for batch in slice_batches(batches, "text"):
            shards = batch["shard"].to_pylist()
            for shard in set(shards) - automata.keys():
                automata[shard] = cloudpickle.loads(broadcast.value[shard])
            yield _find_maximal_spans(batch, map(automata.get, shards), min_words)

    return map_batches(passages.where("is_probe"), match_probes, _SPAN_SCHEMA)


def _match_routed(passages: DataFrame, min_words: int) -> DataFrame:
    def build_and_probe(batches: Batches) -> Iterator[Columns]:
        builder = _ShardBuilder()
        for batch in batches:
            n_references = batch["is_probe"].false_count
            builder.add(batch.slice(0, n_references))
            probes = batch.slice(n_references)
            yield _find_maximal_spans(
                probes, [builder.automaton] * len(probes), min_words
            )

    probe_replica = F.array(F.pmod(F.hash("doc_id"), "copies"))
    all_replicas = F.sequence(F.lit(0), F.col("copies") - 1)
    replica = F.explode(
        F.when(F.col("is_probe"), probe_replica).otherwise(all_replicas)
    )
    routed = passages.withColumn("copy", replica)
    return map_groups(
        routed, ["shard", "copy"], build_and_probe, _SPAN_SCHEMA, ["is_probe", "doc_id"]
    )


class _ShardBuilder:
    """Builds an automaton from reference passages in document order, skipping exact duplicates."""

    def __init__(self):
        self.automaton = SuffixAutomaton()
        self._seen = set()

    def add(self, references) -> None:
        for doc_id, text in zip(
            references["doc_id"].to_pylist(), references["text"].to_pylist()
        ):
            if text not in self._seen:
                self._seen.add(text)
                self.automaton.add(text.split(" "), doc_id)


def _find_maximal_spans(
    probes, automata: Iterable[SuffixAutomaton], min_words: int
) -> Columns:
    spans = []
    columns = (probes[name].to_pylist() for name in ("doc_id", "start", "text"))
    for automaton, doc_id, start, text in zip(automata, *columns):
        lengths = automaton.matching_statistics(text.split(" "), doc_id)
        matches = (
            (end - length, end)
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), start + 1
            )
            if length >= min_words and next_length <= length
        )
        spans += [(doc_id, *span) for span in _merge_spans(matches)]
    return list(zip(*spans))


def _merge_spans(sorted_spans: Iterable) -> list[list[int]]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        results = []
        texts = batch["text"].cast("binary").to_pylist()
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            n_words = n_remaining = len(text.split())
            if spans:
                words = _WORD_AND_SPACE.findall(text)
                for start, end in reversed(_merge_spans(sorted(spans))):
                    del words[start:end]
                leading_whitespace = text[: len(text) - len(text.lstrip())]
                text = leading_whitespace + b"".join(words)
                n_remaining = len(words)
            results.append((text, n_words, n_words - n_remaining))
        yield batch["doc_id"], *zip(*results)
