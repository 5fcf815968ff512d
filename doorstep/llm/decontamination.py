"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Benchmark items and documents are normalised to *templates*: text is lower-cased, punctuation is
removed, and numbers, names, units and pronouns are replaced with typed placeholders (*slots*).

    Tom buys 3 kg of pears for Ann.   ->   NAME buys NUMBER UNIT of pears for NAME

Sliding windows (n-grams) of the templates are hash-joined, and aligned matches are grouped into an
*occurrence*. An occurrence is a re-parameterised copy if its slots are consistent: a value repeated
in the item always has the same replacement, and distinct names remain distinct. Windows of the
literal tokens are also joined, to detect verbatim copies case-insensitively.

A template window that is mostly slots matches almost any text, so it is only checked near a match
of a *selective* window from the same item. Items with no selective window only match verbatim.

Corpus windows are pre-filtered with a bounded-size Bloom filter to reduce the join's shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    RaggedArray,
    map_batches,
    concat_ranges,
    slice_batches,
)
from doorstep.llm.corpus import drop_ids, keep_ids, select_texts
from doorstep.llm.steps import save_result
from doorstep.llm.words import hash_strings, sliding, split_tokens
from doorstep.operators.ordered import cumulative_window

WORD, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English vocabulary for each slot type.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
    first third fourth fifth sixth seventh eighth ninth tenth
""".split()
# Units also match with a plural "s" suffix.
UNIT_WORDS = """
    mm cm km meter metre kilometer kilometre inch inches foot feet yard mile
    mg kg gram kilogram ounce pound lb oz ton ml liter litre gallon cup
    second minute hour day week month year mph kph cent dollar euro percent degree
""".split()
PRONOUNS = "he she him her his hers himself herself".split()
# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a an the this that these those there it its i we you they my our your their each every all some
    if in on at of to for from with by as after before then and but or so
    how what when where which who why is are was were do does did can find calculate suppose
""".split()

# Match a number as a single token in any format: 1,200.5, 3/4, 10:30, 21st and twenty-five.
NUMERAL = (
    r"\pN+(?:[.,/:]\pN+)*(?i:(?:st|nd|rd|th)\b)?|(?i:(?:{0})(?:-(?:{0})\b)+)".format(
        "|".join(NUMBER_WORDS)
    )
)
TOKEN = rf"{NUMERAL}|\p{{Han}}|\pL[\pL\pM]*|[\p{{Sc}}%°]"

# Maximum number of tokens inserted or deleted between matches of the same occurrence.
MAX_DRIFT = 3
BLOOM_BITS_PER_WINDOW = 256
MAX_BLOOM_BITS = 1 << 28
BLOOM_HASH_SHIFTS = (0, 18, 36)

_WINDOW_SCHEMA = (
    "key long, id long, start long, n_tokens long, verbatim boolean, words array<long>,"
    " kinds array<byte>, selective boolean"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying an occurrence of a benchmark item as a leak.

    An occurrence is a leak if at least `least_tokens` tokens match verbatim, or if that many match
    the template, cover at least `least_share` of the item and have consistent slots. Shorter items
    must match in full. Items under `shortest_item` tokens are ignored, as they can match by chance.
    """

    window: int = 8
    least_tokens: int = 13
    least_share: float = 0.5
    shortest_item: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per leak of a `benchmark` item (item_id, text) into `docs` (doc_id, text).

    Output columns are `doc_id`, `item_id`, the token offsets `start` and `end`, `share` (the
    fraction of the item matched) and `n_changed_slots`. Items are deduplicated by text, keeping the
    smallest id. Items with a null id are still matched. An empty benchmark returns no rows.
    """
    items = save_result(
        benchmark.where(F.col("text").isNotNull())
        .groupBy(F.col("text").cast("string").alias("text"))
        .agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
        .withColumn("id", F.xxhash64("text"))
    )
    item_windows = save_result(
        map_batches(items, partial(_build_item_windows, rules=rules), _WINDOW_SCHEMA)
    )
    occurrences = _group_occurrences(
        _align_tokens(_match_windows(select_texts(docs), item_windows))
    )

    min_tokens = F.least(F.lit(rules.least_tokens), "n_tokens")
    coverage = F.col("n_matched") / F.col("n_tokens")
    is_template_leak = (
        (F.col("n_matched") >= min_tokens)
        & (coverage >= rules.least_share)
        & F.col("consistent")
    )
    return (
        occurrences.where((F.col("n_verbatim") >= min_tokens) | is_template_leak)
        .join(items.select(F.col("id").alias("item"), "item_id"), "item")
        .select(
            "doc_id",
            "item_id",
            "start",
            "end",
            coverage.alias("share"),
            "n_changed_slots",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows of `docs` whose id is null or has a detected leak. Other rows are unchanged."""
    return drop_ids(docs, find_leaks(docs, benchmark, rules))


def _tokenize_and_hash(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Tokenize `texts` and return the lower-cased token hashes and the kind of each token."""
    tokens = split_tokens(texts, TOKEN)
    normalized = pc.utf8_lower(pc.utf8_normalize(tokens.vocabulary, "NFKD"))

    def is_in(words: Sequence[str]) -> pa.Array:
        return pc.is_in(normalized, pa.array(words))

    def starts_with(pattern: str) -> pa.Array:
        return pc.match_substring_regex(tokens.vocabulary, f"^(?:{pattern})")

    units = [word + suffix for word in UNIT_WORDS for suffix in ("", "s")]
    conditions_by_priority = {
        NUMBER: pc.or_(starts_with(NUMERAL), is_in(NUMBER_WORDS)),
        UNIT: pc.or_(starts_with(r"\PL"), is_in(units)),
        PRONOUN: is_in(PRONOUNS),
        NAME: pc.and_not(starts_with(r"\p{Lu}"), is_in(SENTENCE_STARTERS)),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False)
        for condition in conditions_by_priority.values()
    ]
    kinds = np.select(masks, list(conditions_by_priority), WORD).astype(np.int8)
    return tokens.mapped(hash_strings(normalized)), tokens.mapped(kinds).values


def _build_windows(
    batch: pa.RecordBatch,
    widths: Sequence[int],
    select_indices: Callable[[RaggedArray, int], np.ndarray],
) -> Iterator[Columns]:
    """Yield rows for the verbatim and template windows that `select_indices` selects by key."""
    words, kinds = _tokenize_and_hash(batch["text"])
    template = words.with_values(
        np.where(kinds == WORD, words.values, kinds.astype(np.uint64))
    )
    for width in widths:
        for symbols in (words, template):
            keys = sliding(symbols, width)
            selected = select_indices(keys, width)
            rows = np.searchsorted(keys.offsets, selected, "right") - 1
            starts = selected - keys.offsets[rows]
            token_idx = (words.offsets[rows] + starts)[:, None] + np.arange(width)
            if symbols is template:
                # Skip template windows with no slots, which duplicate the verbatim window.
                has_slots = kinds[token_idx].any(axis=1)
                selected, rows, starts, token_idx = (
                    a[has_slots] for a in (selected, rows, starts, token_idx)
                )
            windows = RaggedArray.of_lengths(
                token_idx.ravel(), np.full(len(token_idx), width)
            )
            yield (
                keys.values[selected].view(np.int64),
                batch["id"].take(rows),
                starts,
                words.lengths[rows],
                np.full(len(rows), symbols is words),
                windows.with_values(
                    words.values[windows.values].view(np.int64)
                ).to_arrow(),
                windows.with_values(kinds[windows.values]).to_arrow(),
                2 * np.count_nonzero(kinds[token_idx], axis=1) <= width + 2,
            )


def _build_item_windows(batches: Batches, rules: LeakRules) -> Iterator[Columns]:
    """Yield all benchmark item windows. An item shorter than the window size is a single window."""

    def select_for_width(keys: RaggedArray, width: int) -> np.ndarray:
        counts = (
            keys.lengths
            if width == rules.window
            else (keys.lengths == 1).astype(np.int64)
        )
        return concat_ranges(keys.offsets[:-1], counts)

    widths = range(min(rules.shortest_item, rules.window), rules.window + 1)
    for batch in slice_batches(batches, "text", 1 << 20):
        yield from _build_windows(batch, widths, select_for_width)


def _build_document_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the windows of `texts` that pass a Bloom filter (at most 32 MB) of `item_windows`."""
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("words"))
    ).first()
    n_bits = min(BLOOM_BITS_PER_WINDOW << n_windows.bit_length(), MAX_BLOOM_BITS)
    bits = (
        F.shiftrightunsigned("key", shift).bitwiseAND(n_bits - 1)
        for shift in BLOOM_HASH_SHIFTS
    )
    nonzero_cells = (
        item_windows.select(F.explode(F.array(*bits)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    bloom = texts.sparkSession.sparkContext.broadcast(bitset)

    def probe_bloom_filter(keys: RaggedArray, _width: int) -> np.ndarray:
        indices = np.arange(len(keys.values))
        values = keys.values.view(np.int64)
        for shift in BLOOM_HASH_SHIFTS:
            bit = (values >> shift) & (n_bits - 1)
            hits = np.flatnonzero((bloom.value[bit >> 6] >> (bit & 63)) & 1)
            indices, values = indices[hits], values[hits]
        return indices

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            yield from _build_windows(batch, widths, probe_bloom_filter)

    return map_batches(texts, scan_batches, _WINDOW_SCHEMA)


def _match_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join `item_windows` to document windows, adding `doc_id`, offset `at` and tokens `seen`.

    `shift` is the item's implied start offset in the document. `drift` is null for direct matches;
    otherwise it is the offset from the position predicted by a selective seed match.
    """

    def find_candidates(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
        doc_windows = _build_document_windows(
            texts.withColumnRenamed("doc_id", "id"), item_windows
        )
        return doc_windows.select("key", "id", "start", "words").toDF(
            "key", "doc_id", "at", "seen"
        )

    can_match_directly = F.col("verbatim") | F.col("selective")
    direct_windows = item_windows.where(can_match_directly)
    unselective_windows = item_windows.where(~can_match_directly)
    # Without the hint, Spark might broadcast the document side, whose size it cannot estimate.
    matches = (
        find_candidates(texts, direct_windows)
        .join(direct_windows.hint("shuffle_hash"), "key")
        .withColumns(
            {"shift": F.col("at") - F.col("start"), "drift": F.lit(None).cast("int")}
        )
    )
    if unselective_windows.isEmpty():
        return matches

    matches = save_result(matches)
    seeds = matches.where("selective").select("doc_id", "id", "shift").distinct()
    seeds = save_result(seeds.join(unselective_windows, "id", "left_semi"))
    expected = (
        seeds.join(unselective_windows, "id")
        .withColumn("drift", F.explode(F.sequence(F.lit(-MAX_DRIFT), F.lit(MAX_DRIFT))))
        .withColumn("at", F.col("shift") + F.col("start") + F.col("drift"))
    )
    candidates = find_candidates(keep_ids(texts, seeds), unselective_windows)
    return matches.unionByName(
        candidates.join(expected.hint("merge"), ["doc_id", "at", "key"])
    )


def _align_tokens(matches: DataFrame) -> DataFrame:
    """Explode matched windows into one row per aligned pair of item and document tokens."""
    tokens = F.posexplode(F.arrays_zip("kinds", "words", "seen")).alias("step", "token")
    return matches.select("*", tokens).select(
        "doc_id",
        F.col("id").alias("item"),
        "n_tokens",
        "verbatim",
        "shift",
        "drift",
        (F.col("at") + F.col("step")).alias("position"),
        (F.col("start") + F.col("step")).alias("place"),
        F.col("token.kinds").alias("kind"),
        F.col("token.words").alias("original"),
        F.col("token.seen").alias("seen"),
    )


def _group_occurrences(aligned: DataFrame) -> DataFrame:
    """Group aligned tokens into occurrences, with match counts and a slot consistency flag."""
    pair_keys = ["doc_id", "item", "n_tokens"]
    tokens = aligned.groupBy(
        *pair_keys, "shift", "position", "place", "kind", "original", "seen"
    ).agg(
        F.max("verbatim").alias("verbatim"),
        F.min(F.zeroifnull(F.abs("drift") + 1)).alias("doubt"),
    )
    shift_window = Window.partitionBy(*pair_keys).orderBy(
        "shift", "place", "position", "seen"
    )
    is_new_occurrence = F.col("shift") - F.lag("shift").over(shift_window) > MAX_DRIFT
    occurrence_tokens = tokens.withColumn("begins_anew", is_new_occurrence).withColumn(
        "occurrence", F.count_if("begins_anew").over(cumulative_window(shift_window))
    )
    # Consecutive slots can align in several ways; keep the lowest-drift match per token on each side.
    for offset_col in ("place", "position"):
        rank_window = Window.partitionBy(*pair_keys, "occurrence", offset_col).orderBy(
            "doubt", "position", "place"
        )
        is_best_match = (F.col("doubt") == 0) | (F.rank().over(rank_window) == 1)
        occurrence_tokens = occurrence_tokens.withColumn(
            "is_kept", is_best_match
        ).where("is_kept")

    def count_distinct_if(condition, *columns: str):
        return F.size(F.collect_set(F.when(condition, F.struct(*columns))))

    is_slot = F.col("kind").isin(NUMBER, NAME, UNIT)
    is_name = F.col("kind") == NAME
    values_consistent = count_distinct_if(
        is_slot, "original", "seen"
    ) == count_distinct_if(is_slot, "original")
    names_distinct = count_distinct_if(is_name, "original") == count_distinct_if(
        is_name, "seen"
    )
    return occurrence_tokens.groupBy(*pair_keys, "occurrence").agg(
        F.min("position").alias("start"),
        (F.max("position") + 1).alias("end"),
        count_distinct_if(F.lit(True), "place").alias("n_matched"),
        count_distinct_if(F.col("verbatim"), "place").alias("n_verbatim"),
        count_distinct_if(F.col("original") != F.col("seen"), "place").alias(
            "n_changed_slots"
        ),
        (values_consistent & names_distinct).alias("consistent"),
    )
