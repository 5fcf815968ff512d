"""Stupid Backoff language model scoring, to distinguish fluent documents from unusual ones.

Based on Brants et al., "Large language models in machine translation" (2007). A word's score is the
relative frequency of the longest known n-gram ending in it, multiplied by `discount` for each
backoff step:

    S(w | context) = count(context w) / count(context)     if count(context w) > 0
                   = discount * S(w | shorter context)     otherwise
    S(w)           = count(w) / N, or discount / N for an unknown word

The model is one hash-partitioned count table per order. Scoring joins the documents' exploded
n-grams with the tables and sums per document, so no single machine holds the whole model. Text is
split on ASCII whitespace without normalization; a document's first words use the available context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import Columns
from doorstep.llm.corpus import select_texts
from doorstep.llm.ngram_counts import (
    BlockCounts,
    CountTable,
    WordBlocks,
    build_count_table,
    join_counts,
    build_word_blocks,
)
from doorstep.llm.steps import SaveFn, save_result, working_tables
from doorstep.llm.words import sliding

NGRAM_ORDER = 3
DISCOUNT = 0.4


@dataclass(frozen=True)
class BackoffModel:
    """One count table per n-gram order, starting with unigrams, and the total word count."""

    tables: list[CountTable]
    n_words: int


def train(corpus: DataFrame, order: int = NGRAM_ORDER) -> BackoffModel:
    """Count all n-grams in `corpus` (doc_id, text). The tables are retained until Spark exits."""
    with working_tables() as save:
        return _count_ngrams(
            build_word_blocks(select_texts(corpus), save), order, 1, save_result
        )


def score(
    docs: DataFrame, model: BackoffModel, discount: float = DISCOUNT
) -> DataFrame:
    """Score each row of `docs` with a model trained on a separate corpus.

    Returns `doc_id`, `n_words`, `n_backed_off` (words that required backoff or are unknown),
    `n_unknown`, `log10_score` (summed over words) and `perplexity`. A document without words
    scores 0 and has null perplexity. For an empty model, N is 1 and every word is unknown.
    """
    with working_tables() as save:
        blocks = build_word_blocks(select_texts(docs), save)
        return _score(blocks, model, discount, leave_own_out=False, save=save)


def score_leave_one_out(
    docs: DataFrame, order: int = NGRAM_ORDER, discount: float = DISCOUNT
) -> DataFrame:
    """Score each row with a model trained on all other rows; returns the same columns as `score`.

    A document's own n-grams are subtracted from the counts, or it would always predict itself.
    Singleton n-grams then always have a count of 0, so they are pruned from the tables.
    """
    with working_tables() as save:
        blocks = build_word_blocks(select_texts(docs), save)
        model = _count_ngrams(blocks, order, 2, save)
        return _score(blocks, model, discount, leave_own_out=True, save=save)


def _count_ngrams(
    blocks: WordBlocks, order: int, min_count: int, save: SaveFn
) -> BackoffModel:
    tables = [
        build_count_table(blocks, partial(sliding, width=width), min_count, save)
        for width in range(1, order + 1)
    ]
    return BackoffModel(tables, blocks.n_words)


def _score(
    blocks: WordBlocks,
    model: BackoffModel,
    discount: float,
    leave_own_out: bool,
    save: SaveFn,
) -> DataFrame:
    summarize = partial(
        _sum_per_document,
        n_words=model.n_words,
        discount=discount,
        leave_own_out=leave_own_out,
    )
    schema_ddl = "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
    doc_scores = save_result(
        join_counts(blocks, model.tables, summarize, schema_ddl, save)
    )
    return doc_scores.withColumn(
        "perplexity", F.pow(10.0, -F.try_divide("log10_score", "n_words"))
    )


def _sum_per_document(
    doc_ids: np.ndarray,
    orders: list[BlockCounts],
    n_words: int,
    discount: float,
    leave_own_out: bool,
) -> Columns:
    words = orders[0].codes
    positions = words.positions()
    n_training_words = n_words - words.lengths * leave_own_out
    context_counts = np.repeat(np.maximum(n_training_words, 1), words.lengths)

    # Iterate from the lowest order up, so the longest known n-gram overwrites shorter matches.
    frequency = 1 / context_counts
    matched_order = np.zeros(len(positions), np.int64)
    for width, ngrams in enumerate(orders, 1):
        model_counts = ngrams.counts[ngrams.codes.values]
        counts = np.zeros(len(positions), np.int64)
        counts[positions >= width - 1] = (
            model_counts - _count_within_document(ngrams)
            if leave_own_out
            else model_counts
        )
        is_known = (counts > 0) & (context_counts > 0)
        frequency[is_known] = counts[is_known] / context_counts[is_known]
        matched_order[is_known] = width
        context_counts = np.roll(counts, 1)

    backoff_steps = np.minimum(positions + 1, len(orders)) - matched_order
    scores = np.log10(frequency) + backoff_steps * math.log10(discount)
    word_stats = (backoff_steps > 0, matched_order == 0, scores)
    return [
        doc_ids,
        words.lengths,
        *(words.with_values(values).sums() for values in word_stats),
    ]


def _count_within_document(ngrams: BlockCounts) -> np.ndarray:
    """Return, for each n-gram occurrence, that n-gram's count within its own document."""
    doc_counts = np.zeros(len(ngrams.keys), np.int64)
    counts = []
    for codes in ngrams.codes:
        np.add.at(doc_counts, codes, 1)
        counts.append(doc_counts[codes])
        doc_counts[codes] = 0
    return np.concatenate(counts)
