"""Select documents similar to a trusted target distribution using importance resampling.

Based on Xie et al., "Data selection for language models via importance resampling" (2023). Two
generative models, bags of hashed unigrams and bigrams, are fitted: one to the documents labelled
good and one to the whole raw corpus. A document's importance weight is its likelihood ratio under
the two. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights.

The target contains no toxic text, but a few toxic words barely affect the weight of a long, fluent
document. A second likelihood ratio, toxic over non-toxic, is therefore computed for the few
indicator words that discriminate between the two classes. Documents flagged as toxic by these
words, at document or passage level, are excluded from sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    RaggedArray,
    map_batches,
    run_offsets,
    slice_batches,
)
from doorstep.llm.corpus import sample_by_hash, keep_ids, select_texts
from doorstep.llm.steps import save_result
from doorstep.llm.words import hash_strings, sliding, split_tokens
from doorstep.operators.ordered import with_running_totals

TOKEN = r"[\pL\pM\pN_]+|[^\pL\pM\pN_]+"
# Sentinel for a token that repeats the previous one, so that keyword-stuffed texts share n-grams.
REPEAT_TOKEN_HASH = np.uint64(1)


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for the importance and toxicity models.

    At most `most_labels` labelled documents are used, sampled by id hash; the raw model is fitted
    on every document. One in `held_out_every` labelled documents is held out of training to
    measure the weights of unseen text. The target is smoothed with `prior_per_bucket` n-grams per
    bucket from the raw model. Log weights of documents with more than `reference_ngrams` n-grams
    are normalized to that length, since length would otherwise dominate content.

    Words are hashed into `word_buckets` buckets. A word is a toxic indicator if at least
    `toxic_share` of the labelled documents containing it are toxic, with a log-likelihood ratio
    against chance of at least `least_evidence`. Passages are scanned for indicators in windows of
    `reference_ngrams` words.
    """

    buckets: int = 16_384
    most_labels: int = 200_000
    held_out_every: int = 4
    prior_per_bucket: float = 0.5
    reference_ngrams: int = 256
    seed: int = 0
    word_buckets: int = 1 << 24
    toxic_share: float = 0.75
    least_evidence: float = 8.0


class ToxicIndicators(NamedTuple):
    """Word buckets in ascending order, with their toxic to non-toxic log-likelihood ratios."""

    buckets: np.ndarray
    log_ratios: np.ndarray


def select_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Score each document and sample `k` of them by importance weight.

    Returns `doc_id`, `n_ngrams`, `log_weight`, `toxicity`, `sampling_key` and `selected` per row.

    `labels` has `doc_id`, `quality` and `toxic`. The target is the non-toxic documents of quality
    1. A null quality means unlabelled, a null `toxic` is treated as 0, and conflicting labels
    resolve to the worst. `k` defaults to the number of documents above the weight threshold that
    best separates good labels from bad, so that roughly all good documents are sampled. If either
    class is missing, it defaults to all documents.

    Documents without words have no weight. They, and documents whose `toxicity` exceeds the
    threshold that best separates the held-out toxic labels, have no sampling key and are never
    selected. If no threshold separates those labels (e.g. there are none), no document is treated
    as toxic.
    """
    texts = select_texts(docs)
    sampled_labels = save_result(_sample_labels(labels, config))
    is_good = F.col("is_good")
    is_non_toxic = ~F.col("is_toxic")
    is_held_out = F.hash("doc_id") % config.held_out_every == 0
    train_labels = sampled_labels.where(~is_held_out)
    log_ratios = _fit_log_ratios(
        texts, train_labels.where(is_good & is_non_toxic), config
    )
    indicators = _fit_toxic_indicators(texts, train_labels, config)
    weights = save_result(_compute_log_weights(texts, log_ratios, indicators, config))

    neg_toxicity = -F.col("toxicity")
    log_weight = F.col("log_weight")
    eligible = neg_toxicity > _find_best_threshold(
        weights, neg_toxicity, sampled_labels.where(is_held_out), is_non_toxic
    )
    if k is None:
        threshold = _find_best_threshold(
            weights, log_weight, sampled_labels.where(is_non_toxic | ~is_good), is_good
        )
        k = weights.where(eligible & (log_weight > threshold)).count()
    return gumbel_top_k(weights, k, config.seed, eligible)


def keep_selected(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Filter `docs` to the ids selected by `select_by_importance`, leaving the rows unchanged."""
    selected = select_by_importance(docs, labels, k, config).where("selected")
    return keep_ids(docs, selected)


def gumbel_top_k(
    weights: DataFrame, k: int, seed: int = 0, eligible: Column | bool = True
) -> DataFrame:
    """Sample `k` `eligible` rows of (`doc_id`, `log_weight`), adding `sampling_key` and `selected`.

    The noise is a hash of `seed` and the id, so task retries are deterministic. Ties go to the
    smaller id. Ranking is distributed, so `k` may be any fraction of the table.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    key = F.col("log_weight") - F.log(-F.log(uniform))
    keyed = weights.withColumn("sampling_key", F.when(F.lit(eligible), key))
    ranked = with_running_totals(
        keyed, [], [F.desc("sampling_key"), "doc_id"], {"rows": F.lit(1)}
    )
    selected = F.col("sampling_key").isNotNull() & (F.col("rows_so_far") <= k)
    return ranked.select(*keyed.columns, selected.alias("selected"))


def _sample_labels(labels: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Deduplicate labels by id and return a sample of `doc_id`, `is_good` and `is_toxic`."""
    quality, toxic = (F.col(name).cast("int") for name in ("quality", "toxic"))
    deduplicated = (
        labels.where(F.col("doc_id").isNotNull() & quality.isNotNull())
        .groupBy("doc_id")
        .agg(
            (F.min(quality) > 0).alias("is_good"),
            (F.count_if(toxic > 0) > 0).alias("is_toxic"),
        )
    )
    return sample_by_hash(deduplicated, "doc_id", config.most_labels, config.seed)


def _hash_tokens(texts: pa.Array) -> RaggedArray:
    tokens = split_tokens(texts, TOKEN)
    hashes = tokens.mapped(hash_strings(pc.utf8_lower(tokens.vocabulary)))
    is_repeat = (hashes.values == np.roll(hashes.values, 1)) & (hashes.positions() > 0)
    hashes.values[is_repeat] = REPEAT_TOKEN_HASH
    return hashes


def _bucketize(hashes: RaggedArray, n_buckets: int) -> RaggedArray:
    return hashes.with_values((hashes.values % np.uint64(n_buckets)).view(np.int64))


def _ngram_buckets(tokens: RaggedArray, n_buckets: int) -> list[RaggedArray]:
    """Return the hash buckets of each text's unigrams and bigrams."""
    return [_bucketize(ngrams, n_buckets) for ngrams in (tokens, sliding(tokens, 2))]


def _deduplicate_per_row(
    rows: RaggedArray, n_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row number, value) pairs. Values must be below `n_values`."""
    pair_keys = np.sort(rows.row_numbers() * n_values + rows.values)
    return np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], n_values)


def _fit_log_ratios(
    texts: DataFrame, target_ids: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Fit both models in one pass; return log(target probability / raw probability) per bucket."""
    n_buckets = config.buckets

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        raw_counts, target_counts = np.zeros((2, n_buckets), np.int64)
        for batch in slice_batches(batches, "text"):
            is_target = batch["is_good"].is_valid().to_numpy(zero_copy_only=False)
            for ngrams in _ngram_buckets(_hash_tokens(batch["text"]), n_buckets):
                raw_counts += np.bincount(ngrams.values, minlength=n_buckets)
                in_target = np.repeat(is_target, ngrams.lengths)
                target_counts += np.bincount(
                    ngrams.values[in_target], minlength=n_buckets
                )
        used_buckets = np.flatnonzero(raw_counts)
        yield used_buckets, raw_counts[used_buckets], target_counts[used_buckets]

    flagged_texts = texts.join(F.broadcast(target_ids), "doc_id", "left")
    totals = (
        map_batches(flagged_texts, count_ngrams, "bucket int, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    log_ratios = np.zeros(n_buckets)
    if len(totals):
        used_buckets, raw_counts, target_counts = (
            column.to_numpy() for column in totals.columns
        )
        raw_probs = raw_counts / raw_counts.sum()
        smoothed = target_counts + config.prior_per_bucket * n_buckets * raw_probs
        log_ratios[used_buckets] = np.log(smoothed / smoothed.sum() / raw_probs)
    return log_ratios


def _fit_toxic_indicators(
    texts: DataFrame, labels: DataFrame, config: ResamplingConfig
) -> ToxicIndicators:
    """Compute per-class document frequencies, collecting only the indicator words to the driver."""
    n_toxic, n_non_toxic = labels.agg(
        F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))
    ).first()
    if not n_toxic or not n_non_toxic:
        return ToxicIndicators(np.empty(0, np.int64), np.empty(0))

    def count_docs_per_bucket(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            words = _bucketize(_hash_tokens(batch["text"]), config.word_buckets)
            rows, buckets = _deduplicate_per_row(words, config.word_buckets)
            used_buckets, inverse, doc_counts = np.unique(
                buckets, return_inverse=True, return_counts=True
            )
            in_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[rows]
            toxic_counts = np.bincount(inverse[in_toxic], minlength=len(used_buckets))
            yield used_buckets, toxic_counts, doc_counts - toxic_counts

    toxic_count = F.col("toxic")
    non_toxic_count = F.col("others")
    pooled_rate = (toxic_count + non_toxic_count) / (n_toxic + n_non_toxic)
    evidence = sum(
        doc_count * F.zeroifnull(F.log(doc_count / total / pooled_rate))
        for doc_count, total in ((toxic_count, n_toxic), (non_toxic_count, n_non_toxic))
    )
    log_ratio = F.log(toxic_count / n_toxic) - F.log(
        (non_toxic_count + 0.5) / n_non_toxic
    )
    labelled = texts.join(F.broadcast(labels), "doc_id")
    indicators = (
        map_batches(
            labelled, count_docs_per_bucket, "bucket long, toxic long, others long"
        )
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
        .where(toxic_count >= config.toxic_share * (toxic_count + non_toxic_count))
        .where(evidence >= config.least_evidence)
        .select("bucket", log_ratio.alias("log_ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return ToxicIndicators(*(column.to_numpy() for column in indicators.columns))


def _score_toxicity(
    tokens: RaggedArray, indicators: ToxicIndicators, config: ResamplingConfig
) -> np.ndarray:
    """Return the higher of each text's document-level and passage-level log ratios.

    The document score sums the log ratios of the distinct indicators. An indicator that occurs less
    than once per window is proportionally more likely to be a chance hit and is discounted
    accordingly, so only density matters.
    """
    words = _bucketize(tokens, config.word_buckets)
    width = config.reference_ngrams
    positions = np.flatnonzero(np.isin(words.values, indicators.buckets, kind="table"))
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    buckets = words.values[positions]
    log_ratios = indicators.log_ratios[np.searchsorted(indicators.buckets, buckets)]

    pair_keys = rows * config.word_buckets + buckets
    _, first_idx, counts = np.unique(pair_keys, return_index=True, return_counts=True)
    penalties = np.log(np.maximum(words.lengths[rows[first_idx]] / (width * counts), 1))
    doc_scores = np.bincount(
        rows[first_idx], np.maximum(log_ratios[first_idx] - penalties, 0), len(words)
    )

    # Pad by one window between texts so that no window or passage crosses a document boundary.
    starts, scores = _score_passages(
        positions + rows * width, buckets, log_ratios, width
    )
    # Scattered indicators sometimes cluster by chance, so the maximum passage score of a non-toxic
    # text grows with its length. Use the mean ratio over its passages, which does not.
    offsets = run_offsets(rows[starts])
    log_sums = np.logaddexp.reduceat(scores, offsets[:-1])
    passage_scores = np.zeros(len(words))
    passage_scores[rows[starts[offsets[:-1]]]] = log_sums - np.log(np.diff(offsets))
    return np.maximum(doc_scores, passage_scores)


def _score_passages(
    positions: np.ndarray, buckets: np.ndarray, log_ratios: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split indicators at ascending `positions` into passages at gaps of `width` or more.

    Returns the index of each passage's first indicator, and the passage's score: the maximum sum of
    log ratios over its distinct indicators in any window of `width` words.
    """
    # An indicator only counts in windows that start after the previous occurrence of the same word.
    lookback = np.full(len(positions), width)
    bucket_order = np.argsort(buckets, kind="stable")
    is_repeat = np.diff(buckets[bucket_order]) == 0
    lookback[bucket_order[1:][is_repeat]] = np.minimum(
        np.diff(positions[bucket_order])[is_repeat], width
    )
    first_window = np.searchsorted(positions, positions - lookback, "right")

    window_scores = np.zeros(len(positions))
    active_idx = np.arange(len(positions))
    for lag in range(width):
        active_idx = active_idx[active_idx - lag >= first_window[active_idx]]
        window_scores[active_idx - lag] += log_ratios[active_idx]
    starts = np.flatnonzero(np.diff(positions, prepend=-width) >= width)
    return starts, np.maximum.reduceat(window_scores, starts)


def _compute_log_weights(
    texts: DataFrame,
    log_ratios: np.ndarray,
    indicators: ToxicIndicators,
    config: ResamplingConfig,
) -> DataFrame:
    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            tokens = _hash_tokens(batch["text"])
            ngrams_by_order = _ngram_buckets(tokens, len(log_ratios))
            n_ngrams = sum(ngrams.lengths for ngrams in ngrams_by_order)
            log_weights = sum(
                ngrams.with_values(log_ratios[ngrams.values]).sums()
                for ngrams in ngrams_by_order
            )
            yield batch["doc_id"], n_ngrams, log_weights, _score_toxicity(
                tokens, indicators, config
            )

    n_ngrams = F.col("n_ngrams")
    scale = F.try_divide(F.least(n_ngrams, F.lit(config.reference_ngrams)), n_ngrams)
    schema = "doc_id long, n_ngrams long, log_weight double, toxicity double"
    return map_batches(texts, score_batches, schema).withColumn(
        "log_weight", F.col("log_weight") * scale
    )


def _find_best_threshold(
    weights: DataFrame, score: Column, labels: DataFrame, positive: Column
) -> float:
    """Return the midpoint between adjacent labelled scores that minimizes misclassifications."""
    labelled = (
        weights.where(score.isNotNull())
        .join(F.broadcast(labels), "doc_id")
        .groupBy("doc_id", positive.alias("is_wanted"))
        .agg(F.min(score).alias("score"))
        .toArrow()
    )
    unique_scores, inverse = np.unique(
        labelled["score"].to_numpy(), return_inverse=True
    )
    is_positive = labelled["is_wanted"].to_numpy()
    # Raising the threshold past a negative example removes one error; past a positive, it adds one.
    errors = np.cumsum(
        np.bincount(inverse, np.where(is_positive, 1, -1), len(unique_scores))
    )[:-1]
    if not is_positive.any() or not (errors < 0).any():
        return -math.inf
    best_idx = errors.argmin()
    return float(unique_scores[best_idx] + unique_scores[best_idx + 1]) / 2
