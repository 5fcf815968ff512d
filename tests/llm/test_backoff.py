import math
from collections import Counter

import pytest

from doorstep.llm import backoff, ngram_counts
from tests.llm.support import DOCUMENT_SCHEMA, documents, random_words
from tests.support import assert_same_rows, make_dataframe, collect_sorted


def count_ngrams(words: list[str], order: int) -> Counter:
    widths = range(1, order + 1)
    counts = Counter(
        tuple(words[i : i + n]) for n in widths for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def word_score(ngram: tuple, counts: Counter) -> float:
    if not ngram:
        return 1 / max(counts[()], 1)
    if counts[ngram]:
        return counts[ngram] / counts[ngram[:-1]]
    return 0.4 * word_score(ngram[1:], counts)


def log_score(words: list[str], counts: Counter, order: int) -> float:
    ngrams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    return math.fsum(math.log10(word_score(ngram, counts)) for ngram in ngrams)


def test_leave_one_out_scores_match_reference(cluster):
    corpus = [random_words(n, n * 3, vocabulary=30) for n in range(40)]
    corpus += [corpus[9]] * 20 + [["alone"] * 9, random_words(0, 50_000, vocabulary=8)]
    total_counts = sum((count_ngrams(words, 4) for words in corpus), Counter())
    scores = backoff.score_leave_one_out(
        documents(cluster, map(" ".join, corpus)), order=4
    )
    assert_same_rows(
        collect_sorted(scores, "doc_id", "log10_score"),
        [
            (n, log_score(words, total_counts - count_ngrams(words, 4), 4))
            for n, words in enumerate(corpus)
        ],
    )


def test_model_scores_larger_corpus_with_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "KEYS_PER_BUCKET", 1)
    model = backoff.train(documents(spark, ["a b c", "a b d", "b c", None]))
    rows = [
        (1, "a b c", ""),
        (1, "a b c", ""),
        (2, "d b\nc", ""),
        (3, None, None),
        (None, "a", ""),
    ]
    scores = collect_sorted(
        backoff.score(
            make_dataframe(spark, [*rows, (4, "x " * 999, "")], DOCUMENT_SCHEMA), model
        )
    )

    seen_score = math.log10(2 / 8 * 2 / 2 * 1 / 2)
    backoff_score = math.log10(1 / 8 * (0.4 * 3 / 8) * (0.4 * 2 / 3))
    unknown_score = 999 * math.log10(0.4**3 / 8) - 3 * math.log10(0.4)
    assert_same_rows(
        scores,
        [
            *[(1, 3, 0, 0, seen_score, 10 ** (-seen_score / 3))] * 2,
            (2, 3, 2, 0, backoff_score, 10 ** (-backoff_score / 3)),
            (3, 0, 0, 0, 0.0, None),
            (4, 999, 999, 999, unknown_score, 10 ** (-unknown_score / 999)),
        ],
    )


def test_empty_model_treats_every_word_as_unknown(spark):
    model = backoff.train(documents(spark, []), order=1)
    ((n_unknown, log10_score),) = collect_sorted(
        backoff.score(documents(spark, ["a b"]), model), "n_unknown", "log10_score"
    )
    assert (n_unknown, log10_score) == (2, pytest.approx(2 * math.log10(0.4)))
