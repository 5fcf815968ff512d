from itertools import combinations

import pytest

from doorstep.llm.jaccard import (
    SimilarityConfig,
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted


def make_varied_corpus() -> list[list[str]]:
    """Build borderline near-duplicates of many sizes, a similarity chain and low-vocabulary texts."""
    corpus = [apply_random_edits(random_words(1, 120), n, n % 5) for n in range(120)]
    for size in (4, 12, 30, 33, 60, 400):
        corpus += [
            apply_random_edits(random_words(size, size), n, n * size // 150)
            + ["end"] * n
            for n in range(8)
        ]
    corpus += [random_words(2, 400)[start : start + 100] for start in range(0, 200, 4)]
    corpus += [random_words(n, n % 40, vocabulary=4) for n in range(80)]
    return corpus


def shingle_sets(corpus: list[list[str]], width: int) -> list[set]:
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in corpus
    ]


def links(sets: list[set], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(3, 90, None), (5, 80, 0), (3, 90, 10**6), (2, 70, 32)],
)
def test_groups_match_brute_force_for_any_size_boundary(
    cluster, width, percent, boundary
):
    corpus = make_varied_corpus()
    sets = shingle_sets(corpus, width)
    labels = list(range(len(sets)))
    for pair in links(sets, percent):
        low, high = sorted(labels[doc_id] for doc_id in pair)
        if low != high:
            labels = [low if label == high else label for label in labels]

    docs = documents(cluster, map(" ".join, corpus))
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(width, percent), boundary, tile_shingles=1500
    )
    assert collect_sorted(groups) == [
        (n, len(sets[n]), labels[n]) for n in range(len(sets))
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets(cluster):
    corpus = make_varied_corpus()
    sets = shingle_sets(corpus, 3)
    class_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    members, pairs = find_similar_pairs(
        documents(cluster, map(" ".join, corpus)), SimilarityConfig(3, 85)
    )
    assert collect_sorted(members, "doc_id", "class_id") == list(enumerate(class_ids))
    assert collect_sorted(pairs) == [
        (i, j) for i, j in links(sets, 85) if {i, j} <= set(class_ids)
    ]


def test_size_boundary_is_subset_enumeration_break_even_point(spark):
    def compute_boundary(entries_by_size: dict[int, int]) -> int:
        rows = [(size, list(range(size)), n) for size, n in entries_by_size.items()]
        sets = make_dataframe(
            spark, rows, "size long, shared array<long>, list_entries long"
        )
        return choose_size_boundary(sets, 90)

    assert compute_boundary({10: 4, 100: 22, 1000: 202}) == 0
    assert compute_boundary({10: 5000, 100: 5000, 1000: 5000}) == 101


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_doc_words = random_words(1, 100_000)
    expected_rows = [
        (-1, "Only two", "a"),
        (1, None, None),
        (2, "", "a"),
        (3, " ", "a"),
        (4, "É", "a"),
    ]
    expected_rows += [(5, "é", "a"), (6, " ".join(long_doc_words), "a")]
    dropped_rows = [(-1, "Only two", "a"), (None, "x", "a"), (7, "only\tTWO", "b")]
    dropped_rows.append((8, " ".join(apply_random_edits(long_doc_words, 1, 50)), "b"))
    docs = with_conflicting_columns(
        make_dataframe(spark, expected_rows + dropped_rows, DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text", "source") == expected_rows
