import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.substring_dedup import ShardingConfig, remove_duplicate_spans
from doorstep.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import make_dataframe, collect_sorted


def reference_substring_dedup(corpus: list[list[str]], width: int) -> list[list[str]]:
    seen, result = set(), []
    for words in corpus:
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        result.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
        seen.update(windows)
    return result


@given(st.lists(st.text("abc", max_size=14), max_size=5), st.text("abc", max_size=14))
@settings(deadline=None, max_examples=300)
def test_matching_statistics_are_the_longest_matches_in_earlier_documents(
    passages, text
):
    automaton = SuffixAutomaton()
    for doc_id, passage in enumerate(passages, -2):
        automaton.add(passage, doc_id)
    for n_earlier in range(len(passages) + 1):
        earlier_text = "|".join(passages[:n_earlier])
        assert automaton.matching_statistics(text, n_earlier - 2) == [
            max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
            for end in range(1, len(text) + 1)
        ]


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (50, ShardingConfig()),
        (7, ShardingConfig(crowd=3, probes_per_task=8, broadcast_bytes=0)),
        (12, ShardingConfig(crowd=500, probes_per_task=16, broadcast_bytes=2000)),
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding(cluster, width, sharding):
    passage = random_words(1, 60)
    base = random_words(2, 300)
    corpus = [
        random_words(100 + n, n) + passage + random_words(200 + n, 70)
        for n in range(60)
    ]
    corpus += [apply_random_edits(base, n % 30, 3) for n in range(50)]
    corpus += [random_words(n, 150, vocabulary=3) for n in range(10)]
    corpus += [["again"] * 400, ["again"] * width, ["again"] * (width - 1), []]
    corpus += [
        random_words(3, 30_000),
        random_words(4, 80) * 2,
        apply_random_edits(random_words(3, 30_000), 1, 100),
    ]
    docs = documents(cluster, map(" ".join, corpus))

    actual = collect_sorted(remove_duplicate_spans(docs, width, sharding))
    assert [
        (text.split(), n_words, n_removed) for _, text, n_words, n_removed in actual
    ] == [
        (deduped_words, len(words), len(words) - len(deduped_words))
        for words, deduped_words in zip(
            corpus, reference_substring_dedup(corpus, width)
        )
    ]


def test_dedup_handles_nulls_duplicate_ids_and_whitespace(spark):
    rows = [
        (-5, "a b\xa0b c", None),
        (-5, "a b\xa0b c", None),
        (None, "x y z", None),
        (1, "  x\n\na\tb\xa0b  c y z\n", None),
        (2, None, None),
        (3, "A b\xa0b c", None),
    ]
    assert collect_sorted(
        remove_duplicate_spans(make_dataframe(spark, rows, DOCUMENT_SCHEMA), 3)
    ) == [
        (-5, "a b\xa0b c", 3, 0),
        (-5, "a b\xa0b c", 3, 0),
        (1, "  x\n\ny z\n", 6, 3),
        (2, "", 0, 0),
        (3, "A b\xa0b c", 3, 0),
    ]
