"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import pytest

from doorstep.llm.corpus import read_table
from doorstep.llm.decontamination import drop_contaminated, find_leaks
from doorstep.llm.reports import benchmark_leaks
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} buys {1} {2} of pears at the market and gives {3} half of them. "
    "If {4} then finds another {5} {6} under the tree, how much fruit does {7} have in the end?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Tom", 3, "kg", "Ann", "Tom", 3, "kg", "he")
SHORT_QUESTION = "Which river runs through old Vienna?"
CASES = {
    "literal": ORIGINAL,
    "capitals": ORIGINAL.upper().replace(" ", "\n"),
    "new values": QUESTION_TEMPLATE.format(
        "Ida", "1,200", "pounds", "Lee", "Ida", "1,200", "pounds", "she"
    ),
    "a word put in": QUESTION_TEMPLATE.format(
        "Ida", 9, "lb", "little Lee", "Ida", 9, "lb", "she"
    ),
    "numbers differ": QUESTION_TEMPLATE.format(
        "Ida", 7, "lb", "Lee", "Ida", 8, "lb", "she"
    ),
    "roles swapped": QUESTION_TEMPLATE.format(
        "Ida", 7, "lb", "Lee", "Lee", 7, "lb", "she"
    ),
    "names merged": QUESTION_TEMPLATE.format(
        "Ida", 7, "lb", "Ida", "Ida", 7, "lb", "she"
    ),
    "long quote": " ".join(ORIGINAL.split()[4:17]),
    "short quote": " ".join(ORIGINAL.split()[4:14]),
    "two variants": " ".join(
        QUESTION_TEMPLATE.format(name, 5, "tons", "Lee", name, 5, "tons", "she")
        for name in ("Ida", "Eve")
    ),
    "short item": SHORT_QUESTION.lower(),
    "tiny item": "Is it true?",
    "only slots": "Many Words With Capitals 1 2 3 " * 10,
}


@pytest.fixture(scope="module")
def leaks(cluster) -> dict[str, list[tuple]]:
    texts = [
        f"{' '.join(random_words(1, 20))} {case} {' '.join(random_words(2, 20))}"
        for case in CASES.values()
    ]
    items = [
        (1, ORIGINAL),
        (9, ORIGINAL),
        (None, SHORT_QUESTION),
        (3, "Is it true?"),
        (4, None),
        (5, ""),
    ]
    items.append((6, "Other Big Letters Here 4 5 6 " * 3))
    benchmark = with_conflicting_columns(
        make_dataframe(cluster, items, BENCHMARK_SCHEMA)
    )
    matches = collect_sorted(find_leaks(documents(cluster, texts), benchmark))
    return {
        name: [row[1:] for row in matches if row[0] == n]
        for n, name in enumerate(CASES)
    }


@pytest.mark.parametrize("case", ["literal", "capitals"])
def test_detects_literal_copies_with_word_offsets(leaks, case):
    assert leaks[case] == [(1, 20, 20 + len(ORIGINAL.split()), 1.0, 0)]


def test_detects_consistent_slot_substitutions(leaks):
    assert leaks["new values"] == [(1, 20, 20 + len(ORIGINAL.split()), 1.0, 8)]
    assert len(leaks["a word put in"]) == 1
    assert len(leaks["two variants"]) == 2


def test_number_slots_match_across_formats(spark):
    template = "On the {} day the baker uses {} of the flour by {} and sells {} loaves before noon."
    values = [("3rd", "0.5", "9", "25"), ("21st", "3/4", "10:30", "Forty-two")]
    values += [
        ("fifth", "one-third", "nine", "1,200"),
        ("twenty-first", "1/2", "7:05", "sixteen"),
    ]
    item, *variants = (template.format(*row) for row in values)
    non_match = template.format("last", "most", "hand", "one-off")
    leaks_df = find_leaks(
        documents(spark, [*variants, non_match]),
        make_dataframe(spark, [(1, item)], BENCHMARK_SCHEMA),
    )
    assert collect_sorted(leaks_df, "doc_id", "share", "n_changed_slots") == [
        (n, 1.0, 4) for n in range(3)
    ]


def test_consecutive_slots_require_matching_context_and_consistent_values(cluster):
    mean_template = "What is the mean of {} and {}?"
    median_template = (
        "The marks of the class were {} so what is the median of them all?"
    )
    sequence_template = "{} are the terms of which sequence?"
    old_values = "12, 15, 18, 21, 24, 27, 30"
    new_values = "2, 3, 5, 7, 11, 13, 17"
    items = [
        mean_template.format(old_values, 33),
        median_template.format(f"{old_values}, 30, 41, 42, 43, 44, 45, 46"),
        sequence_template.format(f"{old_values}, 33, 36"),
    ]
    variants = [
        mean_template.format(new_values, 19),
        median_template.format(f"{new_values}, 17, 51, 52, 53, 54, 55, 56"),
        median_template.format(f"{new_values}, 17, 51, 52, 53, 54, 55, 56, 57"),
        sequence_template.format(f"1, {new_values}, 19, 23"),
    ]
    non_matches = [
        f"Buses leave from stops {new_values} and 19.",
        f"Buses leave from stops {old_values}, 33, 1 are the terms.",
        mean_template.format("2, 3, 5", 7),
        median_template.format(f"{new_values}, 50, 51, 52, 53, 54, 55, 56"),
    ]
    benchmark = make_dataframe(cluster, list(enumerate(items)), BENCHMARK_SCHEMA)
    assert collect_sorted(
        find_leaks(documents(cluster, variants + non_matches), benchmark)
    ) == [
        (0, 0, 0, 14, 1.0, 8),
        (1, 1, 0, 28, 1.0, 14),
        (2, 1, 0, 29, 1.0, 14),
        (3, 2, 1, 16, 1.0, 9),
    ]


def test_detects_long_quotes_and_complete_short_items(leaks):
    assert len(leaks["long quote"]) == 1
    assert leaks["short item"] == [(None, 20, 26, 1.0, 0)]


@pytest.mark.parametrize(
    "case",
    [
        "numbers differ",
        "roles swapped",
        "names merged",
        "short quote",
        "tiny item",
        "only slots",
    ],
)
def test_ignores_different_questions_and_coincidental_matches(leaks, case):
    assert leaks[case] == []


def test_drop_contaminated_handles_edge_case_rows_and_preserves_columns(spark):
    long_text = " ".join(random_words(1, 200_000))
    expected_rows = [
        (1, None, None),
        (2, "", "a"),
        (3, "twice", "a"),
        (3, "twice", "a"),
        (4, long_text, "a"),
    ]
    dropped_rows = [
        (None, "x", "a"),
        (5, f"{long_text} {ORIGINAL}", "a"),
        (6, ORIGINAL, ""),
        (6, "x", ""),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, expected_rows + dropped_rows, DOCUMENT_SCHEMA)
    )
    clean_df = drop_contaminated(
        docs, make_dataframe(spark, [(1, ORIGINAL)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id", "text", "source") == expected_rows
    assert find_leaks(docs, make_dataframe(spark, [], BENCHMARK_SCHEMA)).count() == 0


def test_sample_corpus_contamination_flags_match_substring_search(spark, medium_data):
    def read_normalized_texts(table: str, id_column: str) -> dict[int, str]:
        rows = collect_sorted(read_table(spark, medium_data, table), id_column, "text")
        return {
            row_id: "".join(filter(str.isalnum, text.lower())) for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    assert collect_sorted(
        benchmark_leaks(spark, medium_data), "doc_id", "contaminated"
    ) == [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    ]
