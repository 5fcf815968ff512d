import math

import pytest
from pyspark.sql import functions as F

from doorstep.llm.corpus import read_table
from doorstep.llm.quality import gumbel_top_k, keep_selected, select_by_importance
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_selection_predicts_held_out_labels(spark, large_data):
    docs, labels = (
        read_table(spark, large_data, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    selection = select_by_importance(docs, labels.where(~is_held_out))
    held_out_by_label = selection.join(labels.where(is_held_out), "doc_id").groupBy(
        "quality", "toxic"
    )
    rate_rows = collect_sorted(
        held_out_by_label.agg(F.avg(F.col("selected").cast("int")))
    )
    selection_rates = {(quality, toxic): rate for quality, toxic, rate in rate_rows}
    assert selection_rates[1, 0] >= 0.99 and selection_rates[0, 0] <= 0.03
    assert selection_rates[1, 1] <= 0.05 and selection_rates[0, 1] <= 0.03


def test_drops_fluent_text_containing_a_few_toxic_words(cluster):
    # These insults are made up for the test.
    insults = ["grobble", "Snarfhead", "plonkwit"]
    non_toxic = [random_words(n, 300, 200) for n in range(200)] + [
        random_words(200, 50_000, 200)
    ]
    toxic = [random_words(n, 300, 200) + insults[n % 2 :] for n in range(201, 261)]
    docs = documents(cluster, map(" ".join, non_toxic + toxic))
    labels = [(n, 1, 0) for n in range(120)] + [(n, 1, 1) for n in range(201, 241)]
    labels += [(201, 1, 0), (202, 1, None)]

    selected_df = keep_selected(docs, make_dataframe(cluster, labels, LABEL_SCHEMA))
    assert collect_sorted(selected_df, "doc_id") == [(n,) for n in range(201)]
    assert (
        keep_selected(
            docs, make_dataframe(cluster, labels, LABEL_SCHEMA), k=1000
        ).count()
        == 201
    )


def test_drops_long_toxic_text_and_keeps_long_non_toxic_text(cluster):
    # These insults are made up for the test.
    insults = [f"grobble{letter}" for letter in "abcdefghijkl"]

    def make_text(seed: int, n_words: int, insult_positions=()) -> str:
        words = random_words(seed, n_words, 200)
        for n, pos in enumerate(insult_positions):
            words[pos] = insults[(seed + n) % len(insults)]
        return " ".join(words)

    labelled_texts = [
        make_text(n, 200, [50] if n % 20 == 0 else []) for n in range(400)
    ]
    labelled_texts += [make_text(n, 200, [20, 90, 160]) for n in range(400, 520)]
    labels = make_dataframe(
        cluster, [(n, 1, int(n >= 400)) for n in range(520)], LABEL_SCHEMA
    )
    long_texts = {
        "clean": make_text(1, 100_000),
        "stray words": make_text(2, 100_000, [100, *range(0, 100_000, 2500)]),
        "toxic throughout": make_text(3, 100_000, range(0, 100_000, 70)),
        "thinly toxic throughout": make_text(4, 100_000, range(0, 100_000, 300)),
        "toxic passage": make_text(5, 100_000, [50_100, 50_220, 50_350]),
        "toxic end": make_text(6, 100_000, [-141, -71, -1]),
    }
    docs = documents(cluster, [*labelled_texts, *long_texts.values()])
    selected_ids = collect_sorted(keep_selected(docs, labels), "doc_id")
    assert [name for n, name in enumerate(long_texts, 520) if (n,) in selected_ids] == [
        "clean",
        "stray words",
    ]


def test_gumbel_top_k_samples_exactly_k_in_proportion_to_weights(cluster):
    is_high_weight = F.col("doc_id") % 2
    weights = (
        cluster.range(40_000)
        .toDF("doc_id")
        .withColumn("log_weight", is_high_weight * math.log(3))
    )
    rows = collect_sorted(
        gumbel_top_k(weights, 2000), "sampling_key", "selected", "doc_id"
    )
    assert [selected for _, selected, _ in rows] == [False] * 38_000 + [True] * 2000
    assert sum(doc_id % 2 for *_, doc_id in rows[-2000:]) == pytest.approx(1500, abs=70)


def test_drops_low_quality_text_and_handles_edge_case_rows(cluster):
    high_quality_rows = [
        (n, " ".join(random_words(n, 100, 200)), "a") for n in range(60)
    ]
    high_quality_rows += [
        high_quality_rows[-1],
        (70, " ".join(random_words(70, 100_000, 200)), None),
    ]
    # Synthetic keyword-stuffed documents.
    low_quality_rows = [
        (100 + n, f"{random_words(n, 1)[0]} " * 100, "a") for n in range(20)
    ]
    edge_case_rows = [
        (200, None, "a"),
        (201, " ", "a"),
        (None, high_quality_rows[0][1], "a"),
    ]
    docs = with_conflicting_columns(
        make_dataframe(
            cluster,
            high_quality_rows + low_quality_rows + edge_case_rows,
            DOCUMENT_SCHEMA,
        )
    )
    labels = [(n, 1, None) for n in range(30)] + [(100 + n, 0, 0) for n in range(10)]
    labels += [
        (0, 1, 0),
        (100, 1, 0),
        (40, None, 1),
        (None, 1, 0),
        (200, 1, 0),
        (999, 0, 0),
    ]

    selected_df = keep_selected(
        docs, with_conflicting_columns(make_dataframe(cluster, labels, LABEL_SCHEMA))
    )
    assert selected_df.columns == docs.columns
    assert collect_sorted(selected_df, "doc_id", "text", "source") == high_quality_rows


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, 0), (1, 1, 0)], [(0, 0, 0)], [(0, 1, 1)]]
)
def test_keeps_all_non_empty_documents_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, ["a b", "c d", "e f", ""])
    selected_df = keep_selected(docs, make_dataframe(spark, labels, LABEL_SCHEMA))
    assert collect_sorted(selected_df, "doc_id") == [(0,), (1,), (2,)]
