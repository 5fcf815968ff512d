"""Tests for filtering documents by the ids an operator selects."""

import pytest

from doorstep.llm import corpus
from doorstep.llm.jaccard import drop_near_duplicates
from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted

IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**40, 2**63 - 2, 2**63 - 1]


def find_shuffles(df, capsys) -> list[str]:
    df.explain()
    return [
        line for line in capsys.readouterr().out.splitlines() if " Exchange " in line
    ]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_id_filters_handle_bitmap_and_bigint_boundaries(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(corpus, "MOST_BROADCAST_ROWS", most_broadcast)
    docs = with_conflicting_columns(
        make_dataframe(spark, [(n, "a", "b") for n in (*IDS, None)], DOCUMENT_SCHEMA)
    )
    listed_ids, other_ids = ([(n,) for n in IDS[start::2]] for start in (0, 1))
    ids = make_dataframe(
        spark, [*listed_ids, *listed_ids, (None,), (5,)], "doc_id long"
    )

    matched_df = corpus.keep_ids(docs, ids)
    unmatched_df = corpus.drop_ids(docs, ids)
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert (
        collect_sorted(matched_df, "doc_id"),
        collect_sorted(unmatched_df, "doc_id"),
    ) == (listed_ids, other_ids)


def test_filtering_by_millions_of_dense_ids_avoids_shuffle(cluster, capsys):
    docs = cluster.range(3_000_000).toDF("doc_id")
    filtered_df = corpus.keep_ids(docs, docs.where("doc_id % 3 > 0"))
    assert not find_shuffles(filtered_df, capsys)
    assert filtered_df.count() == 2_000_000


def test_deduplication_does_not_shuffle_text_when_ids_are_unique(cluster, capsys):
    docs = cluster.range(6).selectExpr(
        "id AS doc_id", "concat('text ', id % 2) AS text"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert not find_shuffles(deduplicated_df, capsys)
    assert collect_sorted(deduplicated_df) == [(0, "text 0"), (1, "text 1")]
