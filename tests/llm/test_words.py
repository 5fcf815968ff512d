import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.batches import RaggedArray, map_groups, slice_batches
from doorstep.llm.words import sliding, split_tokens, split_words
from tests.support import make_dataframe, collect_sorted, new_session_with_settings

TEXTS = st.lists(
    st.text(alphabet=" \t\n\x0b\x0c\r\x00\x1c\x85\xa0ab,é😀"), min_size=1, max_size=6
)
ROWS = st.lists(st.lists(st.integers(0, 2), max_size=20), max_size=5)


def decode_words(words) -> list[list[str]]:
    return [words.vocabulary.take(codes).to_pylist() for codes in words.codes]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace_only(texts):
    column = pa.array(["skipped row", *texts])[1:]
    assert decode_words(split_words(column)) == [
        re.findall("[^ \t-\r]+", text) for text in texts
    ]
    assert decode_words(split_tokens(column, r"\pL+")) == [
        re.findall("[abé]+", text) for text in texts
    ]


@given(ROWS, st.integers(1, 9))
@settings(deadline=None)
def test_sliding_windows_respect_row_boundaries_and_hash_without_collisions(
    rows, width
):
    values = np.array([value for row in rows for value in row], np.uint64)
    ragged = RaggedArray.of_lengths(values, [len(row) for row in rows])
    windows = [
        tuple(row[i : i + width]) for row in rows for i in range(len(row) - width + 1)
    ]
    assert sliding(ragged, width, np.minimum).values.tolist() == list(map(min, windows))
    hashes = sliding(ragged, width).values.tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert ragged.sums().tolist() == list(map(sum, rows))


def test_slice_batches_keeps_all_rows_and_splits_after_oversized_row():
    batch = pa.record_batch({"text": ["a" * 3, "b" * 50, "c" * 3, "", "d" * 3]})
    assert [len(chunk) for chunk in slice_batches([batch], "text", 10)] == [2, 3]


def test_map_groups_preserves_sort_order_across_batches(spark):
    session = new_session_with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    df = make_dataframe(
        session, [(value % 2, value) for value in range(30)], "key long, value long"
    )

    def collect_values(batches):
        yield [[[value for batch in batches for value in batch["value"].to_pylist()]]]

    groups = map_groups(df, ["key"], collect_values, "values array<long>", ["value"])
    assert collect_sorted(groups) == [
        (list(range(0, 30, 2)),),
        (list(range(1, 30, 2)),),
    ]


def test_task_count_scales_with_groups_beyond_shuffle_partitions(cluster):
    def count_rows(batches):
        yield [[sum(map(len, batches))]]

    df = cluster.range(800).selectExpr("id % 80 AS key")
    group_sizes = map_groups(df, ["key"], count_rows, "size long", n_groups=80)
    actual = collect_sorted(group_sizes.selectExpr("size", "spark_partition_id()"))
    assert [size for size, _ in actual] == [10] * 80
    assert {partition_id for _, partition_id in actual} == set(range(5))
