import math
import random
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.batches import RaggedArray
from doorstep.llm.maxscore import PostingList, Shard, quantize, search_top_k
from tests.llm.support import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted

VECTOR = st.dictionaries(st.integers(0, 9), st.integers(-4, 4))


def make_shard(vectors: list[dict]) -> Shard:
    terms = np.array([term for vector in vectors for term in vector], np.int64)
    weights = np.array(
        [weight for vector in vectors for weight in vector.values()], np.int64
    )
    lengths = list(map(len, vectors))
    return Shard(
        np.arange(len(vectors)), RaggedArray.of_lengths(terms, lengths), weights
    )


def brute_force_top_k(
    vectors: list[dict], query: dict, k: int, excluded_id: int | None
) -> list[tuple]:
    scores = [
        sum(w * query.get(term, 0) for term, w in vector.items()) for vector in vectors
    ]
    candidates = [
        (row, score) for row, score in enumerate(scores) if row != excluded_id
    ]
    return sorted(candidates, key=lambda pair: -pair[1])[:k]


@given(
    st.lists(VECTOR, max_size=30),
    VECTOR,
    st.integers(1, 6),
    st.none() | st.integers(0, 5),
)
@settings(deadline=None, max_examples=400)
def test_shard_search_matches_brute_force(vectors, query, k, excluded_id):
    ids, scores = make_shard(vectors).search(query, k, excluded_id)
    assert list(zip(ids, scores)) == brute_force_top_k(vectors, query, k, excluded_id)


def test_posting_list_of_frequent_low_weight_term_is_not_traversed():
    vectors = [{0: 1} | ({1: 50 + row} if row < 5 else {}) for row in range(1000)]
    traverse = PostingList.traverse
    with patch.object(
        PostingList, "traverse", autospec=True, side_effect=traverse
    ) as spy:
        ids, scores = make_shard(vectors).search({0: 1, 1: 1}, 2)
    assert (ids.tolist(), scores.tolist()) == ([4, 3], [55, 54])
    assert [len(call.args[0].rows) for call in spy.call_args_list] == [5]


def test_top_k_merged_across_shards_and_blocks_matches_brute_force(cluster):
    rng = random.Random(1)
    vectors = [
        {t: rng.randint(-3, 3) for t in rng.sample(range(12), 4)} for _ in range(200)
    ]
    vectors += [vectors[0]] * 100
    rows = [
        (row, list(vector), list(vector.values())) for row, vector in enumerate(vectors)
    ]
    vectors_df = make_dataframe(
        cluster, rows, "id long, terms array<long>, weights array<long>"
    )
    top_k_df = search_top_k(
        vectors_df,
        vectors_df.where("id % 10 = 0"),
        5,
        shard_postings=200,
        block_postings=30,
    )
    assert collect_sorted(top_k_df) == [
        (query_id, rank, *hit)
        for query_id in range(0, len(vectors), 10)
        for rank, hit in enumerate(
            brute_force_top_k(vectors, vectors[query_id], 5, query_id), 1
        )
    ]


def test_handles_edge_case_embeddings(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [2.0**54, 0.0, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [1e30]),
    ]
    invalid_rows.append((None, [1.0]))
    embeddings = make_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors = quantize(with_conflicting_columns(embeddings))
    assert collect_sorted(vectors.where("id = 0")) == [(0, [0, 1], [256, -1])]
    assert collect_sorted(search_top_k(vectors, vectors.where("id < 2"), 5)) == [
        *[(0, 1, 3, 2**63 - 1), (0, 2, 1, 32768), (0, 3, 1, 32768), (0, 4, 2, 0)],
        *[(1, 1, 3, 2**63 - 1), (1, 2, 0, 32768), (1, 3, 2, 0)],
    ]
