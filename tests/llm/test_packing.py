import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm.packing import (
    BinTree,
    assemble_sequences,
    tokenize_and_split,
    place_pieces,
)
from doorstep.llm.reports import TOKENIZER_FILE, packed_pieces, build_packing_plan
from doorstep.llm.tokens import TextEncoder, WordEncoder
from tests.llm.support import DOCUMENT_SCHEMA, documents, random_words
from tests.support import make_dataframe, collect_sorted

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "e",
    "\u0301",
    "ΟΣ",
    "İ",
    "'s",
    "12",
    "!",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(tokenizer_path):
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    small_cache_encoder = WordEncoder(tokenizer_json)
    small_cache_encoder.MOST_REMEMBERED_WORDS = 20
    return TextEncoder(tokenizer_json), small_cache_encoder


@given(st.lists(st.integers(1, 10), max_size=60))
def test_bin_tree_matches_first_fit(sizes):
    tree, bin_loads = BinTree(10), [0] * len(sizes)
    for size in sizes:
        first_fit = next(
            index for index, load in enumerate(bin_loads) if load + size <= 10
        )
        assert tree.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_word_encoder_matches_text_encoder(encoders, texts):
    full_text_ids, per_word_ids = (
        [ids.tolist() for ids in e.encode(pa.array(texts))] for e in encoders
    )
    assert per_word_ids == full_text_ids


def test_pieces_cover_each_token_once_and_sequences_have_no_gaps(
    cluster, tokenizer_path
):
    texts = [" ".join(random_words(n, n * 7)) for n in range(120)]
    texts += [None, "", "a " * 2047, "a " * 2048, " ".join(random_words(0, 50_000))]
    pieces = collect_sorted(build_packing_plan(documents(cluster, texts)))

    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, crc, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(token_ids[doc_id]))
        assert crc == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4").tobytes()
        )
        doc_offsets[doc_id] += length
    assert list(doc_offsets.values()) == list(map(len, token_ids))
    for sequence_id, offset, length in sorted((p[5], p[6], p[2]) for p in pieces):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 2048


def test_groups_are_packed_longest_first_regardless_of_partitioning(cluster):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([2, 5, 4, 7, 1, 3, 5])]
    pieces = make_dataframe(cluster, rows, "doc_id long, start long, length long")
    placements = collect_sorted(
        place_pieces(pieces, 1, capacity=10), "sequence_id", "offset", "doc_id"
    )
    assert placements == [
        (0, 0, 3),
        (0, 7, 5),
        (1, 0, 1),
        (1, 5, 6),
        (2, 0, 2),
        (2, 4, 0),
        (2, 6, 4),
    ]
    grouped_placements = [
        collect_sorted(place_pieces(pieces.repartition(n), 3, capacity=10))
        for n in (1, 5)
    ]
    assert grouped_placements[0] == grouped_placements[1]


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, tokenizer_path):
    rows = [(1, "a " * 4, None), (2, "a " * 3, None), (3, None, None), (3, None, None)]
    docs = make_dataframe(spark, [*rows, (None, "a", None)], DOCUMENT_SCHEMA)
    placements = place_pieces(
        tokenize_and_split(docs, tokenizer_path, end_id=1, capacity=8), 1, capacity=8
    )
    (a_id,) = Tokenizer.from_file(tokenizer_path).encode("a").ids
    assert collect_sorted(assemble_sequences(placements, pad_id=0, capacity=8)) == [
        (0, [a_id, a_id, a_id, a_id, 1, 1, 1, 0], [1, 3, 3], [5, 1, 1]),
        (1, [a_id, a_id, a_id, 1], [2], [4]),
    ]


def test_sample_corpus_padding_is_under_one_percent(spark, medium_data):
    pieces = collect_sorted(packed_pieces(spark, medium_data), "sequence_id", "length")
    assert sum(length for _, length in pieces) > 0.99 * 2048 * len(dict(pieces))
