"""Extract the main text of web pages with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model"
(2020). A page is represented as a sequence of leaf blocks, with tag paths and hashed words as
features. A bidirectional LSTM labels each block using the whole page as context.

No manual annotation is needed. The labeller is trained on synthetic layouts and on a bounded sample
of the crawl, weakly labelled wherever the markup distinguishes article text from boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.llm.batches import (
    Batches,
    Columns,
    map_batches,
    prefix_sums,
    concat_ranges,
    slice_batches,
)
from doorstep.llm.corpus import sample_by_hash, select_texts
from doorstep.llm.html_blocks import (
    BOILERPLATE_MASK,
    CONTENT_MASK,
    ROLE_BITS,
    ROLES,
    SHAPE_BITS,
    SHAPES,
    Block,
    Element,
    leaf_blocks,
)
from doorstep.llm.lstm import UNLABELLED, BiLstm, Sequences
from doorstep.llm.page_layouts import made_up_page
from doorstep.llm.words import hash_strings, split_words

WORD_BUCKETS = 128
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training data and batch settings for the labeller.

    Up to `most_pages` crawl pages of at most `most_page_bytes` each are sampled by id hash.
    For training only, pages are split into chunks of at most `most_blocks` blocks.
    """

    most_pages: int = 256
    most_page_bytes: int = 256 << 10
    made_up_pages: int = 2048
    most_blocks: int = 96
    n_batches: int = 1200
    batch_pages: int = 32
    seed: int = 0


def extract_main_text(pages: DataFrame, labeller: BiLstm | None = None) -> DataFrame:
    """Extract the main text from each row of `pages` (page_id, url, html).

    Returns `page_id`, `url`, `text`, `n_blocks` and `n_kept`. `text` contains the blocks labelled as
    article, newline-separated in page order, with HTML entities decoded and whitespace collapsed.
    It is empty if there are none. The HTML is parsed in full, however long or malformed.
    If `labeller` is not provided, one is trained on `pages`.
    """
    labeller = labeller or train_labeller(pages)

    def extract(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "html", SLICE_BYTES):
            parsed = [leaf_blocks(page) for page in batch["html"].to_pylist()]
            is_main = iter(
                (labeller.logits(extract_block_features(parsed)) > 0).tolist()
            )
            main_texts = [
                [block.text for block in blocks if next(is_main)] for blocks in parsed
            ]
            counts = [list(map(len, blocks)) for blocks in (parsed, main_texts)]
            yield batch["page_id"], batch["url"], [
                "\n".join(page) for page in main_texts
            ], *counts

    schema = "page_id long, url string, text string, n_blocks long, n_kept long"
    return map_batches(select_texts(pages, "page_id", "html", "url"), extract, schema)


def train_labeller(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> BiLstm:
    """Train a labeller on sampled and synthetic pages; only the latter if the markup gives no labels."""
    crawl = select_texts(pages, "page_id", "html")
    sampled_ids = sample_by_hash(
        crawl.select("page_id"), "page_id", config.most_pages, config.seed
    ).collect()
    sample = (
        crawl.where(F.col("page_id").isin([row.page_id for row in sampled_ids]))
        .where(F.octet_length("html") <= config.most_page_bytes)
        .orderBy("page_id", "html")
        .take(config.most_pages)
    )
    return fit_labeller([row.html for row in sample], config)


def fit_labeller(
    sample: Sequence[str], config: TrainingConfig = TrainingConfig()
) -> BiLstm:
    examples = [
        (blocks, labels_from_markup(blocks)) for blocks in map(leaf_blocks, sample)
    ]
    base_seed = config.seed * config.made_up_pages
    examples += [made_up_page(base_seed + i) for i in range(config.made_up_pages)]
    sequences = extract_block_features([blocks for blocks, _ in examples])
    labels = np.array([label for _, page_labels in examples for label in page_labels])
    labeller = BiLstm(sequences.features.shape[1], seed=config.seed)
    labeller.fit(
        _generate_training_batches(sequences, labels, config), config.n_batches
    )
    return labeller


def labels_from_markup(blocks: Sequence[Block]) -> list[int]:
    """Infer weak labels from markup: 1 for main text, 0 for boilerplate, `UNLABELLED` if unknown."""
    paths = [block.element.path for block in blocks]
    has_article = any(
        path & ROLE_BITS["article"] and not path & BOILERPLATE_MASK for path in paths
    )

    def label_block(block: Block, path: int) -> int:
        is_title = block.element.shape == SHAPE_BITS["title"]
        if is_title and path & ROLE_BITS["article"]:
            path &= ~ROLE_BITS["header"]
        if path & BOILERPLATE_MASK:
            return 0
        if path & ROLE_BITS["article"] and 2 * block.link_chars < len(block.text):
            return 1
        return (
            0 if has_article and not (path & CONTENT_MASK or is_title) else UNLABELLED
        )

    return list(map(label_block, blocks, paths))


def extract_block_features(pages: Sequence[Sequence[Block]]) -> Sequences:
    """Encode each block's tag-path shapes and roles, own shape, numeric features and hashed words."""
    blocks = [block for page in pages for block in page]
    n_path_bits = len(SHAPES) + len(ROLES)
    tag_masks = np.array(
        [b.element.path | b.element.shape << n_path_bits for b in blocks], np.int64
    )
    tag_features = (tag_masks[:, None] >> np.arange(n_path_bits + len(SHAPES))) & 1

    words = split_words(pa.array([block.text for block in blocks], pa.string()))
    buckets = hash_strings(pc.utf8_lower(words.vocabulary)) % np.uint64(WORD_BUCKETS)
    flat_indices = (
        words.codes.row_numbers() * WORD_BUCKETS
        + words.mapped(buckets.view(np.int64)).values
    )
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).astype(np.float32)
    bag_of_words = bag_of_words.reshape(-1, WORD_BUCKETS) / (
        words.codes.lengths[:, None] + 2
    ).astype(np.float32)

    numeric_features = np.array(
        [row for page in pages for row in _compute_numeric_features(page)], np.float32
    )
    chars, link_chars, container_chars, page_chars, has_title, up, down = (
        numeric_features.reshape(-1, 7).T
    )
    scaled = [
        np.log1p(chars) / 2 - 2,
        link_chars / np.maximum(chars, 1),
        np.sqrt((chars - link_chars) / (page_chars + 1)),
        container_chars / (page_chars + 1),
        has_title,
        tag_masks & BOILERPLATE_MASK > 0,
        (tag_masks & CONTENT_MASK > 0) & (tag_masks & BOILERPLATE_MASK == 0),
        *(
            np.minimum(levels, 4) / 2
            for levels in (up, down, np.roll(up, -1) * _has_next_block(pages))
        ),
    ]
    features = np.concatenate(
        [tag_features, np.stack(scaled, 1), bag_of_words], 1, dtype=np.float32
    )
    return Sequences(features, prefix_sums([len(page) for page in pages]))


def _has_next_block(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a mask that is False for the last block of each page."""
    return np.array([block is not page[-1] for page in pages for block in page], bool)


def _compute_numeric_features(page: Sequence[Block]) -> Iterator[tuple]:
    page_chars = sum(len(block.text) - block.link_chars for block in page)
    previous = None
    for block in page:
        element = block.element
        container = block.element.container
        has_title = (
            bool(container.inside & SHAPE_BITS["title"])
            and container.parent is not None
        )
        up, down = _tree_distance(previous or container, element)
        yield len(
            block.text
        ), block.link_chars, container.plain_chars, page_chars, has_title, up, down
        previous = element


def _tree_distance(source: Element, target: Element) -> tuple[int, int]:
    """Count the levels from `source` up to the lowest common ancestor, then down to `target`."""
    up = down = 0
    while source is not target:
        if source.depth >= target.depth:
            source, up = source.parent, up + 1
        else:
            target, down = target.parent, down + 1
    return up, down


def _generate_training_batches(
    pages: Sequences, labels: np.ndarray, config: TrainingConfig
) -> Iterator[tuple[Sequences, np.ndarray]]:
    """Yield random batches indefinitely, masking word features in half the blocks to limit overfitting."""
    rng = np.random.default_rng(config.seed)
    starts, lengths = np.array(
        [
            (start, min(page_end - start, config.most_blocks))
            for page_start, page_end in pairwise(pages.offsets.tolist())
            for start in range(page_start, page_end, config.most_blocks)
        ]
    ).T
    while True:
        chunk_indices = rng.integers(len(starts), size=config.batch_pages)
        rows = concat_ranges(starts[chunk_indices], lengths[chunk_indices])
        features = pages.features[rows]
        features[rng.random(len(rows)) < 0.5, -WORD_BUCKETS:] = 0
        yield Sequences(features, prefix_sums(lengths[chunk_indices])), labels[rows]
