"""Extract the main text of web pages using minimum-cut labelling.

A logistic classifier scores each text block with the log-odds of being content, which become its
source or sink capacity. Blocks that are consecutive, or close together in the DOM tree, are linked
by smoothing edges that penalize differing labels. A minimum cut gives the optimal labelling of the
whole page: a short line between paragraphs is kept, while prose between menus is dropped.
Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgebook.llm.block_features import (
    NUM_MARKUP_FEATURES,
    BlockFeatures,
    extract_block_features,
)
from pledgebook.llm.cluster import bounded_sample, lot
from pledgebook.llm.html_blocks import Block, split_blocks
from pledgebook.llm.learning import adam, sigmoid
from pledgebook.llm.min_cut import solve_min_cut
from pledgebook.llm.texts import apply_text_udf

# Each feature's assumed contribution to the log-odds before training.
PRIOR_WEIGHTS = BlockFeatures(
    in_article=1.0,
    in_main=0.3,
    named_content=0.3,
    tagged_chrome=-14.0,
    named_chrome=-12.0,
    beside_article=-3.0,
    in_core=5.5,
    link_share=-5.0,
    length=2.0,
    ends_sentence=0.5,
    is_paragraph=1.0,
    sounds_like_notice=-2.5,
    constant=-5.0,
)

# Log-odds penalties for labelling a block differently from the previous block, the previous block
# with the same parent, and the previous block with the same grandparent.
_SMOOTHING_COSTS = (0.4, 0.9, 0.2)
# Scale capacities to integer hundredths so that the max-flow computation is exact.
_CAPACITY_SCALE = 100


def train_block_classifier(
    pages: DataFrame,
    *,
    max_pages: int = 500,
    max_blocks: int = 50_000,
    l2_penalty: float = 0.1,
) -> BlockFeatures:
    """Fit the classifier weights on the ``html`` of pages sampled by ``page_id``.

    Uses at most ``max_blocks`` blocks from ``max_pages`` pages, with labels derived from explicit
    semantic markup. Each block is included once with its markup features and once with them masked,
    to generalize to pages without such markup. ``l2_penalty`` regularizes the weights towards
    ``PRIOR_WEIGHTS``, which are returned if no block can be labelled.
    """
    sample = bounded_sample(pages.select("page_id", "html"), max_pages, "page_id")
    labelled_blocks = apply_text_udf(
        _label_blocks_from_markup, "array<array<double>>", "html"
    )
    blocks = (
        sample.select(F.explode(labelled_blocks).alias("block"))
        .orderBy(lot("block"))
        .limit(max_blocks)
    )
    examples = blocks.toArrow()["block"].combine_chunks().flatten().to_numpy()
    examples = np.concatenate([examples, examples]).reshape(-1, 1 + len(PRIOR_WEIGHTS))
    labels, features = examples[:, 0], examples[:, 1:]
    features[len(examples) // 2 :, :NUM_MARKUP_FEATURES] = 0
    weights = np.array(PRIOR_WEIGHTS)

    def compute_gradients() -> list[np.ndarray]:
        errors = (sigmoid(features @ weights) - labels) / max(len(labels), 1)
        return [errors @ features + l2_penalty * (weights - PRIOR_WEIGHTS)]

    adam([weights], compute_gradients, steps=200, rate=0.02)
    return BlockFeatures(*weights.tolist())


def extract_main_text(
    html: Column | str, weights: Sequence[float] = PRIOR_WEIGHTS, smoothing: float = 1.0
) -> Column:
    """Return a column with each page's content blocks in document order, one per line.

    Null, empty and boilerplate-only pages produce an empty string. Blocks that could fall on either
    side of the minimum cut are dropped. ``smoothing`` scales the smoothing edge capacities; at 0,
    each block is classified independently.
    """
    weight_vector = np.array(weights)

    def extract_batch(pages: list[bytes]) -> pa.Array:
        return pa.array(
            [
                extract_page_text(_decode_page(page), weight_vector, smoothing)
                for page in pages
            ],
            pa.string(),
        )

    return apply_text_udf(extract_batch, "string", html)


def extract_page_text(
    page: str, weights: Sequence[float] = PRIOR_WEIGHTS, smoothing: float = 1.0
) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    blocks, block_elements = split_blocks(page)
    if not blocks:
        return ""
    log_odds = np.array(extract_block_features(blocks, block_elements), float) @ weights
    is_content = solve_min_cut(
        (log_odds * _CAPACITY_SCALE).astype(int).tolist(),
        _build_smoothing_edges(blocks, smoothing),
    )
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def _build_smoothing_edges(
    blocks: list[Block], smoothing: float
) -> Iterator[tuple[int, int, int]]:
    parents = [block.owner.parent or block.owner for block in blocks]
    groupings = (
        [None] * len(blocks),
        parents,
        [parent.parent or parent for parent in parents],
    )
    for group_keys, cost in zip(groupings, _SMOOTHING_COSTS):
        capacity = int(cost * smoothing * _CAPACITY_SCALE)
        last_index_by_key = {}
        for index, key in enumerate(group_keys):
            if key in last_index_by_key:
                yield last_index_by_key[key], index, capacity
            last_index_by_key[key] = index


def _label_blocks_from_markup(pages: list[bytes]) -> pa.Array:
    """For each page, return ``[label, *features]`` for every block with unambiguous markup."""

    def generate_examples(page: bytes) -> Iterator[list[float]]:
        for block in extract_block_features(*split_blocks(_decode_page(page))):
            is_boilerplate = block.tagged_chrome or block.named_chrome
            if is_boilerplate or (
                block.in_article and block.in_core and block.link_share < 0.5
            ):
                yield [float(value) for value in (not is_boilerplate, *block)]

    return pa.array(
        [list(generate_examples(page)) for page in pages],
        pa.list_(pa.list_(pa.float64())),
    )


def _decode_page(page: bytes) -> str:
    return page.decode("utf-8-sig", errors="replace")
