"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier scores each block of a page with its log odds of being content. Positive scores become
the capacity of an edge from the source, and negative scores that of an edge to the sink. Adjacent
and sibling blocks are connected by edges weighted by their proximity in the DOM tree. Maximum flow
then finds the labelling that best agrees with both the classifier and these edges, so a short line
inside an article is kept and a long teaser inside a menu is dropped.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    flatten_matrix,
    to_binary,
)
from gatebook.llm.frames import sample_by_hash
from gatebook.llm.logistic import fit_logistic
from gatebook.llm.page_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Zone,
    parse_page_blocks,
)
from gatebook.llm.tasks import map_slices

# Prior coefficients, in log odds of content, for the features from ``_extract_block_features``.
PRIOR_WEIGHTS = (-4.5, 1.6, -6.0, 1.0)
PRIOR_STRENGTH = 200.0
# Tag log odds are fixed: labels come from markup, so learning them would overfit to page templates.
TAG_LOG_ODDS = {
    "p": 1.5,
    "pre": 1.5,
    "blockquote": 1.5,
    "h1": 4.0,
    "h2": 3.0,
    "h3": 3.0,
}
# Clip the combined feature and tag score so that a block's zone can override it.
FEATURE_LOG_ODDS_LIMITS = (-8.0, 4.0)
ZONE_LOG_ODDS = {
    Zone.PLAIN: 0.0,
    Zone.ARTICLE: 5.5,
    Zone.ARTICLE_HEADER: -4.0,
    Zone.FORM: -10.0,
    Zone.FRAME: -12.0,
}
# Penalty for a plain block outside the article on a page with article markup.
OUTSIDE_ARTICLE_LOG_ODDS = -5.0
# Without article markup, the element holding this fraction of the prose is treated as the article.
# Prose is the text beyond one line in a likely content block. Long paragraphs outside that element
# get a smaller penalty.
CENTRE_SHARE, CENTRE_ODDS = 0.85, 1.5
PARAGRAPH_CHARS, STRAY_PARAGRAPH_ODDS = 200, -2.0
# After an article, this many consecutive containers starting with a byline form a comment thread.
MIN_THREAD_POSTS = 3
NEIGHBOUR_EDGE_WEIGHT = 3.0
SIBLING_EDGE_WEIGHT = 0.75
# Zone boundaries are likely cut points, so edges that cross one are scaled by this factor.
CROSS_ZONE_FACTOR = 0.2
# Scale capacities to integers to keep flow arithmetic exact.
CAPACITY_SCALE = 100
DECLARED_LANGUAGE = r"""(?i)<html[^<>]*?[\s:]lang\s*=\s*["']?([a-z-]+)"""


def find_min_cut_source_side(
    log_odds: Sequence[int], edges: Sequence[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of the minimum cut, the smallest side on ties.

    Each node's excess flow is pushed along shortest augmenting paths to nodes with remaining sink
    capacity. When no such path is left, every node it can still reach is on the source side.
    """
    excess = list(log_odds)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, queue = {start: start}, deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if queue:
                _augment_path(excess, residual, parents, queue[0])
            else:
                for node in parents:
                    source_side[node] = True
    return source_side


def _augment_path(
    excess: list[int], residual: list[dict[int, int]], parents: dict, end: int
) -> None:
    """Push the bottleneck flow along the augmenting path to ``end``."""
    path, start = [], end
    while parents[start] != start:
        path.append((parents[start], start))
        start = parents[start]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow


def _extract_block_features(block: Block) -> tuple[float, ...]:
    """Return the bias term, log length, link density and a flag for terminal punctuation."""
    return (
        1.0,
        math.log1p(len(block.text) / 6),
        block.link_share,
        block.text[-1] in ".!?。",
    )


def _build_feature_matrix(blocks: Sequence[Block]) -> np.ndarray:
    return np.array(
        [_extract_block_features(block) for block in blocks], float
    ).reshape(-1, len(PRIOR_WEIGHTS))


def _build_edges(blocks: Sequence[Block]) -> list[tuple[int, int, int]]:
    edges, last_child = [], {}
    for index, block in enumerate(blocks):
        if index:
            tree_distance = blocks[index - 1].depth + block.depth - 2 * block.shared
            edges.append(
                (index - 1, index, NEIGHBOUR_EDGE_WEIGHT / max(tree_distance, 2))
            )
        if block.parent in last_child:
            edges.append((last_child[block.parent], index, SIBLING_EDGE_WEIGHT))
        last_child[block.parent] = index
    return [
        (
            u,
            v,
            int(
                CAPACITY_SCALE
                * weight
                * (1 if blocks[u].zone is blocks[v].zone else CROSS_ZONE_FACTOR)
            ),
        )
        for u, v, weight in edges
    ]


def _find_main_container(blocks: Sequence[Block], log_odds: Sequence[float]) -> range:
    """Return the block range of the innermost multi-block element that holds most of the prose.

    The range includes an immediately preceding ``h1`` title.
    """
    prose_cumsum = [
        0,
        *accumulate(
            block.prose * (score > 0) for block, score in zip(blocks, log_odds)
        ),
    ]
    # Open runs of blocks with a common ancestor, as (ancestor depth, first block index).
    stack = [(-1, 0)]
    for stop, shared_depth in enumerate(
        [*(block.shared for block in blocks[1:]), -1], 1
    ):
        start = stop - 1
        while stack[-1][0] > shared_depth:
            _, start = stack.pop()
            if (
                prose_cumsum[stop] - prose_cumsum[start]
                > CENTRE_SHARE * prose_cumsum[-1]
            ):
                return range(
                    start - (start > 0 and blocks[start - 1].tag == "h1"), stop
                )
        if stack[-1][0] < shared_depth:
            stack.append((shared_depth, start))
    return range(len(blocks))


def _find_comment_threads(blocks: Sequence[Block]) -> set[int]:
    """Find post containers in unmarked comment threads, detected as prose under a non-heading line."""
    with_byline = {
        block.parent
        for previous, block in pairwise(blocks)
        if previous.shared < block.depth - 1 <= block.shared
        and not (previous.prose or previous.tag in PROSE_TAGS)
    }
    parents = (
        block.parent for block in blocks if block.prose and block.zone is Zone.PLAIN
    )
    runs = [
        (has_byline, set(run))
        for has_byline, run in groupby(parents, with_byline.__contains__)
    ]
    threads = (
        run
        for has_byline, run in runs[1:]
        if has_byline and len(run) >= MIN_THREAD_POSTS
    )
    return set().union(*threads)


def _adjust_marked_page_odds(
    blocks: Sequence[Block], log_odds: Sequence[float]
) -> list[float]:
    """Penalise plain blocks outside the marked article, except an ``h1`` that supplies its title."""
    first = next(
        index for index, block in enumerate(blocks) if block.zone is Zone.ARTICLE
    )
    has_external_title = (
        first
        and blocks[first - 1].tag == "h1"
        and blocks[first].tag not in HEADING_TAGS
    )
    title_index = first - 1 if has_external_title else None
    return [
        score
        + OUTSIDE_ARTICLE_LOG_ODDS * (block.zone is Zone.PLAIN and index != title_index)
        for index, (block, score) in enumerate(zip(blocks, log_odds))
    ]


def _adjust_unmarked_page_odds(
    blocks: Sequence[Block], log_odds: Sequence[float]
) -> list[float]:
    """Boost the main container of a page without article markup and penalise the rest.

    Blocks between its prose, such as lists and tables, get the largest boost.
    """
    posts = _find_comment_threads(blocks)
    log_odds = [
        score + ZONE_LOG_ODDS[Zone.FRAME] * (b.parent in posts)
        for b, score in zip(blocks, log_odds)
    ]
    main_container = _find_main_container(blocks, log_odds)
    prose_indices = [
        index for index in main_container if blocks[index].prose and log_odds[index] > 0
    ]
    for index, block in enumerate(blocks):
        is_within_prose = prose_indices and prose_indices[0] < index < prose_indices[-1]
        if is_within_prose and block.zone is Zone.PLAIN and block.tag in PROSE_TAGS:
            log_odds[index] += ZONE_LOG_ODDS[Zone.ARTICLE]
        elif index in main_container:
            log_odds[index] += CENTRE_ODDS
        else:
            is_long = len(block.text) >= PARAGRAPH_CHARS
            log_odds[index] += (
                STRAY_PARAGRAPH_ODDS if is_long else OUTSIDE_ARTICLE_LOG_ODDS
            )
    return log_odds


def _content(blocks: Sequence[Block], feature_log_odds: Sequence[float]) -> str:
    log_odds = [
        score + ZONE_LOG_ODDS[block.zone]
        for block, score in zip(blocks, feature_log_odds)
    ]
    has_article = any(block.zone is Zone.ARTICLE for block in blocks)
    log_odds = (
        _adjust_marked_page_odds(blocks, log_odds)
        if has_article
        else _adjust_unmarked_page_odds(blocks, log_odds)
    )
    content_mask = find_min_cut_source_side(
        [int(CAPACITY_SCALE * score) for score in log_odds], _build_edges(blocks)
    )
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_text_batch(weights: np.ndarray, pages: pa.RecordBatch) -> dict:
    parsed = [parse_page_blocks(page) for page in pages["html"].to_pylist()]
    all_blocks = [block for blocks in parsed for block in blocks]
    log_odds = (_build_feature_matrix(all_blocks) * weights).sum(axis=1) + [
        TAG_LOG_ODDS.get(block.tag, 0) for block in all_blocks
    ]
    log_odds = np.clip(log_odds, *FEATURE_LOG_ODDS_LIMITS).tolist()
    offsets = lengths_to_offsets([len(blocks) for blocks in parsed])
    texts = [
        _content(blocks, log_odds[start : start + len(blocks)])
        for blocks, start in zip(parsed, offsets)
    ]
    passthrough = {name: pages[name] for name in pages.column_names if name != "html"}
    return {**passthrough, "text": pa.array(texts, pa.string())}


def _extract_training_blocks(pages: pa.RecordBatch) -> dict:
    blocks = [
        block for page in pages["html"].to_pylist() for block in parse_page_blocks(page)
    ]
    blocks = [block for block in blocks if block.zone in (Zone.ARTICLE, Zone.FRAME)]
    return {
        "shape": to_binary(*flatten_matrix(_build_feature_matrix(blocks))),
        "content": np.array([block.zone is Zone.ARTICLE for block in blocks], float),
    }


def _select_page_columns(pages: DataFrame) -> DataFrame:
    html = F.make_valid_utf8(F.col("html").cast("string")).alias("html")
    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )


def fit_block_classifier(
    pages: DataFrame, max_pages: int = 1000, max_blocks: int = 100_000
) -> np.ndarray:
    """Fit the content classifier on blocks that the markup labels as article or page frame.

    Uses at most ``max_blocks`` blocks from ``max_pages`` pages. Returns the prior weights if there
    are no labelled blocks.
    """
    sample = sample_by_hash(_select_page_columns(pages), "page_id", max_pages)
    labelled = map_slices(
        sample, _extract_training_blocks, "shape binary, content double", "html"
    )
    labelled = labelled.limit(max_blocks).toArrow()
    features, _ = from_binary(labelled["shape"].combine_chunks(), np.float64)
    features = features.reshape(-1, len(PRIOR_WEIGHTS))
    return fit_logistic(
        features, labelled["content"].to_numpy(), PRIOR_STRENGTH, PRIOR_WEIGHTS
    )


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract each page's content blocks as ``text``, in order and separated by blank lines.

    Expects ``page_id, url, html``; other columns are ignored. Returns ``page_id``, ``url``, the
    language ``declared`` in the markup, if any, and ``text``.

    Pages are processed independently, without truncation or a shuffle. Returns one row per input
    row, including duplicates and rows with a null ID or URL. Null, empty and boilerplate-only pages
    produce empty text, and invalid UTF-8 is replaced. Empty input produces empty output.
    """
    declared = F.nullif(F.regexp_extract("html", DECLARED_LANGUAGE, 1), F.lit(""))
    pages = _select_page_columns(pages).withColumn("declared", declared)
    schema = "page_id long, url string, declared string, text string"
    return map_slices(
        pages, partial(_extract_text_batch, np.asarray(weights)), schema, "html"
    )
