"""Extract the main text of web pages with two-pass, rule-based block classification (based on Pomikalek, 2011).

The first pass classifies each block independently: prose is long, with high stop word density and low link density.
Many blocks are too short to classify, but content and boilerplate both occur in contiguous runs, so the second pass
resolves those blocks from their nearest good or bad neighbours.
"""

import string
from collections.abc import Collection, Iterator, Sequence
from enum import Enum, auto
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.frames import make_text_udf, with_struct_fields
from skyledger.llm.html_blocks import Block, readings
from skyledger.llm.lexicon import STOP_WORDS
from skyledger.llm.words import to_utf8_bytes

SHORT_CHARS = 70
LONG_CHARS = 200
LOW_STOP_DENSITY = 0.05
HIGH_STOP_DENSITY = 0.15
MAX_LINK_DENSITY = 0.4
MAX_LINK_DENSITY_IN_ARTICLE = 0.8

# Article markup that has no title and covers less than this share of the page's text is treated as teasers.
MIN_ARTICLE_SHARE = 0.2


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    UNCLEAR = auto()
    BAD = auto()


def _classify_block(block: Block, stop_words: Collection[str]) -> Label:
    max_link_density = (
        MAX_LINK_DENSITY_IN_ARTICLE if block.in_article else MAX_LINK_DENSITY
    )
    if block.link_density > max_link_density and not (
        block.in_article and block.heading == "h1"
    ):
        return Label.BAD
    if len(block.text) < SHORT_CHARS:
        return Label.UNCLEAR
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(string.punctuation) in stop_words for word in words
    ) / len(words)
    if stop_density < LOW_STOP_DENSITY:
        return Label.UNCLEAR if block.in_article else Label.BAD
    return (
        Label.GOOD
        if stop_density >= HIGH_STOP_DENSITY and len(block.text) >= LONG_CHARS
        else Label.NEAR_GOOD
    )


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_density)


def _find_article_blocks(blocks: Sequence[Block]) -> list[Block]:
    """Return the blocks marked up as the article, or an empty list if they are too small and have no title."""
    article = [block for block in blocks if block.in_article]
    is_large = sum(map(_count_non_link_chars, article)) >= MIN_ARTICLE_SHARE * sum(
        map(_count_non_link_chars, blocks)
    )
    return (
        article if is_large or any(block.heading == "h1" for block in article) else []
    )


def _select_blocks_by_context(
    blocks: Sequence[Block], labels: Sequence[Label], edge_label: Label
) -> Iterator[Block]:
    """Yield good blocks and those promoted by their neighbours. ``edge_label`` pads both ends of ``labels``."""
    padded_labels = dict(enumerate(labels)) | {-1: edge_label, len(blocks): edge_label}
    anchor_indices = sorted(
        i for i, label in padded_labels.items() if label in (Label.GOOD, Label.BAD)
    )
    for left, right in pairwise(anchor_indices):
        good_indices = [i for i in (left, right) if padded_labels[i] is Label.GOOD]
        # Between a good and a bad block, the content extends to the outermost near-good block.
        near_good_indices = [
            i for i in range(left + 1, right) if labels[i] is Label.NEAR_GOOD
        ]
        content_indices = (
            good_indices + near_good_indices
            if good_indices or edge_label is Label.GOOD
            else []
        )
        first = min(content_indices, default=right)
        last = max(content_indices, default=left)
        containers = {
            blocks[i].container for i in content_indices if 0 <= i < len(blocks)
        }
        for i in range(left + 1, min(right + 1, len(blocks))):
            block = blocks[i]
            if labels[i] is Label.BAD:
                continue
            is_near_content = block.container in containers or bool(
                content_indices and edge_label is Label.GOOD
            )
            is_content_heading = block.heading and right in good_indices
            is_boilerplate_heading = (
                block.heading not in ("", "h1") and padded_labels[i + 1] is Label.BAD
            )
            if (
                first <= i <= last
                or is_content_heading
                or (is_near_content and not is_boilerplate_heading)
            ):
                yield block


def _extract_page_blocks(markup: str, stop_words: Collection[str]) -> list[Block]:
    """Return the first parse with a titled article or a good block, falling back to the initial parse."""
    candidates = []
    for blocks in readings(markup):
        has_title = any(block.in_article and block.heading == "h1" for block in blocks)
        if has_title or any(
            _classify_block(block, stop_words) is Label.GOOD for block in blocks
        ):
            return blocks
        candidates.append(blocks)
    return candidates[0]


def extract_page_text(markup: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    """Return the text of a page's content blocks, joined by newlines."""
    page_blocks = _extract_page_blocks(markup, stop_words)
    article = _find_article_blocks(page_blocks)
    blocks = article or page_blocks
    labels = [_classify_block(block, stop_words) for block in blocks]
    if not article and Label.GOOD not in labels:
        # For short pages or languages without a stop word list, seed from the longest block with low link density.
        seed_indices = [
            i
            for i, block in enumerate(blocks)
            if block.link_density <= MAX_LINK_DENSITY
        ]
        if seed_indices:
            labels[
                max(seed_indices, key=lambda i: _count_non_link_chars(blocks[i]))
            ] = Label.GOOD
    return "\n".join(
        block.text
        for block in _select_blocks_by_context(
            blocks, labels, Label.GOOD if article else Label.BAD
        )
    )


def extract_main_text(
    pages: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add a ``text`` column extracted from ``html``, with menus, adverts, notices, comments and markup removed.

    If the markup identifies an article, only its blocks are classified, and its boundaries count as good neighbours.
    Malformed HTML is parsed on a best-effort basis. Null pages and pages without content produce an empty string.
    Rows are processed independently, so duplicates get the same result and no shuffle is needed.
    """
    stop_word_set = frozenset(stop_words)

    def extract_batch(batch: pa.Array) -> tuple:
        return (
            [
                extract_page_text(
                    markup.decode("utf-8-sig", errors="replace"), stop_word_set
                )
                for markup in to_utf8_bytes(batch)
            ],
        )

    return with_struct_fields(
        pages, make_text_udf(extract_batch, "text string")("html")
    )
