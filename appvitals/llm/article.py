"""Extract a page's main article from its HTML blocks, using per-word page frequencies to remove boilerplate."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from appvitals.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Block

# A page whose body has at most this fraction of unique words is treated as a duplicate, not as pure boilerplate.
_MIN_UNIQUE_FRACTION = 0.1
# On a duplicate page, text is boilerplate only if it appears on this many times as many pages as the body.
_DUPLICATE_PAGE_MARGIN = 1.25
# Score multiplier for body candidates under the headline's parent, applied again if they directly follow the headline.
_HEADLINE_BONUS = 4


@dataclass(frozen=True)
class BoilerplateConfig:
    """Page-frequency thresholds at which repeated text is classified as boilerplate, by position in the page.

    Articles quote each other, so prose has a much higher threshold than a standalone container. Text in an explicit
    ``<article>`` must appear on nearly every page of a host with at least ``article_pages`` pages. The same fractions
    apply within a site section, such as one language, for text that appears on at least ``section_pages`` of its pages.
    """

    min_words: int = 8
    min_pages: int = 2
    box_share: float = 0.1
    prose_share: float = 0.5
    article_share: float = 0.9
    article_pages: int = 5
    section_pages: int = 10

    def least_pages(self, host_pages: int, fraction: float | None = None) -> int:
        """Return the page-count threshold for a fraction of a host's pages, by default the lowest configured one."""
        fraction = (
            min(self.box_share, self.prose_share, self.article_share)
            if fraction is None
            else fraction
        )
        return max(self.min_pages, ceil(fraction * host_pages))


class ScopeStats(NamedTuple):
    """Per-word page frequencies of blocks with repeated text, and the total page count, for a host or section."""

    spreads: dict[int, np.ndarray]
    pages: int


class _SiblingGroup(NamedTuple):
    """Indices of sibling blocks that share a slot, weighted by their unique word count excluding headings."""

    places: list[int]
    weight: float


def extract_article_text(
    blocks: list[Block],
    page_freqs: dict[int, np.ndarray],
    host_pages: int,
    config: BoilerplateConfig,
    section_stats: ScopeStats | None = None,
) -> str:
    """Return the text of the article's blocks, joined by blank lines.

    ``page_freqs`` maps each block with repeated text to its per-word page counts on the host, and ``section_stats``
    holds the same for the page's section. Text is removed if it reaches the boilerplate threshold in either scope.
    """
    if not blocks:
        return ""
    scopes = [ScopeStats(page_freqs, host_pages)]
    weights = _discount_repeated_blocks(
        [1e-6 if block.is_link else block.text.count(" ") + 1.0 for block in blocks],
        scopes[0],
    )
    if section_stats and section_stats.spreads:
        scopes.append(section_stats)
        section_weights = _discount_repeated_blocks(weights, section_stats)
        # A section may consist of duplicate pages, whose article must still outweigh the host's boilerplate.
        weights = (
            section_weights
            if sum(section_weights) >= _MIN_UNIQUE_FRACTION * sum(weights)
            else weights
        )

    tagged_article = _find_tagged_article(blocks, weights)
    region, body_slot = (
        _find_tagged_region(blocks, weights, tagged_article)
        if tagged_article
        else _infer_article_region(blocks, weights)
    )
    body_indices = [idx for idx in region if blocks[idx].slot == body_slot]
    duplicate_counts = [
        _count_duplicate_pages(
            [scope.spreads.get(idx, blocks[idx].text) for idx in body_indices]
        )
        for scope in scopes
    ]

    def get_threshold(block: Block, page_count: int) -> int:
        if block.slot != body_slot and block.tag not in PROSE_TAGS:
            return config.least_pages(page_count, config.box_share)
        if tagged_article:
            return max(
                config.article_pages,
                config.least_pages(page_count, config.article_share),
            )
        return config.least_pages(page_count, config.prose_share)

    texts = []
    for idx in region:
        block = blocks[idx]
        if (
            block.is_link
            and block.tag not in HEADING_TAGS
            and not (block.slot == body_slot and block.tag == "p")
        ):
            continue
        scope_masks = [
            scope.spreads[idx]
            >= max(
                get_threshold(block, scope.pages),
                _DUPLICATE_PAGE_MARGIN * duplicate_count,
            )
            for scope, duplicate_count in zip(scopes, duplicate_counts)
            if idx in scope.spreads
        ]
        if not scope_masks:
            texts.append(block.text)
            continue
        boilerplate_mask = np.logical_or.reduce(scope_masks)
        keep_full_text = not boilerplate_mask.any() or (
            tagged_article and block.tag in PROSE_TAGS and not boilerplate_mask.all()
        )
        texts.append(
            block.text
            if keep_full_text
            else _extract_unique_spans(block.text, boilerplate_mask, config.min_words)
        )
    return "\n\n".join(filter(None, texts))


def _discount_repeated_blocks(weights: list[float], scope: ScopeStats) -> list[float]:
    """Return the block weights, each discounted by the mean fraction of pages that repeat the block's words."""
    weights = weights.copy()
    for idx, page_freqs in scope.spreads.items():
        weights[idx] *= 1.001 - page_freqs.sum() / len(page_freqs) / scope.pages
    return weights


def _find_tagged_article(blocks: list[Block], weights: list[float]) -> list[int]:
    """Return the block indices of the ``<article>`` with the headline, else the top-weighted one unless it is a teaser."""
    article_weights = Counter()
    for block, weight in zip(blocks, weights):
        article_weights[block.article] += weight
    ids_with_h1 = {block.article for block in blocks if block.tag == "h1"}
    best_id = max(
        article_weights.keys() - {0},
        key=lambda article_id: (
            article_id in ids_with_h1,
            article_weights[article_id],
            -article_id,
        ),
        default=0,
    )
    if not best_id or (
        best_id not in ids_with_h1
        and 0 in ids_with_h1
        and article_weights[best_id] < article_weights[0] / 3
    ):
        return []
    indices = [idx for idx, block in enumerate(blocks) if block.article == best_id]
    return (
        indices
        if best_id in ids_with_h1
        else _prepend_headline(blocks, weights, indices)
    )


def _find_tagged_region(
    blocks: list[Block], weights: list[float], article_indices: list[int]
) -> tuple[list[int], int]:
    """Return a tagged article's block indices and body slot, dropping trailing nested containers such as comments."""
    body_block = blocks[
        max(
            _group_siblings(blocks, weights, article_indices), key=attrgetter("weight")
        ).places[0]
    ]
    last_idx = max(
        idx for idx in article_indices if blocks[idx].divs <= body_block.divs + 1
    )
    return [idx for idx in article_indices if idx <= last_idx], body_block.slot


def _infer_article_region(
    blocks: list[Block], weights: list[float]
) -> tuple[list[int], int]:
    """Infer the article's block indices and body slot from the sibling group with the most unique text.

    Each comment or teaser has its own wrapper element, so they score below paragraphs no matter how many there are.
    """
    candidates = [idx for idx, block in enumerate(blocks) if block.in_main] or range(
        len(blocks)
    )
    headline_range, groups = range(0), _group_siblings(blocks, weights, candidates)
    if headline_indices := [
        idx for idx in candidates if _is_headline(blocks, weights, idx)
    ]:
        headline_idx = max(headline_indices, key=weights.__getitem__)
        headline_range = range(
            headline_idx,
            _expand_to_common_ancestor(
                blocks, headline_idx, min(headline_idx + 1, len(blocks) - 1)
            ).stop,
        )

    def score_group(group: _SiblingGroup) -> float:
        return group.weight * _HEADLINE_BONUS ** (
            (group.places[0] in headline_range)
            + (group.places[0] in headline_range[:2])
        )

    best_group = max(groups, key=score_group)
    body_block, region = blocks[best_group.places[0]], _expand_to_common_ancestor(
        blocks, best_group.places[0], best_group.places[-1]
    )
    if not headline_range or headline_range.start not in region:
        # A sibling group without the headline may be only one of several article sections.
        search_indices = (
            headline_range if best_group.places[0] in headline_range else candidates
        )
        body_indices = [
            idx for idx in search_indices if blocks[idx].slot == body_block.slot
        ]
        region = _expand_to_common_ancestor(blocks, body_indices[0], body_indices[-1])

    # Containers after the body text are comments, teasers and similar, unless that text was only the lead paragraph.
    higher_weight_indices = {
        idx
        for group in groups
        if group.weight > best_group.weight
        for idx in group.places
    }
    last_idx = max(
        idx
        for idx in region
        if blocks[idx].divs <= body_block.divs + (idx in higher_weight_indices)
    )
    article_indices = [
        idx
        for idx in region
        if idx <= last_idx and blocks[idx].in_main == body_block.in_main
    ]
    return _prepend_headline(blocks, weights, article_indices), body_block.slot


def _group_siblings(
    blocks: list[Block], weights: list[float], indices: Iterable[int]
) -> list[_SiblingGroup]:
    siblings = defaultdict(list)
    for idx in indices:
        siblings[blocks[idx].parent, blocks[idx].slot].append(idx)
    return [
        _SiblingGroup(
            group_indices,
            sum(
                weights[idx]
                for idx in group_indices
                if blocks[idx].tag not in HEADING_TAGS
            ),
        )
        for group_indices in siblings.values()
    ]


def _expand_to_common_ancestor(blocks: list[Block], first: int, last: int) -> range:
    """Return the range of all blocks under the lowest common ancestor of blocks ``first`` through ``last``."""
    depth = min(
        [
            blocks[first].depth - 1,
            *(block.shared_depth for block in blocks[first + 1 : last + 1]),
        ]
    )
    while first > 0 and blocks[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    return range(first, last + 1)


def _is_headline(blocks: list[Block], weights: list[float], idx: int) -> bool:
    """Return whether the block is a page-specific ``<h1>`` rather than a repeated one such as the site name."""
    return blocks[idx].tag == "h1" and weights[idx] > 0.3 * (
        blocks[idx].text.count(" ") + 1
    )


def _prepend_headline(
    blocks: list[Block], weights: list[float], region: list[int]
) -> list[int]:
    if any(blocks[idx].tag == "h1" for idx in region):
        return region
    return [idx for idx in range(region[0]) if _is_headline(blocks, weights, idx)][
        -1:
    ] + region


def _count_duplicate_pages(body_parts: list[np.ndarray | str]) -> int:
    """Return the number of pages that contain nearly all of the body, or 0.

    Each part is a block's per-word page frequencies, or its text if it has no repeated words.
    """
    page_freqs = [part for part in body_parts if not isinstance(part, str)]
    unique_word_count = sum(
        part.count(" ") + 1 for part in body_parts if isinstance(part, str)
    )
    rank = (
        int(_MIN_UNIQUE_FRACTION * (unique_word_count + sum(map(len, page_freqs))))
        - unique_word_count
    )
    return int(np.sort(np.concatenate(page_freqs))[rank]) if rank >= 0 else 0


def _extract_unique_spans(
    text: str, boilerplate_mask: np.ndarray, min_words: int
) -> str:
    """Return the runs of at least ``min_words`` non-boilerplate words.

    Shorter runs are treated as template variables, such as the date in a copyright line.
    """
    runs = [
        (is_boilerplate, list(run))
        for is_boilerplate, run in groupby(
            zip(boilerplate_mask, text.split(" ")), lambda pair: pair[0]
        )
    ]
    return " ".join(
        word
        for is_boilerplate, run in runs
        if not is_boilerplate and len(run) >= min_words
        for _, word in run
    )
