"""Extract the main text of web pages using two-pass block classification.

The first pass classifies each block by its length, link density and stop-word density. The second gives each
ambiguous block the label of the nearer of its two classified neighbours. Markup acts as a prior: it favours blocks
in a marked article and flags elements named as menus, adverts or comments as suspected boilerplate. However, an
ancestor of the main text is never boilerplate, and prose content overrides a name that could also denote a topic.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import apply_in_batches, text_or_empty
from tickloom.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Region,
    Suspect,
    BoilerplateLevel,
    split_blocks,
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or that the they this to was we with you "
    "als auch auf aus das dem den der des die ein eine es für im ist mit nicht sich sie und von war wird zu "
    "au avec ce dans de du elle en est et il la le les ne nous par pas pour que qui se sur un une "
    "al como con del el las lo los más no para pero por su sus una y".split()
)
# Headings that introduce a reader comment section.
_COMMENTS_HEADING = re.compile(
    r"\W*\d*\s*(?:(?:reader )?comments?|responses|replies|leave a (?:comment|reply)"
    r"|kommentare|commentaires|comentarios)[\s\d():]*",
    re.IGNORECASE,
)
# Language-independent signs of prose: sentence-ending punctuation or a run of non-Latin letters.
_ANY_PROSE = re.compile(r"\w[.!?](?: |$)|[^\W\x00-\u024f]{3}")
# Score multipliers for main text candidates: a boost for a headline and a penalty per enclosing suspect element.
_HEADLINE_WEIGHT, _SUSPECT_WEIGHT = 4, 0.25


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    UNSURE = auto()


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds. Lengths are in characters. Marked articles allow a higher link density."""

    short_length: int = 70
    long_length: int = 200
    min_stop_density: float = 0.15
    max_link_density: float = 0.33
    max_article_link_density: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add ``text``, the main text of ``html`` with one line per block, and ``n_chars``, its length in code points.

    Existing columns with those names are replaced. The row count is preserved, including for empty input, long pages
    and malformed markup. Null HTML, empty HTML and boilerplate-only pages produce an empty string. No shuffle is
    required.
    """

    def extract_batch(batch: pa.Array) -> list[str]:
        return [extract_page_text(html, rules) for html in batch.to_pylist()]

    extracted_df = pages_df.withColumn(
        "text", apply_in_batches(text_or_empty("html"), "string", extract_batch)
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of one page, with one line per block labelled GOOD."""
    blocks = split_blocks(html)
    labels = _classify_blocks(blocks, rules)
    content_region = _find_content_region(blocks, labels)
    # The boundaries of a marked region count as GOOD neighbours; those of an unmarked page count as BAD.
    boundary_label = (
        BlockLabel.BAD if content_region == Region.UNMARKED else BlockLabel.GOOD
    )
    if boundary_label == BlockLabel.GOOD:
        labels = _classify_within_region(content_region, blocks, labels, rules)
    else:
        labels = [label or BlockLabel.BAD for label in labels]
        if BlockLabel.GOOD not in labels:
            _promote_best_block(blocks, labels)
    labels = _resolve_ambiguous_labels(blocks, labels, boundary_label)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == BlockLabel.GOOD
    )


def _classify_blocks(
    blocks: Sequence[Block], rules: BlockRules
) -> list[BlockLabel | None]:
    """Return the first-pass label for each block, or None for boilerplate.

    Low stop-word density is penalized only if enough of the page's prose has stop words. Otherwise the page is
    assumed to be in a language that the stop-word list does not cover.
    """
    low_link_flags = [_has_low_link_density(block, rules) for block in blocks]
    candidate_flags = [
        has_few_links and len(block.text) >= rules.short_length
        for block, has_few_links in zip(blocks, low_link_flags)
    ]
    stop_word_flags = [
        is_candidate and _has_stop_words(block.text, rules)
        for block, is_candidate in zip(blocks, candidate_flags)
    ]
    prose_flags = [
        has_stop_words or (is_candidate and bool(_ANY_PROSE.search(block.text)))
        for block, is_candidate, has_stop_words in zip(
            blocks, candidate_flags, stop_word_flags
        )
    ]
    cleared_suspects = _find_cleared_suspects(blocks, low_link_flags, prose_flags)
    comment_flags = _flag_comment_blocks(blocks)
    # An article header contains headings and the lead paragraph, but also bylines and dates.
    eligible_flags = [
        block.suspect in cleared_suspects
        and not is_comment
        and (is_prose or block.tag in HEADING_TAGS or not block.in_header)
        for block, is_prose, is_comment in zip(blocks, prose_flags, comment_flags)
    ]

    def count_eligible_chars(mask: Sequence[bool]) -> int:
        return _total_text_length(
            block for block, *flags in zip(blocks, eligible_flags, mask) if all(flags)
        )

    effective_prose_flags = (
        stop_word_flags
        if 4 * count_eligible_chars(stop_word_flags)
        >= count_eligible_chars(prose_flags)
        else prose_flags
    )
    return [
        _classify_block(*features, rules) if is_eligible else None
        for is_eligible, *features in zip(
            eligible_flags, blocks, low_link_flags, effective_prose_flags
        )
    ]


def _has_low_link_density(block: Block, rules: BlockRules) -> bool:
    max_density = (
        rules.max_link_density
        if block.region == Region.UNMARKED
        else rules.max_article_link_density
    )
    return block.link_chars <= len(block.text) * max_density


def _has_stop_words(text: str, rules: BlockRules) -> bool:
    words = text.lower().split()
    return (
        sum(map(rules.stop_words.__contains__, words))
        >= len(words) * rules.min_stop_density
    )


def _classify_block(
    block: Block, has_few_links: bool, is_prose: bool, rules: BlockRules
) -> BlockLabel:
    length = len(block.text)
    in_marked_region = block.region != Region.UNMARKED
    if (
        not in_marked_region
        and "©" in block.text
        and (length < rules.long_length or block.text.startswith("©"))
    ):
        return BlockLabel.BAD
    if not has_few_links:
        return (
            BlockLabel.UNSURE
            if in_marked_region and block.tag == "h1"
            else BlockLabel.BAD
        )
    if length < rules.short_length:
        return BlockLabel.UNSURE
    if not is_prose:
        return (
            BlockLabel.UNSURE
            if in_marked_region or block.tag != "div"
            else BlockLabel.BAD
        )
    return BlockLabel.GOOD if length >= rules.long_length else BlockLabel.NEARLY_GOOD


def _find_cleared_suspects(
    blocks: Sequence[Block], low_link_flags: Sequence[bool], prose_flags: Sequence[bool]
) -> set[Suspect | None]:
    """Return the suspect elements that are neither boilerplate nor nested in it, plus None for text outside them all.

    An element is cleared if it encloses the main text, or if it is in the article, has an ambiguous name and is mostly
    prose. The main text is the highest-scoring candidate. It can be inside a FIRM boilerplate element only if it has
    a headline and no candidate outside such elements has both a headline and prose.
    """
    with_headline = set()
    total_chars = defaultdict(int)
    body_chars = defaultdict(int)
    prose_chars = defaultdict(int)
    for block, has_few_links, is_prose in zip(blocks, low_link_flags, prose_flags):
        total_chars[block.suspect] += len(block.text)
        prose_chars[block.suspect] += len(block.text) * is_prose
        if block.tag == "h1":
            with_headline.add(block.suspect)
        elif is_prose or (has_few_links and block.tag == "p"):
            body_chars[block.suspect] += len(block.text)

    def score_candidate(candidate: Suspect | None) -> float:
        level = candidate.level if candidate else 0
        return (
            body_chars[candidate]
            * (_HEADLINE_WEIGHT if candidate in with_headline else 1)
            * _SUSPECT_WEIGHT**level
        )

    candidates = [
        candidate
        for candidate in body_chars
        if candidate is None or candidate.strongest < BoilerplateLevel.FIRM
    ]
    if not any(
        candidate in with_headline and prose_chars[candidate]
        for candidate in candidates
    ):
        candidates += [
            candidate for candidate in body_chars if candidate in with_headline
        ]
    cleared_by_suspect, main_container = {None: True}, max(
        candidates, key=score_candidate, default=None
    )
    main_indices = [
        i
        for i, block in enumerate(blocks)
        if block.suspect is main_container and (prose_flags[i] or block.tag == "h1")
    ]
    article_suspects = {
        block.suspect for block in _select_article_blocks(blocks, main_indices)
    } - {None}
    topic_suspects = {
        element
        for element in article_suspects
        if element.suspicion == BoilerplateLevel.TOPIC
        and 2 * prose_chars[element] >= total_chars[element]
    }
    while main_container:
        cleared_by_suspect[main_container], main_container = True, main_container.parent
    for suspect in list(total_chars):
        unresolved = []
        while suspect not in cleared_by_suspect:
            unresolved.append(suspect)
            suspect = suspect.parent
        for element in reversed(unresolved):
            cleared_by_suspect[element] = (
                cleared_by_suspect[element.parent] and element in topic_suspects
            )
    return {suspect for suspect, is_cleared in cleared_by_suspect.items() if is_cleared}


def _select_article_blocks(
    blocks: Sequence[Block], main_indices: Sequence[int]
) -> list[Block]:
    """Return the blocks in marked regions, plus those from the start of the main text to the end of its section."""
    marked_blocks = [block for block in blocks if block.region != Region.UNMARKED]
    if not main_indices:
        return marked_blocks
    shared_depths = [block.shared_depth for block in blocks]
    start = main_indices[0]
    end = main_indices[-1] + 1
    depth = min(
        blocks[start].depth - 1,
        min(shared_depths[1:], default=0) + 1,
        *shared_depths[start + 1 : end]
    )
    while end < len(blocks) and shared_depths[end] >= depth:
        end += 1
    return [*marked_blocks, *blocks[start:end]]


def _flag_comment_blocks(blocks: Sequence[Block]) -> list[bool]:
    """Flag comment headings such as "12 comments" and the blocks that follow within the heading's parent element."""
    section_depth, comment_flags = None, []
    for i, block in enumerate(blocks):
        if section_depth is not None and block.shared_depth < section_depth:
            section_depth = None
        if (
            section_depth is None
            and block.tag in HEADING_TAGS
            and _starts_comment_section(*blocks[i : i + 2])
        ):
            section_depth = block.depth - 1
        comment_flags.append(section_depth is not None)
    return comment_flags


def _starts_comment_section(heading: Block, next_block: Block | None = None) -> bool:
    """Return whether ``heading`` starts a reader comment section.

    A plain "Responses" or "Replies" heading within the article counts as content if a sibling paragraph follows it.
    """
    if len(heading.text) >= 40 or not _COMMENTS_HEADING.fullmatch(heading.text):
        return False
    in_article = (
        heading.region == Region.ARTICLE or heading.shared_depth == heading.depth - 1
    )
    has_sibling_paragraph = (
        next_block
        and next_block.tag == "p"
        and next_block.depth == heading.depth == next_block.shared_depth + 1
    )
    return not (
        heading.text.lower() in ("responses", "replies")
        and in_article
        and has_sibling_paragraph
    )


def _find_content_region(
    blocks: Sequence[Block], labels: Sequence[BlockLabel | None]
) -> Region:
    """Return the narrowest marked region that holds the main content, or UNMARKED if none does.

    A region qualifies if it has a headline or more than half as much text as the GOOD blocks outside it.
    """
    candidates = [
        block
        for block, label in zip(blocks, labels)
        if label not in (None, BlockLabel.BAD)
    ]
    for region in (Region.ARTICLE, Region.MAIN):
        inside = [block for block in candidates if block.region == region]
        outside = [
            block
            for block, label in zip(blocks, labels)
            if block.region != region and label == BlockLabel.GOOD
        ]
        if any(block.tag == "h1" for block in inside) or 2 * _total_text_length(
            inside
        ) > _total_text_length(outside):
            return region
    return Region.UNMARKED


def _total_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _classify_within_region(
    content_region: Region,
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel],
    rules: BlockRules,
) -> list[BlockLabel | None]:
    """Refine the labels within a marked region.

    Blocks outside the region and boilerplate identified by markup get None, so they do not affect their neighbours.
    Low stop-word density is penalized only if other text in the region passed the prose check. Otherwise the
    stop-word list may simply not cover the language.
    """
    region_labels = [
        label if block.region == content_region else None
        for block, label in zip(blocks, labels)
    ]
    has_prose = (
        BlockLabel.GOOD in region_labels or BlockLabel.NEARLY_GOOD in region_labels
    )
    for i, (block, label) in enumerate(zip(blocks, region_labels)):
        if label == BlockLabel.NEARLY_GOOD or (
            label == BlockLabel.UNSURE and block.tag == "h1"
        ):
            region_labels[i] = BlockLabel.GOOD
        elif (
            label == BlockLabel.UNSURE
            and has_prose
            and block.tag == "div"
            and len(block.text) >= rules.short_length
        ):
            region_labels[i] = BlockLabel.BAD
    return region_labels


def _promote_best_block(blocks: Sequence[Block], labels: list[BlockLabel]) -> None:
    """Relabel one ambiguous block as GOOD in place, preferring the headline and then the longest block.

    This is the fallback for pages too short for any block to be GOOD on its own.
    """
    ambiguous_indices = [i for i, label in enumerate(labels) if label != BlockLabel.BAD]
    if ambiguous_indices:
        labels[
            max(
                ambiguous_indices,
                key=lambda i: (blocks[i].tag == "h1", len(blocks[i].text)),
            )
        ] = BlockLabel.GOOD


def _resolve_ambiguous_labels(
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel | None],
    boundary_label: BlockLabel,
) -> list[BlockLabel | None]:
    """Give each ambiguous block the label of the GOOD or BAD neighbour that shares more ancestors with it.

    Blocks labelled None are ignored. If equally near neighbours disagree, a block is kept if it is their sibling and
    looks like content; above the headline, only paragraphs and headings qualify. In a marked region, where
    ``boundary_label`` is GOOD, such ties always keep the block, and one GOOD neighbour keeps a paragraph or heading.
    """
    shared_depths = [*(block.shared_depth for block in blocks), 0]
    if boundary_label == BlockLabel.GOOD:
        # Use the boundaries of the innermost element enclosing the whole region, not those of the page.
        region_indices = [i for i, label in enumerate(labels) if label is not None]
        region_depth = min(
            shared_depths[region_indices[0] + 1 : region_indices[-1] + 1], default=0
        )
        shared_depths = [max(depth, region_depth) for depth in shared_depths]
    preceding = _find_preceding_labels(labels, shared_depths[:-1], boundary_label)
    following = _find_preceding_labels(
        labels[::-1], shared_depths[:0:-1], boundary_label
    )[::-1]
    resolved = list(labels)
    headline_idx = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.tag == "h1" and labels[i] != BlockLabel.BAD
        ),
        0,
    )
    for i, (block, (left_label, left_depth), (right_label, right_depth)) in enumerate(
        zip(blocks, preceding, following)
    ):
        if labels[i] not in (BlockLabel.NEARLY_GOOD, BlockLabel.UNSURE):
            continue
        looks_like_content = (
            (labels[i] == BlockLabel.NEARLY_GOOD and i >= headline_idx)
            or block.tag == "p"
            or block.tag in HEADING_TAGS
        )
        if (
            boundary_label == BlockLabel.GOOD
            and left_label != right_label
            and (looks_like_content or left_depth == right_depth)
        ):
            resolved[i] = BlockLabel.GOOD
        elif left_label == right_label or left_depth != right_depth:
            resolved[i] = left_label if left_depth > right_depth else right_label
        else:
            resolved[i] = (
                BlockLabel.GOOD
                if looks_like_content and left_depth >= block.depth - 1
                else BlockLabel.BAD
            )
    return resolved


def _find_preceding_labels(
    labels: Sequence[BlockLabel | None],
    shared_depths: Sequence[int],
    boundary_label: BlockLabel,
) -> list[tuple[BlockLabel, int]]:
    """For each block, return the label of the nearest preceding GOOD or BAD block and their common ancestor count."""
    last_label = boundary_label
    common_depth = None
    preceding = []
    for label, depth in zip(labels, shared_depths):
        common_depth = depth if common_depth is None else min(common_depth, depth)
        preceding.append((last_label, common_depth))
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            last_label, common_depth = label, None
    return preceding
