"""Classify each block of a page as boilerplate, main content or part of the headline section.

Tag and class names alone are unreliable. Sites wrap whole pages in a form or in an element named
after the sidebar, and also use `article` for teasers and comments. The headline disambiguates them.
"""

from collections import Counter
from dataclasses import dataclass

from ratemill.llm.dom_blocks import Block, Element, Furniture

# Tags that only structure text. A block's container is the nearest enclosing element that is not
# one of these and also contains other blocks.
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# A block with this many non-link characters counts as a paragraph even without a full stop.
_MIN_PARAGRAPH_CHARS = 80


@dataclass(frozen=True)
class Outline:
    """Each block's zone, its container, and that container's prose length relative to the maximum.

    The zones are `furniture` for boilerplate, `other` for secondary articles and their heading,
    `article` or `content` for blocks marked up as such, `outside` for the rest, and `unmarked` if
    the page has no such markup. `headed` is the block range of the smallest element that contains
    both the headline and its first paragraph.
    """

    zones: list[str]
    containers: list[Element]
    shares: list[float]
    headed: range


def build_outline(blocks: list[Block]) -> Outline:
    """Build the page outline in linear time, regardless of nesting depth."""
    wrappers = _find_content_wrappers(blocks)
    containers = _find_containers(blocks)
    content = {
        i: block
        for i, block in enumerate(blocks)
        if block.element.furniture in wrappers
    }
    prose_chars = Counter()
    for i, block in content.items():
        prose_chars[containers[i]] += block.prose

    def title_score(i: int) -> tuple:
        element = blocks[i].element
        return bool(element.article), bool(element.marks), prose_chars[containers[i]]

    title = max(
        (i for i, block in content.items() if _is_title(block)),
        key=title_score,
        default=None,
    )
    after_title = (i for i in content if title is not None and i > title)
    lead = next((i for i in after_title if _is_paragraph(blocks[i])), title)
    main_article = _find_main_article(
        list(content.values()), content.get(title), content.get(lead)
    )
    others = {
        i
        for i, block in content.items()
        if block.element.article not in (0, main_article)
    }
    headings = (
        i for i in content if blocks[i].is_subheading and containers[i].first_block == i
    )
    others |= {i for i in headings if i + 1 in others}
    main_blocks = {i: block for i, block in content.items() if i not in others}
    marks = frozenset().union(*(block.element.marks for block in main_blocks.values()))
    main_mark = "article" if "article" in marks else "content"

    def get_zone(i: int) -> str:
        if i not in main_blocks:
            return "other" if i in content else "furniture"
        if not marks:
            return "unmarked"
        return main_mark if main_mark in blocks[i].element.marks else "outside"

    max_prose_chars = max(prose_chars.values(), default=0) or 1
    shares = [prose_chars[container] / max_prose_chars for container in containers]
    headline_range = (
        range(0) if title is None else _block_range(blocks[title].element, lead)
    )
    return Outline(
        list(map(get_zone, range(len(blocks)))), containers, shares, headline_range
    )


def _find_content_wrappers(blocks: list[Block]) -> set[Furniture | None]:
    """Return None plus any apparent boilerplate elements that actually wrap the main content.

    These hold a headline, marked-up content, and more prose than all non-boilerplate blocks.
    """
    wrappers: set[Furniture | None] = {None}
    titles = [block.element for block in blocks if _is_title(block)]
    if not all(title.furniture for title in titles):
        return wrappers
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element.furniture] += block.prose
    with_content = {block.element.furniture for block in blocks if block.element.marks}
    candidates = [
        title.furniture for title in titles if title.furniture in with_content
    ]
    wrapper = max(
        [None, *(c for c in candidates if c.role != "hidden")],
        key=prose_chars.__getitem__,
    )
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.outer
    return wrappers


def _find_main_article(
    blocks: list[Block], title: Block | None, lead: Block | None
) -> int:
    """Return the number of the page's main `article` element, or 0 if none is the main content."""
    if title and title.element.article:
        return title.element.article
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.element.article] += block.prose
    if lead is title or lead.element.article:
        del prose_chars[0]
    return max(prose_chars, key=prose_chars.get, default=0)


def _block_range(element: Element, block_index: int) -> range:
    while element.end_block <= block_index:
        element = element.parent
    return range(element.first_block, element.end_block)


def _find_containers(blocks: list[Block]) -> list[Element]:
    cache: dict[Element, Element] = {}
    for block in blocks:
        element, visited = block.element, []
        while element not in cache and _is_text_structure(element):
            visited.append(element)
            element = element.parent
        cache |= dict.fromkeys(visited, cache.setdefault(element, element))
    return [cache[block.element] for block in blocks]


def _is_text_structure(element: Element) -> bool:
    return (
        element.tag in _TEXT_STRUCTURE_TAGS
        or element.end_block - element.first_block == 1
    )


def _is_title(block: Block) -> bool:
    """Return whether the block is a headline. A linked `h1` outside an article is the site name."""
    element = block.element
    return element.tag == "h1" and (
        block.link_share < 0.5 or "article" in element.marks
    )


def _is_paragraph(block: Block) -> bool:
    return block.prose >= _MIN_PARAGRAPH_CHARS or (
        block.is_sentence and block.link_share < 0.5
    )
