"""Parse possibly malformed HTML into leaf blocks: the runs of text between block-level tags."""

import html
import re
import sys
from collections import Counter
from dataclasses import dataclass, field

# Elements that delimit a text block. All others, such as `b` and `span`, are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside audio blockquote body button canvas caption center dd details dialog "
    "div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label "
    "legend li main menu nav object ol p pre section select summary svg table tbody td template "
    "tfoot th thead tr ul video".split()
)
# An element's role on the page is inferred from its tag or a keyword in its class, id or role.
# If several roles match, the first takes precedence.
ROLE_TAGS = {
    "hidden": "audio canvas object svg template video",
    "notice": "dialog",
    "form": "button fieldset form label select",
    "menu": "menu nav",
    "sidebar": "aside",
    "footer": "address footer",
    "header": "header",
    "article": "article",
    "content": "main",
}
ROLE_WORDS = {
    "comments": "comment comments discussion reactions replies reply respond responses",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "banner head header logo masthead top topbar",
    "article": "article entry post story",
    "content": "body content main text",
}
# A header inside an article gets the `headline` role. Roles not listed here are boilerplate.
CONTENT_ROLES = frozenset(["article", "content", "headline"])
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th"}) | dict.fromkeys(
    ["dd", "dt"], {"dd", "dt"}
)

_ROLE_BY_TAG = {tag: role for role, tags in ROLE_TAGS.items() for tag in tags.split()}
_WORDS_BY_ROLE = {role: frozenset(words.split()) for role, words in ROLE_WORDS.items()}
# Every alternative can also end at the end of the input, so unclosed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | [!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes, such as `has-sidebar`, describe a layout or topic rather than the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_A-Z]\S+")
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Role keywords that also match as substrings, as in `sitefooter`.
_ROLE_SUBSTRING_PATTERN = re.compile(
    "advert|article|comment(?!a[rt])|content|cookie|footer|header|menu|nav$|sidebar"
)
# Inline elements whose text is excluded from the block if they have one of these roles.
_SUPPRESSIBLE_TAGS = frozenset(["ins", "span"])
_SUPPRESSED_ROLES = frozenset(["advert", "hidden"])
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Furniture:
    """A page region marked as boilerplate. `outer` is the enclosing boilerplate region, if any."""

    role: str
    outer: "Furniture | None"


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the blocks from `first_block` to `end_block` (exclusive).

    `tags` includes all ancestor tags. `furniture` is the nearest enclosing boilerplate region, and
    `marks` holds the content roles seen since entering it. `article` is the 1-based index of the
    nearest `article` element.
    """

    tag: str
    parent: "Element | None" = None
    tags: frozenset[str] = frozenset()
    nearest_role: str = "none"
    furniture: Furniture | None = None
    marks: frozenset[str] = frozenset()
    article: int = 0
    first_block: int = 0
    end_block: int = sys.maxsize


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    element: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)

    @property
    def is_subheading(self) -> bool:
        return self.element.tag in ("h2", "h3", "h4", "h5", "h6")

    @property
    def is_sentence(self) -> bool:
        return self.text[-1] in ".!?。"


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser, offset = _BlockParser(), 0
    page = page.removeprefix("\ufeff")
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > offset:
            parser.add_text(page[offset : markup.start()])
        offset = markup.end()
        _, end_slash, tag, attributes = markup.groups()
        if tag:
            parser.add_tag(tag.lower(), bool(end_slash), attributes)
    parser.add_text(page[offset:])
    parser.end_block()
    return parser.blocks


@dataclass
class _BlockParser:
    blocks: list[Block] = field(default_factory=list)
    element: Element = field(default_factory=lambda: Element("page"))
    open_tags: Counter = field(default_factory=Counter)
    pieces: list[str] = field(default_factory=list)
    in_link: bool = False
    linked: int = 0
    articles: int = 0
    muted_depth: int = 0

    def add_text(self, text: str) -> None:
        if self.muted_depth:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHARREF_PATTERN.sub(_truncate_charref, text))
        self.pieces.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = not is_end and "href" in attributes.lower()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in _SUPPRESSIBLE_TAGS:
            if is_end:
                self.muted_depth = max(self.muted_depth - 1, 0)
            elif self.muted_depth or not _SUPPRESSED_ROLES.isdisjoint(
                _infer_roles(tag, attributes)
            ):
                self.muted_depth += not attributes.endswith("/")
        elif tag in BLOCK_TAGS or ("-" in tag and _infer_roles(tag, "")):
            self.end_block()
            self.muted_depth = 0
            if is_end:
                self._close(tag)
            elif not _is_self_closing(tag, attributes):
                self._open(tag, attributes)

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(1.0, self.linked / len(text)), self.element)
                )
            self.pieces, self.linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while self.element.tag == "p" or self.element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self.element.tag)
        parent = self.element
        self.articles += tag == "article"
        self.element = Element(
            tag,
            parent,
            parent.tags | {tag},
            *_resolve_child_context(tag, _infer_roles(tag, attributes), parent),
            article=self.articles if tag == "article" else parent.article,
            first_block=len(self.blocks),
        )
        self.open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` element and its descendants; ignore an unmatched end tag."""
        self.in_link, open_count = False, self.open_tags[tag]
        while open_count and self.open_tags[tag] == open_count:
            self.open_tags[self.element.tag] -= 1
            self.element.end_block = len(self.blocks)
            self.element = self.element.parent


def _truncate_charref(reference: re.Match) -> str:
    """Truncate a numeric character reference to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return reference[0] if len(reference[0]) < 12 else f"&#0{reference[1]}"


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Return whether the tag is self-closing: `hr`, or a media or custom tag ending in `/>`."""
    can_self_close = "-" in tag or _ROLE_BY_TAG.get(tag) == "hidden"
    return tag == "hr" or (can_self_close and attributes.endswith("/"))


def _resolve_child_context(
    tag: str, roles: list[str], parent: Element
) -> tuple[str, Furniture | None, frozenset[str]]:
    """Return the nearest role, boilerplate region and content roles for a new child of `parent`."""
    boilerplate = parent.furniture
    own_content_roles = CONTENT_ROLES.intersection(roles)
    if tag == "main" and own_content_roles:
        return (
            "content",
            None,
            own_content_roles if boilerplate else parent.marks | own_content_roles,
        )
    if not roles or parent.nearest_role == "hidden":
        return parent.nearest_role, boilerplate, parent.marks
    role = roles[0]
    content_roles = parent.marks | own_content_roles
    if role == "header" and ("article" in content_roles or "main" in parent.tags):
        role = "headline"
    if role not in CONTENT_ROLES:
        return role, Furniture(role, boilerplate), own_content_roles
    if role == "article" and boilerplate and boilerplate.role == "form":
        boilerplate = boilerplate.outer
    return role, boilerplate, content_roles


def _infer_roles(tag: str, attributes: str) -> list[str]:
    """Infer an element's roles from its tag and attributes, in order of precedence."""
    tag_roles = [_ROLE_BY_TAG[tag]] if tag in _ROLE_BY_TAG else []
    custom_name = tag if "-" in tag else ""
    if not (attributes or custom_name) or tag == "body":
        return tag_roles
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return ["hidden"]
    if not CONTENT_ROLES.issuperset(tag_roles):
        return tag_roles
    names = " ".join(
        [custom_name, *(attrs.get(name, "") for name in ("class", "id", "role"))]
    )
    tokens = {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }
    tokens = tokens.union(*map(_ROLE_SUBSTRING_PATTERN.findall, tokens))
    return [
        role
        for role, keywords in _WORDS_BY_ROLE.items()
        if role in tag_roles or keywords & tokens
    ]
