"""Training data augmentation for the extractor: renders known articles in random site layouts.

A crawl sample may cover few layouts, and automatically labelled pages all use semantic markup. The
synthetic pages add comments inside articles, teasers, misleading wrappers, layouts built only from
`div` or tables, and uninformative or missing class names. All boilerplate text is generated from
the article's own words.
"""

import html
import random

from ratemill.llm.dom_blocks import ROLE_TAGS, ROLE_WORDS

_IN_ARTICLE_ROLES = (
    "advert",
    "comments",
    "footer",
    "form",
    "hidden",
    "menu",
    "notice",
    "sidebar",
)
_GENERIC_ATTRIBUTES = ("", ' class="row"', ' class="box"', ' class="c7"', ' id="b2"')


def render_synthetic_page(blocks: list[str], seed: int) -> str:
    """Render an HTML page whose main text is exactly `blocks`."""
    return _LayoutGenerator(blocks, random.Random(seed)).page()


class _LayoutGenerator:
    def __init__(self, blocks: list[str], rng: random.Random):
        self._blocks = [html.escape(block) for block in blocks]
        self._words = " ".join(self._blocks).split()
        self._chance = rng
        self._style = rng.choice(["tags", "names", "bare"])
        self._heading = rng.choice(["h1", "h1", "h1", "h1", "h2", "p"])

    def page(self) -> str:
        leading_boilerplate = self._some(
            ["notice", "header", "menu", "advert", "form", "hidden"], 0.55
        )
        columns = [
            self._article() + self._some(["menu", "sidebar", "comments", "form"], 0.35)
        ]
        if self._happens(0.15):
            columns[0] += self._teasers()
        if self._happens(0.5):
            columns = [self._part("content", columns[0])]
        columns.insert(self._chance.randrange(2), self._some(["sidebar", "menu"], 0.5))
        columns_html = "".join(columns)
        if self._style != "tags" and self._happens(0.2):
            columns_html = f"<table><tr><td>{'<td>'.join(columns)}</table>"
        body = (
            leading_boilerplate
            + columns_html
            + self._some(["advert", "footer", "notice"], 0.6)
        )
        if self._happens(0.25):
            wrappers = (
                ["content", "form", "sidebar"] if self._heading == "h1" else ["content"]
            )
            body = self._part(self._chance.choice(wrappers), body)
        return f"<body>{body}</body>"

    def _article(self) -> str:
        title, *paragraphs = self._blocks
        if self._style != "bare" and self._happens(0.15):
            title = f'<a href="/here">{title}</a>'
        parts = [f"<{self._heading}>{title}</{self._heading}>"]
        role = "article" if self._happens(0.6) else "content"
        if (role == "article" or self._style == "tags") and self._happens(0.25):
            parts = [self._part("header", parts[0])]
        outer_heading = (
            parts.pop() if parts[0].startswith("<h1") and self._happens(0.1) else ""
        )
        default_tag = self._chance.choice(["p", "p", "p", "div"])
        body = []
        for text in paragraphs:
            body.append(self._paragraph(text, default_tag))
            if self._style != "bare" and self._happens(0.12):
                body.append(self._furniture(self._chance.choice(_IN_ARTICLE_ROLES)))
            elif self._happens(0.04):
                body.append(f'<div><a href="/buy">{self._phrase(2, 14)}</a></div>')
        parts += [self._part("content", "".join(body))] if self._happens(0.25) else body
        if self._happens(0.15):
            parts.append(self._teasers())
        article = self._part(role, "".join(parts))
        return f"<div>{outer_heading}{article}</div>" if outer_heading else article

    def _teasers(self) -> str:
        """Render related-article teasers with no tag or class name marking them as boilerplate."""
        link_indices = range(self._chance.randint(1, 3))
        links = [f'<a href="/to">{self._phrase(2, 8)}</a>' for _ in link_indices]
        card_titles = [
            f"<h3>{link}</h3>" if self._happens(0.6) else "" for link in links
        ]
        cards = [
            f"<article>{title}<p>{self._phrase(4, 16)}.</article>"
            for title in card_titles
        ]
        level = self._chance.randint(2, 4)
        heading = (
            f"<h{level}>{self._phrase(1, 3)}</h{level}>" if self._happens(0.7) else ""
        )
        options = ["".join(cards), f"<ul><li>{'<li>'.join(links)}</ul>"]
        return f"<div>{heading}{self._chance.choice(options)}</div>"

    def _paragraph(self, text: str, default_tag: str) -> str:
        words = text.split()
        if self._happens(0.15):
            link_index = self._chance.randrange(len(words))
            words[link_index] = f'<a href="/more">{words[link_index]}</a>'
        alternative_tags = [
            "h2",
            "h3",
            "ul li",
            "ol li",
            "blockquote p",
            "blockquote",
            "pre",
            "section p",
        ]
        tags = (
            self._chance.choice([*alternative_tags, "table tr td"])
            if self._happens(0.25)
            else default_tag
        )
        opening_tags = "".join(f"<{tag}>" for tag in tags.split())
        return f"{opening_tags}{' '.join(words)}</{tags.split()[0]}>"

    def _some(self, roles: list[str], probability: float) -> str:
        """Render boilerplate for a random subset of `roles`. Any site style may leave some unmarked."""
        sampled_roles = [role for role in roles if self._happens(probability)]
        return "".join(
            self._furniture(role, unmarked=self._happens(0.15))
            for role in sampled_roles
        )

    def _furniture(self, role: str, unmarked: bool = False) -> str:
        link_indices = range(self._chance.randint(1, 5))
        links = [f'<a href="/to">{self._phrase(1, 4)}</a>' for _ in link_indices]
        link_list = f"<ul><li>{'<li>'.join(links)}</ul>"
        label = self._phrase(1, 3)
        prose = self._phrase(
            3, self._chance.choice([14, 14, 60])
        ) + self._chance.choice(".. ")
        options = [prose, f"<p>{prose}</p>", f"<p>{prose} {links[0]}</p>"]
        if role == "menu":
            options = [link_list, link_list, " | ".join(links), "<br>".join(links)]
        elif role == "header":
            options = [
                f"<h1>{links[0]}</h1>",
                f"<p>{self._phrase(1, 5)}</p>{link_list}",
                links[0],
            ]
            options += [
                f"<h1>{label}</h1><p>{self._phrase(2, 14)}{suffix}</p>"
                for suffix in ("", ".")
            ]
        elif role == "sidebar":
            options = [
                f"<h3>{label}</h3>{link_list}",
                f"<h3>{label}</h3><p>{prose}</p>{link_list}",
            ]
        elif role == "footer":
            options = [
                f"&copy; {prose}",
                f"{link_list}<p>&copy; {prose}</p>",
                options[2],
            ]
        elif role == "form":
            options = [
                f"<p>{prose}</p><label>{label}</label><input><button>Go</button>"
            ]
        elif role == "comments":
            tag = self._chance.choice(
                ["div", "li", "article" if self._style == "tags" else "div"]
            )
            comments = [
                f"<{tag}>{link}<p>{self._phrase(4, 70)}.</p></{tag}>" for link in links
            ]
            options = [
                f"<h3>{label}</h3>{''.join(comments)}",
                "".join(comments),
                options[1],
            ]
        return self._part(role, self._chance.choice(options), unmarked)

    def _part(self, role: str, inner_html: str, unmarked: bool = False) -> str:
        """Wrap `inner_html` in the site's markup style: semantic tag, class name or generic `div`."""
        if role == "hidden":
            return f"<div hidden>{inner_html}</div>"
        if unmarked or self._style == "bare":
            return f"<div{self._chance.choice(_GENERIC_ATTRIBUTES)}>{inner_html}</div>"
        if self._style == "tags" and role in ROLE_TAGS:
            tag = "form" if role == "form" else ROLE_TAGS[role].split()[-1]
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._chance.choice(["div", "div", "section"])
        return f'<{tag} class="{self._chance.choice(ROLE_WORDS[role].split())}">{inner_html}</{tag}>'

    def _phrase(self, min_words: int, max_words: int) -> str:
        """Generate random words, ending in a number so the phrase differs from any article block."""
        words = self._chance.choices(
            self._words, k=self._chance.randint(min_words, max_words) - 1
        )
        return " ".join([*words, str(self._chance.randrange(1000, 10_000))])

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability
