"""HTML extraction tests. The pages here, including their comments and broken markup, are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratemill.llm.crf import Chain, Crf, marginals
from ratemill.llm.dom_blocks import parse_leaf_blocks
from ratemill.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from ratemill.llm.page_layouts import render_synthetic_page
from ratemill.llm.page_outline import build_outline
from tests.helpers import assert_same_rows
from tests.llm.corpus import pages, with_clashing_columns

ONE = "The river rose through the night, and by morning the lower fields were under water."
SECOND_PARAGRAPH = (
    "Farmers moved their herds uphill while the council opened the school as a shelter."
)
HANDWRITTEN_PAGES = [
    f"""<body class="has-sidebar"><div id="cookie-bar">We use cookies. <button>OK</button></div>
    <header><h1><a href=/>The Courier</a></h1><p>News since 1901</header>
    <main><article class="post tag-social"><header><h1>Flood</h1></header>
    <div class="entry-content"><p>{ONE}<div class="ad-slot">Buy boots today and save.</div>
    <p>{SECOND_PARAGRAPH}</div><footer>Filed under weather</footer>
    <section id="comments"><h2>2 comments</h2><article><p>{ONE} So sad.</p></article>
    <form><label>Name</label><textarea>Say something</textarea></form></section></article>
    <aside><h3>About</h3><p>We are a small paper, and we have been here for long.</aside></main>
    <footer>&copy; Courier</footer>""",
    f"""<div id="top"><a href=/>Home</a> | <a href=/n>News</a></div>
    <div id="content"><h2>Flood</h2><div>{ONE}</div><div>{SECOND_PARAGRAPH}</div></div>
    <div class="comment"><b>Sam</b> I was there, and it was worse than this makes it sound.</div>
    <div class="legal">All rights reserved.</div>""",
    f"""<table><tr><td><a href=/>Home</a><br><a href=/n>News</a>
    <td><h1>Flood</h1><p>{ONE}<p>{SECOND_PARAGRAPH}</table><div>&copy; 1999 Courier</div>""",
    f"""<form><div class="sidebar-left"><nav>News</nav><main><h1>Flood</h1><p>{ONE}</p>
    <aside>{SECOND_PARAGRAPH}</aside><p>{SECOND_PARAGRAPH}</p></main></div></form>""",
]

# Misleading or uninformative markup. `{0}` is the full article and `{1}` is boilerplate text.
MISLEADING_PAGES = {
    "camel case": '<article>{0}<div class="adSlot">{1}</div><div id="commentThread">{1}</div>',
    "words run together": '<div id="maincontent">{0}</div><div id="usercomments">{1}</div>',
    "named wrapper": '<div class="sidebar-wrap"><article>{0}</article><aside>{1}</aside></div>',
    "form wrapper": '<form><div id="content">{0}</div><div class="footer">{1}</div></form>',
    "state as a name": '<article class="post comments-open">{0}</article><footer>{1}</footer>',
    "unclosed menu": "<nav><a href=/>Home</a><article>{0}</article><footer>{1}</footer>",
    "inline advert": '<article>{0}<span class="advert">{1}</span></article>',
    "custom elements": "<site-header>{1}</site-header><div>{0}<comment-list>{1}</comment-list>",
    "media fallback": '<article>{0}<video src="a.mp4">{1}</video></article>',
    "teasers": "<main>{0}</main><article><h3><a href=/x>More</a></h3><p>{1}</article>",
    "nested articles": "<article>{0}<section><h2>Readers</h2><article><p>{1}</article></section>",
    "no names": "<div>{0}</div><div><h3>Readers</h3><p>{1}<p>{1}<p>{1}<p>{1}</div>",
}


@pytest.fixture(scope="module")
def sample_pages(sample_dir):
    return pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()


@pytest.fixture(scope="module")
def field(spark, sample_pages):
    training_df = pages(spark, [(0, None, page) for page in sample_pages[:100]])
    return train_extractor(label_by_markup(with_clashing_columns(training_df)))


def extract_texts(spark, model, html_pages):
    df = pages(
        spark, [(page_id, None, page) for page_id, page in enumerate(html_pages)]
    )
    return [
        row.text for row in extract_main_text(df, model).orderBy("page_id").collect()
    ]


def get_article_blocks(page):
    parts = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    blocks = (
        " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
    )
    return [block for block in blocks if block]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f", ["a bc d e", "f"]),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        (
            "&amp;lt; &#233;&#x20AC; &nbsp; &copy 1 < 2 &unknown;",
            ["&lt; é€ © 1 < 2 &unknown;"],
        ),
        ('<p title="a > b">x</div></p></p>y<hr>z<div class="', ["x", "y", "z"]),
        ("a<!-- never closed <p>b", ["a"]),
        (
            "a <span hidden>x<span>y</span>z</span> b<span class=ad>never closed<p>c",
            ["a b", "c"],
        ),
        ("&#" + "9" * 9000 + ";", ["�"]),
        ("<div><ul><li>" * 30_000 + "deep" + "<" * 30_000, ["deep" + "<" * 30_000]),
    ],
    ids=range(8),
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_leaf_blocks(page)] == blocks


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(6, 2, 2))
    labellings = np.array(list(product((0, 1), repeat=6)))
    transition_scores = transitions[
        np.arange(1, 6), labellings[:, :-1], labellings[:, 1:]
    ].sum(axis=1)
    weights = np.exp(labellings @ scores + transition_scores)
    model = Crf(dict(zip("abcdef", scores.tolist())), transitions.tolist())
    chain = Chain([[name, "unknown"] for name in "abcdef"], list(range(6)))
    assert model.decode(chain) == labellings[weights.argmax()].tolist()
    positive_probs, _ = marginals(
        scores, transitions, [np.array([step]) for step in range(1, 6)]
    )
    assert positive_probs == pytest.approx(weights @ labellings / weights.sum())


def test_extracts_exact_article_from_held_out_pages(spark, field, sample_pages):
    held_out = sample_pages[100:]
    assert extract_texts(spark, field, held_out) == [
        "\n".join(get_article_blocks(page)) for page in held_out
    ]


def test_extracts_held_out_articles_from_unseen_layouts(spark, field, sample_pages):
    articles = [get_article_blocks(page) for page in sample_pages[100:]]
    synthetic_pages = [
        render_synthetic_page(article, 10_000 + seed)
        for seed, article in enumerate(articles)
    ]
    texts = extract_texts(spark, field, synthetic_pages)
    exact_matches = [
        text == "\n".join(article) for text, article in zip(texts, articles)
    ]
    assert sum(exact_matches) >= 0.9 * len(exact_matches)


def test_extracts_article_from_handwritten_pages(spark, field):
    assert extract_texts(spark, field, HANDWRITTEN_PAGES) == [
        f"Flood\n{ONE}\n{SECOND_PARAGRAPH}"
    ] * len(HANDWRITTEN_PAGES)


def test_extracts_article_despite_misleading_markup(spark, field):
    article = f"<h1>Flood</h1><p>{ONE}</p><p>{SECOND_PARAGRAPH}</p>"
    boilerplate = "I saw it all from my window."
    html_pages = [
        page.format(article, boilerplate) for page in MISLEADING_PAGES.values()
    ]
    texts = extract_texts(spark, field, html_pages)
    assert dict(zip(MISLEADING_PAGES, texts)) == dict.fromkeys(
        MISLEADING_PAGES, f"Flood\n{ONE}\n{SECOND_PARAGRAPH}"
    )


def test_ignores_boilerplate_when_article_is_empty(spark, field):
    page = f"<header><h1>The Courier</h1><p>{ONE}</header><article></article><aside>{SECOND_PARAGRAPH}</aside>"
    assert extract_texts(spark, field, [page]) == [""]


def test_build_outline_handles_malformed_html():
    tags = "a article aside div form h1 h2 header main p span template x-nav".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        "word",
        "Sentence.",
    ] * 6
    rng = np.random.default_rng(0)
    random_pages = ["".join(rng.choice(fragments, size % 40)) for size in range(4000)]
    for page in [*random_pages, "<aside><article><h1>Deep." * 10_000]:
        blocks = parse_leaf_blocks(page)
        assert len(build_outline(blocks).zones) == len(blocks)


def test_handles_edge_case_rows(spark, field):
    long_page = "<nav>menu</nav><article>" + f"<p>{ONE}" * 20_000
    rows = [
        (None, None, None),
        *[(1, "u", "")] * 2,
        (2, "u", "<nav>x</nav>"),
        (3, "u", long_page),
    ]
    expected_texts = ["", "", "", "", "\n".join([ONE] * 20_000)]
    actual = extract_main_text(with_clashing_columns(pages(spark, rows)), field)
    assert_same_rows(
        actual, [(*row[:2], text) for row, text in zip(rows, expected_texts)]
    )


def test_training_labels_determine_extracted_text(spark):
    page = "<article><p>Story {0} goes on.</p><figure><figcaption>Photo {0}</figure></article>"
    rows = [(page.format(n), f"Story {n} goes on.") for n in range(100)]
    model = train_extractor(
        spark.createDataFrame([*rows, (None, "x")], ["html", "main_text"])
    )
    assert extract_texts(spark, model, [page.format(777)]) == ["Story 777 goes on."]
