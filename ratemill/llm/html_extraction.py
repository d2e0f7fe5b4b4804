"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

Labelled pages have `html` and `main_text` columns, with one block per line in `main_text`. Labels
can be written by hand or generated by `label_by_markup` from crawled pages with semantic markup.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.crf import Chain, Crf, fit_crf
from ratemill.llm.dom_blocks import Block, parse_leaf_blocks
from ratemill.llm.page_layouts import render_synthetic_page
from ratemill.llm.page_outline import build_outline
from ratemill.llm.tasks import map_texts, utf8_bytes
from ratemill.operators.frames import with_optimizer_barrier
from ratemill.workspace import materialize

SAMPLE_PAGES = 256
MAX_SAMPLE_PAGE_BYTES = 256 << 10

# Transition types between adjacent blocks: same container, different ones, or boilerplate boundary.
_SAME, _DIFFERENT, _FURNITURE = range(3)
_TRAINING_CHAIN_LENGTH = 48
_MIN_AUGMENTED_PAGES = 768
# Block lengths, in words, of the placeholder article used when there are no labelled pages.
_PLACEHOLDER_LENGTHS = (6, 55, 30, 4, 80, 12, 41, 1, 23)


def label_by_markup(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Sample pages that have an `article` element and label them with its content.

    The main text includes all article blocks except marked boilerplate, such as ads and comments.
    """

    def extract_articles(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_extract_article_text(text.decode(errors="replace")) for text in texts],
            pa.string(),
        )

    html = F.col("html").cast("string")
    sample = _sample_pages(
        pages.select(html).filter(html.rlike(r"(?i)<article[\s>]")), sample_pages
    )
    labelled = with_optimizer_barrier(
        sample, "main_text", map_texts(utf8_bytes("html"), extract_articles, "string")
    )
    return labelled.filter(F.col("main_text") != "")


def train_extractor(labelled: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Crf:
    """Fit the CRF on labelled pages, augmented by rendering their articles in synthetic layouts.

    Samples at most `sample_pages` distinct pages of up to 256 KB each, selected by hash. Rows with
    nulls are ignored. If no pages remain, the CRF is trained on synthetic layouts only.
    """
    sample = sorted(
        _sample_pages(
            labelled.select("html", "main_text").dropna(), sample_pages
        ).collect()
    )
    pages = [(page, _split_normalized_lines(main_text)) for page, main_text in sample]
    placeholder_article = [
        " ".join(["word"] * length) + "." * (length > 6)
        for length in _PLACEHOLDER_LENGTHS
    ]
    articles = [lines for _, lines in pages if lines] or [placeholder_article]
    for seed in range(max(_MIN_AUGMENTED_PAGES, len(articles))):
        article = articles[seed % len(articles)][: 2 + seed % 13]
        pages.append((render_synthetic_page(article, seed), article))
    chains, labels = zip(
        *(example for page in pages for example in _iter_training_examples(*page))
    )
    return fit_crf(chains, labels, joint_kinds=3)


def extract_main_text(pages: DataFrame, crf: Crf) -> DataFrame:
    """Return `page_id`, `url` and `text` (blocks classified as main text, one per line) per row.

    Character references are decoded and whitespace within a block is collapsed. Pages of any length
    are processed in full, without a shuffle. Null or empty HTML and pages without main text produce
    an empty string. Malformed markup is parsed on a best-effort basis. Nulls in the other columns
    and duplicate rows are passed through.
    """

    def extract_page(page: bytes) -> str:
        blocks = parse_leaf_blocks(page.decode(errors="replace"))
        labels = crf.decode(extract_block_features(blocks))
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    def extract_batch(texts: list[bytes]) -> pa.Array:
        return pa.array([extract_page(page) for page in texts], pa.string())

    return pages.select(
        "page_id",
        "url",
        map_texts(utf8_bytes("html"), extract_batch, "string").alias("text"),
    )


def extract_block_features(blocks: list[Block]) -> Chain:
    """Build CRF features from each block's ancestors, text and position in the page outline."""
    outline = build_outline(blocks)
    zones = outline.zones
    containers = outline.containers
    headline_range = outline.headed
    headline_share = int(
        2 * max(outline.shares[headline_range.start : headline_range.stop], default=0)
    )

    features, transition_types = [], []
    for i, (block, zone) in enumerate(zip(blocks, zones)):
        element, text = block.element, block.text
        position = (
            "under"
            if i in headline_range
            else "before" if i < headline_range.start else "after"
        )
        block_type = "heading" if element.tag == "h1" or block.is_subheading else "text"
        link_bucket = round(4 * block.link_share) if block.link_share else "none"
        features.append(
            [
                f"zone {zone}",
                *[f"in {tag}" for tag in sorted(element.tags)],
                f"{zone} nearest {element.nearest_role}",
                f"{zone} tag {element.tag}",
                f"{zone} length {min(len(text).bit_length(), 10)}",
                f"{zone} {block_type} links {link_bucket}",
                f"{zone} sentence {block.is_sentence}",
                f"{zone} copyright {text[0] == '©'}",
                f"{zone} share {int(4 * outline.shares[i])} headline {bool(headline_range)}",
                (
                    f"{zone} {position} headline"
                    if headline_range
                    else f"{zone} no headline"
                ),
                f"{zone} {position} headline of share {headline_share if headline_range else 'none'}",
            ]
        )
        if block.is_subheading and i + 1 < len(blocks):
            next_category = "links" if blocks[i + 1].link_share > 0.5 else zones[i + 1]
            features[-1].append(
                f"heading over {next_category} opens {containers[i].first_block == i}"
            )
        container_transition = (
            _SAME if containers[i] is containers[i - 1] else _DIFFERENT
        )
        is_boilerplate_boundary = (zone == "furniture") != (zones[i - 1] == "furniture")
        transition_types.append(
            _FURNITURE if is_boilerplate_boundary else container_transition
        )
    return Chain(features, transition_types)


def _extract_article_text(page: str) -> str:
    blocks = parse_leaf_blocks(page)
    blocks_with_zones = zip(blocks, build_outline(blocks).zones)
    article_blocks = (
        block
        for block, zone in blocks_with_zones
        if zone == "article" and block.element.article
    )
    return "\n".join(block.text for block in article_blocks)


def _split_normalized_lines(main_text: str) -> list[str]:
    return [" ".join(line.split()) for line in main_text.split("\n") if line.strip()]


def _iter_training_examples(
    page: str, lines: list[str]
) -> Iterator[tuple[Chain, list[bool]]]:
    """Split a page into short chains, labelled by matching its blocks against `lines` in order."""
    blocks = parse_leaf_blocks(page)
    labels = []
    n_matched = 0
    for block in blocks:
        labels.append(lines[n_matched : n_matched + 1] == [block.text])
        n_matched += labels[-1]
    page_chain = extract_block_features(blocks)
    for start in range(0, len(blocks), _TRAINING_CHAIN_LENGTH):
        chunk = slice(start, start + _TRAINING_CHAIN_LENGTH)
        yield Chain(page_chain.features[chunk], page_chain.joints[chunk]), labels[chunk]


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct pages with the smallest hashes, skipping oversized ones."""
    hashed_pages = pages.filter(
        F.octet_length("html") <= MAX_SAMPLE_PAGE_BYTES
    ).withColumn("draw", F.xxhash64(*pages.columns))
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(sample_size)
    )
    return materialize(
        hashed_pages.join(F.broadcast(sampled_hashes), "draw", "left_semi")
        .drop("draw")
        .distinct()
    )
