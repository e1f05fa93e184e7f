"""Extract the main text of web pages by removing each site's template.

Every block-level subtree is hashed together with its page's host, and Spark counts the pages that
contain each hash. A subtree that appears on many pages of a host is treated as part of the site
template and removed, regardless of its markup.

Frequency alone is not enough: a host may have a single page, comments and adverts differ on every
page, and articles quote each other or are republished. Elements that the markup labels as
boilerplate are therefore removed too, and the article's body text is kept even if it is repeated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    md5,
    struct,
    unhex,
)
from xxhash import xxh3_64_intdigest

from duedesk.llm.arrays import as_strings
from duedesk.llm.frames import MAX_BROADCAST_KEYS, run_and_materialise, expand_struct
from duedesk.llm.html_tree import BLOCK_TAGS, Element, Page
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes
from duedesk.llm.urls import url_host
from duedesk.operators.joins import join_summary
from duedesk.sources.scratch import materialise

# Tags that hold body text, as opposed to layout containers.
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th thead tr".split()
)
_RESULT_SCHEMA = "text string, n_template_subtrees int"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site template.

    A subtree must appear on at least ``min_pages`` pages of a host, and on either the fraction
    ``min_share`` of its pages or ``ample_pages`` of them. The fraction is low because sites rotate their
    menus and adverts. A container inside the article must reach the fraction ``sitewide_share``. Up to
    ``max_broadcast`` template hashes are broadcast to avoid shuffling the pages; larger sets are joined
    to the pages, with the same result.
    """

    min_pages: int = 3
    min_share: float = 0.01
    sitewide_share: float = 0.5
    max_broadcast: int = MAX_BROADCAST_KEYS
    ample_pages: int = 50


class TemplateStats(NamedTuple):
    """The number of a host's pages that contain a template subtree, and whether it counts as sitewide."""

    pages: int
    sitewide: bool


TemplateLookup = Mapping[int, TemplateStats]
_NON_TEMPLATE = TemplateStats(1, False)


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add the article ``text`` and ``n_template_subtrees``, the number removed, to (url, html) rows.

    Character references are decoded, whitespace inside a block is collapsed, and blocks are trimmed
    and joined with newlines. Null or empty html, or a page without an article, yields an empty
    string. Pages whose url is null or has no host are excluded from template detection.
    Duplicate rows each count as a page and each get a result. The new columns overwrite any with the
    same names, other columns pass through, and empty input yields empty output.
    """
    spark = pages.sparkSession
    input_cols = (utf8_bytes("html"), utf8_bytes(url_host("url")))
    page_key = unhex(md5(concat_ws("/", url_host("url"), "html")))
    digests = apply_per_chunk(
        spark, _subtree_hashes, "digests array<long>", *input_cols
    )["digests"]
    with_host = pages.filter(url_host("url") != "")
    hashed = materialise(
        with_host.select(url_host("url"), page_key, digests).toDF(
            "host", "page", "digests"
        )
    )
    templates = run_and_materialise(spark, lambda: _find_templates(hashed, thresholds))

    if templates.count() <= thresholds.max_broadcast:
        table = templates.toArrow().sort_by("digest")
        extract = partial(
            _extract_with_lookup_table, [column.to_numpy() for column in table.columns]
        )
        return expand_struct(
            pages, apply_per_chunk(spark, extract, _RESULT_SCHEMA, *input_cols)
        )

    matches = join_summary(
        hashed.select("page", explode("digests").alias("digest")),
        templates,
        "digest",
        "inner",
    )
    page_templates = matches.groupBy("page").agg(
        collect_set(struct(*templates.columns)).alias("templates")
    )
    joined = join_summary(
        pages.select(page_key.alias("page"), struct("*").alias("row")),
        page_templates,
        "page",
    )
    input_cols = (
        utf8_bytes("row.html"),
        utf8_bytes(url_host("row.url")),
        coalesce("templates", array()),
    )
    result = apply_per_chunk(
        spark, _extract_with_template_lists, _RESULT_SCHEMA, *input_cols
    )
    row = (
        col("row")
        .withField("text", result["text"])
        .withField("n_template_subtrees", result["n_template_subtrees"])
    )
    return joined.select(row.alias("row")).select("row.*")


def _find_templates(hashed: DataFrame, thresholds: TemplateThresholds) -> DataFrame:
    """Return (digest, pages, sitewide) per template subtree. Counts are partially aggregated before the shuffle."""
    hosts = hashed.groupBy("host").agg(count("*").alias("pages"))
    counts = (
        hashed.select("host", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    candidates = join_summary(
        counts.filter(col("count") >= thresholds.min_pages), hosts, "host", "inner"
    )
    fraction = col("count") / col("pages")
    sitewide = (fraction >= thresholds.sitewide_share).alias("sitewide")
    is_template = (fraction >= thresholds.min_share) | (
        col("count") >= thresholds.ample_pages
    )
    return candidates.filter(is_template).select(
        "digest", col("count").alias("pages"), sitewide
    )


def _parse_pages(htmls: pa.Array, hosts: pa.Array) -> Iterator[Page]:
    return (
        Page(html, xxh3_64_intdigest(host))
        for html, host in zip(as_strings(htmls), as_strings(hosts))
    )


def _block_digests(page: Page) -> list[int]:
    return list(
        {
            element.digest
            for element in page.elements
            if element.n_chars and element.tag in BLOCK_TAGS
        }
    )


def _subtree_hashes(htmls: pa.Array, hosts: pa.Array) -> list[list[list[int]]]:
    return [list(map(_block_digests, _parse_pages(htmls, hosts)))]


def _extract_with_lookup_table(
    table: list[np.ndarray], htmls: pa.Array, hosts: pa.Array
) -> list[tuple]:
    def lookup_templates(page: Page) -> TemplateLookup:
        digests = np.array(_block_digests(page), np.int64)
        indices = table[0].searchsorted(digests)
        indices = indices[indices < table[0].searchsorted(digests, side="right")]
        return {
            digest: TemplateStats(*rest)
            for digest, *rest in zip(*(column[indices].tolist() for column in table))
        }

    return list(
        zip(
            *(
                _extract_page_text(page, lookup_templates(page))
                for page in _parse_pages(htmls, hosts)
            )
        )
    )


def _extract_with_template_lists(
    htmls: pa.Array, hosts: pa.Array, lists: pa.Array
) -> list[tuple]:
    templates = (
        {entry.pop("digest"): TemplateStats(**entry) for entry in entries}
        for entries in lists.to_pylist()
    )
    return list(zip(*map(_extract_page_text, _parse_pages(htmls, hosts), templates)))


def _extract_page_text(page: Page, templates: TemplateLookup) -> tuple[str, int]:
    """Return the article text and the number of template subtrees removed."""
    boilerplate = _with_descendants(page, _find_labelled_boilerplate(page))
    tagged = _find_article_by_tag(page, boilerplate)
    removed = _find_template_subtrees(
        page,
        templates,
        tagged or _find_article_by_text_score(page, boilerplate, templates),
        bool(tagged),
    )
    content = (
        _with_descendants(page, tagged)
        if tagged
        else set(page.elements) - _with_descendants(page, _find_menus(page))
    )
    content -= boilerplate | _with_descendants(page, removed)
    runs = (run for is_text, run in groupby(page.flow, bool) if is_text)
    blocks = (
        " ".join("".join(text for element, text in run if element in content).split())
        for run in runs
    )
    return "\n".join(filter(None, blocks)), len(removed)


def _find_template_subtrees(
    page: Page, templates: TemplateLookup, article: list[Element], is_tagged: bool
) -> list[Element]:
    """Return the outermost template subtrees that can be removed."""
    descendants = _with_descendants(page, article)
    ancestors = _with_ancestors(article)
    half_length = sum(element.n_chars for element in article) / 2
    # An article may be republished, so a subtree inside it must be more frequent than the article to count as template.
    n_copies = max(
        (templates.get(element.digest, _NON_TEMPLATE).pages for element in article),
        default=1,
    )

    def is_embedded_template(element: Element) -> bool:
        n_pages, sitewide = templates[element.digest]
        return (
            sitewide
            and n_pages > n_copies
            and element.n_chars < half_length
            and not (is_tagged and element.tag in _PROSE_TAGS)
        )

    roots, removed = [], set()
    for element in page.elements:
        if element.parent in removed:
            removed.add(element)
        elif (
            element.digest in templates
            and element not in ancestors
            and (element not in descendants or is_embedded_template(element))
        ):
            roots.append(element)
            removed.add(element)
    return roots


def _find_labelled_boilerplate(page: Page) -> Iterator[Element]:
    """Yield elements labelled as boilerplate, except page layout wrappers and article headers."""
    wrappers = _with_ancestors(
        element for element in page.elements if element.tag == "main"
    )
    h1_ancestors = _with_ancestors(
        element for element in page.elements if element.tag == "h1"
    )
    articles = [element for element in h1_ancestors if element.tag == "article"]
    wrappers |= _with_ancestors(articles)
    for element in page.elements:
        if element.labels and element not in wrappers:
            is_page_wrapper = element in h1_ancestors and element.tag in (
                "body",
                "div",
                "form",
                "html",
            )
            is_page_wrapper &= element.n_chars > 0.8 * page.elements[0].n_chars
            if not is_page_wrapper and not (
                element.labels == {"header"} and element.parent.tag == "article"
            ):
                yield element


def _find_article_by_tag(page: Page, boilerplate: set[Element]) -> list[Element]:
    """Return the page's ``<article>`` elements, falling back to its ``<main>`` elements."""
    visible = [
        element
        for element in page.elements
        if element.n_chars and element not in boilerplate
    ]
    return [node for node in visible if node.tag == "article"] or [
        node for node in visible if node.tag == "main"
    ]


def _find_article_by_text_score(
    page: Page, boilerplate: set[Element], templates: TemplateLookup
) -> list[Element]:
    """Find the container with the most body text, weighting text shared by n pages by 1/n."""
    scores = Counter()
    containers, blocks = {}, {}
    for element in page.elements:
        is_block = element.tag in BLOCK_TAGS or not element.parent
        blocks[element] = element if is_block else blocks[element.parent]
        containers[element] = (
            element
            if is_block and element.tag not in _PROSE_TAGS
            else containers[element.parent]
        )
    for element, text in filter(None, page.flow):
        if element not in boilerplate and element.tag != "a":
            scores[containers[element]] += (
                len(text.strip())
                / templates.get(blocks[element].digest, _NON_TEMPLATE).pages
            )
    return [container for container, _ in (+scores).most_common(1)]


def _find_menus(page: Page) -> Iterator[Element]:
    """Yield containers that hold only links and short separators."""
    for element in page.elements:
        if (
            element.tag in BLOCK_TAGS
            and element.tag not in _PROSE_TAGS
            and element.n_link_chars
        ):
            n_non_link_chars = element.n_chars - element.n_link_chars
            if n_non_link_chars <= min(0.2 * element.n_chars, 3 * len(element.parts)):
                yield element


def _with_descendants(page: Page, roots: Iterable[Element]) -> set[Element]:
    descendants = set(roots)
    for element in page.elements if descendants else ():
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors
