"""Test main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

import pytest

from duedesk.llm.extraction import TemplateThresholds, extract_main_text
from tests.llm.corpus import TextGenerator, with_conflicting_columns
from tests.support import make_dataframe, sort_rows, rows_of

# This markup has no semantic tags or attributes to distinguish boilerplate from the article.
UNLABELLED_HTML = """<html><body><div><div>The Daily Sample</div><ul><li>World<li>Sport</ul></div>
    <table><tr><td><div>Offer {0}</div><div>Our long notice, which outweighs any article, {1}</div>
    <td><div><h2>{2}</h2><p>{3}<div>Tell a friend</div><p>{4}</div></table><p>All rights reserved"""
LABELLED_HTML = """<!DOCTYPE html><title>t</title><style>p{{}}</style><script>x = "</p>"</script>
    <div class="page has-sidebar"><header>Site {0}</header><nav><a href="/">Home {0}</a></nav><!-- {0} -->
    <main><div>Stray {0}</div><article><header><h1>{1}</h1></header><p>{2}<div class="ad">Buy {0}</div>
    <p>A line that every article quotes.</p><div>Pass it on</div><form>Vote {0}</form></article>
    <section id="comments"><article>Reader {0}</article></section></main><aside>More {0}</aside></div>"""
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    "<nav>only a menu</nav>": "",
    "<p>A &amp; B&#33;\n &eacute;<b>x</b>y <i>z</i><br>next</b></div><p> </p>": "A & B! éxy z\nnext",
    "<div><a href=1>One</a> | <a href=2>Two more</a></div><div><p>See <a href=3>this</a> page.</div>": "See this page.",
    "<form><div><h1>Title</h1><p hidden>No</p><p>Wrapped whole</p></div></form>": "Title\nWrapped whole",
    "<article><h2 id=related-work>Related work</h2><p>Mine<div id=related>Theirs</div>": "Related work\nMine",
    "<article><pre>x = 1 <i class=comment># one</i></pre><p class=comment>Nice!</article>": "x = 1 # one",
    '<article class="post tag-social has-comments"><p>Filed<div class="no-print ad">Buy</div></article>': "Filed",
    "<![bogus]><p>kept<script>never closed": "kept",
    "<div>" * 5000 + "deep": "deep",
    "<p>" + "long " * 100_000: " ".join(["long"] * 100_000),
}


def sites():
    """Return (url, html, expected article text) for every test page."""
    generator, pages = TextGenerator(), []
    notice = generator.prose(150)
    for i in range(12):
        parts = generator.prose(4), generator.prose(30), generator.prose(30)
        html = UNLABELLED_HTML.format(i % 3, notice, *parts)
        pages.append((f"http://Plain.example/{i}", html, "\n".join(parts)))
        article = "\n".join([*parts[:2], "A line that every article quotes."])
        pages.append(
            (
                f"http://labelled.example/{i}",
                LABELLED_HTML.format(i, *parts[:2]),
                article,
            )
        )
    # One article per site appears five times, and one site's boilerplate is another site's content.
    pages += 4 * pages[:2]
    pages.append(
        (
            "http://elsewhere.example/",
            "<p>Mine</p><p>All rights reserved",
            "Mine\nAll rights reserved",
        )
    )
    return pages + [(None, html, text) for html, text in SINGLE_PAGE_CASES.items()]


@pytest.mark.parametrize(
    "recurrence",
    [TemplateThresholds(), TemplateThresholds(max_broadcast=0)],
    ids=["broadcast", "joined"],
)
def test_extracts_only_article_text(spark, recurrence):
    pages_df = make_dataframe(
        spark, "url string, html string", (page[:2] for page in sites())
    )
    pages_df = with_conflicting_columns(pages_df.repartition(3))
    extracted_df = extract_main_text(pages_df, recurrence)
    assert extracted_df.columns == [*pages_df.columns, "text", "n_template_subtrees"]
    actual = rows_of(extracted_df, "url", "html", "text", "n_template_subtrees")
    assert [row[:3] for row in actual] == sort_rows(sites())
    assert all(
        (n_removed > 0) == ("Plain" in str(url) or "labelled" in str(url))
        for url, *_, n_removed in actual
    )


def test_removes_boilerplate_from_small_section_of_large_host(spark):
    generator, pages = TextGenerator(), []
    for i in range(7000):
        notice, quote = (
            ("This section has moved", "A line that its articles quote")
            if i < 60
            else ("", "")
        )
        unique_text = generator.prose(20)
        html = f"<body><div>{notice}</div><div><p>{unique_text}<p>{quote}</div>"
        pages.append(
            (f"http://large.example/{i}", html, f"{unique_text}\n{quote}".strip())
        )
    extracted_df = extract_main_text(
        make_dataframe(spark, "url string, html string", (page[:2] for page in pages))
    )
    actual = rows_of(extracted_df, "url", "html", "text")
    assert (
        sum(row != page for row, page in zip(actual, sort_rows(pages), strict=True))
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert not extract_main_text(
        make_dataframe(spark, "url string, html string", [])
    ).collect()
