"""Lenient HTML parser that produces a page's elements, their subtree hashes and their text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# Elements that delimit a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content isn't rendered as page text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, and keywords in role, class and id attributes, that label an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies dialog footer header masthead menu nav navbar navigation newsletter
    notice pagination popup promo related replies search share sidebar social sponsor sponsored subscribe""".split()
)
# For tags whose end tag may be omitted: (siblings the tag implicitly closes, ancestors that bound the search).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_LETTERS = re.compile("[a-z]+")
# Class names that describe an element's contents or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*"
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``digest`` hashes the subtree's tags and text, but not attributes, which vary by page."""

    tag: str
    parent: Element | None
    labels: frozenset[str] = frozenset()
    unseen: bool = False
    digest: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    parts: list[str] = field(default_factory=list)


class Page(HTMLParser):
    """A parsed HTML page.

    ``elements`` lists parents before children. ``flow`` lists (element, text) pairs, with None at block boundaries.
    """

    def __init__(self, html: str, seed: int = 0) -> None:
        super().__init__()
        self.elements = [Element("", None)]
        self.flow: list[tuple[Element, str] | None] = []
        self._seed, self._open = seed, self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        # HTMLParser rejects unknown marked sections, so treat them as comments, as browsers do.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._close_from(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_from(self._depths["p"][-1])
            self.flow.append(None)
        if tag in _VOID_TAGS:
            return
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, parent_depth = (
                max([0, *(self._depths[name][-1] for name in names)])
                for names in _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_depth > parent_depth:
                self._close_from(sibling_depth)
        element = Element(
            tag,
            self._open[-1],
            _BOILERPLATE_TAGS & {tag},
            self._open[-1].unseen or tag in _NON_CONTENT_TAGS,
        )
        for name, value in attrs:
            if (
                name in ("class", "id", "role")
                and value
                and self._tells_purpose(tag, name)
            ):
                names = _MODIFIER_CLASS_PATTERN.sub("", value.lower())
                element.labels |= _BOILERPLATE_KEYWORDS.intersection(
                    _LETTERS.findall(names)
                )
            elif (
                name == "hidden"
                or name == "style"
                and "display:none" in (value or "").replace(" ", "")
            ):
                element.unseen = True
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close_from(self._depths[tag][-1])
        if tag in BLOCK_TAGS:
            self.flow.append(None)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self.flow.append((element, data))
            if text := data.strip():
                element.parts.append(text)
                element.n_chars += len(text)

    def _tells_purpose(self, tag: str, attribute: str) -> bool:
        """Return whether the attribute indicates the element's role.

        Heading ids only repeat the heading text, and classes in code blocks are only for syntax highlighting.
        """
        return not (
            attribute == "id"
            and tag in _HEADING_TAGS
            or self._depths["pre"][-1]
            or self._depths["code"][-1]
        )

    def _close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. Depth 0 is a no-op."""
        while len(self._open) > depth > 0:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.n_chars:
                element.digest = (
                    xxh3_64_intdigest(
                        "\0".join([element.tag, *element.parts]), self._seed
                    )
                    >> 1
                )
                element.parent.parts.append(str(element.digest))
                element.parent.n_chars += element.n_chars
                element.parent.n_link_chars += (
                    element.n_chars if element.tag == "a" else element.n_link_chars
                )
