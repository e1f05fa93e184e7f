"""Allow or block pages by matching their URLs against glob rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from duedesk.llm.frames import expand_struct
from duedesk.llm.globs import GlobAutomaton
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """A rule matching ``host`` and its subdomains, with ``path`` as a prefix, or an exact match if ``whole_path``.

    Both support the wildcards ``*`` (any sequence of characters) and ``?`` (any single character).
    """

    verdict: str
    host: str
    path: str = ""
    whole_path: bool = False

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The glob pattern for the canonical URL, ``.host#path``. Neither part can contain a ``#``."""
        return f"*.{self.host.translate(_LOWER_CASE)}#{self.path}{'' if self.whole_path else '*'}"


# Gambling, adult, drug-selling, spam and tracking hosts; login pages; file downloads.
BLOCKLIST_RULES = (
    *(
        UrlRule(BLOCK, f"*{word}*")
        for word in ("casino", "poker", "-bets.", "porn", "viagra", "-pills.")
    ),
    *(
        UrlRule(BLOCK, f"{prefix}*")
        for prefix in ("adult.", "adult-", "ads.", "ads-", "spam-", "tracker.")
    ),
    *(UrlRule(BLOCK, "*", f"*/{page}") for page in ("wp-admin/", "wp-login.php")),
    *(
        UrlRule(BLOCK, "*", f"*.{ext}", whole_path=True)
        for ext in ("apk", "exe", "iso", "torrent", "zip")
    ),
)


def url_host(url_col: str) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(_extract_url_part(url_col, 1), ascii_uppercase, ascii_lowercase)


def url_path(url_col: str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``."""
    return _extract_url_part(url_col, 2)


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    fallbacks: Iterable[UrlRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Classify each row's ``url``, adding or replacing the host, path, rule, fallback and verdict columns.

    The longest matching rule in ``rules`` sets the verdict and is recorded in ``rule``; block rules win
    ties. If none matches, ``fallbacks`` are evaluated the same way and the match is recorded in
    ``fallback``. If nothing matches, both are null and the verdict is ``default``.

    A url that is null or has no ``://`` has an empty host and path. Rows are classified independently, so
    duplicate rows and nulls in other columns pass through, and an empty input stays empty. The rules
    are broadcast as masks of 64 bytes per character, regardless of the number of pages.
    """
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    canonical_url = utf8_bytes(concat(lit("."), "host", lit("#"), "path"))
    classifier = _UrlClassifier(
        _sort_by_precedence(rules), _sort_by_precedence(fallbacks), default
    )
    return expand_struct(
        parsed,
        apply_per_chunk(
            pages.sparkSession, classifier, classifier.schema, canonical_url
        ),
    )


class _UrlClassifier:
    schema = "rule string, fallback string, verdict string"

    def __init__(
        self, rules: Sequence[UrlRule], fallbacks: Sequence[UrlRule], default: str
    ) -> None:
        self._automaton = GlobAutomaton([rule.glob for rule in (*rules, *fallbacks)])
        outcomes = [
            (None, None, default),
            *((rule.name, None, rule.verdict) for rule in rules),
            *((None, rule.name, rule.verdict) for rule in fallbacks),
        ]
        self._columns = [pa.array(column, pa.string()) for column in zip(*outcomes)]

    def __call__(self, urls: pa.Array) -> list[pa.Array]:
        outcome_indices = self._automaton.first_match(urls) + 1
        return [column.take(outcome_indices) for column in self._columns]


def _sort_by_precedence(rules: Iterable[UrlRule]) -> list[UrlRule]:
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def _extract_url_part(url_col: str, group: int) -> Column:
    return regexp_extract(
        coalesce(col(url_col).cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )
