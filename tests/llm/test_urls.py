"""Test the glob automaton against fnmatch and URL rules against hand-computed cases. All URLs are fictitious."""

from __future__ import annotations

from fnmatch import fnmatchcase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duedesk.llm.globs import GlobAutomaton
from duedesk.llm.jobs import SITE_RULES
from duedesk.llm.urls import ALLOW, BLOCK, BLOCKLIST_RULES, UrlRule, classify_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, sort_rows, rows_of

LONG_PATH = "/en/" + "x" * 20_000
# Each URL with its expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.NET/en/1?q=/x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("https://example.net", "example.net", "", None, ALLOW),
    ("https://example.net?/en/", "example.net", "", None, ALLOW),
    ("https://example.net:80/", "example.net:80", "/", None, ALLOW),
    ("x://net/", "net", "/", "net/", BLOCK),
    ("http://planet/a.net/", "planet", "/a.net/", None, ALLOW),
    ("http://a.com/?to=http://b.net/", "a.com", "/", None, ALLOW),
    ("http://É.ORG/fr/\n", "É.org", "/fr/\n", "org/fr/", ALLOW),
    ("http://casino.example.org/fr/", "casino.example.org", "/fr/", "org/fr/", ALLOW),
    ("http://casino.example.org/de/", "casino.example.org", "/de/", None, BLOCK),
    ("http://example.org/casino/a.exe", "example.org", "/casino/a.exe", None, BLOCK),
    (
        "http://example.org/casino/a.exe.html",
        "example.org",
        "/casino/a.exe.html",
        None,
        ALLOW,
    ),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        ALLOW,
    ),
    *((url, "", "", None, ALLOW) for url in (None, None, "", "example.net/", "://")),
]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab字**?", max_size=12), max_size=40),
    st.lists(st.text("ab字é", max_size=9), min_size=1),
)
def test_first_match_agrees_with_fnmatch(patterns, texts):
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if fnmatchcase(text, pattern)), -1
        )
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_match(pa.array(texts)).tolist() == expected


def test_matches_patterns_spanning_multiple_machine_words():
    automaton = GlobAutomaton(["a" * length + "*b" for length in (200, 70, 63)])
    texts = ["a" * length + "cb" for length in (62, 63, 70, 199, 200)]
    assert automaton.first_match(pa.array(texts)).tolist() == [-1, 2, 1, 1, 0]


def test_applies_longest_matching_rule_before_fallbacks(spark):
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "url string", (case[:1] for case in CASES))
    )
    classified_df = classify_urls(pages_df, SITE_RULES, BLOCKLIST_RULES)
    assert rows_of(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(CASES)
    assert not classify_urls(pages_df.limit(0), []).collect()


def test_ties_resolve_to_block_and_unmatched_urls_use_default(spark):
    pages_df = make_dataframe(spark, "url string", [("x://ab/",), ("x://cd/",)])
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "?b"), UrlRule(BLOCK, "A?")], default=BLOCK
    )
    assert rows_of(classified_df, "rule", "verdict") == [(None, BLOCK), ("A?", BLOCK)]
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "a")
