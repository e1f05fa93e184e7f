"""Test column expressions against pure Python reference results."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime
from decimal import Decimal
from functools import cache

import pytest
from pyspark.sql.functions import contains, lower, rlike

from duedesk.functions import fines, patterns, text
from duedesk.functions.conversion import try_parse_text
from duedesk.policy import Policy, years_before
from duedesk.schemas import DATE, INT, MONEY, TIMESTAMP
from tests.awkward import EMOJI
from tests.support import make_dataframe

TODAY = date(2023, 4, 5)


def evaluate(spark, expression, values):
    return [
        row[0]
        for row in make_dataframe(spark, "value string", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def count_utf16_units(value):
    return len(value.encode("utf-16-le")) // 2


def test_truncation_keeps_longest_prefix_without_splitting_surrogate_pairs(spark):
    values = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product(["a", "é", EMOJI], repeat=length)
    ]
    expected = [
        max(
            (value[:end] for end in range(7) if count_utf16_units(value[:end]) <= 4),
            key=len,
        )
        for value in values
    ]
    assert evaluate(spark, text.truncate_to_width("value", 4), [*values, None]) == [
        *expected,
        None,
    ]
    assert evaluate(spark, text.utf16_length("value"), values) == [
        count_utf16_units(value) for value in values
    ]
    assert evaluate(spark, text.wider_than("value", 4), values) == [
        count_utf16_units(value) > 4 for value in values
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.folded,
            {"Ash  ": "ash", " Ash": " ash", "Ash\t": "ash\t", "É": "é", None: None},
        ),
        (
            text.malformed_email,
            {"a@b.c": False, "a b@@c.d": False, "a@b\n.c": False, None: None},
        ),
        (
            text.malformed_email,
            {"@b.c": True, "a@.c": True, "a@b.": True, "a@b": True, "": True},
        ),
        (
            text.phone_key,
            {"(555) 010-1": "5550101", "555-010": None, "000 0000": None, "none": None},
        ),
        (text.isbn_key, {"1-2345 6789X": "123456789x", "1234-5678-9": None}),
        (text.word_set, {"The mill, the MILL_2!": ["2", "mill", "the"], EMOJI: []}),
        (
            text.author_names,
            {" B. Two &a. one,, b. two ": ["b. two", "a. one"], " & ": []},
        ),
    ],
)
def test_text_normalisation_and_validation(spark, function, cases):
    assert evaluate(spark, function("value"), cases) == list(cases.values())


@pytest.mark.parametrize(
    ("target", "good", "bad"),
    [
        (INT, {" +007 ": 7, "0" * 30 + "1": 1}, ["1.0", "1e3", "", "1\n", "\t1"]),
        (INT, {"-2147483648": -(2**31)}, ["2147483648"]),
        (
            DATE,
            {"0001-01-01": date.min, " 2020-02-29": date(2020, 2, 29)},
            ["0000-01-01", "2021-02-29", "2020-1-1"],
        ),
        (MONEY, {"0.10": Decimal("0.1"), "-3": Decimal(-3)}, ["1" + "0" * 15, "1,5"]),
        (
            TIMESTAMP,
            {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
            ["2023-03-12 25:00:00", "2023-03-12 02:30:00Z"],
        ),
    ],
)
def test_conversion_is_strict(spark, target, good, bad):
    assert evaluate(spark, try_parse_text("value", target), [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_days_past_due_accrued_fine_and_days_late_use_different_rules(spark):
    loans_df = make_dataframe(
        spark,
        "due_date date, return_date date",
        [
            (date(2023, 3, 28), None),
            (date(2023, 3, 28), date(2023, 3, 28)),
            (date(2023, 4, 10), None),
            (None, None),
        ],
    )
    result_df = loans_df.select(
        fines.days_past_due(TODAY),
        fines.accrued_fine(TODAY, Decimal("0.10")),
        fines.days_late(TODAY),
        fines.accrued_fine(TODAY, None),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (8, Decimal("0.8"), 8, None),
        (8, Decimal("0.8"), None, None),
        (-5, 0, None, None),
        (None, None, None, None),
    ]


def test_policy_rejects_timezone_aware_clock_and_handles_leap_days():
    with pytest.raises(ValueError, match="time zone"):
        Policy(clock=datetime.fromisoformat("2023-04-05T12:00+01:00"))
    assert years_before(date(2024, 2, 29), 2) == date(2022, 2, 28)


def in_character_class(body, character):
    if len(body) >= 3 and body[1] == "-":
        return body[0] <= character <= body[2] or in_character_class(
            body[3:], character
        )
    return bool(body) and (
        body[0] == character or in_character_class(body[1:], character)
    )


@cache
def matches_start(pattern, title):
    """Return whether the pattern matches a prefix of the title (character-by-character reference implementation)."""
    if not pattern:
        return True
    if pattern[0] == "%":
        return any(
            matches_start(pattern[1:], title[offset:])
            for offset in range(len(title) + 1)
        )
    if not title:
        return False
    if pattern[0] != "[":
        return pattern[0] in ("_", title[0]) and matches_start(pattern[1:], title[1:])
    body, closing_bracket, rest = pattern[1:].partition("]")
    if not closing_bracket or body in ("", "^"):
        return False
    return in_character_class(body.removeprefix("^"), title[0]) != body.startswith(
        "^"
    ) and matches_start(rest, title[1:])


def test_search_patterns_match_reference_implementation(spark):
    rng = random.Random(0)
    alphabet = [*"aabzC[[[]]]^^--%_\\.&$ \n", EMOJI]
    cases = [
        (
            "".join(rng.choices(alphabet, k=rng.randint(0, 7))),
            "".join(rng.choices(alphabet, k=rng.randint(0, 9))),
        )
        for _ in range(12000)
    ]
    cases += [(f"[{search[:4]}]", title[:2]) for search, title in cases[:6000]]
    cases += [
        ("a" * 20 + "b", "a" * 20),
        ("%a" * 9 + "%b", "a" * 80),
        ("a" * 19 + "[b]", "a" * 19 + "b"),
    ]
    result_df = make_dataframe(spark, "search string, title string", cases).select(
        rlike(lower("title"), patterns.search_regex("search")),
        contains(
            lower("title"), patterns.longest_literal(patterns.search_pattern("search"))
        ),
    )
    for (search, title), (matched, has_literal) in zip(cases, result_df.collect()):
        assert matched == matches_start("%" + search[:20].lower(), title.lower()), (
            search,
            title,
        )
        assert has_literal or not matched, (search, title)
