"""Benchmark items are found as they are and with other parameters. The questions are made up for the test."""

from __future__ import annotations

import pytest

from duedesk.llm.decontamination import drop_contaminated, find_leaks
from duedesk.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, sort_rows, rows_of

QUESTION_TEMPLATE = "{} carries {} {} of flour and hands {} about {} {} at noon. How much does {} keep after meeting {} again?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 12, "kg", "Ben", 5, "kg", "Ada", "Ben"
)
SHORT_QUESTION = "Name the largest moon of Neptune."
PASSAGE = TextGenerator(5).prose(40)

# Case name -> (text, expected benchmark item IDs).
CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1]),
    "other case and punctuation": (ORIGINAL_QUESTION.upper().replace(" ", " ,\n"), [1]),
    "lower case": (ORIGINAL_QUESTION.lower(), [1]),
    "other parameters": (
        QUESTION_TEMPLATE.format(
            "Zoe", "1,250.5", "pounds", "Max", "nine", "pounds", "Zoe", "Max"
        ),
        [1],
    ),
    "one value for two": (
        QUESTION_TEMPLATE.format("Zoe", 3, "grams", "Zoe", 3, "grams", "Zoe", "Zoe"),
        [],
    ),
    "two values for one": (
        QUESTION_TEMPLATE.format("Zoe", 3, "grams", "Max", 2, "litres", "Ivy", "Leo"),
        [],
    ),
    "a word inserted": (ORIGINAL_QUESTION.replace("at noon", "at high noon"), [1]),
    "only a phrase": (ORIGINAL_QUESTION[:48], []),
    "a short item": (SHORT_QUESTION, [2]),
    "part of a long item": (" ".join(PASSAGE.split()[10:25]), [3]),
    "several, and twice": (
        f"{PASSAGE} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}",
        [1, 3],
    ),
    "at the end of a long text": (f"{TextGenerator(6).prose(50_000)} {PASSAGE}", [3]),
    "nothing": ("", []),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, PASSAGE),
        (4, None),
        (5, ""),
        (6, "1 + 2"),
        (None, "a"),
    ]
    return with_conflicting_columns(
        make_dataframe(spark, "item_id bigint, text string", items)
    )


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(7)
    texts = [
        f"{generator.prose(30)} {text} {generator.prose(30)}"
        for text, _ in CASES.values()
    ]
    halves = " ".join(ORIGINAL_QUESTION.split()[:12]), " ".join(
        ORIGINAL_QUESTION.split()[12:]
    )
    return [
        *enumerate([*texts, *halves, *(generator.prose(300) for _ in range(200))]),
        *make_edge_case_rows(),
        (None, SHORT_QUESTION),
    ]


@pytest.fixture(scope="module")
def found(spark, rows, benchmark_items):
    return find_leaks(
        with_conflicting_columns(make_documents(spark, rows)), benchmark_items
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_finds_expected_leaks(found, case):
    (leaks,) = (row.leaks for row in found if row.doc_id == list(CASES).index(case))
    assert [leak.item_id for leak in leaks] == CASES[case][1]
    if case in ("verbatim", "other parameters"):
        assert leaks == [(1, 1.0, 1.0, 0 if case == "verbatim" else 8)]


def test_drops_only_contaminated_rows(spark, rows, found, benchmark_items):
    contaminated_ids = {
        doc_id for doc_id, (_, item_ids) in enumerate(CASES.values()) if item_ids
    }
    assert len(found) == len(rows) and {
        row.doc_id for row in found if row.leaks
    } == contaminated_ids | {None}
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark_items)
    assert clean_df.dtypes == docs_df.dtypes
    assert rows_of(clean_df, "doc_id", "text") == sort_rows(
        row for row in rows[:-1] if row[0] not in contaminated_ids
    )


def test_detects_number_heavy_items_verbatim_and_with_substituted_numbers(spark):
    def join_numbers(numbers):
        return ", ".join(map(str, numbers))

    mean_template = "What is the mean of {}, {}, {}, {}, {}, {} and {}?"
    points_template = "Plot " + " and ".join(5 * ["({}, {}, {})"])
    items = [
        mean_template.format(*range(12, 31, 3)),
        f"Sort {join_numbers(range(100, 120))}",
        "Convert 12 km to miles.",
        f"Add up {join_numbers(20 * [0])}",
        points_template.format(*range(200, 215)),
    ]
    # Text -> expected leaks as (item ID, coverage, consistency, changed slot count).
    cases = {
        **{item: [(item_id, 1.0, 1.0, 0)] for item_id, item in enumerate(items)},
        **{
            item.upper(): [(item_id, 1.0, 1.0, 0)] for item_id, item in enumerate(items)
        },
        mean_template.format(*range(41, 48)): [(0, 1.0, 1.0, 7)],
        points_template.format(*range(300, 315)): [(4, 1.0, 1.0, 15)],
        items[1].replace("110", "then 110"): [(1, 1.0, 1.0, 0)],
        mean_template.format(*7 * [5]): [],
        "What is the mean of 1, 2, 3, 4?": [],
        f"Sort {join_numbers(range(500, 520))}": [],
        join_numbers(7 * [0]): [],
    }
    docs_df = make_documents(
        spark,
        enumerate(f"some words before. {text} some words after." for text in cases),
    )
    leaks_df = find_leaks(
        docs_df, make_dataframe(spark, "item_id bigint, text string", enumerate(items))
    )
    assert (
        dict(zip(cases, (row.leaks for row in leaks_df.orderBy("doc_id").collect())))
        == cases
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark_items):
    assert not find_leaks(make_documents(spark, []), benchmark_items).collect()
    assert rows_of(
        find_leaks(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark_items.limit(0)
        )
    ) == [(1, [])]


def test_tokenize_assigns_token_types():
    expected = list(
        zip(
            "the ada $ 3.50 two miles 字".split(),
            [WORD, NAME, UNIT, NUMBER, NUMBER, UNIT, WORD],
        )
    )
    assert tokenize("The Ａda: $3.50, two miles 字") == expected
