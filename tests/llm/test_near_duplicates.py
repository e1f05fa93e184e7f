"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from duedesk.llm.minhash import compute_signatures
from duedesk.llm.near_duplicates import (
    Resemblance,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of


def brute_force_components(rows, shingle_size):
    """Compute (doc_id, n_shingles, component_id) for each row using exact pairwise Jaccard similarity."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                " ".join(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size, 0) + 1)
            }
            - {""}
        )
    components = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        overlap = len(left & right) if 0.8 <= len(left) / len(right) <= 1.25 else 0
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            4, 5
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components |= {
                doc_id: low
                for doc_id, label in components.items()
                if label == high != low
            }
    return [
        (doc_id, len(shingles), components[doc_id])
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def make_near_duplicate_rows():
    generator = TextGenerator(3)
    template = generator.prose(150)
    passage = generator.prose(60)
    chain = [generator.prose(200)]
    for _ in range(15):
        chain.append(generator.edited(chain[-1], 4))
    # Many of these variants are similar to another variant but not to their LSH bucket's representative.
    texts = [
        generator.edited(template, generator.random.randint(0, 16)) for _ in range(200)
    ]
    texts += [
        f"{passage} {generator.prose(generator.random.randint(3, 60))}"
        for _ in range(80)
    ]
    texts += [
        *chain,
        *(generator.prose(50) for _ in range(50)),
        *40 * [generator.prose(30)],
    ]
    texts += [
        "p q r s t",
        "P q\tr\ns t u",
        "p q r s",
        "one",
        "ONE",
        "É b",
        "é b",
        "x\u00a0y z",
        "x y z",
    ]
    generator.random.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, template)]


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_brute_force(spark, size):
    rows = make_near_duplicate_rows()
    groups_df = group_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)), Resemblance(size)
    )
    assert rows_of(groups_df) == sort_rows(brute_force_components(rows, size))


def test_duplicate_id_merges_components_of_all_its_texts(spark):
    generator = TextGenerator(4)
    rows = [
        (doc_id, text)
        for doc_id, text in make_near_duplicate_rows()
        if doc_id in range(1000)
    ]
    rows = [*((doc_id, generator.prose(20)) for doc_id, _ in rows), *rows]
    # These texts are connected only by the duplicate ID, and each also appears under a smaller ID.
    text_a = generator.prose(40)
    text_b = generator.prose(40)
    rows += [(1001, text_a), (1002, text_b), (1003, text_a), (1003, text_b)]
    groups = rows_of(group_near_duplicates(make_documents(spark, rows), Resemblance(2)))
    assert groups == sort_rows(brute_force_components(rows, 2))
    assert [component_id for *_, component_id in groups[-4:]] == 4 * [1001]


def test_deduplication_keeps_one_row_per_group(spark):
    generator = TextGenerator()
    text_a = generator.prose(200)
    text_b = generator.prose(200)
    rows = [
        (5, text_a),
        (3, generator.edited(text_a, 1)),
        (9, text_a),
        (4, text_b),
        (4, text_b),
        (6, None),
        (7, None),
        (None, text_a),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, text_a),
        rows[1],
        (4, text_b),
        (6, None),
        (7, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert not group_near_duplicates(make_documents(spark, [])).collect()


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, (300, size), np.uint64)
    signatures_a = compute_signatures(list(hashes[:, size // 5 :]), 240)
    signatures_b = compute_signatures(list(hashes[:, : -size // 5]), 240)
    assert np.mean(signatures_a == signatures_b) == pytest.approx(0.6, abs=0.01)
    # Densification spreads even a tiny set evenly across bins, so per-pair estimates have low variance.
    assert np.mean(signatures_a == signatures_b, axis=1).std() < 0.05
