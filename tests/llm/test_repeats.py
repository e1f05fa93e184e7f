"""Test suffix array construction against a naive sort, and repeat removal against brute-force window counts."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duedesk.llm.induced_sorting import build_suffix_array
from duedesk.llm.repeats import ShardingConfig, find_repeats, remove_repeats
from duedesk.llm.spill import SuffixQueue, Workspace
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of


def brute_force_repeats(rows, window_size):
    """Yield (doc_id, n_bytes, repeated spans, retained bytes) for each row by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            covered[i : i + window_size] |= window_counts[text[i : i + window_size]] > 1
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        ]
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, "u1"
        )[~covered].tobytes()


def rows_with_repeats():
    generator = TextGenerator(1)
    passage = generator.prose(70)
    original = generator.prose(300)
    texts = [generator.prose(generator.random.randint(5, 200)) for _ in range(100)]
    texts += [
        f"{generator.prose(20)} {passage[: 150 + 3 * i]} {generator.prose(20)}"
        for i in range(60)
    ]
    texts += [generator.edited(original, n_edits) for n_edits in (0, 0, 0, 2, 5, 20)]
    below_threshold, at_threshold, split_text = (generator.prose(90) for _ in range(3))
    texts += [
        f"{delimiter}{below_threshold[:199]}{delimiter}{at_threshold[:200]}{delimiter}"
        for delimiter in "<>"
    ]
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "y" * 200,
        "z" * 201,
        generator.prose(50).join("ÄÖÜ"),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60),
    st.integers(1, 4),
    st.sampled_from([64, 512, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, pattern, n_repeats, memory_bytes
):
    data = bytes(pattern) * n_repeats
    workspace = Workspace(str(tmp_path_factory.getbasetemp()), memory_bytes)
    suffix_array, lcp_array = build_suffix_array(
        np.frombuffer(data, np.uint8), workspace
    )
    expected = sorted(data[i:] for i in range(len(data)))
    assert [data[i:] for i in suffix_array] == expected
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *expected])
    ]


def test_sort_spills_to_disk_when_shard_exceeds_memory_budget(tmp_path):
    data = np.frombuffer(TextGenerator().prose(60_000).encode(), np.uint8)
    in_memory = build_suffix_array(data, Workspace(None))
    tracemalloc.start()
    on_disk = build_suffix_array(data, Workspace(str(tmp_path), memory_bytes=1 << 16))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(on_disk, in_memory)
    assert peak_bytes < sum(array.nbytes for array in on_disk) / 3
    assert not list(tmp_path.iterdir())


def test_queue_pops_in_rank_order_across_pages(tmp_path):
    queue = SuffixQueue(100, np.int32, Workspace(str(tmp_path), memory_bytes=128))
    ranks = np.random.default_rng(0).permutation(99)
    for batch in np.array_split(ranks, 7):
        queue.push(batch, 2 * batch, 3 * batch)
    popped = []
    while len(popped) < 99:
        popped += zip(*queue.pop())
    assert popped == [(2 * rank, 3 * rank) for rank in range(99)]
    with pytest.raises(IndexError, match="rank 99"):
        queue.pop()


@pytest.mark.parametrize(
    ("size", "sharding"),
    [
        (200, ShardingConfig()),
        (200, ShardingConfig(shard_bytes=1, crowd=2, memory_bytes=4096)),
        (21, ShardingConfig(crowd=20)),
    ],
    ids=["default", "crowded and spilling", "short windows"],
)
def test_repeated_spans_match_brute_force(spark, size, sharding):
    rows = rows_with_repeats()
    repeats_df = find_repeats(
        with_conflicting_columns(make_documents(spark, rows)), size, sharding
    )
    assert rows_of(repeats_df) == sort_rows(brute_force_repeats(rows, size))


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    passage = TextGenerator().prose(80)
    unique_text = TextGenerator(1).prose(80)
    # The two prefixes end with the same byte and the two suffixes start with the same byte.
    rows = [
        (1, f"1Ä{passage}ä1"),
        (2, f"2ń{passage}ö2"),
        (3, passage),
        (4, unique_text),
        (5, None),
        (None, ""),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, ""),
        (1, "11"),
        (2, "22"),
        (4, unique_text),
        (5, None),
    ]
    assert {row.key for row in deduplicated_df.collect()} == {"key"}


def test_removal_preserves_characters_outside_repeated_spans(spark):
    passage = TextGenerator().prose(80)
    # The replacement characters are intentional test input. The four-byte characters differ by only one byte.
    affixes = [
        ("\ufffda\ufffd", "\ufffdb\ufffd"),
        ("字\U0001f600", "😀字"),
        ("é\U0005f600", "😁é"),
    ]
    docs_df = make_documents(spark, enumerate(map(passage.join, affixes)))
    assert rows_of(remove_repeats(docs_df)) == list(
        enumerate(["".join(affixes[0]), "字字", "éé"])
    )


def test_empty_input_returns_no_repeats(spark):
    assert not find_repeats(make_documents(spark, [])).collect()
