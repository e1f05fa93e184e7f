"""Test token files against the reference tokenizer, reading them both with Spark and as memory-mapped arrays."""

from __future__ import annotations

import json
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from duedesk.llm import words
from duedesk.llm.token_encoder import DocumentEncoder
from duedesk.llm.token_files import read_token_files, write_token_files
from tests import support
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    tokenizer_file,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t  \x85'.,7é字", "  ", "the", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return DocumentEncoder(tokenizer_json, end_id=0), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_reference_encoding(encoders, texts):
    encoder, reference = encoders
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Shrink the word cache to force frequent collisions and evictions.
        monkeypatch.setattr(words, "_MAX_WORDS", 20)
        monkeypatch.setattr(words, "_SLOTS", 64)
        ids, end_offsets = encoder(pa.array([text.encode() for text in texts]))
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in pairwise([0, *end_offsets])
    ] == expected


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, end_id, dtype):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    output_dir = tmp_path / "the tokens"
    generator = TextGenerator()
    reference = Tokenizer.from_file(str(tokenizer_path))
    rows = [
        *((i * 7919 % 500 - 250, generator.prose(i % 40)) for i in range(200)),
        *make_edge_case_rows(),
    ]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = write_token_files(
            with_conflicting_columns(make_documents(spark, rows)),
            str(output_dir),
            tokenizer_path,
            end_id,
        )
    (output_dir / "shard-000000-of-a-lost-executor.tokens").write_bytes(b"??")

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = support.sort_rows(
        (doc_id, [*reference.encode(text or "").ids, end_id]) for doc_id, text in rows
    )
    assert support.sort_rows((row.doc_id, row.ids) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )

    assert (
        len(shards) > 1
        and json.loads((output_dir / "manifest.json").read_text())["dtype"] == dtype
    )
    memmap_rows = []
    for shard in shards:
        tokens = np.memmap(output_dir / f"{shard.name}.tokens", dtype, "r")
        offsets = np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r").tolist()
        memmap_rows += [
            (shard.base + start, tokens[start:stop].tolist())
            for start, stop in pairwise(offsets)
        ]
    assert memmap_rows == [(row.start, row.ids) for row in stored_rows]

    (output_dir / f"{shards[0].name}.tokens").write_bytes(b"")
    with pytest.raises(PythonException, match="doesn't have the size"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_corpus_writes_no_shards_and_rejects_overwrite(spark, tmp_path):
    args = make_documents(spark, []), str(tmp_path), tokenizer_file("byte_bpe_50k.json")
    assert write_token_files(*args) == []
    assert not read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
