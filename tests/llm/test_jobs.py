"""Test the corpus jobs on the sample tables using production settings."""

from __future__ import annotations

import html
import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duedesk import cli
from duedesk.llm import jobs
from duedesk.plain_sql import load_plain_sql
from tests.llm.corpus import tokenizer_file
from tests.llm.test_near_duplicates import brute_force_components
from tests.llm.test_neighbours import recall
from tests.llm.test_repeats import brute_force_repeats
from tests.support import rows_of


def read(data_dir, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(small_export):
    return read(small_export, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_held_out_set_without_label_leakage(
    spark, medium_export, tmp_path, job, label
):
    scored = rows_of(job(spark, medium_export))
    labels = dict(read(medium_export, "labels", "doc_id", label))
    held_out_ids = {doc_id for doc_id, held_out, *_ in scored if held_out}
    assert held_out_ids == {
        doc_id for doc_id, *_ in scored if crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, *_, predicted in scored
                if doc_id in held_out_ids & labels.keys()
            ]
        )
        >= 0.95
    )

    flipped_labels = [
        value ^ (doc_id in held_out_ids) for doc_id, value in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    texts_only = pq.read_table(
        f"{medium_export}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts_only, tmp_path / "documents.parquet")
    assert [row[2] for row in rows_of(job(spark, str(tmp_path)))] == pytest.approx(
        [row[2] for row in scored]
    )


def test_piece_encoding(spark, small_export, docs):
    reference = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_MODEL)))
    expected = [
        (doc_id, len(ids := reference.encode(text)), ids, True) for doc_id, text in docs
    ]
    assert rows_of(jobs.piece_encoding(spark, small_export)) == expected


def test_nearest_embeddings(spark, large_export):
    vectors = np.array(
        [
            vector
            for _, vector in read(large_export, "embeddings", "vec_id", "embedding")
        ]
    )
    neighbours = rows_of(jobs.nearest_embeddings(spark, large_export))
    assert len(neighbours) == len(vectors) // 10 and recall(neighbours, vectors) >= 0.9


def test_benchmark_leaks(spark, medium_export):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[shift:] for shift in range(13))))

    items = [
        (item_id, extract_ngrams(text))
        for item_id, text in read(medium_export, "benchmark", "item_id", "text")
    ]
    documents = (
        (doc_id, extract_ngrams(text))
        for doc_id, text in read(medium_export, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            [item_id for item_id, item_ngrams in items if item_ngrams & doc_ngrams],
        )
        for doc_id, doc_ngrams in documents
    ]
    assert (
        rows_of(jobs.benchmark_leaks(spark, medium_export), "doc_id", "item_ids")
        == expected
    )


def test_repeated_passages(spark, small_export, docs):
    repeats = brute_force_repeats(docs, 200)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in repeats
    ]
    assert rows_of(jobs.repeated_passages(spark, small_export)) == expected


def test_near_duplicate_components(spark, medium_export):
    groups = brute_force_components(
        read(medium_export, "documents", "doc_id", "text"), 2
    )
    assert rows_of(jobs.near_duplicate_components(spark, medium_export)) == [
        (*row, row[0] == row[2]) for row in groups
    ]


def test_url_verdicts(spark, medium_export):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{medium_export}/pages.parquet'")
    verdict_rows = rows_of(
        jobs.url_verdicts(spark, medium_export),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    rule_verdicts = [
        (*row, rule, rule and verdict) for *row, rule, verdict in verdict_rows
    ]
    assert rule_verdicts == sorted(
        connection.sql(load_plain_sql("url_verdicts")).fetchall()
    )


def test_token_file_digests(spark, small_export, docs):
    reference = Tokenizer.from_file(str(tokenizer_file(jobs.BYTE_TOKENIZER)))
    token_arrays = [
        np.array([*reference.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in docs
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, _), start, ids in zip(docs, starts, token_arrays)
    ]
    assert rows_of(jobs.token_file_digests(spark, small_export)) == expected


def test_page_texts(spark, medium_export):
    def extract_article(page_html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read(medium_export, "pages", "page_id", "html")
    expected = [
        (page_id, text := extract_article(page_html), len(text))
        for page_id, page_html in pages
    ]
    assert (
        rows_of(jobs.page_texts(spark, medium_export), "page_id", "text", "n_chars")
        == expected
    )


def test_job_runs_from_cli(spark, small_export, tmp_path):
    argv = [
        "nearest_embeddings",
        small_export,
        "--every",
        "250",
        "--k",
        "3",
        "--output",
        str(tmp_path / "found"),
    ]
    cli.run(spark, cli.build_parser(jobs.JOBS).parse_args(argv))
    actual = rows_of(spark.read.parquet(str(tmp_path / "found")), "query_id", "rank")
    assert actual == [(query_id, rank) for query_id in (0, 250) for rank in (1, 2, 3)]
