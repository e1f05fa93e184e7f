"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from duedesk.llm.jobs import PIECE_MODEL
from duedesk.sources.scratch import materialise
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.llm.test_quality import make_corpus
from tests.support import make_dataframe, rows_of


def write_tables(spark, data_dir, rows, labels, items):
    docs_df = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "CAST(length(text) AS BIGINT) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_dataframe(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_dataframe(spark, "item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    generator = TextGenerator(8)
    rows = make_corpus(1, 200)
    original, passage, question, text_a, text_b = (
        generator.prose(length) for length in (300, 63, 20, 90, 90)
    )
    injected_rows = [
        (1001, original),
        (1001, original),
        (1002, generator.edited(original, 2)),
        (1003, f"{text_a}\n{passage}"),
        (1004, f"{passage} {text_b}"),
        (1005, f"{generator.prose(90)} {question}"),
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id, _ in rows]
    data_dir = write_tables(
        spark, tmp_path, rows + injected_rows, labels, [(1, question)]
    )
    reference = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    decoded = [
        (doc_id, reference.decode(ids))
        for doc_id, _, ids, _ in rows_of(corpus_pipeline.run(spark, data_dir))
    ]
    assert decoded == [
        *(row for row in rows if row[0] % 5),
        (1001, original),
        (1003, f"{text_a}\n"),
        (1004, f" {text_b}"),
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, make_edge_case_rows(), [(None, None)], [(None, None)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialise(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes, name
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in filtered_df.collect()
        ), name
        assert filtered_df.filter("text = 'a'").count() == 1, name
    assert len(encode(spark, docs_df, data_dir).collect()) == len(make_edge_case_rows())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).collect()
