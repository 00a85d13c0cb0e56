"""Tests that each stage consumes the previous stage's output. Toxic words and credentials are fake."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm.tokens import read_tokenizer
from tests.llm.corpora import (
    make_documents,
    apply_edits,
    make_edge_case_rows,
    make_text,
)

QUESTION = make_text(12, "question")


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 300, 2)]
        tables = {
            "documents": make_documents(spark, rows),
            "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(
                [(1, QUESTION)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_filters_redacts_and_packs_documents(spark, corpus):
    rows = [
        (doc_id, make_text(80, doc_id) + " grolch snarf" * (doc_id < 30))
        for doc_id in range(300)
    ]
    rows += [
        (300, make_text(80, 100)),
        (301, apply_edits(make_text(80, 101), 1, "near")),
        (302, f"{make_text(80, 302)} {QUESTION}"),
        (303, "Use token=0123456789abcdef today"),
        # Retained because its only near-duplicate is toxic and is dropped before deduplication.
        (304, make_text(80, 0)),
    ]
    packed_rows = corpus_pipeline.run(
        spark, corpus([*rows, *make_edge_case_rows()])
    ).collect()
    expected = {
        *range(30, 300),
        303,
        304,
        *(doc_id for doc_id, _ in make_edge_case_rows()),
    }
    assert {row.doc_id for row in packed_rows} == expected
    (token_ids,) = (row.ids for row in packed_rows if row.doc_id == 303)
    assert (
        Tokenizer.from_str(read_tokenizer()).decode(token_ids[:-1])
        == "Use [SECRET] today"
    )


def test_cleaning_stages_preserve_schema_on_empty_input(spark, corpus):
    input_dir = corpus([])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    *cleaned_dfs, packed_df = (
        stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes and df.isEmpty() for df in cleaned_dfs)
    assert packed_df.isEmpty()
