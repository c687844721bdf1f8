from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storeatlas.llm.queries import read_table
from storeatlas.session import materialize_as_parquet
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, library

# Synthetic test data: a fake credential and low-quality text.
FAKE_SECRET = " password = made-up-1234 "
LOW_QUALITY_TEXT = "ha$$$ the&&& of%%% " * 60


def test_packed_output_reflects_every_stage(
    spark, tmp_path, corpus_dir, corpus, word_bpe
):
    labels_df = read_table(spark, corpus_dir, "labels")
    high_quality_ids = {row.doc_id for row in labels_df.filter("quality = 1").collect()}
    longest_text = max((corpus[doc_id] for doc_id in high_quality_ids), key=len)
    unique_text = " ".join(longest_text.split()[:600:2])
    injected_docs = {
        5000: LOW_QUALITY_TEXT,
        5001: longest_text + " end",
        5002: unique_text + FAKE_SECRET,
    }
    documents_df = make_documents_df(
        spark, (corpus | injected_docs).items()
    ).withColumn("n_chars", F.length("text"))
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    tokens_by_doc = Counter()
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        tokens_by_doc[piece.doc_id] += piece.length
    encode, _ = library(word_bpe)
    assert tokens_by_doc.keys() & injected_docs.keys() == {5002}
    assert (
        tokens_by_doc[5002] == len(encode(f"{unique_text} password = [REDACTED]")) + 1
    )
    assert len(high_quality_ids & tokens_by_doc.keys()) > 0.8 * len(high_quality_ids)


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS, (99, FAKE_SECRET)]], ids=["empty", "odd"]
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, sample_dir, rows):
    input_df = materialize_as_parquet(
        make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result_df = stage(spark, input_df, sample_dir)
        assert result_df.dtypes == input_df.dtypes
        assert result_df.filter("NOT n_chars <=> length(text)").count() == 0
    assert pack(spark, input_df, sample_dir).filter("start = 0").count() == len(rows)
