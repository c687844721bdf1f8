from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storeatlas.llm import queries
from storeatlas.llm.token_counts import count_tokens
from storeatlas.llm.vocabulary import tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, library


@pytest.mark.parametrize(
    ("name", "bitmaps"), [("piece_bpe_32k.model", 0), ("word_bpe_49k.json", 100)]
)
def test_edge_case_counts_match_reference_tokenizer(spark, tmp_path, name, bitmaps):
    encode, _ = library(path := tokenizer_path(name))
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS), path, f"{tmp_path}/cache", bitmaps
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_only_distinct_cache_misses_are_appended(spark, tmp_path, word_bpe):
    def run_and_get_cache_size(texts: list[str], tokenizer: str) -> int:
        count_tokens(
            make_documents_df(spark, enumerate(texts)), tokenizer, str(tmp_path)
        )
        return spark.read.parquet(str(tmp_path)).count()

    assert run_and_get_cache_size(["a b"] * 500 + [" a \n b", "c"], word_bpe) == 2
    assert run_and_get_cache_size(["a b", "c", "d"], word_bpe) == 3
    assert (
        run_and_get_cache_size(["a b", " a \n b"], tokenizer_path("byte_bpe_50k.json"))
        == 5
    )


def test_cached_counts_are_used_even_with_duplicate_entries(spark, tmp_path, word_bpe):
    count_tokens(make_documents_df(spark, [(1, "known")]), word_bpe, f"{tmp_path}/true")
    # Use a sentinel count that encoding this text could never produce.
    fake_cache_df = spark.read.parquet(f"{tmp_path}/true").withColumn(
        "n_tokens", F.lit(99).cast("long")
    )
    fake_cache_df.union(fake_cache_df).write.parquet(
        f"{tmp_path}/forged", partitionBy="tokenizer_digest"
    )
    documents_df = make_documents_df(spark, [(1, "known"), (2, "new")])
    counts = count_tokens(documents_df, word_bpe, f"{tmp_path}/forged").collect()
    assert sorted(map(tuple, counts)) == [(1, 5, 99), (2, 3, 1)]


def test_empty_input(spark, tmp_path, word_bpe):
    assert (
        count_tokens(
            make_documents_df(spark, []), word_bpe, f"{tmp_path}/cache"
        ).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, corpus_dir, corpus):
    encode, _ = library(tokenizer_path(queries.COUNTING_TOKENIZER))
    assert sorted(map(tuple, queries.count_tokens(spark, corpus_dir).collect())) == [
        (doc_id, len(text.encode()), count := len(encode(text)), count > 4096)
        for doc_id, text in sorted(corpus.items())
    ]
