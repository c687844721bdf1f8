"""Count tokens with a cache keyed by content digest, so no content is tokenized twice.

The cache is a Parquet dataset of `content_digest` and `n_tokens`, partitioned by the digest of the
tokenizer's version. Only digests are joined to it. On a cache miss, one row per digest is
tokenized and its count is appended.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeatlas.llm.batches import map_column, sanitized_text
from storeatlas.llm.sieve import MAX_BITMAPS, select_one_row_per_key
from storeatlas.llm.vocabulary import Vocabulary
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize_as_parquet
from storeatlas.sources.files import Location

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"


def count_tokens(
    documents: DataFrame, tokenizer: str, cache_dir: str, max_bitmaps: int = MAX_BITMAPS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, using the `tokenizer` file.

    `cache_dir` must be reachable by all executors and need not exist yet. A null or empty text
    has counts of 0. Duplicate texts are tokenized once. Very little text is shuffled as long as
    Bloom filters of `max_bitmaps` bitmaps can separate the rows to tokenize from the rest.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(spark, tokenizer)
    contents_df = documents.select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id").alias("holder"),
        _normalize_text(sanitized_text(), vocabulary).alias("content"),
    ).withColumn("content_digest", F.unhex(F.sha2("content", 256)))
    digests_df = materialize_as_parquet(contents_df.drop("content"))

    misses_df = materialize_as_parquet(
        digests_df.groupBy("content_digest")
        .agg(F.min("holder").alias("holder"))
        .join(_read_cache(spark, cache_dir, vocabulary), "content_digest", "left_anti")
    )
    if not misses_df.isEmpty():
        # Salt the key with `holder` (the doc_id hash) to spread duplicate texts across tasks.
        key = F.struct("content_digest", "holder")
        new_counts_df = map_column(
            select_one_row_per_key(
                contents_df,
                key,
                digests_df.select(key),
                misses_df.select(key),
                max_bitmaps,
            ),
            F.col("content"),
            lambda chunk: [pc.list_value_length(vocabulary.codec.encode(chunk))],
            "n_tokens long",
            ["content_digest", F.lit(vocabulary.version).alias("tokenizer_digest")],
        )
        new_counts_df.write.parquet(
            cache_dir, mode="append", partitionBy="tokenizer_digest"
        )

    counts_df = _read_cache(spark, cache_dir, vocabulary)
    return lookup(digests_df, counts_df, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _normalize_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Collapse and trim whitespace if the tokenizer is known to ignore it."""
    if vocabulary.codec.drops_white_space:
        return F.trim(F.regexp_replace(text, r"\s+", " "))
    return text


def _read_cache(
    spark: SparkSession, cache_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    """Read one count per content digest, deduplicating appends from retried or concurrent jobs."""
    if Location(spark, cache_dir).exists():
        cache_df = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    else:
        cache_df = spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    return (
        cache_df.filter(F.col("tokenizer_digest") == vocabulary.version)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
