"""Training-data operators with production settings, applied to the tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeatlas.llm import (
    bpe,
    exact_search,
    licenses,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
)
from storeatlas.llm.attention import AttentionModel
from storeatlas.llm.neighbours import NeighbourIndex
from storeatlas.llm.vocabulary import tokenizer_path
from storeatlas.operators.skew import repartition_evenly
from storeatlas.session import new_work_dir
from storeatlas.sources.files import Location

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
CONTEXT_LIMIT = 4096
ROW_GROUP_BYTES = 128 * 2**20

# A licence name alone is weaker evidence than a match on its notice text.
NAME_SCORE = 0.5

# Brute-force DuckDB equivalent of `top_inner_products`.
TOP_INNER_PRODUCTS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM quantized AS query JOIN quantized AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet`."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_partitioned_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file to avoid running in one task."""
    documents = read_table(spark, input_dir, "documents")
    is_small = (
        Location(spark, f"{input_dir}/documents.parquet").size() <= ROW_GROUP_BYTES
    )
    return (
        repartition_evenly(documents)
        if is_small and len(documents.inputFiles()) == 1
        else documents
    )


def scan_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licence name positions, licence labels and best match score."""
    spans_df = licenses.find_licenses(read_table(spark, input_dir, "documents"))
    scores_expr = (
        f"transform(spans, span -> if(span.is_name, {NAME_SCORE}D, span.coverage))"
    )
    return spans_df.withColumn(
        "names", F.expr("filter(spans, span -> span.is_name)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(spans.label)), ',') AS labels",
        f"coalesce(array_max({scores_expr}), 0D) AS score",
    )


def encode_and_decode(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    encoded_df = bpe.encode(read_partitioned_documents(spark, input_dir), tokenizer)
    return bpe.decode(encoded_df, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def top_inner_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 matches by quantized inner product for every 20th embedding."""
    vectors_df = exact_search.quantize(
        read_table(spark, input_dir, "embeddings"), scale=64
    )
    return exact_search.top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20)


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return 5 approximate cosine nearest neighbours for every 50th embedding, using LSH."""
    vectors_df = read_table(spark, input_dir, "embeddings")
    k = 5
    index = NeighbourIndex.build(vectors_df)
    return index.search(vectors_df.filter("vec_id % 50 = 0"), k, index.probes_for(k))


def group_near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_partitioned_documents(spark, input_dir)
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def pack_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in a packed sequence and its token id checksum."""
    return build_packing_manifest(
        read_partitioned_documents(spark, input_dir), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the manifest described in `pack_documents` from any documents DataFrame."""
    tokenizer = tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return packing.pack(documents, tokenizer, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def score_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_table(spark, input_dir, "documents")
    return quality.score_documents(
        documents, train_quality_model(spark, input_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_model(spark: SparkSession, input_dir: str) -> AttentionModel:
    """Train the quality classifier on the labelled documents, holding out a third of them."""
    labels_df = read_table(spark, input_dir, "labels").filter(~_is_held_out())
    return quality.fit_classifier(read_table(spark, input_dir, "documents"), labels_df)


def scan_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of those matches and all secret spans."""
    documents = read_table(spark, input_dir, "documents")
    spans_df = secret_scan.find_secrets(
        documents, secret_scan.fit_secret_model(documents)
    )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    rule_spans_expr = (
        f"filter(spans, span -> span.kind != '{secret_scan.INFERRED_KIND}')"
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
            for rule in secret_scan.RULES
        ),
        f"sha2({format_spans(rule_spans_expr)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Without a `cache_dir` the cache starts empty."""
    counts_df = token_counts.count_tokens(
        read_partitioned_documents(spark, input_dir),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
        cache_dir or new_work_dir(spark),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")
