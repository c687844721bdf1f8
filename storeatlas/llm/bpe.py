"""Distributed BPE encoding (by tree concatenation) and decoding.

Long texts are recursively split at the midpoint, ignoring word boundaries, into short leaves. The
leaves are distributed across the cluster and encoded in parallel. Adjacent nodes are then merged
bottom-up by re-encoding a growing window around each boundary until both sides match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeatlas.llm.batches import map_column, sanitized_text
from storeatlas.llm.concatenation import Node, concatenate, split_into_leaves
from storeatlas.llm.vocabulary import Vocabulary

LEAF_CHARS = 16_384


def encode(
    documents_df: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, using the given tokenizer file.

    No special tokens are added. Null or empty text yields no ids. Texts of up to `leaf_chars`
    characters fit in one leaf and are not shuffled. Duplicate long rows are encoded once and
    returned once per input row.
    """
    vocabulary = Vocabulary(documents_df.sparkSession, tokenizer_path)
    texts_df = documents_df.select("doc_id", sanitized_text().alias("text"))
    is_long = F.length("text") > leaf_chars

    def encode_chunk(chunk: pa.Array) -> list[pa.Array]:
        return [vocabulary.codec.encode(chunk)]

    def with_ids(df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return map_column(df, F.col("text"), encode_chunk, "ids array<int>", keep)

    def split_texts(chunk: pa.Array) -> list[list]:
        return [[split_into_leaves(text, leaf_chars) for text in chunk.to_pylist()]]

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        leaf_ids = (leaf.values.to_numpy() for leaf in leaves["ids"])
        nodes = list(map(Node, leaves["text"].to_pylist(), leaf_ids))
        merged_ids = pa.array(
            [concatenate(nodes, vocabulary.codec.encode_one).ids], leaves["ids"].type
        )
        return leaves.select(["doc_id", "count"])[:1].append_column("ids", merged_ids)

    document_key = ["doc_id", F.sha2("text", 256).alias("digest")]
    leaves_df = (
        map_column(
            texts_df.filter(is_long),
            F.col("text"),
            split_texts,
            "leaves array<string>",
            document_key,
        )
        .selectExpr("doc_id", "digest", "posexplode(leaves) AS (leaf, text)")
        .groupBy("doc_id", "digest", "leaf", "text")
        .count()
    )
    leaves_df = with_ids(leaves_df, leaves_df.columns)
    merged_df = (
        leaves_df.groupBy("doc_id", "digest")
        .applyInArrow(merge_leaves, leaves_df.select("doc_id", "count", "ids").schema)
        .selectExpr("doc_id", "ids", "explode(sequence(1, count))")
    )
    return with_ids(texts_df.filter(~is_long), ["doc_id"]).union(
        merged_df.select("doc_id", "ids")
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into the `text` column, including special tokens.

    Null ids are skipped, and a null or empty array decodes to an empty string.
    """
    vocabulary = Vocabulary(encoded_df.sparkSession, tokenizer_path)

    def decode_chunk(chunk: pa.Array) -> list[list[str]]:
        return [vocabulary.codec.decode(chunk)]

    ids = F.expr("coalesce(array_compact(CAST(ids AS array<int>)), array())")
    return map_column(encoded_df.drop("text"), ids, decode_chunk, "text string", ["*"])
