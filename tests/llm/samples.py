"""Synthetic test data: randomly generated text and edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SYLLABLES = (
    "an ble che do er fi gen ha in jo ke lu mi non or pa qui re st th ul ve é ß".split()
)
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score _score SPANS ids count leaf digest content member copy changed fingerprint lot queue"
    " start length label _0 _key a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "it's a\x00b\x1cc d e ▁ f",
    "İstanbul ΟΔΟΣ J̌ é ́ K 👩‍👩‍👧 漢字かな",
    "<|endoftext|> <|ENDOFTEXT|>x<|startoftext|></s><s>",
    generate_text(30_000, seed=1),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, "the very same row twice"),
    (50, "the very same row twice"),
    (50, "and another text under its id"),
    (None, "a text that has no id"),
    (8, EDGE_CASE_TEXTS[8]),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text[, source]) plus `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    extra_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).select("*", *extra_cols)


def library(
    path: str,
) -> tuple[Callable[[str | None], list[int]], Callable[[list[int]], str]]:
    """Return reference encode and decode functions that run the tokenizer library on whole texts."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return (lambda text: model.encode(text or "")), (
            lambda ids: model.decode(ids) or ""
        )
    tokenizer = Tokenizer.from_file(path)
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
        lambda ids: tokenizer.decode(ids, skip_special_tokens=False),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
