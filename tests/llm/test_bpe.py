from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from storeatlas.llm import bpe, queries, vocabulary
from storeatlas.llm.concatenation import Node, concatenate, split_into_leaves
from storeatlas.llm.vocabulary import JsonCodec, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    library,
    generate_text,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Synthetic fragments whose tokenization depends on long-range context when they are repeated.
FRAGMENTS = [
    *"a' \n!1é=漢👩",
    "ab",
    "'s",
    "'ll",
    "́",
    "̣",
    "<|endoftext|>",
    "the ",
    "ᄒ",
    "ᅡ",
]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_concatenated_leaves_match_full_encoding_for_any_split(name):
    encode, _ = library(tokenizer_path(name))
    rng = random.Random(name)
    for _ in range(60):
        repeats = rng.choices([1, 1, 1, 2, 7, 150], k=25)
        text = "".join(rng.choice(FRAGMENTS) * count for count in repeats)
        leaves = split_into_leaves(text, rng.choice([20, 150, 400]))
        nodes = [Node(leaf, np.array(encode(leaf), np.int32)) for leaf in leaves]
        assert concatenate(nodes, encode).ids.tolist() == encode(text), text


def test_concatenating_prose_reencodes_only_small_windows(word_bpe):
    encode, _ = library(word_bpe)
    text, windows = generate_text(20_000, seed=2), []
    nodes = [
        Node(leaf, np.array(encode(leaf))) for leaf in split_into_leaves(text, 5000)
    ]
    merged = concatenate(nodes, lambda window: windows.append(window) or encode(window))
    assert merged.ids.tolist() == encode(text)
    assert sum(map(len, windows)) < len(text) / 10


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    path = tokenizer_path(name)
    encode, decode = library(path)
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, EDGE_CASE_ROWS), path, leaf_chars=3000),
        path,
    )
    assert Counter(
        (row.doc_id, tuple(row.ids), row.text) for row in decoded_df.collect()
    ) == Counter(
        (doc_id, tuple(ids := encode(text)), decode(ids))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_null_ids_and_empty_input(spark, word_bpe):
    df = spark.createDataFrame(
        [(None, "old"), ([None], "old")], "ids array<int>, text string"
    )
    assert [row.text for row in bpe.decode(df, word_bpe).collect()] == ["", ""]
    assert bpe.encode(make_documents_df(spark, []), word_bpe).collect() == []


@pytest.mark.parametrize("memo_bytes", [0, 20_000, 2**25])
def test_word_memoization_preserves_token_ids(word_bpe, monkeypatch, memo_bytes):
    monkeypatch.setattr(vocabulary, "MAX_MEMO_BYTES", memo_bytes)
    codec, (encode, _) = JsonCodec(Path(word_bpe).read_bytes()), library(word_bpe)
    assert codec.drops_white_space
    for seed in range(4):
        texts = [generate_text(300, seed), *EDGE_CASE_TEXTS[1:-1]]
        assert codec.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            *map(encode, texts)
        ]
    assert codec.encode(pa.array([""])).to_pylist() == [[]]


def test_oversized_word_encoding_matches_reference(word_bpe):
    codec, (encode, _) = JsonCodec(Path(word_bpe).read_bytes()), library(word_bpe)
    long_word = "漢".join(generate_text(30_000, 4).split())
    assert codec.encode(pa.array([long_word])).to_pylist() == [encode(long_word)]


def test_fast_path_matches_reference_for_latin_characters(word_bpe):
    codec, (encode, _) = JsonCodec(Path(word_bpe).read_bytes()), library(word_bpe)
    suffixes = ("", ".", ",", ".,", "'s", "7", "\u030c")
    words = [
        f"{char}n{char}{suffix}"
        for char in map(chr, range(0x21, 0x180))
        for suffix in suffixes
    ]
    assert codec.encode(pa.array(words)).to_pylist() == [*map(encode, words)]


@pytest.mark.parametrize(
    ("steps", "added"),
    [
        ({}, []),
        ({"normalizer": normalizers.NFC()}, []),
        ({"pre_tokenizer": pre_tokenizers.Whitespace()}, []),
        ({"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}, []),
        (
            {},
            [
                AddedToken("The!", normalized=False),
                AddedToken("ab", single_word=True),
                "s?",
            ],
        ),
    ],
    ids=["as given", "cased", "words and marks", "spaces only", "added tokens"],
)
def test_word_normalization_preserves_token_ids(word_bpe, steps, added):
    tokenizer = Tokenizer.from_file(word_bpe)
    rng = random.Random(0)
    tokenizer.add_tokens(added)
    for name, step in steps.items():
        setattr(tokenizer, name, step)
    fragments = [
        *FRAGMENTS,
        *punctuation,
        *"JIWSs      \u030c\u0307\u030a\u0338",
        "The",
        "The!",
    ]
    fragments += ["<|Endoftext|>", "Endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        JsonCodec(tokenizer.to_str().encode()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_query_digests_match_reference(spark, corpus_dir, corpus, word_bpe):
    encode, decode = library(word_bpe)
    rows = queries.encode_and_decode(spark, corpus_dir).collect()
    assert len(rows) == len(corpus)
    for doc_id, n_tokens, ids_digest, text_digest in rows:
        ids = encode(corpus[doc_id])
        assert n_tokens == len(ids)
        assert ids_digest == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert text_digest == sha256(decode(ids).encode()).hexdigest()
