"""Broadcast a tokenizer file once and load it once per Python worker.

Encoding is delegated to the file's library: sentencepiece for `.model`, tokenizers for `.json`.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from storeatlas.llm.batches import sizes_to_offsets, chunks, get_offsets
from storeatlas.llm.concatenation import Node, concatenate, split_into_leaves
from storeatlas.llm.word_forms import WordNormalizer

MAX_FILE_BYTES = 64 * 2**20
MAX_MEMO_BYTES = 16 * 2**20

# Limit the input per call, as the libraries use on the order of 100 bytes of memory per character.
BYTES_PER_CALL = 2**16

# Tokenizer pipeline steps that neither operate across whitespace nor pass it to the model.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
LATIN_LETTERS = "".join(letter for letter in map(chr, range(0x100)) if letter.isalpha())
LATIN_WORD = re.compile(f"([{LATIN_LETTERS}]+)([.,]?)")
SPACE_BETWEEN_WORDS = re.compile(r"(?<=\w) (?=\w)", re.ASCII)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR env var."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A broadcast tokenizer for use in tasks. `version` hashes the file and its library version."""

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        content = Path(path).read_bytes()
        self._kind = PieceCodec if path.endswith(".model") else JsonCodec
        self._shared = spark.sparkContext.broadcast({"content": content})
        self.version = hashlib.sha256(self._kind.library.encode() + content).hexdigest()

    @property
    def codec(self) -> JsonCodec | PieceCodec:
        """The lazily loaded tokenizer, cached in the broadcast value for reuse across tasks."""
        broadcast_value = self._shared.value
        if "codec" not in broadcast_value:
            broadcast_value["codec"] = self._kind(broadcast_value["content"])
        return broadcast_value["codec"]


class JsonCodec:
    """Codec for a `tokenizers` JSON file. Does not truncate, pad or add special tokens.

    If the config guarantees that whitespace is dropped, words can be encoded independently. Each
    word is then encoded once and cached, up to `MAX_MEMO_BYTES`, which is several times faster.
    """

    library = f"tokenizers {tokenizers.__version__}"

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self.drops_white_space = _drops_white_space(json.loads(content))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._forms = (
            WordNormalizer(self._prepared, added_tokens)
            if self.drops_white_space
            else None
        )
        self._spellings = (
            self._latin_spellings(added_tokens) if self.drops_white_space else None
        )

    def encode_one(self, text: str) -> list[int]:
        """Encode a single short text as token ids."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if not self.drops_white_space:
            return _encode_each(texts, self._encode_in_leaves)
        words = pc.ascii_split_whitespace(self._forms.simplify(texts))
        dict_encoded = pc.dictionary_encode(words.values)
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            get_offsets(ids)[get_offsets(words)], ids.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, including special tokens."""
        return [
            self._tokenizer.decode(row, skip_special_tokens=False) for row in _rows(ids)
        ]

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        # Hashing the chunk's words and probing with the cache is cheaper than the reverse.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, _encode_each(new_words, self._word_encoder())]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= MAX_MEMO_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_in_leaves(self, text: str) -> list[int]:
        if len(text) <= BYTES_PER_CALL:
            return self.encode_one(text)
        leaves = split_into_leaves(text, BYTES_PER_CALL)
        nodes = [
            Node(leaf, np.array(self.encode_one(leaf), np.int32)) for leaf in leaves
        ]
        return concatenate(nodes, self.encode_one).ids.tolist()

    def _word_encoder(self) -> Callable[[str], list[int]]:
        """Return an encoder that skips preprocessing, the main cost, for plain Latin words."""
        tokenize = self._tokenizer.model.tokenize
        suffix_ids = {suffix: self.encode_one(suffix) for suffix in ("", ".", ",")}

        def encode_word(word: str) -> list[int]:
            if match := LATIN_WORD.fullmatch(word):
                tokens = tokenize(match[1].translate(self._spellings))
                return [token.id for token in tokens] + suffix_ids[match[2]]
            return self._encode_in_leaves(word)

        return encode_word if self._spellings else self._encode_in_leaves

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the model."""
        tokenizer = self._tokenizer
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _latin_spellings(self, added_tokens: list[str]) -> dict[int, str] | None:
        """Return a translation table equivalent to preprocessing Latin words, or None if unsafe."""
        if any(not token.strip(f"{LATIN_LETTERS}.,") for token in added_tokens):
            return None
        char_map = {
            ord(letter): "".join(self._prepared(letter)) for letter in LATIN_LETTERS
        }
        translated = LATIN_LETTERS.translate(char_map)
        pieces = self._prepared(f"{LATIN_LETTERS}, {LATIN_LETTERS}.")
        return char_map if pieces == [translated, ",", translated, "."] else None


class PieceCodec:
    """Codec for a SentencePiece model. Does not add BOS or EOS tokens."""

    library = f"sentencepiece {sentencepiece.__version__}"
    drops_white_space = False

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.vocab_size()
        pieces = map(self._model.id_to_piece, range(self.size))
        # Splitting at a space is safe if the model adds a prefix space and no piece spans words.
        self._cuttable = self._model.normalize("a b") == "▁a▁b" and not any(
            "▁" in piece.lstrip("▁") for piece in pieces
        )

    def encode_one(self, text: str) -> list[int]:
        """Encode a single text as token ids."""
        return list(chain.from_iterable(map(self._model.encode, self._stretches(text))))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return _encode_each(texts, self.encode_one)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        return [self._model.decode(row) if row else "" for row in _rows(ids)]

    def _stretches(self, text: str) -> Iterator[str]:
        start = 0
        while self._cuttable and (
            space := SPACE_BETWEEN_WORDS.search(text, start + BYTES_PER_CALL)
        ):
            yield text[start : space.start()]
            start = space.end()
        yield text[start:]


def _encode_each(
    texts: pa.Array, encode_one: Callable[[str], list[int]]
) -> pa.ListArray:
    encoded_chunks = [pa.array([], pa.list_(pa.int32()))]
    for chunk in chunks(texts, BYTES_PER_CALL):
        sizes, ids = [], []
        for encoded in map(encode_one, texts[chunk].to_numpy(zero_copy_only=False)):
            sizes.append(len(encoded))
            ids += encoded
        encoded_chunks.append(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), np.array(ids, np.int32))
        )
    return pa.concat_arrays(encoded_chunks)


def _rows(ids: pa.ListArray) -> Iterator[list[int]]:
    values = ids.values.to_numpy()
    offsets = get_offsets(ids)
    return (values[start:stop].tolist() for start, stop in zip(offsets, offsets[1:]))


def _drops_white_space(config: dict) -> bool:
    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return step.get(sequence_key, [step]) if step else []

    splitter, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        splitter in WORD_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
