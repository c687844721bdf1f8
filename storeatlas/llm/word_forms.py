"""Normalize texts to reduce the number of distinct words without changing their token ids.

A case-insensitive tokenizer that splits on punctuation treats "Word," as "word" and ",". Applying
these rewrites up front leaves about a third fewer words to encode and cache.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from string import ascii_letters, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa

from storeatlas.llm.batches import to_byte_buffer, from_byte_buffer

# In UTF-8, every combining character has a leading byte of at least this value.
FIRST_COMBINING_BYTE = 0xCC


class WordNormalizer:
    """Applies rewrites that preserve the output of a tokenizer that drops whitespace.

    `pre_tokenize` returns the normalized pieces that the tokenizer passes to its model.
    `added_tokens` are matched before that step, so a rewrite must not create or break a match.
    """

    def __init__(
        self, pre_tokenize: Callable[[str], list[str]], added_tokens: Sequence[str]
    ):
        token_variants = [
            *added_tokens,
            *("".join(pre_tokenize(token)) for token in added_tokens),
        ]
        initials = {token[:1].upper() for token in token_variants}
        self._capitals = _build_byte_mask(
            char
            for char in set(ascii_uppercase) - initials
            if pre_tokenize(char) == pre_tokenize(char.lower())
        )
        self._marks = _build_byte_mask(
            char
            for char in set(punctuation).difference("_", *token_variants)
            if pre_tokenize(f"a{char}") == pre_tokenize(f"a {char}")
        )
        self._letters = _build_byte_mask(ascii_letters)
        self._spaces = _build_byte_mask(" \t\n")

    def simplify(self, texts: pa.Array) -> pa.StringArray:
        """Lowercase word-initial letters and insert a space between a letter and punctuation."""
        data, offsets = to_byte_buffer(texts)
        data = data.copy()
        upper_pos = _find_byte_positions(data, self._capitals)
        punct_pos = _find_byte_positions(data, self._marks)
        no_combining_mark = data.take(upper_pos + 1, mode="clip") < FIRST_COMBINING_BYTE
        data[upper_pos[self._spaces[data[upper_pos - 1]] & no_combining_mark]] += ord(
            "a"
        ) - ord("A")
        insert_pos = punct_pos[self._letters[data[punct_pos - 1]]]
        spaced = np.insert(data, insert_pos, ord(" "))
        return from_byte_buffer(
            spaced, offsets + np.searchsorted(insert_pos, offsets), pa.string()
        )


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _find_byte_positions(data: np.ndarray, byte_mask: np.ndarray) -> np.ndarray:
    """Locate bytes matching `byte_mask`. `translate` uses an eighth of the memory of indexing."""
    return np.flatnonzero(
        np.frombuffer(data.tobytes().translate(byte_mask.tobytes()), bool)
    )
