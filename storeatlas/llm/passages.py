"""Split texts into passages and compute a small feature vector for each passage.

The features are language-agnostic and need no vocabulary: character class frequencies, word
length distribution and repetition rates.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storeatlas.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    chunks,
    from_byte_buffer,
    get_offsets,
    concat_ranges,
    split_words,
)

PASSAGE_BYTES = 1024
BATCH_BYTES = 2**19
WORD_LENGTHS = 16

# Each byte maps to the first class that contains it. Unmatched bytes are control characters.
BYTE_CLASSES = (
    b"aeiou",
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
    *(char.encode() for char in f" \n{punctuation}"),
)
BYTE_TO_CLASS = bytes(
    next((i for i, members in enumerate(BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)
NUM_FEATURES = len(BYTE_CLASSES) + 1 + WORD_LENGTHS + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's offsets into it.

    Each text is split evenly into passages of at most `PASSAGE_BYTES`. An empty text yields one
    passage.
    """
    data, text_offsets = to_byte_buffer(texts)
    sizes = np.diff(text_offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_idx = np.repeat(np.arange(len(texts)), counts)
    starts = (
        text_offsets[text_idx]
        + concat_ranges(0 * counts, counts) * sizes[text_idx] // counts[text_idx]
    )
    passages = from_byte_buffer(data, np.append(starts, len(data)), pa.string())
    features = [
        _compute_features(passages[part]) for part in chunks(passages, BATCH_BYTES)
    ]
    return np.vstack(features), sizes_to_offsets(counts)


def _compute_features(passages: pa.Array) -> np.ndarray:
    num_passages = len(passages)
    data, byte_offsets = to_byte_buffer(passages)
    words, word_offsets = split_words(passages)
    byte_classes = np.frombuffer(data.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    length_bins = np.minimum(np.diff(get_offsets(words)), WORD_LENGTHS) - 1

    def compute_histograms(
        values: np.ndarray, offsets: np.ndarray, bins: int
    ) -> np.ndarray:
        flat_bins = np.repeat(bins * np.arange(num_passages), np.diff(offsets)) + values
        counts = np.bincount(flat_bins, minlength=bins * num_passages).reshape(
            num_passages, bins
        )
        # The square root stabilizes variance, so rare and common bins have similar sampling noise.
        return np.sqrt(counts / np.maximum(1, np.diff(offsets))[:, None])

    def locate_duplicates(keys: np.ndarray, keys_per_passage: int) -> np.ndarray:
        keys = np.sort(keys)
        return keys[1:][np.diff(keys) == 0] // keys_per_passage

    word_ids = pc.dictionary_encode(words).indices.to_numpy()
    stride = len(words) + 1
    passage_idx = np.repeat(np.arange(num_passages), np.diff(word_offsets))
    unigrams = passage_idx * stride + word_ids
    bigrams = (unigrams[:-1] * stride + word_ids[1:])[np.diff(passage_idx) == 0]
    adjacent_repeats = passage_idx[1:][np.diff(unigrams) == 0]
    repeats = (
        locate_duplicates(unigrams, stride),
        locate_duplicates(bigrams, stride**2),
        adjacent_repeats,
    )
    return np.column_stack(
        [
            compute_histograms(byte_classes, byte_offsets, len(BYTE_CLASSES) + 1),
            compute_histograms(length_bins, word_offsets, WORD_LENGTHS),
            *(
                np.bincount(idx, minlength=num_passages) / (np.diff(word_offsets) + 1)
                for idx in repeats
            ),
            np.log1p(np.diff(byte_offsets)) / np.log1p(PASSAGE_BYTES),
        ]
    ).astype(np.float32)
