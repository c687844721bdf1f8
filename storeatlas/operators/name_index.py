"""Executor-side index that finds the closest names by edit distance for a batch of texts.

The edit distance between two strings is at least the longer length minus the length of their
longest common subsequence (LCS). This lower bound is cheap to vectorize and prunes nearly all
names, so exact distances are computed for only a few candidates per text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# Masks use one bit per character in the smallest dtype that fits, falling back to Python integers.
BITMASK_DTYPES = (
    (8, np.uint8),
    (16, np.uint16),
    (32, np.uint32),
    (64, np.uint64),
    (np.inf, object),
)

# Minimum names per length bucket (except the last). Buckets are pruned as a whole.
NAMES_PER_BANK = 512
TEXTS_PER_BATCH = 256

# Target size of each working array, chosen so that they all fit in the CPU cache.
BYTES_PER_ARRAY = 2**17

# Retains names that tie with the best match only after similarities are reduced to six decimals.
TOLERANCE = 2e-6


def _bitmask_dtype(width: int) -> type:
    return next(dtype for bits, dtype in BITMASK_DTYPES if width <= bits)


class _LengthBucket:
    """A subset of the index's `rows` whose names have similar lengths."""

    def __init__(self, rows: np.ndarray, widths: np.ndarray, masks: np.ndarray):
        self.rows = rows
        self.narrowest = widths[rows].min()
        self.widest = widths[rows].max()
        self._masks = np.ascontiguousarray(
            masks[:, rows].astype(_bitmask_dtype(self.widest))
        )

    def common_letters(self, codes: np.ndarray) -> np.ndarray:
        """Return the LCS length of every (text, name) pair (Hyyrö, 2004)."""
        lcs_lengths = np.empty(
            (len(codes), len(self.rows)), np.min_scalar_type(self.widest)
        )
        batch_size = 1 + BYTES_PER_ARRAY // self._masks[0].nbytes
        for start in range(0, len(codes), batch_size):
            batch = codes[start : start + batch_size]
            unmatched = ~np.zeros((len(batch), len(self.rows)), self._masks.dtype)
            for column in batch.T:
                matched = self._masks.take(column, axis=0)
                matched &= unmatched
                carried = unmatched + matched
                unmatched ^= matched
                unmatched |= carried
            lcs_lengths[start : start + batch_size] = np.bitwise_count(~unmatched)
        return lcs_lengths


class NameIndex:
    """Fuzzy search index over names. Cost is the edit distance divided by the longer length.

    Names and texts are each passed as three arrays: the uppercased strings, their lengths
    (`widths`), and their lengths before uppercasing (`raw_lengths`).
    """

    def __init__(self, names: np.ndarray, widths: np.ndarray, raw_lengths: np.ndarray):
        alphabet = sorted(set(map(ord, "".join(names))))
        self._codes = np.zeros(max(alphabet, default=0) + 2, np.intp)
        self._codes[alphabet] = np.arange(1, len(alphabet) + 1)
        self._letters = np.maximum(raw_lengths, 1)

        # One bitmask per (character, name), marking the character's positions in the name.
        self._masks = np.zeros(
            (len(alphabet) + 1, len(names)), _bitmask_dtype(widths.max(initial=0))
        )
        order = np.argsort(widths)
        bounds = [0]
        num_indexed = 0
        for width, count in zip(*np.unique(widths, return_counts=True)):
            rows = order[num_indexed : num_indexed + count]
            num_indexed = num_indexed + count
            for offset, column in enumerate(self._coded(names[rows], width).T):
                self._masks[column, rows] |= np.array(1 << offset, self._masks.dtype)
            if num_indexed - bounds[-1] >= NAMES_PER_BANK or num_indexed == len(names):
                bounds.append(num_indexed)
        self._used = np.bitwise_or.reduce(self._masks)
        self._banks = [
            _LengthBucket(order[a:b], widths, self._masks) for a, b in pairwise(bounds)
        ]

    def closest(
        self,
        texts: np.ndarray,
        widths: np.ndarray,
        raw_lengths: np.ndarray,
        max_cost: float,
    ) -> np.ndarray:
        """Return a 2 x N index array pairing texts with their lowest-cost names, up to `max_cost`."""
        matches = [np.empty((2, 0), np.intp)]
        for width in np.unique(widths):
            same_width = np.flatnonzero(widths == width)
            for rows in np.array_split(
                same_width, 1 + len(same_width) // TEXTS_PER_BATCH
            ):
                text_idx, name_idx = self._closest(
                    self._coded(texts[rows], width), raw_lengths[rows], max_cost
                )
                matches.append([rows[text_idx], name_idx])
        return np.hstack(matches)

    def _closest(
        self, codes: np.ndarray, raw_lengths: np.ndarray, max_cost: float
    ) -> np.ndarray:
        num_texts, width = codes.shape
        best_costs = np.full(num_texts, max_cost)

        def get_min_lcs(bucket: _LengthBucket) -> np.ndarray:
            return np.ceil((1 - best_costs - TOLERANCE) * max(width, bucket.narrowest))

        def update_best_matches(text: np.ndarray, name: np.ndarray) -> np.ndarray:
            costs = self._edits(codes, text, name) / np.maximum(
                raw_lengths[text], self._letters[name]
            )
            np.minimum.at(best_costs, text, costs)
            return np.array([text, name])[:, costs <= best_costs[text] + TOLERANCE]

        eligible_buckets = (
            bucket
            for bucket in self._banks
            if get_min_lcs(bucket)[0] <= min(width, bucket.widest)
        )
        lcs_by_bucket = {
            bucket: bucket.common_letters(codes) for bucket in eligible_buckets
        }
        if not lcs_by_bucket:
            return np.empty((2, 0), np.intp)
        # Seed the cost bound with each bucket's longest-LCS name, which prunes most other names.
        seeds = [
            bucket.rows[lcs_lengths.argmax(axis=1)]
            for bucket, lcs_lengths in lcs_by_bucket.items()
        ]
        update_best_matches(
            np.tile(np.arange(num_texts), len(seeds)), np.concatenate(seeds)
        )
        candidates = []
        for bucket, lcs_lengths in lcs_by_bucket.items():
            min_lcs = (
                get_min_lcs(bucket)
                .clip(0, np.iinfo(lcs_lengths.dtype).max)
                .astype(lcs_lengths.dtype)
            )
            text_idx, column = np.divmod(
                np.flatnonzero(lcs_lengths >= min_lcs[:, None]), len(bucket.rows)
            )
            candidates.append([text_idx, bucket.rows[column]])
        return update_best_matches(*np.hstack(candidates))

    def _edits(
        self, codes: np.ndarray, text: np.ndarray, name: np.ndarray
    ) -> np.ndarray:
        """Compute edit distances for (text, name) index pairs using bit vectors (Myers, 1999)."""
        # Bit i of `pos_delta` / `neg_delta`: the distance goes up / down at the name's character i.
        neg_delta = np.zeros(len(name), self._masks.dtype)
        pos_delta = ~neg_delta
        for column in codes.T:
            equal = self._masks[column[text], name] | neg_delta
            diag_zero = ((equal & pos_delta) + pos_delta) ^ pos_delta | equal
            horiz_nonpos = ((diag_zero | pos_delta) ^ neg_delta) << 1
            neg_delta = diag_zero & ~horiz_nonpos
            pos_delta = (pos_delta & diag_zero) << 1 | horiz_nonpos & ~diag_zero
        num_pos, num_neg = np.bitwise_count(
            np.array([pos_delta, neg_delta]) & self._used[name]
        ).astype(int)
        return codes.shape[1] + num_pos - num_neg

    def _coded(self, texts: np.ndarray, width: int) -> np.ndarray:
        """Encode each text as a row of character codes, using 0 for characters not in any name."""
        code_points = (
            texts.astype(f"U{width + 1}").view(np.uint32).reshape(len(texts), -1)
        )
        return self._codes.take(code_points[:, :width], mode="clip")
