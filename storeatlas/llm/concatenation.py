"""Merge independently encoded text chunks into the token ids of the full text.

A window around each boundary is re-encoded and expanded until both of its ends match the existing
tokens on either side. BPE only merges adjacent tokens, so tokens beyond the matching regions are
unaffected, and the result is identical to encoding the full text in a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# The initial radius, in characters, exceeds the length of any special token.
INITIAL_WINDOW_RADIUS = 64
WINDOW_GROWTH = 4
MIN_MATCHING_TOKENS = 4


class Node(NamedTuple):
    """A text chunk and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve a text into leaves of at most `leaf_chars` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def concatenate(nodes: Sequence[Node], encode_one: Callable[[str], list[int]]) -> Node:
    """Merge consecutive encoded leaves pairwise into a single root node."""
    if len(nodes) == 1:
        return nodes[0]
    middle = len(nodes) // 2
    left = concatenate(nodes[:middle], encode_one)
    right = concatenate(nodes[middle:], encode_one)
    radius = INITIAL_WINDOW_RADIUS
    while (ids := _splice(left, right, radius, encode_one)) is None:
        radius *= WINDOW_GROWTH
    return Node(left.text + right.text, ids)


def _splice(
    left: Node, right: Node, radius: int, encode_one: Callable[[str], list[int]]
) -> np.ndarray | None:
    """Return the merged token ids of both nodes, or None if the window radius is too small.

    The window's edges can also split words. Encoding each half separately shows how many tokens
    each edge alters, and aligns the rest with the node's tokens without needing character offsets.
    """
    tail_text = left.text[-radius:]
    head_text = right.text[:radius]
    covers_left = tail_text == left.text
    covers_right = head_text == right.text
    tail_ids = left.ids if covers_left else np.array(encode_one(tail_text), np.int32)
    head_ids = right.ids if covers_right else np.array(encode_one(head_text), np.int32)
    window_ids = np.array(encode_one(tail_text + head_text), np.int32)

    overlap_left = _common_prefix_length(left.ids[::-1], tail_ids[::-1])
    overlap_right = _common_prefix_length(right.ids, head_ids)
    trim_left = len(tail_ids) - overlap_left
    trim_right = len(head_ids) - overlap_right
    if (
        not covers_left
        and _common_prefix_length(window_ids, tail_ids)
        < trim_left + MIN_MATCHING_TOKENS
    ):
        return None
    if (
        not covers_right
        and _common_prefix_length(window_ids[::-1], head_ids[::-1])
        < trim_right + MIN_MATCHING_TOKENS
    ):
        return None
    return np.concatenate(
        [
            left.ids[: len(left.ids) - overlap_left],
            window_ids[trim_left : len(window_ids) - trim_right],
            right.ids[overlap_right:],
        ]
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length
