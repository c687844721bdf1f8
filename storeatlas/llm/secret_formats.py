"""Learned credential formats and the background text model they are scored against."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np

from storeatlas.llm.grammar import Automaton, infer_automaton

ALPHANUMERIC = ascii_letters + digits
URL_SAFE = ALPHANUMERIC + "-_"

# Publicly documented token layouts. Each segment is a literal or (alphabet, min length, max length).
PUBLIC_LAYOUTS = {
    "aws_session_key": ("ASIA", (ascii_uppercase + digits, 16, 16)),
    "github_token": ("gh", ("pousr", 1, 1), "_", (ALPHANUMERIC, 36, 36)),
    "gitlab_token": ("glpat-", (URL_SAFE, 20, 20)),
    "google_api_key": ("AIza", (URL_SAFE, 35, 35)),
    "hex_key": (("0123456789ABCDEF", 32, 64),),
    "json_web_token": (
        "eyJ",
        (URL_SAFE, 17, 60),
        ".eyJ",
        (URL_SAFE, 17, 160),
        ".",
        (URL_SAFE, 43, 86),
    ),
    "npm_token": ("npm_", (ALPHANUMERIC, 36, 36)),
    "prefixed_secret_key": ("sk-", (ALPHANUMERIC, 32, 48)),
    "slack_token": (
        "xox",
        ("bp", 1, 1),
        "-",
        (digits, 10, 13),
        "-",
        (digits, 10, 13),
        "-",
        (ALPHANUMERIC, 24, 32),
    ),
    "stripe_key": (("sr", 1, 1), "k_live_", (ALPHANUMERIC, 24, 48)),
}

# Character classes used in credentials. All other characters map to symbol 0 and class 0.
CHAR_CLASSES = (digits, ascii_lowercase, ascii_uppercase, *"+/_.=-")
BYTE_TO_SYMBOL = bytes("".join(CHAR_CLASSES).find(chr(byte)) + 1 for byte in range(256))
SYMBOL_TO_CLASS = np.array(
    [0, *(n for n, chars in enumerate(CHAR_CLASSES, 1) for _ in chars)]
)
NUM_SYMBOLS = len(SYMBOL_TO_CLASS)
LENGTH_TOLERANCE = 8


def generate_synthetic_credentials(
    count: int = 400, seed: int = 0
) -> dict[str, list[str]]:
    """Generate random labelled examples for each of the `PUBLIC_LAYOUTS`. None is a real key."""
    rng = random.Random(seed)

    def generate_segment(segment: str | tuple[str, int, int]) -> str:
        if isinstance(segment, str):
            return segment
        return "".join(rng.choices(segment[0], k=rng.randint(*segment[1:])))

    return {
        kind: ["".join(map(generate_segment, layout)) for _ in range(count)]
        for kind, layout in PUBLIC_LAYOUTS.items()
    }


@dataclass(frozen=True)
class CredentialFormat:
    """A credential format. State merging loses length limits, so they are stored separately."""

    kind: str
    automaton: Automaton
    run: re.Pattern
    lengths: range

    @classmethod
    def learn(cls, kind: str, examples: Sequence[str]) -> CredentialFormat:
        """Infer a format from examples. The maximum length grows with their length spread."""
        alphabet = re.escape("".join(sorted(set(ALPHANUMERIC).union(*examples))))
        min_length = min(map(len, examples))
        max_length = max(map(len, examples))
        lengths = range(
            min_length, max_length + LENGTH_TOLERANCE * (max_length - min_length) + 1
        )
        return cls(
            kind, infer_automaton(examples), re.compile(f"[{alphabet}]+"), lengths
        )

    def candidates(self, text: str, start: int, end: int) -> Iterator[tuple[int, str]]:
        """Yield the offset and value of each run of this format's alphabet with a valid length."""
        for match in self.run.finditer(text, start, end):
            value = match[0].rstrip(".")
            if len(value) in self.lengths:
                yield match.start(), value


class BackgroundModel:
    """Model of ordinary text: a Markov chain over character classes, each emitting a symbol.

    It is too coarse to learn a format, so keys are still detected in a corpus full of leaks.
    Probabilities are floored at that of uniform noise, so high entropy alone is not evidence.
    """

    def __init__(self, bigram_counts: np.ndarray):
        class_one_hot = np.eye(len(CHAR_CLASSES) + 1)[SYMBOL_TO_CLASS]
        transition_counts = class_one_hot.T @ bigram_counts @ class_one_hot + 1
        symbol_counts = bigram_counts.sum(axis=0) + 1
        self._step_bits = np.log2(
            transition_counts.sum(axis=1, keepdims=True) / transition_counts
        )
        self._symbol_bits = np.log2(
            (symbol_counts @ class_one_hot)[SYMBOL_TO_CLASS] / symbol_counts
        )

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of a whole word, given its first character class."""
        symbols = np.frombuffer(f"{text} ".encode().translate(BYTE_TO_SYMBOL), np.uint8)
        classes = SYMBOL_TO_CLASS[symbols]
        transition_bits = self._step_bits[classes[:-1], classes[1:]]
        return min(
            transition_bits.sum() + self._symbol_bits[symbols].sum(),
            len(symbols) * np.log2(NUM_SYMBOLS),
        )


def count_pairs(data: np.ndarray) -> np.ndarray:
    """Count symbol bigrams in UTF-8 bytes, treating the input as preceded by a space."""
    symbols = np.frombuffer(b"\0" + data.tobytes().translate(BYTE_TO_SYMBOL), np.uint8)
    return np.bincount(
        symbols[:-1] * np.uint16(NUM_SYMBOLS) + symbols[1:], minlength=NUM_SYMBOLS**2
    )
