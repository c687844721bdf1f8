"""Closed-form deficit round-robin, so every task can compute the state after any round.

In each round the queues take turns. A queue's deficit grows by its quantum, it sends as many whole
packets as the deficit covers, and the remainder is carried to its next turn. After `r` rounds it
has therefore sent `floor(r * quantum)` packets and carries the fraction. When a queue is exhausted,
its quantum is redistributed among the others, starting a new phase from their current deficits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Fixed-point units per packet. Quanta and deficits are integers so all tasks round identically.
PACKET = 2**16


class Turns(NamedTuple):
    """Per-turn start and stop offsets within one queue, and start offsets in the output."""

    start: np.ndarray
    stop: np.ndarray
    output_start: np.ndarray


class Schedule:
    """Send order for queues with the given token counts, about `round_tokens` tokens per round."""

    def __init__(
        self,
        token_counts: Sequence[int],
        weights: Sequence[float],
        round_tokens: int,
        packet_size: int = 1,
    ):
        self._tokens = np.array(token_counts, np.int64)
        self._grain = packet_size
        required_credit = np.array(
            [-(-count // packet_size) * PACKET for count in token_counts], np.int64
        )
        first_round = 0
        credit = np.zeros_like(required_credit)
        phases = []
        while (is_active := credit < required_credit).any():
            shares = np.where(is_active, weights, 0.0)
            quanta = np.ceil(
                shares / shares.sum() * (round_tokens // packet_size) * PACKET
            )
            quanta = quanta.astype(np.int64)
            phases.append((first_round, credit, quanta))
            rounds = int(
                (-((credit - required_credit)[is_active] // quanta[is_active])).min()
            )
            first_round = first_round + rounds
            credit = credit + rounds * quanta
        self._first_rounds = np.array([phase[0] for phase in phases])
        self._credits = np.array([phase[1] for phase in phases]).T
        self._quanta = np.array([phase[2] for phase in phases]).T

    def turns(self, queue: int, start: int, stop: int) -> Turns:
        """Return the turns in which `queue` sends any of its tokens in `[start, stop)`."""
        # Quanta never decrease, so only the last turn can be shorter than those of the first phase.
        min_turn_tokens = max(1, self._quanta[queue, 0] // PACKET) * self._grain
        sample_positions = np.append(np.arange(start, stop, min_turn_tokens), stop - 1)
        rounds = np.unique(self._round_of(queue, sample_positions))
        output_offsets = sum(
            self._sent(other, rounds + (other < queue))
            for other in range(len(self._tokens))
        )
        return Turns(
            self._sent(queue, rounds), self._sent(queue, rounds + 1), output_offsets
        )

    def _sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return how many tokens `queue` has sent after each given number of rounds."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        accrued_credit = (rounds - self._first_rounds[phase]) * self._quanta[
            queue, phase
        ]
        packets = (self._credits[queue, phase] + accrued_credit) // PACKET
        return np.minimum(packets * self._grain, self._tokens[queue])

    def _round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which `queue` sends the token at each position."""
        required_credit = (positions // self._grain + 1) * PACKET
        phase = np.searchsorted(self._credits[queue], required_credit) - 1
        missing_credit = required_credit - self._credits[queue, phase]
        return (
            self._first_rounds[phase]
            + (missing_credit - 1) // self._quanta[queue, phase]
        )
