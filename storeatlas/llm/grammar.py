"""Infer a probabilistic automaton from example strings (ALERGIA; Carrasco and Oncina, 1994).

The examples are loaded into a frequency prefix tree, whose states are processed most visited first.
Each is merged into a retained (red) state if their suffix distributions match within the Hoeffding
bound, and is otherwise retained. Fixed prefixes remain chains, and random parts collapse to loops.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""

# A single merge runs thousands of tests, so each needs a very low false rejection rate.
SIGNIFICANCE = 1e-4


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: Counter[str] = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Maps each state and symbol to the next state and a cost in bits. `END` ends the string."""

    transitions: list[dict[str, tuple[int, float]]]

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of a string, or infinity if it is not accepted."""
        state, total = 0, 0.0
        for symbol in (*text, END):
            if symbol not in self.transitions[state]:
                return math.inf
            state, cost = self.transitions[state][symbol]
            total += cost
        return total


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from example strings. The result is independent of their order."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    red_states = {_build_prefix_tree(sorted(examples)): 0}
    while frontier := [
        (parent, symbol, state)
        for parent in red_states
        for symbol, state in parent.successors.items()
        if state not in red_states
    ]:
        parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
        # A rare state is compatible with every state, and distorts the most visited one least.
        # Exclude the root so that accepted strings can only start the way the examples do.
        candidates = sorted(
            list(red_states)[1:], key=lambda red: (-red.visits, -red_states[red])
        )
        target = next(
            (
                red
                for red in candidates
                if _are_compatible(red, state, hoeffding_factor)
            ),
            None,
        )
        if target is None:
            red_states[state] = len(red_states)
        else:
            parent.successors[symbol] = target
            _merge_states(target, state)
    return Automaton(
        [
            {
                symbol: (
                    red_states.get(state.successors.get(symbol), 0),
                    math.log2(state.visits / count),
                )
                for symbol, count in state.counts.items()
            }
            for state in red_states
        ]
    )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, END):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != END:
                state = state.successors.setdefault(symbol, _State())
    return root


def _are_compatible(
    red_state: _State, subtree: _State, hoeffding_factor: float
) -> bool:
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        bound = hoeffding_factor * (target.visits**-0.5 + source.visits**-0.5)
        if bound >= 1:
            continue
        for symbol in target.counts.keys() | source.counts.keys():
            if (
                abs(
                    target.counts[symbol] / target.visits
                    - source.counts[symbol] / source.visits
                )
                > bound
            ):
                return False
        shared_symbols = target.successors.keys() & source.successors.keys()
        stack += (
            (target.successors[symbol], source.successors[symbol])
            for symbol in shared_symbols
        )
    return True


def _merge_states(red_state: _State, subtree: _State) -> None:
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor
