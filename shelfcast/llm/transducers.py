"""Minimal weighted finite-state transducers: weights are multiplied along a path and summed across paths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """Emits one output symbol per input symbol. ``final`` returns a state's final weight, or 0 if non-accepting."""

    starts: list[Hashable]
    arcs: Callable[[Hashable, int], Iterable[Arc]]
    final: Callable[[Hashable], float]

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer that accepts the paths of either operand."""
        operands = self, other

        def arcs(state: tuple, symbol: int) -> list[Arc]:
            index, inner_state = state
            return [
                ((index, dst), output, weight)
                for dst, output, weight in operands[index].arcs(inner_state, symbol)
            ]

        starts = [
            (index, start)
            for index, transducer in enumerate(operands)
            for start in transducer.starts
        ]
        return Transducer(
            starts, arcs, lambda state: operands[state[0]].final(state[1])
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def arcs(state: tuple, symbol: int) -> list[Arc]:
            return [
                ((left_dst, right_dst), output, left_weight * right_weight)
                for left_dst, intermediate, left_weight in self.arcs(state[0], symbol)
                for right_dst, output, right_weight in other.arcs(
                    state[1], intermediate
                )
            ]

        starts = [(left, right) for left in self.starts for right in other.starts]
        return Transducer(
            starts, arcs, lambda state: self.final(state[0]) * other.final(state[1])
        )

    def compile(self, symbols: int, marker: int) -> Scorer:
        """Build a transition table of reachable states for ``range(symbols)``, flagging arcs that emit ``marker``."""
        states, table = list(self.starts), []
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        for state in states:
            table.append([[] for _ in range(symbols)])
            for symbol, transitions in enumerate(table[-1]):
                for dst, output, weight in self.arcs(state, symbol):
                    if dst not in state_ids:
                        state_ids[dst] = len(states)
                        states.append(dst)
                    transitions.append((state_ids[dst], output == marker, weight))
        return Scorer(len(self.starts), table, list(map(self.final, states)))


class Scorer(NamedTuple):
    """A compiled transducer whose first ``starts`` states are its start states."""

    starts: int
    table: list[list[list[tuple[int, bool, float]]]]
    finals: list[float]

    def total_weight(self, symbols: Iterable[int], strengths: Iterable[float]) -> float:
        """Sum accepting path weights with the forward algorithm, scaling marked arcs by the symbol's strength."""
        state_weights = dict.fromkeys(range(self.starts), 1.0)
        for symbol, strength in zip(symbols, strengths):
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, state_weight in prev_weights.items():
                for dst, is_marked, weight in self.table[state][symbol]:
                    state_weights[dst] += (
                        state_weight * weight * (strength if is_marked else 1)
                    )
        return sum(
            state_weight * self.finals[state]
            for state, state_weight in state_weights.items()
        )
