"""Weighted finite-state transducers that rewrite one symbol at a time.

Weights are probabilities: they are multiplied along a path, and the highest-weight path is used.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

State = Hashable
# (output symbol, next state, weight)
Arc = tuple[str, State, float]
# Candidate (symbol, weight) pairs for one word.
Readings = Sequence[tuple[str, float]]


def _default_final_weight(state: State) -> float:
    return 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by its start state, transition function and final-weight function."""

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = _default_final_weight

    def then(self, other: Transducer) -> Transducer:
        """Compose with `other`, which takes this transducer's output as its input."""

        def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for intermediate, left_state, left_weight in self.arcs(state[0], symbol):
                for output, right_state, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield output, (left_state, right_state), left_weight * right_weight

        def final(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)


def compose(*transducers: Transducer) -> Transducer:
    """Compose the transducers from left to right."""
    return reduce(Transducer.then, transducers)


class Scorer:
    """Computes best-path weights from a transition table of a transducer's reachable states."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[str]):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[dict[str, list[tuple[int, float]]]] = []
        for state in states:
            self._arcs.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for _, target, weight in transducer.arcs(state, symbol):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    self._arcs[-1][symbol].append((state_ids[target], weight))
        self._final = [transducer.final(state) for state in states]

    def best(self, words: Iterable[Readings]) -> float:
        """Return the best path weight over all readings (Viterbi), or 0 if none is accepted."""
        scores = {0: 1.0}
        for readings in words:
            next_scores: dict[int, float] = {}
            for state, score in scores.items():
                for symbol, likelihood in readings:
                    for target, weight in self._arcs[state][symbol]:
                        if (new_score := score * likelihood * weight) > next_scores.get(
                            target, 0
                        ):
                            next_scores[target] = new_score
            scores = next_scores
        return max(
            (score * self._final[state] for state, score in scores.items()), default=0.0
        )
