"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0.

    ``arcs[state][symbol]`` holds the next state, the output symbol and the weight.
    """

    arcs: list[list[Arc]]
    final_weights: list[float]

    def weigh(
        self, symbols: Iterable[int], strengths: Iterable[float], target_symbol: int
    ) -> float:
        """Sum weight * strength over arcs that emit ``target_symbol``, scaled by the final weight."""
        state, total = 0, 0.0
        for symbol, strength in zip(symbols, strengths):
            state, output, weight = self.arcs[state][symbol]
            if output == target_symbol:
                total += weight * strength
        return total * self.final_weights[state]


def build_transducer(
    num_symbols: int,
    start_state: Hashable,
    transition: Callable[[Hashable, int], Arc],
    final_weight: Callable[[Hashable], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer over ``num_symbols`` symbols with the states reachable from ``start_state``."""
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = []
    while len(arcs) < len(states):
        outgoing_arcs = [
            transition(states[len(arcs)], symbol) for symbol in range(num_symbols)
        ]
        for state, _, _ in outgoing_arcs:
            if state_ids.setdefault(state, len(states)) == len(states):
                states.append(state)
        arcs.append(
            [
                (state_ids[state], output, weight)
                for state, output, weight in outgoing_arcs
            ]
        )
    return Transducer(arcs, [final_weight(state) for state in states])


def compose(*transducers: Transducer) -> Transducer:
    """Compose the transducers so that each one reads the output of the previous one."""
    return reduce(_compose_two, transducers)


def _compose_two(first: Transducer, second: Transducer) -> Transducer:
    def transition(states, symbol):
        first_state, intermediate_symbol, first_weight = first.arcs[states[0]][symbol]
        second_state, output, second_weight = second.arcs[states[1]][
            intermediate_symbol
        ]
        return (first_state, second_state), output, first_weight * second_weight

    def final_weight(states):
        return first.final_weights[states[0]] * second.final_weights[states[1]]

    return build_transducer(len(first.arcs[0]), (0, 0), transition, final_weight)
