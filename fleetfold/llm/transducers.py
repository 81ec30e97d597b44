"""Deterministic weighted transducers, composed once and evaluated in Spark using lookup tables."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

from fleetfold.llm.expressions import constant_array, let


class Arc(NamedTuple):
    """A transition with its target state, output symbol and weight."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


class Transducer(NamedTuple):
    """A finite-state transducer that emits one output symbol per input symbol."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each consumes the output of the previous one."""

    def step(states: tuple, symbol: Hashable) -> Arc:
        arcs = []
        for transducer, state in zip(transducers, states):
            arcs.append(transducer.step(state, arcs[-1].output if arcs else symbol))
        next_states, outputs, weights = zip(*arcs)
        return Arc(next_states, outputs[-1], sum(weights))

    return Transducer(tuple(transducer.start for transducer in transducers), step)


def path_weight(
    transducer: Transducer, alphabet: Sequence[Hashable], symbols: str
) -> str:
    """Build SQL for the total path weight of ``symbols``, an array of indices into the alphabet."""
    states = [transducer.start]
    row_offsets = {transducer.start: 0}
    targets = []
    weights = []
    for state in states:
        for symbol in alphabet:
            arc = transducer.step(state, symbol)
            if arc.state not in row_offsets:
                row_offsets[arc.state] = len(states) * len(alphabet)
                states.append(arc.state)
            targets.append(row_offsets[arc.state])
            weights.append(arc.weight)
    arc = "_path.row + _symbol"
    weight_expr = (
        f"aggregate({symbols}, struct(0 AS row, 0D AS weight), (_path, _symbol) -> "
        f"struct(_targets[{arc}] AS row, _path.weight + _weights[{arc}] AS weight)).weight"
    )
    weight_expr = let("_weights", constant_array(weights, "array<double>"), weight_expr)
    return let("_targets", constant_array(targets, "array<int>"), weight_expr)
