"""Small weighted finite-state transducers that rewrite one symbol at a time.

Arcs carry named features instead of fixed weights, so a composed transducer can be reused as the weights change
during training. A path's weight is the sum of its feature weights, and decoding selects the highest-weight path.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import cache, reduce
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition that emits ``output`` and moves to ``state``."""

    state: Hashable
    output: str
    features: tuple[str, ...] = ()


class Transducer(NamedTuple):
    """A transducer whose ``arcs`` function returns the transitions for a state and input symbol."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda state: True


class Path(NamedTuple):
    """A path through a transducer, with its total weight, output and features."""

    weight: float
    output: str
    features: tuple[str, ...]


def union(*transducers: Transducer) -> Transducer:
    """Return a transducer containing the paths of all the given transducers."""

    def get_branches(state: tuple | None) -> list[tuple]:
        return (
            [state]
            if state
            else [
                (index, transducer.start)
                for index, transducer in enumerate(transducers)
            ]
        )

    def arcs(state: tuple | None, symbol: str) -> Iterator[Arc]:
        for index, substate in get_branches(state):
            yield from (
                arc._replace(state=(index, arc.state))
                for arc in transducers[index].arcs(substate, symbol)
            )

    return Transducer(
        None,
        arcs,
        lambda state: any(transducers[i].accepts(s) for i, s in get_branches(state)),
    )


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers, passing each one's output to the next. States are expanded lazily."""

    def compose_pair(first: Transducer, second: Transducer) -> Transducer:
        @cache
        def arcs(state: tuple, symbol: str) -> list[Arc]:
            return [
                Arc(
                    (first_arc.state, second_arc.state),
                    second_arc.output,
                    first_arc.features + second_arc.features,
                )
                for first_arc in first.arcs(state[0], symbol)
                for second_arc in second.arcs(state[1], first_arc.output)
            ]

        def accepts(state: tuple) -> bool:
            return first.accepts(state[0]) and second.accepts(state[1])

        return Transducer((first.start, second.start), arcs, accepts)

    return reduce(compose_pair, transducers)


def find_best_path(
    transducer: Transducer,
    symbols: str,
    weights: Mapping[str, float],
    bonus_symbol: str,
    bonuses: Sequence[float],
) -> Path | None:
    """Return the highest-weight accepting path using the Viterbi algorithm, or None if there is none.

    Emitting ``bonus_symbol`` at position ``i`` adds ``bonuses[i]`` to the weight. Ties go to the first path found.
    Time and memory are linear in the number of symbols.
    """
    trellis = [{transducer.start: (0.0, None, None)}]
    for symbol, bonus in zip(symbols, bonuses):
        next_layer = {}
        for state, (weight, _, _) in trellis[-1].items():
            for arc in transducer.arcs(state, symbol):
                total = (
                    weight
                    + sum(map(weights.__getitem__, arc.features))
                    + bonus * (arc.output == bonus_symbol)
                )
                if arc.state not in next_layer or total > next_layer[arc.state][0]:
                    next_layer[arc.state] = (total, state, arc)
        trellis.append(next_layer)

    if not (final_states := list(filter(transducer.accepts, trellis[-1]))):
        return None
    best_state = state = max(final_states, key=lambda s: trellis[-1][s][0])
    path_arcs = []
    for layer in reversed(trellis[1:]):
        _, state, arc = layer[state]
        path_arcs.append(arc)
    path_arcs.reverse()
    features = tuple(feature for arc in path_arcs for feature in arc.features)
    return Path(
        trellis[-1][best_state][0], "".join(arc.output for arc in path_arcs), features
    )
