"""Small weighted finite-state transducers that rewrite the words of a clause."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

#: What a transducer does with a symbol in a state: the next state and the symbol it writes.  None ends the path.
Step = tuple[Hashable, str] | None


@dataclass(frozen=True)
class Transducer:
    """Arcs by state and symbol, each with the next state, the symbol written and a weight."""

    starts: tuple[int, ...]
    arcs: tuple[dict[str, tuple[int, str, float]], ...]
    final: frozenset[int]

    def best(self, symbols: Sequence[str], weights: Sequence[float]) -> list[str] | None:
        """What the path of greatest weight writes for a chain of weighted symbols; None if no path reaches its end.

        An arc counts with its own weight times that of the symbol it reads.
        """
        paths: dict[int, tuple[float, tuple]] = {s: (0.0, ()) for s in self.starts}
        for symbol, weight in zip(symbols, weights):
            ahead: dict[int, tuple[float, tuple]] = {}
            for state, (total, written) in paths.items():
                if arc := self.arcs[state].get(symbol):
                    after, out, own = arc
                    score = total + own * weight
                    if after not in ahead or score > ahead[after][0]:
                        ahead[after] = score, (written, out)
            paths = ahead
        ends = [path for state, path in paths.items() if state in self.final]
        if not ends:
            return None
        out, written = [], max(ends, key=lambda e: e[0])[1]
        while written:
            written, symbol = written
            out.append(symbol)
        return out[::-1]


def build(
    symbols: Iterable[str], starts: Sequence[Hashable], final: Callable[[Hashable], bool], step: Callable[[Hashable, str], Step], weight: Callable[[str], float] = lambda out: 0.0
) -> Transducer:
    """The transducer with all states that ``step`` reaches from ``starts``."""
    symbols, number, arcs = list(symbols), {s: i for i, s in enumerate(starts)}, []
    states = list(starts)
    for state in states:  # grows while it is read
        found = {}
        for symbol in symbols:
            if taken := step(state, symbol):
                after, out = taken
                if after not in number:
                    number[after] = len(states)
                    states.append(after)
                found[symbol] = number[after], out, weight(out)
        arcs.append(found)
    return Transducer(tuple(range(len(starts))), tuple(arcs), frozenset(i for i, s in enumerate(states) if final(s)))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with what ``first`` writes; weights add up."""
    starts = [(a, b) for a in first.starts for b in second.starts]
    number, states, arcs = {s: i for i, s in enumerate(starts)}, list(starts), []
    for a, b in states:  # grows while it is read
        found = {}
        for symbol, (next_a, middle, weight) in first.arcs[a].items():
            if arc := second.arcs[b].get(middle):
                next_b, out, more = arc
                if (after := (next_a, next_b)) not in number:
                    number[after] = len(states)
                    states.append(after)
                found[symbol] = number[after], out, weight + more
        arcs.append(found)
    final = frozenset(i for i, (a, b) in enumerate(states) if a in first.final and b in second.final)
    return Transducer(tuple(range(len(starts))), tuple(arcs), final)
