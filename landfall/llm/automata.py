"""Deterministic automata over small alphabets, built from regular expressions or token patterns.

A pattern is first a nondeterministic automaton (``Nfa``) whose edges carry
sets of symbols.  ``determinise`` runs the subset construction over all
patterns together and ``minimise`` merges states that behave alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

try:
    from re import _constants as sre, _parser as sre_parse
except ImportError:  # before Python 3.11
    import sre_constants as sre
    import sre_parse


@dataclass
class Nfa:
    """States are numbers; ``moves`` holds (symbols, next state), None for a step that reads nothing."""
    moves: list[list[tuple[frozenset[int] | None, int]]] = field(default_factory=list)

    def state(self) -> int:
        self.moves.append([])
        return len(self.moves) - 1

    def move(self, source: int, symbols: Iterable[int] | None, target: int) -> None:
        self.moves[source].append((None if symbols is None else frozenset(symbols), target))

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for symbols, target in self.moves[todo.pop()]:
                if symbols is None and target not in seen:
                    seen.add(target)
                    todo.append(target)
        return frozenset(seen)


def add_regex(nfa: Nfa, pattern: str, start: int, backwards: bool = False) -> int:
    """Add an ASCII regular expression after state ``start``; returns its last state.

    Known are characters, sets, groups, alternatives and repeats, with greedy
    quantifiers.  ``backwards`` builds the automaton of the reversed texts.
    """
    return _add_items(nfa, sre_parse.parse(pattern, re.ASCII), start, backwards)


def _add_items(nfa: Nfa, items, state: int, backwards: bool) -> int:
    items = list(items)
    for op, arg in reversed(items) if backwards else items:
        if op in (sre.LITERAL, sre.NOT_LITERAL, sre.IN):
            after = nfa.state()
            nfa.move(state, _characters(op, arg), after)
            state = after
        elif op is sre.SUBPATTERN:
            state = _add_items(nfa, arg[-1], state, backwards)
        elif op is sre.BRANCH:
            after = nfa.state()
            for choice in arg[1]:
                nfa.move(_add_items(nfa, choice, state, backwards), None, after)
            state = after
        elif op is sre.MAX_REPEAT:
            low, high, body = arg
            for _ in range(low):
                state = _add_items(nfa, body, state, backwards)
            if high is sre.MAXREPEAT:
                again = nfa.state()
                nfa.move(state, None, again)
                nfa.move(_add_items(nfa, body, again, backwards), None, again)
                state = again
            else:
                after = nfa.state()
                for _ in range(high - low):
                    nfa.move(state, None, after)
                    state = _add_items(nfa, body, state, backwards)
                nfa.move(state, None, after)
                state = after
        else:
            raise ValueError(f"not supported in a rule: {op}")
    return state


def _characters(op, arg) -> set[int]:
    if op is sre.LITERAL:
        return {arg}
    if op is sre.NOT_LITERAL:
        return set(range(128)) - {arg}
    found: set[int] = set()
    negate = False
    for kind, value in arg:
        if kind is sre.NEGATE:
            negate = True
        elif kind is sre.LITERAL:
            found.add(value)
        elif kind is sre.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"not supported in a set: {kind}")
    return set(range(128)) - found if negate else found


@dataclass
class Dfa:
    """``step[state, symbol]`` is the next state; ``accepts[state]`` names the patterns that end there.

    State 0 is the start; ``dead`` is the state that nothing leads out of, or -1.
    """
    step: np.ndarray
    accepts: list[frozenset[int]]

    def __post_init__(self):
        stuck = (self.step == np.arange(len(self.step))[:, None]).all(axis=1)
        self.dead = next((int(s) for s in np.flatnonzero(stuck) if not self.accepts[s]), -1)


def determinise(nfa: Nfa, start: Iterable[int], finals: dict[int, int], symbols: int) -> Dfa:
    """Subset construction.  ``finals`` maps an accepting state to its pattern's number.

    Symbols that no pattern tells apart are handled as one.
    """
    signature: dict[int, list[int]] = {s: [] for s in range(symbols)}
    for number, edge in enumerate({e for moves in nfa.moves for e, _ in moves if e is not None and len(e) < symbols}):
        for s in edge:
            signature[s].append(number)
    classes: dict[tuple[int, ...], list[int]] = {}
    for s, key in signature.items():
        classes.setdefault(tuple(key), []).append(s)
    groups = {group[0]: group for group in classes.values()}
    # Per state: what follows any symbol, and what follows only some, by the first symbol of each class.
    always = [[t for edge, t in moves if edge is not None and len(edge) == symbols] for moves in nfa.moves]
    some = [[(s, t) for edge, t in moves if edge is not None and len(edge) < symbols for s in edge if s in groups]
            for moves in nfa.moves]

    first = nfa.closure(start)
    known, order, rows = {first: 0}, [first], []

    def number_of(targets: set[int]) -> int:
        after = nfa.closure(targets)
        if after not in known:
            known[after] = len(order)
            order.append(after)
        return known[after]

    for states in order:
        anyway = {t for s in states for t in always[s]}
        special: dict[int, set[int]] = {}
        for s in states:
            for symbol, target in some[s]:
                special.setdefault(symbol, set()).add(target)
        row = np.full(symbols, number_of(anyway) if len(special) < len(groups) else 0, dtype=np.int32)
        for symbol, targets in special.items():
            row[groups[symbol]] = number_of(anyway | targets)
        rows.append(row)
    return Dfa(np.array(rows), [frozenset(finals[s] for s in states if s in finals) for states in order])


def minimise(dfa: Dfa) -> Dfa:
    """Merge states that no continuation tells apart (partition refinement)."""
    kinds = {a: k for k, a in enumerate(dict.fromkeys(dfa.accepts))}
    block = np.array([kinds[a] for a in dfa.accepts])
    distinct_columns = np.unique(dfa.step, axis=1)
    count = len(kinds)
    while True:
        _, block = np.unique(np.column_stack([block, block[distinct_columns]]), axis=0, return_inverse=True)
        block = block.reshape(-1)
        if block.max() + 1 == count:
            break
        count = block.max() + 1
    _, first = np.unique(block, return_index=True)
    order = np.argsort(first)  # keeps the start state first
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order))
    keep = first[order]
    return Dfa(rank[block[dfa.step[keep]]], [dfa.accepts[s] for s in keep])


class StartFinder:
    """Finds every place where some pattern's match begins, reading a sequence once for all patterns.

    ``add`` holds one function per pattern that adds the pattern's reversed
    automaton behind a state.  The automata are compiled together; reading
    from the end, the machine accepts exactly where matches begin.  Merging
    states that behave alike (``merge``) takes long for long patterns.
    """

    def __init__(self, add: list[Callable[[Nfa, int], int]], symbols: int, merge: bool = True):
        nfa = Nfa()
        begin = nfa.state()
        nfa.move(begin, range(symbols), begin)
        machine = determinise(nfa, [begin], {build(nfa, begin): k for k, build in enumerate(add)}, symbols)
        if merge:
            machine = minimise(machine)
        # A state is a list of the states that follow each symbol, with the accepted patterns at its end.
        rows: list[list] = [[] for _ in machine.accepts]
        for row, steps, accepted in zip(rows, machine.step.tolist(), machine.accepts):
            row.extend(rows[s] for s in steps)
            row.append(tuple(sorted(accepted)))
        self.begin = rows[0]
        self.symbols = symbols

    def starts(self, sequence: Sequence[int]) -> dict[int, list[int]]:
        """Per pattern that occurs, all places where it begins, in order."""
        found: dict[int, list[int]] = {}
        row, accepted, last = self.begin, self.symbols, len(sequence) - 1
        for back, symbol in enumerate(reversed(sequence)):
            row = row[symbol]
            if row[accepted]:
                for pattern in row[accepted]:
                    found.setdefault(pattern, []).append(last - back)
        return {pattern: places[::-1] for pattern, places in found.items()}


def compiled(add: Callable[[Nfa, int], int], symbols: int, merge: bool = True) -> Dfa:
    """The automaton of one pattern alone, anchored where it is started."""
    nfa = Nfa()
    begin = nfa.state()
    machine = determinise(nfa, [begin], {add(nfa, begin): 0}, symbols)
    return minimise(machine) if merge else machine


def match_ends(dfa: Dfa, sequence: Sequence[int], at: int) -> list[int]:
    """Ends of all matches that start at ``at``, the longest last."""
    state, ends = 0, [at] if dfa.accepts[0] else []
    for end in range(at, len(sequence)):
        state = dfa.step[state, sequence[end]]
        if dfa.accepts[state]:
            ends.append(end + 1)
        elif state == dfa.dead:
            break
    return ends
