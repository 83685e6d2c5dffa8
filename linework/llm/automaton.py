"""Deterministic automata over bytes for sets of regular expressions, as transition arrays.

Expressions are turned into a nondeterministic automaton, made deterministic by subset
construction and minimised. Bytes that no expression tells apart share a column of the table.
"""

from __future__ import annotations

import re

import numpy as np

# Expressions are read by the parser of Python's own re module, so that they mean the same here.
from re import _constants as ops, _parser

ANY_CASE = re.IGNORECASE


class _Graph:
    """A nondeterministic automaton: moves on byte sets, and moves that read nothing."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def node(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def read(self, at: int, accepted: set[int], any_case: bool) -> int:
        if any_case:
            accepted = accepted | {b ^ 32 for b in accepted if chr(b).isascii() and chr(b).isalpha()}
        end = self.node()
        self.moves[at].append((frozenset(accepted), end))
        return end

    def add(self, items, at: int, any_case: bool = False) -> int:
        """Append the parsed ``items`` behind node ``at``; return the node behind them."""
        for op, arg in items:
            if op is ops.LITERAL:
                at = self.read(at, {arg}, any_case)
            elif op is ops.IN:
                at = self.read(at, _byte_set(arg), any_case)
            elif op is ops.SUBPATTERN:
                _, more, less, inner = arg
                at = self.add(inner, at, bool((any_case * ANY_CASE | more) & ~less & ANY_CASE))
            elif op is ops.BRANCH:
                ends = [self.add(option, at, any_case) for option in arg[1]]
                at = self.node()
                for end in ends:
                    self.free[end].append(at)
            elif op is ops.MAX_REPEAT:
                at = self._repeat(*arg, at, any_case)
            else:
                raise ValueError(f"not supported in a rule: {op}")
        return at

    def _repeat(self, least: int, most: int, inner, at: int, any_case: bool) -> int:
        for _ in range(least):
            at = self.add(inner, at, any_case)
        out = self.node()
        self.free[at].append(out)
        if most is ops.MAXREPEAT:
            self.free[self.add(inner, out, any_case)].append(out)
            return out
        for _ in range(most - least):
            at = self.add(inner, at, any_case)
            self.free[at].append(out)
        return out

    def closure(self, nodes: set[int]) -> frozenset[int]:
        found, open_nodes = set(nodes), list(nodes)
        while open_nodes:
            for n in self.free[open_nodes.pop()]:
                if n not in found:
                    found.add(n)
                    open_nodes.append(n)
        return frozenset(found)


def _byte_set(items) -> set[int]:
    out: set[int] = set()
    for op, arg in items:
        if op is ops.LITERAL:
            out.add(arg)
        elif op is ops.RANGE:
            out.update(range(arg[0], arg[1] + 1))
        elif op is not ops.NEGATE:
            raise ValueError(f"not supported in a rule: {op}")
    return set(range(256)) - out if items[0][0] is ops.NEGATE else out


class Automaton:
    """The minimal automaton of several expressions.

    ``table[state, kind[byte]]`` is the next state, state 0 the first one, and ``found[state]`` has bit i
    set where expression i has just matched. With ``anywhere`` a match may begin at any byte,
    otherwise only at the first; then ``dead`` is the state from which nothing can match, or -1.
    """

    def __init__(self, expressions: list[bytes], anywhere: bool = False) -> None:
        graph = _Graph()
        begin = graph.node()
        ends = {graph.add(_parser.parse(e), begin): i for i, e in enumerate(expressions)}
        used = sorted({m[0] for moves in graph.moves for m in moves}, key=sorted)
        look = [tuple(b in s for s in used) for b in range(256)]
        kinds = {k: i for i, k in enumerate(dict.fromkeys(look))}
        self.kind = np.array([kinds[k] for k in look], np.uint8)
        sample = [look.index(k) for k in kinds]

        first = graph.closure({begin})
        states, table = {first: 0}, []
        for nodes in (todo := [first]):
            row = []
            for byte in sample:
                reached = {end for n in nodes for accepted, end in graph.moves[n] if byte in accepted}
                after = graph.closure(reached) | (first if anywhere else frozenset())
                if after not in states:
                    states[after] = len(states)
                    todo.append(after)
                row.append(states[after])
            table.append(row)
        found = np.array([sum(1 << ends[n] for n in s if n in ends) for s in states], np.int64)
        self.table, self.found = _minimised(np.array(table), found)
        stuck = np.flatnonzero((self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (self.found == 0))
        self.dead = int(stuck[0]) if len(stuck) and not anywhere else -1

    def resets(self) -> np.ndarray:
        """For every byte, whether it leads to the first state from everywhere, so that no match can hold it."""
        return (self.table == 0).all(axis=0)[self.kind]

    def longest(self, data: bytes, at: int) -> int:
        """The end of the longest match that begins at ``at``, or -1."""
        state, end = 0, at if self.found[0] else -1
        rows, kind, found = self._lists()
        for i in range(at, len(data)):
            state = rows[state][kind[data[i]]]
            if state == self.dead:
                break
            if found[state]:
                end = i + 1
        return end

    def _lists(self):
        if not hasattr(self, "_as_lists"):
            self._as_lists = self.table.tolist(), self.kind.tolist(), self.found.tolist()
        return self._as_lists


def _minimised(table: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart: classes are split until their members lead to the same ones."""
    group = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack((group, group[table])), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    number = np.full(group.max() + 1, -1)
    for g in group.tolist():
        if number[g] < 0:
            number[g] = number.max() + 1
    group = number[group]
    members = np.unique(group, return_index=True)[1]
    return group[table[members]], found[members]
