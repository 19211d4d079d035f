"""Many regular expressions as one deterministic automaton over bytes.

The expressions' syntax trees become one nondeterministic automaton; subset
construction makes it deterministic and Moore's partition refinement makes it
minimal. The result is a transition array over classes of equivalent bytes.
Supported are literals, sets, groups, alternatives and greedy repeats of
ASCII characters, enough for token formats.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser as syntax

import numpy as np


class _Threads:
    """A nondeterministic automaton: byte edges, free edges and the rule that each end state accepts."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.accepts: dict[int, int] = {}

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int) -> int:
        """Add the paths of a syntax tree from ``start``; return where they end."""
        for kind, value in tree:
            if kind is op.LITERAL:
                start = self._step(start, frozenset([value]))
            elif kind is op.NOT_LITERAL:
                start = self._step(start, frozenset(range(256)) - {value})
            elif kind is op.IN:
                start = self._step(start, _members(value))
            elif kind is op.SUBPATTERN:
                start = self.add(value[3], start)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                start = self._repeat(*value, start)
            else:
                raise ValueError(f"not supported in a rule: {kind}")
        return start

    def _step(self, start: int, allowed: frozenset[int]) -> int:
        end = self.state()
        self.edges[start].append((allowed, end))
        return end

    def _repeat(self, least: int, most, tree, start: int) -> int:
        for _ in range(least):
            start = self.add(tree, start)
        if most is op.MAXREPEAT:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(tree, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(tree, start)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


def _members(parts) -> frozenset[int]:
    out: set[int] = set()
    inverse = False
    for kind, value in parts:
        if kind is op.NEGATE:
            inverse = True
        elif kind is op.LITERAL:
            out.add(value)
        elif kind is op.RANGE:
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"not supported in a set: {kind}")
    return frozenset(range(256)) - out if inverse else frozenset(out)


class Automaton:
    """Transition arrays of the minimal automaton for ``patterns``.

    ``classes`` maps a byte to its class, ``table[state, class]`` is the next
    state, and ``accepts[state]`` tells whether a match ends there. With
    ``anywhere`` a match may begin at any byte, state ``start`` means that no
    match is under way, and the first match ends the search: state ``final``
    is never left. Otherwise matches begin at the first byte, and state
    ``final`` means that none can follow.
    """

    def __init__(self, patterns: list[str], anywhere: bool):
        threads = _Threads()
        begin = threads.state()
        ends = [threads.add(syntax.parse(pattern, re.ASCII), begin) for pattern in patterns]
        sets = sorted({allowed for edges in threads.edges for allowed, _ in edges}, key=sorted)
        kinds: dict[tuple, int] = {}
        self.classes = np.array(
            [kinds.setdefault(tuple(byte in allowed for allowed in sets), len(kinds)) for byte in range(256)], np.uint8)
        size = len(threads.edges)
        closures = np.zeros((size, size), np.float32)
        for state in range(size):
            closures[state, list(threads.closure([state]))] = 1
        moves = np.zeros((len(kinds), size, size), np.float32)
        for byte, kind in {kind: byte for byte, kind in enumerate(self.classes.tolist())}.items():
            for state, edges in enumerate(threads.edges):
                for allowed, end in edges:
                    if kind in allowed:
                        moves[byte, state] += closures[end]
        table, accepts = _subsets(closures[begin] > 0, moves, np.array(ends), anywhere)
        self.table, self.accepts, self.start = _minimal(table, accepts)
        loops = (self.table == np.arange(len(self.table))[:, None]).all(1) & (self.accepts == anywhere)
        self.final = int(np.flatnonzero(loops)[0]) if loops.any() else -1
        #: Bytes that can be part of a match.
        self.alphabet = np.isin(np.arange(256), list(frozenset().union(*sets)))

    def longest(self, data: bytes, start: int) -> int:
        """Past the last byte of the longest match from ``start``, or -1."""
        rows, classes, accepts = self._lists()
        state, end = self.start, -1
        for place in range(start, len(data)):
            state = rows[state][classes[data[place]]]
            if accepts[state]:
                end = place + 1
            if state == self.final:
                break
        return end

    def _lists(self):
        if not hasattr(self, "_plain"):
            self._plain = (self.table.tolist(), self.classes.tolist(), self.accepts.tolist())
        return self._plain


def _subsets(first: np.ndarray, moves: np.ndarray, ends: np.ndarray, anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction, one generation of new subsets at a time; subset 0 is ``first``."""
    numbers = {np.packbits(first).tobytes(): 0}
    fresh, rows, accepts = first[None], [], []
    while len(fresh):
        accepting = fresh[:, ends].any(1)
        accepts.append(accepting)
        after = np.einsum("fs,kst->fkt", fresh.astype(np.float32), moves, optimize=True) > 0
        if anywhere:
            after |= first
            after[accepting] = fresh[accepting][:, None]
            # Which match ended the search makes no difference.
            done = np.zeros(len(first), bool)
            done[ends[0]] = True
            after[after[:, :, ends].any(2)] = done
        keys = np.packbits(after, axis=2)
        row, new = np.empty(after.shape[:2], np.int32), []
        for place in np.ndindex(row.shape):
            key = keys[place].tobytes()
            if key not in numbers:
                numbers[key] = len(numbers)
                new.append(after[place])
            row[place] = numbers[key]
        rows.append(row)
        fresh = np.array(new, bool).reshape(-1, len(first))
    return np.concatenate(rows), np.concatenate(accepts)


def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge states that no input tells apart; state 0 is the start."""
    _, groups = np.unique(accepts, return_inverse=True)
    while True:
        _, firsts, finer = np.unique(np.column_stack([groups, groups[table]]), axis=0,
                                     return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if len(firsts) == groups.max() + 1:
            return finer[table[firsts]].astype(np.int32), accepts[firsts], int(finer[0])
        groups = finer
