"""One deterministic automaton for several search patterns, run over many texts at a time.

The patterns become one nondeterministic automaton that may start a match at
every byte; subset construction and minimisation turn it into transition
arrays. Scanning reads each byte once for all patterns. A buffer is cut where
every match must end, and the stretches advance in step, one array operation
per byte position.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser
from typing import NamedTuple

import numpy as np

# Stretches are at least this long, unless the buffer ends.
STRETCH = 2048


class _States:
    """A nondeterministic automaton: byte moves, empty moves and accepting states."""

    def __init__(self) -> None:
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.empty: list[set[int]] = []

    def new(self) -> int:
        self.moves.append(None)
        self.empty.append(set())
        return len(self.moves) - 1

    def add(self, tree, at: int) -> int:
        """Append the parsed pattern `tree` after state `at`; returns the state behind it."""
        for op, value in tree:
            if op in (ops.LITERAL, ops.IN):
                behind = self.new()
                self.moves[at] = (_bytes(op, value), behind)
                at = behind
            elif op is ops.SUBPATTERN:
                at = self.add(value[-1], at)
            elif op is ops.BRANCH:
                behind = self.new()
                for branch in value[1]:
                    self.empty[at].add(first := self.new())
                    self.empty[self.add(branch, first)].add(behind)
                at = behind
            elif op is ops.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = self.add(body, at)
                if most is ops.MAXREPEAT:
                    self.empty[at].add(first := self.new())
                    self.empty[self.add(body, first)].add(at)
                    self.empty[at].add(behind := self.new())
                    at = behind
                else:
                    behind = self.new()
                    for _ in range(most - least):
                        self.empty[at].add(behind)
                        self.empty[at].add(first := self.new())
                        at = self.add(body, first)
                    self.empty[at].add(behind)
                    at = behind
            else:
                raise ValueError(f"patterns can't hold {op}")
        return at

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()] - found:
                found.add(s)
                todo.append(s)
        return frozenset(found)


def _bytes(op, value) -> frozenset[int]:
    """The bytes a literal or a character class stands for."""
    if op is ops.LITERAL:
        found = {value}
    else:
        found = set()
        for kind, x in value:
            if kind is ops.LITERAL:
                found.add(x)
            elif kind is ops.RANGE:
                found.update(range(x[0], x[1] + 1))
            else:
                raise ValueError(f"classes can't hold {kind}")
    if max(found) > 127:
        raise ValueError("patterns must be ASCII")
    return frozenset(found)


class Automaton(NamedTuple):
    """Transition arrays: state `s` moves on byte `b` to next[s * n_classes + byte_class[b]]; 0 is the start."""

    byte_class: np.ndarray
    n_classes: int
    next: np.ndarray
    first_accepting: int
    ends_all: np.ndarray  # by byte: every state moves to the start


def compile_patterns(patterns: list[str]) -> Automaton:
    """The minimal automaton that accepts wherever a match of any pattern ends.

    Patterns are ASCII regular expressions of literals, classes, groups,
    alternatives and repetitions. `(?i)` isn't known; spell both cases out.
    """
    nfa = _States()
    starts, accepts = [], set()
    for p in patterns:
        starts.append(first := nfa.new())
        accepts.add(nfa.add(_parser.parse(p), first))
    sets = {m[0] for m in nfa.moves if m}
    signatures: dict[tuple, int] = {}
    byte_class = np.array([signatures.setdefault(tuple(b in s for s in sets), len(signatures)) for b in range(256)])
    examples = [int(np.argmax(byte_class == c)) for c in range(len(signatures))]

    reach = [nfa.closure([s]) for s in range(len(nfa.moves))]
    start = nfa.closure(starts)
    numbers, order, rows = {start: 0}, [start], []
    for state in order:
        row = []
        moves = [m for s in state if (m := nfa.moves[s])]
        for byte in examples:
            to = start.union(*[reach[t] for on, t in moves if byte in on])
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row.append(numbers[to])
        rows.append(row)
    table = np.array(rows)
    block = np.array([bool(s & accepts) for s in order]).astype(int)
    while True:  # states stay together while they move to the same blocks
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    # Renumber: the start first, accepting states last.
    n = block.max() + 1
    member = np.array([np.argmax(block == b) for b in range(n)])
    accepting = np.array([bool(order[m] & accepts) for m in member])
    rank = np.lexsort((np.arange(n) != block[0], accepting))
    number = np.empty(n, dtype=np.int32)
    number[rank] = np.arange(n)
    small = number[block[table[member[rank]]]]
    ends = (small == 0).all(axis=0)[byte_class]
    return Automaton(byte_class.astype(np.int32), len(examples), small.astype(np.int32).ravel(), int(n - accepting.sum()), ends)


def matching_texts(automaton: Automaton, texts: list[bytes]) -> np.ndarray:
    """For each text, whether any pattern matches anywhere in it."""
    hits = np.zeros(len(texts), dtype=bool)
    if not texts:
        return hits
    if not automaton.ends_all[10]:
        raise ValueError("no pattern may match a line end")
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    # Cut behind the first match-ending byte after every STRETCH bytes.
    cuts = np.flatnonzero(automaton.ends_all[buffer]) + 1
    wanted = np.arange(STRETCH, len(buffer), STRETCH)
    begins = np.unique(np.concatenate([[0], cuts[np.searchsorted(cuts, wanted)]]))
    begins = begins[begins < len(buffer)]
    lengths = np.diff(np.append(begins, len(buffer)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    classes = automaton.byte_class[buffer]
    state = np.zeros(len(begins), dtype=np.int32)
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    for step, n in enumerate(active):
        at = begins[:n] + step
        state = automaton.next[state[:n] * automaton.n_classes + classes[at]]
        if (found := state >= automaton.first_accepting).any():
            hits[np.searchsorted(ends, at[found], side="right")] = True
    return hits


def either_case(word: str) -> str:
    """A pattern for `word` with its letters in either case."""
    return re.sub(r"[A-Za-z]", lambda m: f"[{m[0].lower()}{m[0].upper()}]", word)
