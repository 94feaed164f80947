"""Compile multiple regular expressions into a single minimal DFA over bytes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts in a buffer.
SEPARATOR = b"\xff"
_TEXT_BYTES = bytes(range(255))
# Caps the transition table, which every task holds in memory, at 32 MiB.
_MAX_STATES = 32_768
_LANE_BYTES = 256
# Below this lane count, NumPy overhead outweighs the speedup, so lanes are replayed sequentially.
_MIN_VECTORIZED_LANES = 32


@dataclass(frozen=True)
class Automaton:
    """A DFA: ``moves[state, byte]`` is the next state; ``accepts[state, pattern]`` marks a match.

    State 0 is the start state.
    """

    moves: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The data is split into lanes that run speculatively in lockstep from the start state. Each
        lane is then replayed from its actual preceding state until the two runs converge.
        """
        transitions = self.moves.ravel()
        lanes = (
            np.pad(data, (0, -len(data) % _LANE_BYTES))
            .reshape(-1, _LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            states[step] = current = transitions.take((current << 8) + column)
        states = states.T.ravel()[: len(data)]

        positions = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        while len(positions) >= _MIN_VECTORIZED_LANES:
            replayed = self.moves[states[positions - 1], data[positions]]
            changed = replayed != states[positions]
            states[positions] = replayed
            positions = positions[changed & (positions + 1 < len(data))] + 1
        for position in positions.tolist():
            state = states.item(position - 1)
            while position < len(data):
                state = self.moves.item(state, data.item(position))
                if state == states.item(position):
                    break
                states[position], position = state, position + 1
        return states


class _NFA:
    """An NFA built with Thompson's construction from the parse trees of Python's regex parser."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.moves: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free_moves: list[list[int]] = [[]]

    def new_state(self, *sources: int) -> int:
        """Add and return a state with an epsilon transition from each of ``sources``."""
        self.moves.append([])
        self.free_moves.append([])
        for source in sources:
            self.free_moves[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def add(self, tree: _parser.SubPattern, state: int, flags: int) -> int:
        """Append a pattern to ``state`` and return its end state."""
        for item in reversed(tree.data) if self.backwards else tree.data:
            operator, operand = item
            if operator in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_pattern = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [item]), flags
                )
                allowed = frozenset(b"".join(byte_pattern.findall(_TEXT_BYTES)))
                source, state = state, self.new_state()
                self.moves[source].append((allowed, state))
            elif operator is _parser.SUBPATTERN:
                _, add_flags, del_flags, subtree = operand
                state = self.add(subtree, state, (flags | add_flags) & ~del_flags)
            elif operator is _parser.BRANCH:
                end_states = [
                    self.add(subtree, self.new_state(state), flags)
                    for subtree in operand[1]
                ]
                state = self.new_state(*end_states)
            elif operator is _parser.MAX_REPEAT:
                state = self._add_repeat(*operand, state, flags)
            else:
                raise ValueError(f"an automaton cannot express {operator}")
        return state

    def _add_repeat(
        self, min_repeats: int, max_repeats: int, tree, state: int, flags: int
    ) -> int:
        for _ in range(min_repeats):
            state = self.add(tree, state, flags)
        end_states = [self.new_state(state)]
        if max_repeats is _parser.MAXREPEAT:
            self.free_moves[self.add(tree, end_states[0], flags)].append(end_states[0])
        else:
            for _ in range(max_repeats - min_repeats):
                end_states.append(self.add(tree, end_states[-1], flags))
        return self.new_state(*end_states)

    def closure(self, state: int) -> frozenset[int]:
        """Return the epsilon closure of ``state``."""
        visited, stack = {state}, [state]
        while stack:
            unvisited = set(self.free_moves[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def _nfa_to_dfa(nfa: _NFA, end_states: list[int]) -> tuple[np.ndarray, ...]:
    """Run subset construction. Return transitions by byte class, accept flags and byte classes."""
    byte_sets = list(
        {allowed for transitions in nfa.moves for allowed, _ in transitions}
    )
    membership = [
        [True, *(byte in allowed for allowed in byte_sets)] for byte in range(256)
    ]
    _, representatives, byte_classes = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    closure = cache(nfa.closure)
    subset_closure = cache(lambda states: frozenset().union(*map(closure, states)))
    subsets = [closure(0)]
    state_ids = {subsets[0]: 0}
    transitions = []
    for subset in subsets:
        outgoing = [transition for state in subset for transition in nfa.moves[state]]
        transitions.append([])
        for byte in representatives.tolist():
            target = subset_closure(
                frozenset(state for allowed, state in outgoing if byte in allowed)
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions[-1].append(state_ids[target])
        if len(subsets) > _MAX_STATES:
            raise ValueError(f"the patterns need more than {_MAX_STATES} states")
    accepts = np.array(
        [[end in subset for end in end_states] for subset in subsets], bool
    )
    return np.array(transitions), accepts, byte_classes


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm, refining blocks until their states are equivalent."""
    blocks = np.zeros(len(transitions), np.int64)
    num_blocks = 0
    while True:
        signatures = np.column_stack([blocks, accepts, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            states = np.sort(representatives)
            return (
                np.searchsorted(states, representatives[blocks])[transitions[states]],
                accepts[states],
            )
        num_blocks = len(representatives)


def compile_patterns(patterns: Sequence[str], find_starts: bool = False) -> Automaton:
    """Compile a DFA that accepts pattern i whenever the input consumed so far fully matches it.

    With ``find_starts``, the DFA consumes text in reverse and accepts wherever a match starts.
    Patterns match UTF-8 bytes. Anchors, lookarounds, backreferences and lazy quantifiers raise
    ``ValueError``.
    """
    nfa = _NFA(backwards=find_starts)
    if find_starts:
        nfa.moves[0].append((frozenset(range(256)), 0))
    try:
        trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    except re.error as error:
        raise ValueError(f"{error.pattern!r} is not a pattern: {error}") from error
    end_states = [nfa.add(tree, nfa.new_state(0), tree.state.flags) for tree in trees]
    transitions, accepts, byte_classes = _nfa_to_dfa(nfa, end_states)
    transitions, accepts = _minimise_dfa(transitions, accepts)
    return Automaton(
        np.ascontiguousarray(transitions[:, byte_classes], np.int32), accepts
    )
