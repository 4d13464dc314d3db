"""Byte-pair encoding as a finite-state transducer from bytes to token ids.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). A candidate
token boundary can therefore be validated against the previous token alone. Each state of the
deterministic transducer is the set of candidate tokenizations that are still viable, each with its
pending tokens. A token is emitted once all candidates agree on it, so the lookahead is bounded by
the vocabulary regardless of the input.
"""

import math
from collections.abc import Mapping
from itertools import pairwise
from typing import Any

# A candidate tokenization: completed tokens not yet emitted, and the prefix of the next token read so far.
type Guess = tuple[tuple[int, ...], bytes]

# One entry per step of merging a token's bytes: (rank of the next merge, first part, last part).
type History = list[tuple[float, bytes, bytes]]

# Maps each byte seen in this state to (next state, ids to emit). Two reserved keys hold candidates and final output.
type State = dict[int, Any]
_GUESSES, _FINAL_OUTPUT = 256, 257

_INITIAL_STATE: tuple[Guess, ...] = (((), b""),)


class MergeTransducer:
    """Single-pass BPE encoder that builds its states and transitions lazily.

    The state cache is cleared when it reaches ``max_states``, which bounds memory without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 200_000):
        self._ranks, self._max_states = ranks, max_states
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._histories: dict[int, History] = {}
        self._states: dict[tuple[Guess, ...], State] = {}
        self._state(_INITIAL_STATE)

    def encode(self, piece: bytes) -> list[int]:
        """Return BPE ids, merging the lowest-ranked, leftmost pair first. A piece in the vocabulary maps to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, state = [], self._states[_INITIAL_STATE]
        for byte in piece:
            state, emitted = state.get(byte) or self._add_arc(state, byte)
            ids += emitted
        ids += state[_FINAL_OUTPUT]
        return ids

    def longest_delay(self) -> int:
        """Return the maximum number of bytes consumed but not yet emitted in any cached state."""
        return max(
            sum(len(self._tokens[token]) for token in candidates[-1][0])
            for candidates in self._states
        )

    def _state(self, candidates: tuple[Guess, ...]) -> State:
        return self._states.setdefault(
            candidates, {_GUESSES: candidates, _FINAL_OUTPUT: candidates[-1][0]}
        )

    def _add_arc(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        candidates, emitted = self._advance(state[_GUESSES], bytes([byte]))
        if len(self._states) >= self._max_states:
            self._states = {}
            self._state(_INITIAL_STATE)
        state[byte] = self._state(candidates), emitted
        return state[byte]

    def _advance(
        self, candidates: tuple[Guess, ...], byte: bytes
    ) -> tuple[tuple[Guess, ...], tuple[int, ...]]:
        """Consume a byte and return the next candidates and their common prefix of ids to emit.

        The last candidate is the only one with a token ending at this byte.
        """
        next_candidates, completed = [], None
        for pending, prefix in candidates:
            prefix += byte
            if prefix in self._prefixes:
                next_candidates.append((pending, prefix))
            if (
                completed is None
                and (token := self._ranks.get(prefix)) is not None
                and self._may_follow(pending, token)
            ):
                completed = (*pending, token)
        common_len = len(completed)
        for pending, _ in next_candidates:
            while pending[:common_len] != completed[:common_len]:
                common_len -= 1
        next_candidates.append((completed, b""))
        return (
            tuple(
                [(pending[common_len:], prefix) for pending, prefix in next_candidates]
            ),
            completed[:common_len],
        )

    def _may_follow(self, pending: tuple[int, ...], token: int) -> bool:
        """Replay two adjacent tokens' merges in rank order and check that no merge across the boundary comes first."""
        right = self._history(token)
        if not right or not pending:
            return bool(right)
        left, i, j = self._history(pending[-1]), 0, 0
        while True:
            (left_rank, _, last_part), (right_rank, first_part, _) = left[i], right[j]
            boundary_rank = self._ranks.get(last_part + first_part, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                j += 1
            elif left_rank < math.inf:
                i += 1
            else:
                return True

    def _history(self, token: int) -> History:
        """Return the merge steps that build ``token`` from its bytes, or an empty list if it is unreachable."""
        if token not in self._histories:
            parts = [bytes([byte]) for byte in self._tokens[token]]
            history = []
            while True:
                merges = [
                    (self._ranks.get(a + b, math.inf), index)
                    for index, (a, b) in enumerate(pairwise(parts))
                ]
                rank, index = min(merges, default=(math.inf, 0))
                history.append((rank, parts[0], parts[-1]))
                if rank == math.inf:
                    break
                parts[index : index + 2] = [self._tokens[rank]]
            self._histories[token] = history if len(parts) == 1 else []
        return self._histories[token]
