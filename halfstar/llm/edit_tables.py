"""Compute minimum-cost edits that repair a conversation's role order, using Four Russians lookup tables.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
The *state* is the last role emitted, and a *cost vector* holds the cost of the remaining conversation for each
state. After subtracting the minimum there are only a few dozen distinct vectors, so the transition of every block
of ``block`` rows is precomputed for every vector (Arlazarov, Dinic, Kronrod and Faradzev, 1970; Masek and
Paterson, 1980).

A conversation is then processed back to front with one lookup per block. For the traceback, each block is expanded
backward from the vector at its end. This gives the exact remaining cost at every row, so breaking ties between
moves lexicographically yields the lexicographically smallest minimum-cost edit script.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Indexed by state: the next expected role, and the number of turns still needed to end a valid conversation.
EXPECTED_ROLE = np.array([USER, USER, ASSISTANT, USER])
MISSING_TURNS = np.array([0, 2, 1, 0])

# A row is encoded by role as SYSTEM, USER, ASSISTANT or OTHER, plus TRUNCATED if it is truncated. DOOMED marks a
# forced deletion. Its cost is the same in every state, so the tables omit that cost and it also pads the last block.
DOOMED, OTHER, TRUNCATED = 0, 4, 4
NUM_SYMBOLS = 1 + OTHER + TRUNCATED
MAX_TABLE_ENTRIES = 1 << 22


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation, plus the penalty for not deleting a ``truncated`` row. Keeping a row is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("No cost is negative, and inserting is not free")


class EditScript(NamedTuple):
    """Ordered edits for all segments, and the total cost per segment.

    Each edit has a segment index, an ASCII opcode, a row index within the segment (-1 for insertions) and the
    resulting state.
    """

    segments: np.ndarray
    letters: np.ndarray
    rows: np.ndarray
    states: np.ndarray
    costs: np.ndarray


class _Move(NamedTuple):
    """Zero or more insertions followed by one row edit. Ordered by total remaining cost, then lexicographically."""

    cost: int
    letters: str
    state: int


class EditTables:
    """Row-level and block-level transition tables, indexed by the ID of the cost vector after the row or block.

    Vector 0 represents the end of a conversation. A block's code uses its first row as the most significant digit.
    """

    def __init__(self, costs: EditCosts = EditCosts(), block: int = 4):
        self.costs, self.block = costs, block
        vectors, moves, prev_vector_ids = _enumerate_cost_vectors(costs)
        if not 0 < block or len(vectors) * NUM_SYMBOLS**block > MAX_TABLE_ENTRIES:
            raise ValueError(
                f"Blocks of {block} rows do not fit a table with these {len(vectors)} cost vectors"
            )
        shape = len(vectors), NUM_SYMBOLS, len(STATES)
        self.vectors = np.array(vectors)
        self.row_vector = np.array(prev_vector_ids, np.int32).reshape(shape[:2])
        self.row_state = np.array([move.state for move in moves], np.int8).reshape(
            shape
        )
        self.row_letter = np.array(
            [ord(move.letters[-1]) for move in moves], np.uint8
        ).reshape(shape)
        self.row_inserts = np.array(
            [len(move.letters) - 1 for move in moves], np.int8
        ).reshape(shape)
        row_cost = (
            np.array([move.cost for move in moves], np.int32).reshape(shape).min(axis=2)
        )

        vector_ids, codes = np.indices((len(vectors), NUM_SYMBOLS**block), np.int32)
        self.block_cost = np.zeros_like(vector_ids)
        self.block_state = np.broadcast_to(
            np.array(STATES, np.int8), (*vector_ids.shape, len(STATES))
        )
        for _ in range(block):
            codes, symbol = np.divmod(codes, NUM_SYMBOLS)
            self.block_cost += row_cost[vector_ids, symbol]
            self.block_state = np.take_along_axis(
                self.block_state, self.row_state[vector_ids, symbol], axis=2
            )
            vector_ids = self.row_vector[vector_ids, symbol]
        self.block_vector = vector_ids

    def summary(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each possible end vector of a segment, return its start vector and the end state per start state."""
        vector_ids = np.arange(len(self.vectors))
        end_states = np.tile(np.array(STATES, np.int8), (len(vector_ids), 1))
        for code in self._codes(self._in_blocks(symbols, np.array([len(symbols)]))[0])[
            ::-1
        ]:
            end_states = np.take_along_axis(
                end_states, self.block_state[vector_ids, code], axis=1
            )
            vector_ids = self.block_vector[vector_ids, code]
        return vector_ids, end_states

    def solve(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        start_states: np.ndarray,
        end_vectors: np.ndarray,
        is_final: np.ndarray,
    ) -> EditScript:
        """Compute the edit script for segments of ``sizes`` rows, given their ``start_states`` and ``end_vectors``.

        Segments flagged ``is_final`` end a conversation, so any missing trailing turns are appended to them.
        """
        blocks, offsets, row_indices = self._in_blocks(symbols, sizes)
        codes = self._codes(blocks)
        counts = np.diff(offsets)
        longest_first = np.argsort(-counts, kind="stable")
        active = [
            longest_first[:end]
            for end in np.searchsorted(-counts[longest_first], -np.arange(counts.max()))
        ]

        vector_ids = end_vectors.astype(np.int32)
        costs = np.zeros(len(sizes), np.int64)
        vector_after = np.empty_like(blocks, int)
        for step, segments in enumerate(active):
            block_idx = offsets[segments + 1] - 1 - step
            vector_after[block_idx, -1] = vector_ids[segments]
            costs[segments] += self.block_cost[
                vector_after[block_idx, -1], codes[block_idx]
            ]
            vector_ids[segments] = self.block_vector[
                vector_after[block_idx, -1], codes[block_idx]
            ]
        states = start_states.astype(np.int8)
        state_before = np.empty_like(blocks)
        for step, segments in enumerate(active):
            block_idx = offsets[segments] + step
            state_before[block_idx, 0] = states[segments]
            states[segments] = self.block_state[
                vector_after[block_idx, -1],
                codes[block_idx],
                state_before[block_idx, 0],
            ]
        self._expand(blocks, vector_after, state_before)

        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        costs += (
            self.vectors[vector_ids, start_states]
            - self.vectors[end_vectors, states] * ~is_final
        )
        costs += self.costs.delete * np.bincount(
            segment_ids[symbols == DOOMED], minlength=len(sizes)
        )
        move_keys = (
            vector_after.ravel()[row_indices],
            symbols,
            state_before.ravel()[row_indices],
        )
        return EditScript(
            *self._edits(move_keys, sizes, states, MISSING_TURNS[states] * is_final),
            costs,
        )

    def _expand(
        self, blocks: np.ndarray, vector_after: np.ndarray, state_before: np.ndarray
    ) -> None:
        """Fill ``vector_after`` and then ``state_before`` in place for every row, from the block boundary values."""
        for row in range(self.block - 1, 0, -1):
            vector_after[:, row - 1] = self.row_vector[
                vector_after[:, row], blocks[:, row]
            ]
        for row in range(self.block - 1):
            state_before[:, row + 1] = self.row_state[
                vector_after[:, row], blocks[:, row], state_before[:, row]
            ]

    def _edits(
        self,
        move_keys: tuple,
        sizes: np.ndarray,
        end_states: np.ndarray,
        missing_turns: np.ndarray,
    ) -> tuple:
        """Expand each row's move into individual edits, and append ``missing_turns`` insertions to each segment."""
        ends = sizes.cumsum()
        num_inserts = np.insert(self.row_inserts[move_keys], ends, missing_turns)
        lengths = num_inserts + np.insert(np.ones(len(move_keys[0]), int), ends, 0)

        def repeat_per_edit(
            row_values: np.ndarray, end_values: np.ndarray | int
        ) -> np.ndarray:
            return np.repeat(np.insert(row_values, ends, end_values), lengths)

        steps = expand_ranges(0, lengths)
        expected = EXPECTED_ROLE[repeat_per_edit(move_keys[2], end_states)]
        is_insert = steps < np.repeat(num_inserts, lengths)
        return (
            np.repeat(np.repeat(np.arange(len(sizes)), sizes + 1), lengths),
            np.where(
                is_insert,
                np.uint8(ord("I")),
                repeat_per_edit(self.row_letter[move_keys], 0),
            ),
            np.where(is_insert, -1, repeat_per_edit(expand_ranges(0, sizes), 0)),
            np.where(
                is_insert,
                np.where(steps, EXPECTED_ROLE[expected], expected),
                repeat_per_edit(self.row_state[move_keys], 0),
            ),
        )

    def _in_blocks(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbols as padded blocks, each segment's block offset, and each symbol's flat index."""
        offsets = lengths_to_offsets(-(-sizes // self.block))
        row_indices = expand_ranges(offsets[:-1] * self.block, sizes)
        blocks = np.full((offsets[-1], self.block), DOOMED, np.int8)
        blocks.ravel()[row_indices] = symbols
        return blocks, offsets, row_indices

    def _codes(self, blocks: np.ndarray) -> np.ndarray:
        return blocks @ NUM_SYMBOLS ** np.arange(self.block)[::-1]


def _enumerate_cost_vectors(
    costs: EditCosts,
) -> tuple[list[tuple], list[_Move], list[int]]:
    """Return all cost vectors and, per (vector, symbol), each state's best move and the preceding vector's ID."""
    vectors = [tuple((MISSING_TURNS * costs.insert).tolist())]
    moves = []
    prev_vector_ids = []
    vector_to_id = {vectors[0]: 0}
    for vector in vectors:
        for symbol in range(NUM_SYMBOLS):
            best_moves = [
                min(_candidate_moves(costs, vector, symbol, state)) for state in STATES
            ]
            prev_vector = tuple(move.cost - min(best_moves).cost for move in best_moves)
            if vector_to_id.setdefault(prev_vector, len(vectors)) == len(vectors):
                vectors.append(prev_vector)
            moves += best_moves
            prev_vector_ids.append(vector_to_id[prev_vector])
    return vectors, moves, prev_vector_ids


def _candidate_moves(
    costs: EditCosts, remaining_costs: tuple, symbol: int, state: int
) -> Iterator[_Move]:
    """Yield a row's moves with up to two insertions. A third would only reach the same state as the first."""
    role, penalty = (
        (symbol - TRUNCATED, costs.truncated) if symbol > OTHER else (symbol, 0)
    )
    for num_inserts in range(3):
        expected = int(EXPECTED_ROLE[state])
        edits = [(0 if symbol == DOOMED else costs.delete, "D", state)]
        if role == expected or (state, role) == (START, SYSTEM):
            edits.append((penalty, "K", role))
        if role not in (expected, DOOMED):
            edits.append((penalty + costs.rerole, "R", expected))
        for cost, opcode, next_state in edits:
            yield _Move(
                num_inserts * costs.insert + cost + remaining_costs[next_state],
                "I" * num_inserts + opcode,
                next_state,
            )
        state = expected
