"""SentencePiece segmentation as a best-path search in the max-plus semiring.

A path splits a normalised text into pieces, and its score is the sum of the piece scores. A transition between two
pieces is valid only if the model, given just those two, would also split there. For a unigram model this never excludes
a best path. For a BPE model exactly one path remains, because the first merge across any of its boundaries would also
occur between the two pieces in isolation. In both cases the best path is the model's own encoding.

A path's state at a boundary is the (start, stop) span of its last piece that starts before the boundary. A chunk's
transfer matrix holds the best score from each entry state to each exit state.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
from sentencepiece import SentencePieceProcessor

# In protocol buffers, later fields override earlier ones. These disable the model's character map, dummy prefix and
# extra whitespace removal, for encoding slices of text that is already normalised.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Lattice:
    """A model's segmentation lattice. A chunk is ``text[begin:end]`` plus ``max_piece_length`` characters per side."""

    def __init__(self, model: bytes, max_piece_length: int):
        self._model = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        self._longest = max_piece_length
        self._score = lru_cache(2**16)(self._score)
        self._may_follow = lru_cache(2**16)(self._may_follow)
        # A long run of one character is the most expensive text to scan, but its identical chunks cache well.
        self.transfer = lru_cache(16)(self.transfer)

    def states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return the piece spans covering the character before ``boundary``, or one empty span at the text's start."""
        return (
            list(self._pieces_over(text, boundary, boundary)) if boundary else [(0, 0)]
        )

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """Compute a chunk's transfer matrix up to an additive constant, which does not affect the best path.

        All paths converge at any position that no piece spans. The text between the first and last such positions adds
        the same score to every entry, so it is skipped.
        """
        first = self._meeting_place(text, range(begin + 1, end + 1))
        if first is None:
            return self._scan(text, begin, end)
        last = self._meeting_place(text, range(end, begin, -1))
        return self._scan(text, begin, first).max(axis=1, keepdims=True) + self._scan(
            text[last:], 0, end - last
        )

    def backtrace(
        self, text: str, begin: int, end: int, entry_state: int, exit_state: int
    ) -> np.ndarray:
        """Return the piece ids on the best path between two state indices, re-encoding to avoid backpointers."""
        start = self.states(text, begin)[entry_state][1]
        stop = self.states(text, end)[exit_state][1]
        return self._model.encode_as_numpy(text[start:stop])

    def _scan(self, text: str, begin: int, end: int) -> np.ndarray:
        """Run the Viterbi recursion from all states at ``begin`` at once."""
        entry_states = self.states(text, begin)
        unreached = np.full(len(entry_states), -np.inf)
        best_scores = defaultdict(dict)
        for index, (start, stop) in enumerate(entry_states):
            best_scores[stop][start] = np.where(
                np.arange(len(entry_states)) == index, 0.0, unreached
            )
        for pos in range(begin, end):
            predecessors = [
                (text[start:pos], scores)
                for start, scores in best_scores.pop(pos, {}).items()
            ]
            for stop in (
                range(pos + 1, min(pos + self._longest, len(text)) + 1)
                if predecessors
                else ()
            ):
                piece = text[pos:stop]
                if (score := self._score(piece)) is not None:
                    path_scores = [
                        scores
                        for prev_piece, scores in predecessors
                        if self._may_follow(prev_piece, piece)
                    ]
                    if path_scores:
                        best_scores[stop][pos] = reduce(np.maximum, path_scores) + score
        return np.column_stack(
            [
                best_scores[stop].get(start, unreached)
                for start, stop in self.states(text, end)
            ]
        )

    def _meeting_place(self, text: str, positions: range) -> int | None:
        return next(
            (
                pos
                for pos in positions
                if not any(self._pieces_over(text, pos, pos + 1))
            ),
            None,
        )

    def _pieces_over(
        self, text: str, start_before: int, min_stop: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the spans of pieces that start before ``start_before`` and stop at or after ``min_stop``."""
        for start in range(start_before - 1, max(min_stop - self._longest, 0) - 1, -1):
            for stop in range(min_stop, min(start + self._longest, len(text)) + 1):
                if self._score(text[start:stop]) is not None:
                    yield start, stop

    def _score(self, piece: str) -> float | None:
        """Return the piece's score, or None if the model never emits it as a single piece.

        An unknown character scores 0, since no other piece competes with it.
        """
        piece_id = self._model.piece_to_id(piece)
        if not self._model.is_unknown(piece_id) and self._model.encode(piece) == [
            piece_id
        ]:
            return self._model.get_score(piece_id)
        return 0.0 if len(piece) == 1 else None

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        separate_ids = self._model.encode(prev_piece) + self._model.encode(piece)
        return (
            self._model.unk_id() in separate_ids
            or self._model.encode(prev_piece + piece) == separate_ids
        )


def multiply_transfer_matrices(matrices: list[np.ndarray]) -> np.ndarray:
    """Return the max-plus product of the transfer matrices of consecutive chunks."""
    return reduce(lambda left, right: (left[:, :, None] + right).max(axis=1), matrices)


def find_best_states(
    matrices: list[np.ndarray], entry_state: int, exit_state: int | None
) -> list[int]:
    """Return the best path's state at every chunk boundary. If ``exit_state`` is None, it may end in any state."""
    scores = matrices[0][entry_state]
    backpointers = []
    for matrix in matrices[1:]:
        path_scores = scores[:, None] + matrix
        scores = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0))
    states = [int(scores.argmax()) if exit_state is None else exit_state]
    if scores[states[0]] == -np.inf:
        raise ValueError("The model's pieces allow no path through a text")
    for prev_states in reversed(backpointers):
        states.append(int(prev_states[states[-1]]))
    return [entry_state, *reversed(states)]
