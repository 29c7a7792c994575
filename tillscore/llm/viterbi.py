"""Find the highest-scoring segmentation of a text into pieces in a single pass."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping

import ahocorasick

_UNKNOWN_PENALTY = 10.0

# The last piece on the best path to a boundary, as (length, score, piece id). The id is None for
# an out-of-vocabulary character.
Step = tuple[int, float, int | None]


class StreamingViterbi:
    """Streaming Viterbi decoder that discards state once a prefix of the best path is final.

    A new piece can only start at one of the last `window` boundaries, where `window` is the length
    of the longest piece, so only those scores are stored. Once the best paths to all of them share
    a boundary, later text cannot change the path before it, and that prefix is committed.

    `may_follow` optionally restricts transitions, keyed by (previous piece id, next piece id). It
    must allow only one path to each boundary, because the first allowed transition is taken.
    """

    def __init__(
        self,
        pieces: Mapping[int, str],
        scores: Mapping[int, float],
        may_follow: Mapping[tuple[int | None, int], bool] | None = None,
    ):
        self.window = max(map(len, pieces.values()))
        self._may_follow = may_follow
        self._unknown: Step = (1, min(scores.values()) - _UNKNOWN_PENALTY, None)
        self._pieces = ahocorasick.Automaton()
        for piece_id, piece in pieces.items():
            self._pieces.add_word(piece, (len(piece), scores[piece_id], piece_id))
        self._pieces.make_automaton()

    def best_path(self, text: str) -> Iterator[list[Step]]:
        """Yield the steps of the best path, one list per commit. Ties favour the longer last piece."""
        unknown_step = self._unknown
        may_follow = self._may_follow
        # The (score, last piece id) of the best path to each boundary in the window.
        best = deque([(0.0, None)], maxlen=self.window + 1)
        pending: list[Step] = []
        score = 0.0
        position = 0
        resolved_end = None
        commit_threshold = 2 * self.window
        for end_index, step in self._pieces.iter(text):
            if end_index == resolved_end:
                continue
            while position <= end_index:
                if len(pending) >= commit_threshold:
                    commit_boundary = self._meeting_point(pending)
                    yield _backtrack(pending, commit_boundary)
                    del pending[:commit_boundary]
                    # Back off while the paths have not converged, to keep the search linear-time.
                    commit_threshold = 2 * max(self.window, len(pending))
                score += unknown_step[1]
                best.append((score, None))
                pending.append(unknown_step)
                position += 1
            length, piece_score, piece_id = step
            prefix_score, previous_id = best[-1 - length]
            if may_follow is None:
                if prefix_score + piece_score <= score:
                    continue
            elif may_follow[previous_id, piece_id]:
                resolved_end = end_index
            else:
                continue
            score = prefix_score + piece_score
            best[-1], pending[-1] = (score, piece_id), step
        pending += [unknown_step] * (len(text) - position)
        yield _backtrack(pending, len(pending))

    def _meeting_point(self, pending: list[Step]) -> int:
        frontier = set(range(len(pending) - self.window + 1, len(pending) + 1))
        while len(frontier) > 1:
            rightmost = max(frontier)
            frontier.remove(rightmost)
            frontier.add(rightmost - pending[rightmost - 1][0])
        return frontier.pop()


def _backtrack(pending: list[Step], boundary: int) -> list[Step]:
    path = []
    while boundary:
        path.append(step := pending[boundary - 1])
        boundary -= step[0]
    return path[::-1]
