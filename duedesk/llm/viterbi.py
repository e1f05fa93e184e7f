"""Single-pass subword segmentation using a Viterbi search driven by an Aho-Corasick automaton."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0


class AhoCorasickAutomaton:
    """A trie of vocabulary pieces, rooted at state 0.

    ``fail`` links each state to its longest proper suffix that is also a state, and ``output`` to
    the longest that is a piece. ``piece`` holds the state's text if it is a piece, or else is empty.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                state = self.children[state].setdefault(char, len(self.children))
                if state == len(self.children):
                    self.children.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.fail, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.children[parent].items():
                suffix = self.fail[state] = self.step(self.fail[parent], char)
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.fail[state]
        return self.children[state].get(char, 0)


class Segmenter:
    """Finds the segmentation with the highest total score, breaking ties by the longer last piece.

    BPE scores are merge priorities, so maximising their sum does not reproduce the segmentation used in
    training. With ``bpe_mode``, two pieces may therefore be adjacent only if running BPE on their
    concatenation yields exactly those two. Only one segmentation satisfies this at every boundary, and it
    matches running BPE on the whole word: the first merge across a boundary would also occur between its
    two pieces in isolation. The same search therefore finds the BPE segmentation.
    """

    def __init__(self, scores: Mapping[str, float], bpe_mode: bool = False) -> None:
        self._scores, self._merging = scores, bpe_mode
        self._automaton = AhoCorasickAutomaton(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._merges = lru_cache(1 << 16)(self._merges)
        self._may_follow = lru_cache(1 << 17)(self._may_follow)

    def __call__(self, word: str) -> list[str]:
        """Segment a word into pieces. An out-of-vocabulary character is emitted as its own piece."""
        automaton = self._automaton
        scores = self._scores
        state = 0
        # The best score for each prefix, and the last piece on that path for backtracking.
        prefix_scores, last_pieces = [0.0], [""]
        for end, char in enumerate(word, 1):
            state = automaton.step(state, char)
            best, best_piece = -inf, char
            match_state = state if automaton.piece[state] else automaton.output[state]
            while match_state:
                piece = automaton.piece[match_state]
                start = end - len(piece)
                score = prefix_scores[start] + scores[piece]
                if score > best and (
                    not self._merging or self._may_follow(last_pieces[start], piece)
                ):
                    best, best_piece = score, piece
                    if self._merging:
                        break
                match_state = automaton.output[match_state]
            if (
                best == -inf
                or not self._merging
                and char not in scores
                and prefix_scores[-1] + self._unknown > best
            ):
                best = prefix_scores[-1] + self._unknown
                best_piece = char
            prefix_scores.append(best)
            last_pieces.append(best_piece)

        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _merges(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) for each stage of running BPE on a piece."""
        symbols, stages = list(piece), []
        while True:
            priorities = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-inf)
            stages.append((symbols[0], symbols[-1], max_priority))
            if max_priority == -inf:
                return stages
            i = priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Replay both pieces' merges in order and check that no merge across their boundary takes priority."""
        right_stages = self._merges(piece)
        if right_stages[-1][0] != piece or not prev_piece:
            return right_stages[-1][0] == piece
        left_stages = self._merges(prev_piece)
        left_index = 0
        right_index = 0
        while True:
            (_, tail, left_priority), (head, _, right_priority) = (
                left_stages[left_index],
                right_stages[right_index],
            )
            # On equal priority, the leftmost merge is applied first.
            if left_priority < self._scores.get(tail + head, -inf) >= right_priority:
                return False
            if left_priority == right_priority == -inf:
                return True
            if left_priority >= right_priority:
                left_index += 1
            else:
                right_index += 1
