"""Viterbi segmentation of a batch of words in a single trie traversal.

Sorted words are the leaves of a trie in depth-first order. A stack holds the forward scores along the path to the
current leaf, so moving to the next word pops back to the common prefix and scores only the remaining characters.

A unigram model scores each transition by the log probability of its piece. A BPE model has merge ranks instead, and
summing those would not reproduce the segmentation used in training. However, a sequence of pieces is the BPE encoding
of its text if and only if each adjacent pair is the encoding of its own concatenation. BPE transitions therefore
score 0 where that holds and negative infinity elsewhere, so the only remaining path is the model's own encoding.
"""

from collections.abc import Iterable
from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from sys import intern

from assayhouse.llm.pieces.model import PieceModel

_UNKNOWN_PENALTY = 10.0
_IMPOSSIBLE_SCORE = -inf
_CACHE_SIZE = 1 << 16


class SharedPrefixViterbi:
    """Segments normalized words into the pieces of a given model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._beginnings = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        # Many inputs map to the same state, and many states to the same piece. Interning them keeps the caches small.
        self._shared_state = cache(self._with_steps)
        self._advance = lru_cache(_CACHE_SIZE)(self._next_state)
        self._history = cache(self._merge_history)
        self._step_score = (
            lru_cache(_CACHE_SIZE)(self._merge_score)
            if model.is_bpe
            else self._log_probability
        )

    def segment(self, sorted_words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the flattened piece ids of all words and the per-word offsets into them."""
        advance = self._advance
        step_score = self._step_score
        piece_ids = self._model.ids
        symbols = self._model.symbols
        encode_fallback = self._model.spell
        ids, offsets, prev_word = [], [0], ""
        # For each prefix of the current word: the forward score, the last piece of the best path, and the state.
        path = [(0.0, "", "")]
        for word in sorted_words:
            if word in symbols:
                ids.append(symbols[word])
                offsets.append(len(ids))
                continue
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]

            state = path[-1][2]
            for next_char in word[prefix_length:]:
                state, pieces = advance(state + next_char)
                best_score, best_piece = -inf, next_char
                for piece in pieces:
                    forward_score, prev_piece, _ = path[-len(piece)]
                    score = forward_score + step_score(prev_piece, piece)
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == 0:
                            break
                path.append((best_score, best_piece, state))

            end, reversed_ids = len(word), []
            while end:
                piece = path[end][1]
                end -= len(piece)
                if piece in piece_ids:
                    reversed_ids.append(piece_ids[piece])
                else:
                    reversed_ids += reversed(encode_fallback(piece))
            ids += reversed(reversed_ids)
            offsets.append(len(ids))
            prev_word = word
        return ids, offsets

    def _next_state(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest suffix that is a piece prefix, and the candidate pieces ending there, longest first."""
        for start in range(len(text)):
            if text[start:] in self._beginnings:
                return self._shared_state(text[start:])
        return "", (text[-1],)

    def _with_steps(self, state: str) -> tuple[str, tuple[str, ...]]:
        suffixes = (state[start:] for start in range(len(state)))
        return state, tuple(
            intern(suffix)
            for suffix in suffixes
            if suffix in self._model.ids or len(suffix) == 1
        )

    def _log_probability(self, prev_piece: str, piece: str) -> float:
        return self._model.scores.get(piece, self._unknown_score)

    def _merge_score(self, prev_piece: str, piece: str) -> float:
        """Replay both pieces' merges in priority order, rejecting the pair if a cross-boundary merge applies first."""
        left = self._history(prev_piece)
        right = self._history(piece)
        if not (left and right):
            return _IMPOSSIBLE_SCORE
        left_step = right_step = 0
        while prev_piece:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_score = self._model.scores.get(
                last_symbol + first_symbol, _IMPOSSIBLE_SCORE
            )
            # Ties are broken in favor of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return _IMPOSSIBLE_SCORE
            if left_score < right_score:
                right_step += 1
            elif left_score > _IMPOSSIBLE_SCORE:
                left_step += 1
            else:
                break
        return 0.0

    def _merge_history(self, piece: str) -> tuple[tuple[float, str, str], ...]:
        """Return (next merge score, first symbol, last symbol) for each step of running BPE on the piece alone.

        The result is empty if the merges do not produce the piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._model.scores.get(left + right, _IMPOSSIBLE_SCORE)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == _IMPOSSIBLE_SCORE:
                return ()
            steps.append((best_score, symbols[0], symbols[-1]))
            index = scores.index(best_score)
            symbols[index : index + 2] = [intern(symbols[index] + symbols[index + 1])]
        return (*steps, (_IMPOSSIBLE_SCORE, piece, piece))
