"""An n-gram trie shard, based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets".

Level k stores the sorted k-grams in four sections. ``pointers`` holds the start offset of each (k-1)-gram's
successors. ``successors`` holds the last word ids, each offset by the final value of the previous range so that the
whole level is increasing. Both are Elias-Fano encoded. The other two sections use one byte per n-gram each: its
discounted probability, and its backoff weight when used as a context.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from assayhouse.llm.common.arrays import sizes_to_offsets, changes
from assayhouse.llm.language_model import elias_fano
from assayhouse.llm.language_model.elias_fano import EliasFano
from assayhouse.llm.language_model.vocabulary import NO_WORD

# Discounts for counts of 1, 2 and 3+, similar to modified Kneser-Ney smoothing.
DISCOUNTS = np.array([0.85, 1.3, 1.6])

# A code's square is proportional to the negative log probability, so large probabilities get the highest precision.
CERTAIN, IMPOSSIBLE = 0, 255
_QUANTISATION_STEP = 4 / 254
PROBABILITIES = np.append(10 ** -((_QUANTISATION_STEP * np.arange(IMPOSSIBLE)) ** 2), 0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to one-byte codes that index ``PROBABILITIES``."""
    return np.rint(
        np.sqrt(-np.log10(probabilities.clip(1e-16, 1))) / _QUANTISATION_STEP
    ).astype(np.uint8)


def build_shard(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    get_word_counts: Callable[[np.ndarray], np.ndarray],
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Encode distinct, sorted n-grams, given as one column of word ids per position.

    Return the encoded shard, its distinct first words, and the total discount on each one's successors in this shard.
    """
    is_new = changes(ngrams[0])
    first_words = ngrams[0][is_new]
    context_counts = get_word_counts(first_words)
    sections = [*_encode_level(np.array([0, len(first_words)]), first_words), b""]
    discount_totals = []
    nodes = np.cumsum(is_new) - 1
    for column in ngrams[1:]:
        is_new = changes(nodes, column) & (column != NO_WORD)
        node_starts = np.flatnonzero(is_new)
        parents = nodes[node_starts]
        nodes = np.where(column != NO_WORD, np.cumsum(is_new) - 1, -1)
        node_counts = np.bincount(nodes + 1, counts, len(node_starts) + 1)[1:]
        discounts = DISCOUNTS[
            np.minimum(node_counts, len(DISCOUNTS)).astype(np.int64) - 1
        ]
        discount_totals.append(np.bincount(parents, discounts, len(context_counts)))

        sections.append(quantise(discount_totals[-1] / context_counts).tobytes())
        sections += _encode_level(
            sizes_to_offsets(np.bincount(parents, minlength=len(context_counts))),
            column[node_starts],
        )
        sections.append(
            quantise((node_counts - discounts) / context_counts[parents]).tobytes()
        )
        context_counts = node_counts
    sections.append(b"")
    header = np.array([len(sections), *map(len, sections)], "<i8").tobytes()
    return b"".join([header, *sections]), first_words, discount_totals[0]


@dataclass(frozen=True)
class _TrieLevel:
    pointers: EliasFano
    successors: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each word among its context's successors, or -1 if it is not found."""
        is_new = changes(contexts)
        run_contexts = contexts[is_new]
        run_ids = np.cumsum(is_new) - 1
        begin = self.pointers[run_contexts]
        end = self.pointers[run_contexts + 1]
        base_values = self.successors[begin]
        positions = self.successors.find(
            base_values[run_ids] + words + 1, begin[run_ids] + 1, end[run_ids] + 1
        )
        return np.maximum(positions - 1, -1)


class Shard:
    """A view over a buffer produced by ``build_shard``."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        num_sections = int(np.frombuffer(buffer, "<i8", 1)[0])
        sections = np.split(
            data[8 * (num_sections + 1) :],
            np.cumsum(np.frombuffer(buffer, "<i8", num_sections - 1, 8)),
        )
        self._levels = [
            _TrieLevel(
                EliasFano(sections[i]),
                EliasFano(sections[i + 1]),
                sections[i + 2],
                sections[i + 3],
            )
            for i in range(0, num_sections, 4)
        ]

    def look_up(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the context backoff code and probability code for each n-gram's prefixes of length 2, 3 and so on.

        Adjacent n-grams with a common prefix share its traversal, so sorted input is fastest.
        """
        num_ngrams, codes = len(ngrams[0]), []
        active = np.arange(num_ngrams)
        nodes = np.zeros(num_ngrams, np.int64)
        for depth, (level, column) in enumerate(zip(self._levels, ngrams), start=1):
            words = column[active]
            is_new = changes(nodes, words)
            nodes = level.find(nodes[is_new], words[is_new])[np.cumsum(is_new) - 1]
            hits = np.flatnonzero(nodes >= 0)
            active, nodes = active[hits], nodes[hits]
            if depth > 1:
                codes.append(np.full(num_ngrams, IMPOSSIBLE, np.uint8))
                codes[-1][active] = level.probabilities[nodes]
            if depth < len(self._levels):
                codes.append(np.full(num_ngrams, CERTAIN, np.uint8))
                codes[-1][active] = level.backoffs[nodes]
        return codes


def _encode_level(pointers: np.ndarray, words: np.ndarray) -> tuple[bytes, bytes]:
    """Encode a level's pointers and successors. The successors get a leading zero so every range has a base value."""
    deltas = np.diff(words, prepend=0)
    range_starts = pointers[pointers < len(words)]
    deltas[range_starts] = words[range_starts] + 1
    return elias_fano.encode(pointers), elias_fano.encode(sizes_to_offsets(deltas))
