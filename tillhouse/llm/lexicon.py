"""Fuzzy lexicon lookup using a symmetric deletion index and Levenshtein automata.

A word and a term within edit distance k share a deletion variant: a string obtained by deleting at
most k characters from each. Indexing the terms' variants therefore finds every possible match, with
few false positives. Each candidate's exact distance is then computed by a bit-parallel automaton,
following Myers, "A fast bit-vector algorithm for approximate string matching" (1999).
"""

from collections.abc import Iterable
from itertools import combinations

import numpy as np

# Minimum term lengths at which one and two edits are allowed.
_MIN_LENGTHS_FOR_EDITS = (4, 9)
# Deletion variants use only a word's prefix, padded to this length. Matches still share a variant.
_PREFIX_LENGTH = _MIN_LENGTHS_FOR_EDITS[-1]
_DELETION_POSITIONS = [
    positions
    for edits in (1, 2)
    for positions in combinations(range(_PREFIX_LENGTH), edits)
]
# A prefilter on the leading bits of the indexed hashes rejects most variants in a single lookup.
_TABLE_BITS = 22


def allowed_edits(term: str) -> int:
    """Return the maximum number of substitutions, insertions and deletions allowed for a term."""
    return sum(len(term) >= min_length for min_length in _MIN_LENGTHS_FOR_EDITS)


class FuzzyLexicon:
    """Index for finding terms within their allowed edit distance of a word."""

    def __init__(self, terms: Iterable[str]):
        automata = [_LevenshteinAutomaton(term) for term in set(terms)]
        self._weights = _deletion_hash_weights()
        self._index: dict[int, list[_LevenshteinAutomaton]] = {}
        for automaton, hashes in zip(
            automata, self._remnants([automaton.term for automaton in automata])
        ):
            term_hashes = (
                hashes[_PREFIX_LENGTH:]
                if automaton.allowed > 1
                else hashes[:_PREFIX_LENGTH]
            )
            for variant_hash in set(term_hashes.tolist()):
                self._index.setdefault(variant_hash, []).append(automaton)
        self._table = np.zeros(1 << _TABLE_BITS, bool)
        self._table[np.fromiter(self._index, np.uint32) >> (32 - _TABLE_BITS)] = True

    def near(self, word: str) -> list[tuple[str, int]]:
        """Return the terms that fuzzy-match the word, each with its edit distance."""
        return self.spellings([word]).get(word, [])

    def spellings(self, words: list[str]) -> dict[str, list[tuple[str, int]]]:
        """Return ``near`` results for a batch of words, omitting words with no match."""
        hashes = self._remnants(words).ravel()
        hits = np.flatnonzero(self._table.take(hashes >> (32 - _TABLE_BITS)))
        candidates = {
            (words[row], automaton)
            for row, variant_hash in zip(
                (hits // len(_DELETION_POSITIONS)).tolist(), hashes[hits].tolist()
            )
            for automaton in self._index.get(variant_hash, ())
            if abs(len(automaton.term) - len(words[row])) <= automaton.allowed
        }
        matches: dict[str, list[tuple[str, int]]] = {}
        for word, automaton in candidates:
            if (distance := automaton.edits(word)) <= automaton.allowed:
                matches.setdefault(word, []).append((automaton.term, distance))
        return {word: sorted(terms) for word, terms in matches.items()}

    def _remnants(self, words: list[str]) -> np.ndarray:
        """Hash every deletion variant of each word's prefix."""
        code_points = (
            np.array(words, f"U{_PREFIX_LENGTH}")
            .view(np.uint32)
            .reshape(-1, _PREFIX_LENGTH)
        )
        return np.einsum("wl,lr->wr", code_points, self._weights)


def _deletion_hash_weights() -> np.ndarray:
    """Build hash weights based on each character's position in each variant (0 if deleted)."""
    factors = (
        np.random.default_rng(0).integers(
            2**32, size=(2, _PREFIX_LENGTH), dtype=np.uint32
        )
        | 1
    )
    weights = np.zeros((_PREFIX_LENGTH, len(_DELETION_POSITIONS)), np.uint32)
    for column, deleted in enumerate(_DELETION_POSITIONS):
        retained = [
            position for position in range(_PREFIX_LENGTH) if position not in deleted
        ]
        weights[retained, column] = factors[len(deleted) - 1, : len(retained)]
    return weights


class _LevenshteinAutomaton:
    """Bit-parallel automaton tracking edit distance deltas between consecutive term prefixes."""

    def __init__(self, term: str):
        self.term = term
        self.allowed = allowed_edits(term)
        self._places: dict[str, int] = {}
        for position, char in enumerate(term):
            self._places[char] = self._places.get(char, 0) | 1 << position

    def edits(self, word: str) -> int:
        mask = (1 << len(self.term)) - 1
        vert_pos, vert_neg = mask, 0
        for char in word:
            diag_zero = self._places.get(char, 0) | vert_neg
            diag_zero |= ((diag_zero & vert_pos) + vert_pos) ^ vert_pos
            horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
            vert_neg = horiz_pos & diag_zero & mask
        return len(word) + vert_pos.bit_count() - vert_neg.bit_count()
