"""An index that finds items in a text within a word edit distance, using CGK embedding and LSH.

The embedding is from Chakraborty, Goldenberg and Koucký (STOC 2016), used for search as in Zhang
and Zhang, "EmbedJoin" (KDD 2017). A random walk starts at a window's first word. Each step emits
the current word, and a random bit derived from the step and that word decides whether to advance.
Walks over similar windows resynchronise after an edit, so a small edit distance becomes a small
Hamming distance. Each hash table has its own random multipliers and samples a few coordinates from
one band of the embedding. A window that matches an item on all of them is verified exactly.

No window is embedded in full. At the first sampled step, each walk is at some word, and its later
steps depend only on that position, whatever the window's start or size. One walk from each word
therefore covers all windows, and a walk is pruned once its samples so far match no item.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.words import chained, concat_ranges

_SAMPLED_COORDINATES = 6
# Items with at least this many words share tables. Shorter items need narrower bands.
_FULL_BAND_WORDS = 16
_RECALL_TRIALS = 1000
_MAX_TABLES = 1000
_CELLS_PER_BATCH = 1 << 19


def advance_walks(
    words: np.ndarray, pos: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Advance the walks from ``pos`` by one step per hash multiplier and return their positions."""
    for multiplier in multipliers:
        pos = pos + ((words.take(pos, mode="clip") * multiplier) >> 63).view(np.int64)
    return pos


class _LshTable:
    """An LSH table that indexes items by coordinates sampled from one random walk."""

    def __init__(self, words, bounds, items, band: range, rng: np.random.Generator):
        strata = np.array_split(band, min(_SAMPLED_COORDINATES, len(band)))
        steps = [rng.choice(stratum) for stratum in strata]
        multipliers = rng.integers(0, 2**64, steps[-1], np.uint64) | 1
        first_segment, *self.legs = np.split(multipliers, steps[:-1])

        pos = first_pos = advance_walks(words, bounds[items], first_segment)
        partial_keys = [words.take(pos, mode="clip")]
        for segment in self.legs:
            pos = advance_walks(words, pos, segment)
            partial_keys.append(chained(partial_keys[-1], words.take(pos, mode="clip")))
        # Skip items whose walk ends before the band does; other tables will index them.
        indexed = np.flatnonzero(pos < bounds[items + 1])
        indexed = indexed[np.argsort(partial_keys[-1][indexed])]
        self.keys = partial_keys[-1][indexed]
        self.items = items[indexed]
        self.leads = (first_pos - bounds[items])[indexed]
        self.sieve_bits = max(
            16, (8 * _SAMPLED_COORDINATES * len(indexed)).bit_length()
        )
        self.sieve = np.zeros(1 << self.sieve_bits, bool)
        for keys in partial_keys:
            self.sieve[self._slots(keys[indexed])] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> (64 - self.sieve_bits)).view(np.int64)

    def collisions(self, words: np.ndarray) -> np.ndarray:
        """Return one row per collision: item, window start and a word position in that window."""
        pos = first_pos = np.flatnonzero(self.sieve.take(self._slots(words)))
        keys = words.take(pos)
        for segment in self.legs:
            pos = advance_walks(words, pos, segment)
            keys = chained(keys, words.take(pos, mode="clip"))
            active = np.flatnonzero(self.sieve.take(self._slots(keys)))
            pos = pos.take(active)
            first_pos = first_pos.take(active)
            keys = keys.take(active)
        low = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - low
        entries = np.repeat(low, counts) + concat_ranges(counts)
        first_pos = np.repeat(first_pos, counts)
        return np.column_stack(
            (self.items[entries], first_pos - self.leads[entries], first_pos)
        )


@dataclass(frozen=True)
class MatchTolerance:
    """The edit distance threshold and target recall for matching passages to items.

    Attributes:
        edit_share: maximum word edit distance, as a fraction of the item's length.
        recall: required recall for passages at the maximum edit distance. Tables are added until
            randomly edited items reach it. Exact copies are always found.
        seed: random seed for the hash multipliers and sampling.
    """

    edit_share: float = 0.2
    recall: float = 0.98
    seed: int = 0


class ItemIndex:
    """An LSH index over items, given as concatenated word hashes and item boundary offsets."""

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, tolerance: MatchTolerance
    ):
        self.words = words
        self.bounds = bounds
        self.lengths = np.diff(bounds)
        self.max_edits = (self.lengths * tolerance.edit_share + 1e-9).astype(np.int64)
        rng = np.random.default_rng(tolerance.seed)
        sizes = _floor_power_of_two(np.minimum(self.lengths, _FULL_BAND_WORDS))
        self.tables = [
            table
            for size in np.unique(sizes[sizes > 0])
            for table in self._tables_for(
                np.flatnonzero(sizes == size), size, tolerance, rng
            )
        ]

    def search(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the closest match per text and item as rows of (text, item, edits, end offset)."""
        empty = np.empty((0, 3), np.int64)
        candidates = np.concatenate(
            [empty, *(table.collisions(words) for table in self.tables)]
        )
        candidates[:, 2] = np.searchsorted(bounds, candidates[:, 2], "right") - 1
        items, starts, texts = np.unique(candidates, axis=0).T
        max_edits = self.max_edits[items]
        low = np.maximum(starts - max_edits, bounds[texts])
        high = np.minimum(starts + self.lengths[items] + max_edits, bounds[texts + 1])

        edits = np.empty_like(items)
        ends = np.empty_like(items)
        sizes = _floor_power_of_two(self.lengths[items])
        for size in np.unique(sizes):
            bucket = np.flatnonzero(sizes == size)
            batch_size = max(_CELLS_PER_BATCH // (3 * size), 1)
            for idx in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                edits[idx], ends[idx] = self._aligned(
                    items[idx], words, low[idx], high[idx]
                )

        matches = np.column_stack((texts, items, edits, ends - bounds[texts]))[
            edits <= max_edits
        ]
        matches = np.unique(matches, axis=0)
        return matches[np.unique(matches[:, :2], axis=0, return_index=True)[1]]

    def _aligned(self, items, words, low, high) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and end of each item's best alignment in ``words[low:high]``."""
        columns = np.arange((high - low).max() + 1, dtype=np.int32)
        positions = low[:, None] + columns[:-1]
        windows = np.where(
            positions < high[:, None], words.take(positions, mode="clip"), 0
        )
        lengths = self.lengths[items]
        row = np.zeros((len(items), len(columns)), np.int32)
        last_rows = row.copy()
        for i in range(lengths.max()):
            item_words = self.words.take(self.bounds[items] + i, mode="clip")
            row[:, 1:] = np.minimum(
                row[:, :-1] + (windows != item_words[:, None]), row[:, 1:] + 1
            )
            row[:, 0] = i + 1
            row = np.minimum.accumulate(row - columns, axis=1) + columns
            last_rows[lengths == i + 1] = row[lengths == i + 1]
        return last_rows.min(axis=1), np.minimum(low + last_rows.argmin(axis=1), high)

    def _tables_for(
        self, items, size: int, tolerance: MatchTolerance, rng
    ) -> list[_LshTable]:
        """Build tables until every item is indexed and recall on edited copies meets the target."""
        trial_items = rng.choice(items, _RECALL_TRIALS)
        copies = [self._edited(item, rng) for item in trial_items]
        copy_words = np.concatenate(copies)
        word_to_copy = np.repeat(np.arange(len(copies)), [len(copy) for copy in copies])
        is_found = np.zeros(len(trial_items), bool)
        unindexed = items
        tables = []
        # A walk takes two steps per word on average.
        band_steps = 3 * size // 2
        while len(unindexed) or is_found.mean() < tolerance.recall:
            if len(tables) == _MAX_TABLES:
                raise ValueError(
                    f"{tolerance} would need over {_MAX_TABLES} hash tables"
                )
            target_item = rng.choice(
                np.concatenate((unindexed, trial_items[~is_found]))
            )
            start = rng.integers(0, 2 * self.lengths[target_item] - band_steps + 1)
            table = _LshTable(
                self.words, self.bounds, items, range(start, start + band_steps), rng
            )
            hit_items, _, hit_positions = table.collisions(copy_words).T
            hit_copies = word_to_copy[hit_positions]
            is_found[hit_copies[trial_items[hit_copies] == hit_items]] = True
            unindexed = np.setdiff1d(unindexed, table.items)
            tables.append(table)
        return [table for table in tables if len(table.items)]

    def _edited(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """Copy an item with the maximum allowed random deletions, substitutions and insertions."""
        words = self.words[self.bounds[item] : self.bounds[item + 1]]
        edit_positions = rng.choice(len(words), self.max_edits[item], replace=False)
        counts = np.ones(len(words), np.int64)
        counts[edit_positions] = rng.integers(0, 3, len(edit_positions))
        edited = np.repeat(words, counts)
        new_positions = (
            np.cumsum(counts)[edit_positions[counts[edit_positions] > 0]] - 1
        )
        edited[new_positions] = rng.integers(0, 2**64, len(new_positions), np.uint64)
        return edited


def _floor_power_of_two(numbers: np.ndarray) -> np.ndarray:
    """Round each number down to a power of two; 0 stays 0."""
    return (1 << np.frexp(numbers)[1].astype(np.int64)) >> 1
