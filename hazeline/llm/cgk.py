"""Find approximate matches of indexed sequences using locality-sensitive hashing (LSH).

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký (STOC 2016). A random walk emits
the current symbol, then advances or stays based on a random bit determined by the step and symbol.
Walks over similar sequences resynchronize after an edit, so a small edit distance maps to a small
Hamming distance between embeddings. Sampled positions of the embedding serve as hash keys.

All functions operate on symbol arrays: ``END`` terminates each sequence, ``FOREIGN`` marks
out-of-vocabulary symbols, and the symbols of indexed items are numbered from ``FIRST_SYMBOL``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hazeline.llm.workers import concat_ranges

END, FOREIGN, FIRST_SYMBOL = 0, 1, 2

KEY_SYMBOLS = 4
KEYS_PER_WALK = 8
MAX_STRIDE = 4
MAX_WINDOW = 16 * MAX_STRIDE
RECALL_TRIALS = 500
MAX_WALKS = 500

# Approximate number of array elements processed per batch.
_BLOCK_CELLS = 2**19

# Hash multipliers: any two large odd numbers with well-mixed bits will do.
_PAIR_FACTORS = 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D


class Match(NamedTuple):
    """An item found at ``symbols[start:end]``."""

    edits: int
    start: int
    end: int
    item: int


def concat_sequences(
    sequences: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate sequences with ``END`` terminators and return the array and start offsets."""
    sizes = np.array([len(sequence) + 1 for sequence in sequences])
    symbols = np.concatenate([np.append(sequence, END) for sequence in sequences])
    return symbols.astype(np.intp), np.cumsum(sizes) - sizes


class KeyFilter:
    """Approximate membership filter for 64-bit keys, indexed by their high bits."""

    def __init__(self, keys: np.ndarray) -> None:
        self.shift = min(48, 61 - len(keys).bit_length())
        self.in_use = np.zeros(2 ** (64 - self.shift), bool)
        self.in_use[self._slots(keys)] = True

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        return self.in_use.take(self._slots(keys))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        # Shift as unsigned: NumPy is much slower with mixed negative and positive indices.
        return (keys.view(np.uint64) >> self.shift).view(np.int64)


class Walk:
    """One random CGK embedding and the bit-sampling LSH keys of the indexed windows."""

    def __init__(
        self, index: WindowIndex, alphabet_size: int, rng: np.random.Generator
    ) -> None:
        # A walk advances on half of its steps on average, so it needs two steps per symbol.
        num_steps = 2 * index.window
        key_width = min(KEY_SYMBOLS, index.window - index.slack)
        # All steps share one random bit array; each reads its per-symbol bits at a distinct offset.
        self.bits = rng.integers(0, 2, alphabet_size + 8 * num_steps, np.uint8)
        self.places = rng.choice(8 * num_steps, num_steps, replace=False)
        self.samples = [
            np.sort(rng.choice(num_steps, key_width, False))
            for _ in range(KEYS_PER_WALK)
        ]
        self.factors = rng.integers(-(2**63), 2**63, (KEYS_PER_WALK, key_width)) | 1

        symbols = index.symbols
        starts = index.starts[index.owners]
        ends = starts + index.lengths[index.owners]
        positions = self.positions(symbols, starts + index.offsets, ends)
        # Drop keys that sample a position twice or run past the item: they match far too often.
        is_selective = np.array(
            [
                np.diff(positions[sample], axis=0).all(axis=0)
                & (symbols[positions[sample[-1]]] != END)
                for sample in self.samples
            ]
        )
        keys = self._keys(symbols, positions)[is_selective]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.windows = np.nonzero(is_selective)[1][order].astype(np.int32)
        self.filter = KeyFilter(keys)

    def positions(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the walk's position per step and start. The symbols there form the embedding."""
        paths = np.empty((len(self.places), len(starts)), np.intp)
        paths[0] = starts
        for current_pos, next_pos, bit_offset in zip(paths, paths[1:], self.places):
            np.add(
                current_pos,
                self.bits[bit_offset:].take(symbols.take(current_pos, mode="clip")),
                out=next_pos,
            )
        return np.minimum(paths, ends, out=paths)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query start offset and the indexed window for each key collision."""
        keys = self._keys(symbols, self.positions(symbols, starts, ends)).ravel()
        candidates = np.flatnonzero(self.filter.admits(keys))
        first = np.searchsorted(self.keys, keys[candidates], "left")
        count = np.searchsorted(self.keys, keys[candidates], "right") - first
        return (
            np.repeat(starts[candidates % len(starts)], count),
            self.windows[concat_ranges(first, count)],
        )

    def _keys(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = np.zeros((KEYS_PER_WALK, positions.shape[1]), np.int64)
        for key, sample, factors in zip(keys, self.samples, self.factors):
            for step, factor in zip(sample, factors):
                key += symbols.take(positions[step]) * factor
        return keys


class WindowIndex:
    """LSH index over items of similar length, with windows about as long as the shortest item.

    Query windows start at every ``stride``-th symbol, and items are embedded from each of their
    first ``stride`` offsets, so some window aligns with an item wherever it occurs. Walks that
    drift far apart don't resynchronize, so very long items are split into consecutive windows.

    Walks are added until every indexed window has a key, which guarantees that exact matches are
    found, and until ``recall`` is reached on trial copies with the maximum allowed number of
    random edits.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        alphabet_size: int,
        edit_rate: float,
        recall: float,
    ) -> None:
        self.symbols, self.starts = concat_sequences(items)
        self.lengths = np.array([len(item) for item in items])
        self.allowed = (self.lengths * edit_rate + 1e-9).astype(int)
        min_length = int(self.lengths.min())
        self.stride = min(MAX_STRIDE, 1 + min_length // 7)
        self.window = min(MAX_WINDOW, min_length - (self.stride - 1))

        segment_counts = np.maximum(1, (self.lengths - (self.stride - 1)) // MAX_WINDOW)
        # By the pigeonhole principle, some window of each item has at most this many edits.
        self.slack = int((self.allowed // segment_counts).max())
        self.owners = np.repeat(np.arange(len(items)), segment_counts * self.stride)
        segment, shift = np.divmod(
            concat_ranges(0 * segment_counts, segment_counts * self.stride), self.stride
        )
        self.offsets = segment * self.window + shift
        self.pairs = KeyFilter(_pair_keys(self.symbols))
        self.walks = self._enough_walks(items, alphabet_size, recall)

    def search(self, symbols: np.ndarray) -> Iterator[Match]:
        """Yield verified matches in concatenated sequences. May yield duplicates."""
        for candidates in self._candidates(symbols, self.walks):
            for block in _iter_blocks(candidates, 3 * int(self.lengths.max())):
                yield from self._verified(symbols, *block.T)

    def _enough_walks(
        self, items: Sequence[np.ndarray], alphabet_size: int, recall: float
    ) -> list[Walk]:
        rng = np.random.default_rng(self.window)
        trial_items = rng.integers(len(items), size=RECALL_TRIALS)
        pad_lengths = rng.integers(3 * MAX_STRIDE, size=RECALL_TRIALS)
        copies = (
            _apply_random_edits(items[item], self.allowed[item], rng)
            for item in trial_items
        )
        symbols, starts = concat_sequences(
            [[FOREIGN] * n + copy for n, copy in zip(pad_lengths, copies)]
        )
        # Aim two standard errors above the requested recall, since the trials only estimate it.
        target = min(1, recall + 2 * (recall * (1 - recall) / RECALL_TRIALS) ** 0.5)

        walks = []
        has_key = np.zeros(len(self.owners), bool)
        is_found = np.zeros(len(trial_items), bool)
        while is_found.mean() < target or not has_key.all():
            if len(walks) == MAX_WALKS:
                raise ValueError(f"{MAX_WALKS} walks don't reach a recall of {recall}")
            walks.append(Walk(self, alphabet_size, rng))
            has_key[walks[-1].windows] = True
            for item, low, high in (
                block.T for block in self._candidates(symbols, walks[-1:])
            ):
                trial = np.searchsorted(starts, low, "right") - 1
                covers_copy = (low <= starts[trial] + pad_lengths[trial]) & (
                    symbols[high] == END
                )
                is_found[trial[covers_copy & (item == trial_items[trial])]] = True
        return walks

    def _candidates(
        self, symbols: np.ndarray, walks: Sequence[Walk]
    ) -> Iterator[np.ndarray]:
        """Yield batches of ``(item, low, high)`` rows, each a region that may contain the item."""
        seq_ends = np.flatnonzero(symbols == END)
        seq_starts = np.append(0, seq_ends[:-1] + 1)
        margin = int(self.allowed.max()) + self.stride
        for starts in _iter_blocks(
            self._possible_starts(symbols, seq_starts, seq_ends), 2 * self.window
        ):
            stops = seq_ends[np.searchsorted(seq_ends, starts)]
            collisions = [walk.collisions(symbols, starts, stops) for walk in walks]
            positions, windows = (np.concatenate(arrays) for arrays in zip(*collisions))
            items = self.owners[windows]
            seq_indices = np.searchsorted(seq_ends, positions)
            # Bucket the implied item starts so that nearby collisions are verified only once.
            positions -= self.offsets[windows]
            positions -= (positions - seq_starts[seq_indices]) % margin
            low = np.maximum(positions - margin, seq_starts[seq_indices])
            high = np.minimum(
                positions + self.lengths[items] + 3 * margin, seq_ends[seq_indices]
            )
            yield np.unique(np.column_stack([items, low, high]), axis=0)

    def _possible_starts(
        self, symbols: np.ndarray, seq_starts: np.ndarray, seq_ends: np.ndarray
    ) -> np.ndarray:
        """Return the starts of windows whose edit distance lower bound is within ``slack``.

        One edit introduces at most one out-of-vocabulary symbol and at most two unindexed bigrams.
        The bigram bound remains selective even when the items cover nearly every symbol.
        """
        counts = -((seq_starts - seq_ends) // self.stride)
        starts = np.repeat(seq_starts, counts) + self.stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        stops = np.minimum(starts + self.window, np.repeat(seq_ends, counts))
        known_symbols = _count_between(symbols >= FIRST_SYMBOL, starts, stops)
        known_bigrams = _count_between(
            self.pairs.admits(_pair_keys(symbols)), starts, stops - 1
        )
        min_edits = np.maximum(
            self.window - known_symbols, (self.window - known_bigrams) // 2
        )
        return starts[min_edits <= self.slack]

    def _verified(
        self, symbols: np.ndarray, items: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[Match]:
        """Verify each item by exact edit distance to its best match in ``symbols[low:high]``."""
        columns = np.arange((high - low).max() + 1)
        region = symbols.take(low[:, None] + columns[:-1], mode="clip")
        # Each DP cell packs its edit count times ``edit_cost`` plus its alignment's start column.
        edit_cost = len(columns)
        row = np.tile(columns, (len(items), 1))
        last_row = np.empty_like(row)
        lengths = self.lengths[items]
        for i in range(lengths.max()):
            item_symbols = self.symbols.take(self.starts[items] + i, mode="clip")
            substitution = row[:, :-1] + edit_cost * (region != item_symbols[:, None])
            row += edit_cost
            np.minimum(row[:, 1:], substitution, out=row[:, 1:])
            row = (
                np.minimum.accumulate(row - edit_cost * columns, axis=1)
                + edit_cost * columns
            )
            last_row[lengths == i + 1] = row[lengths == i + 1]
        last_row[columns > (high - low)[:, None]] = np.iinfo(last_row.dtype).max
        edits, start = np.divmod(last_row.min(axis=1), edit_cost)
        matches = np.column_stack(
            [edits, low + start, low + last_row.argmin(axis=1), items]
        )
        return map(Match._make, matches[edits <= self.allowed[items]].tolist())


def _pair_keys(symbols: np.ndarray) -> np.ndarray:
    """Hash each bigram of adjacent symbols."""
    return symbols[:-1] * _PAIR_FACTORS[0] + symbols[1:] * _PAIR_FACTORS[1]


def _count_between(
    flags: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = np.cumsum(np.append(False, flags), dtype=np.int32)
    return prefix_sums[stops] - prefix_sums[starts]


def _iter_blocks(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    size = max(1, _BLOCK_CELLS // cells_per_value)
    return (values[start : start + size] for start in range(0, len(values), size))


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of the item with random substitutions, insertions and deletions."""
    symbols = item.tolist()
    for _ in range(num_edits):
        position = rng.integers(len(symbols))
        removed, added = [(1, 1), (0, 1), (1, 0)][rng.integers(3)]
        symbols[position : position + removed] = [FOREIGN] * added
    return symbols
