"""An FM-index over word ids: finds phrases by backward search, many phrases at a time."""

from __future__ import annotations

import numpy as np

#: Every this many positions of the sequence, a row of the index knows its position.
SAMPLE_EVERY = 8


def suffix_order(keys: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n, step = len(keys), 1
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n, np.int64)
    while True:
        ordered = keys[order]
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1]))) + 1
        if rank[order[-1]] == n:
            return order
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:]
        keys = rank * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        step *= 2


class PhraseIndex:
    """Index of a sequence of ids, where 0 separates stretches and the last id is 0.

    Separators count as distinct and smaller than any word, so no match crosses one and
    comparisons end at the next one.
    """

    def __init__(self, sequence: np.ndarray, largest: int) -> None:
        n, gaps = len(sequence), sequence == 0
        keys = sequence.astype(np.int64) + np.count_nonzero(gaps)
        keys[gaps] = np.arange(np.count_nonzero(gaps))
        order = suffix_order(keys)
        self.before = sequence[order - 1]  # the word before each suffix
        #: How many ids of the sequence are smaller than each id.
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(sequence, minlength=largest + 1))))
        #: Positions of sampled rows; the first word after a separator is always sampled.
        self.known = np.where((order % SAMPLE_EVERY == 0) | (self.before == 0), order, -1)
        # Wavelet matrix: per bit, from the highest, how many of the first i ids have it unset.
        self.levels, ids = [], self.before
        for bit in range(int(largest).bit_length() - 1, -1, -1):
            unset = (ids >> bit & 1) == 0
            zeros = np.concatenate(([0], np.cumsum(unset, dtype=np.int32)))
            self.levels.append((bit, zeros))
            ids = np.concatenate((ids[unset], ids[~unset]))

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word stands before the suffixes of the first ``row`` rows."""
        start = np.zeros_like(row)
        for bit, zeros in self.levels:
            is_set = (word >> bit & 1) == 1
            start = np.where(is_set, zeros[-1] + start - zeros[start], zeros[start])
            row = np.where(is_set, zeros[-1] + row - zeros[row], zeros[row])
        return row - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of the phrases, the rows of a matrix of ids."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            word = word[alive]
            low = self.smaller[word] + self.rank(word, low)
            high = self.smaller[word] + self.rank(word, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        phrase = np.repeat(alive, counts)
        row = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return phrase, self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Positions of rows: steps back word by word until a sampled row."""
        position, walked = self.known[row], 0
        lost = np.flatnonzero(position < 0)
        row = row[lost]
        while len(lost):
            walked += 1
            word = self.before[row]
            row = self.smaller[word] + self.rank(word, row)
            at = self.known[row]
            position[lost] = np.where(at < 0, -1, at + walked)
            lost, row = lost[at < 0], row[at < 0]
        return position
