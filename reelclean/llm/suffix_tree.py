"""A probabilistic suffix tree over the bytes of words.

A state is a context: some bytes that end right before the next one and never
reach back past the space before a word.  The tree grows by one byte a level.
A longer context is kept where it is common enough and where its next-byte
distribution diverges from that of the context one byte shorter.  Each
distribution is smoothed with the shorter context's.

A word is spelled with the space after it; the end of a text is a line break
in place of a word.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

END = b"\n"
BYTES = 256


@dataclass
class Spelling:
    """Bytes of many words in a row, and for each byte to predict its place, its word and how far back it may look."""

    octets: np.ndarray
    place: np.ndarray
    word: np.ndarray
    room: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> Spelling:
        octets = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes) - sizes
        place, word = np.arange(1, len(octets)), np.repeat(np.arange(len(words)), sizes)
        told = octets[place - 1] != END[0]  # nothing follows the end of a text
        place, word = place[told], word[told]
        return cls(octets, place, word, place - starts[word])


@dataclass
class SuffixTree:
    """States by level; ``codes[k]`` holds ``state of level k * 256 + byte before it`` for level ``k + 1``."""

    codes: list[np.ndarray] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    shorter: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    missing: np.ndarray = field(default_factory=lambda: np.zeros(0))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    chances: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def states(self, spelling: Spelling) -> tuple[np.ndarray, np.ndarray]:
        """Longest known context of each byte, as a state of the whole tree, and which ones lie on the last level."""
        found = np.zeros(len(spelling.place), np.int64)
        alive, state = np.arange(len(found)), np.zeros(len(found), np.int64)
        for level, codes in enumerate(self.codes):
            deep = spelling.room[alive] > level
            alive, state = alive[deep], state[deep]
            code = state * BYTES + spelling.octets[spelling.place[alive] - level - 1]
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            known = codes[at] == code
            alive, state = alive[known], at[known]
            found[alive] = self.first[level + 1] + state
        return found, alive

    def longer_contexts(self, words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of ``(state of the last level, byte before it, next byte)`` packed into one number."""
        spelling = Spelling.of(words)
        if not self.first:
            key = spelling.octets[spelling.place].astype(np.int64)
            return np.arange(BYTES), np.bincount(key, counts[spelling.word], BYTES)
        found, alive = self.states(spelling)
        level = len(self.codes)
        alive = alive[spelling.room[alive] > level]
        place = spelling.place[alive]
        code = (found[alive] - self.first[level]) * BYTES + spelling.octets[place - level - 1]
        keys, inverse = np.unique(code * BYTES + spelling.octets[place], return_inverse=True)
        # Without any context the sums would be whole numbers.
        return keys, np.bincount(inverse, counts[spelling.word[alive]], len(keys)).astype(float)

    def add_root(self, keys: np.ndarray, counts: np.ndarray) -> None:
        totals = np.ones(BYTES)
        totals[keys] += counts
        self.first = [0]
        self.shorter, self.missing = np.zeros(1, np.int64), np.zeros(1)
        self.keys, self.chances = np.arange(BYTES), totals / totals.sum()

    def add_level(self, keys: np.ndarray, counts: np.ndarray, total: float) -> bool:
        """Keep the new contexts that pass the divergence test; whether there were any."""
        code, symbol = keys // BYTES, keys % BYTES
        contexts, owner = np.unique(code, return_inverse=True)
        size, kinds = np.bincount(owner, counts), np.bincount(owner)
        parent = self.first[-1] + contexts // BYTES
        before = self.chances[np.searchsorted(self.keys, parent[owner] * BYTES + symbol)]
        divergence = np.bincount(owner, counts * np.log(counts / size[owner] / before))
        kept = divergence > 0.5 * kinds * np.log(total)
        if not kept.any():
            return False
        number = np.cumsum(kept) - 1
        start = len(self.shorter)
        inside = kept[owner]
        weight = kinds / (size + kinds)
        chance = counts / (size + kinds)[owner] + weight[owner] * before
        self.codes.append(contexts[kept])
        self.first.append(start)
        self.shorter = np.append(self.shorter, parent[kept])
        self.missing = np.append(self.missing, np.log10(weight[kept]))
        self.keys = np.append(self.keys, ((start + number[owner]) * BYTES + symbol)[inside])
        self.chances = np.append(self.chances, chance[inside])
        return True

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word, its closing space included."""
        spelling = Spelling.of(words)
        state, _ = self.states(spelling)
        symbol = spelling.octets[spelling.place]
        result = np.zeros(len(state))
        open_ = np.arange(len(state))
        while len(open_):
            key = state[open_] * BYTES + symbol[open_]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            seen = self.keys[at] == key
            result[open_[seen]] += np.log10(self.chances[at[seen]])
            open_ = open_[~seen]
            result[open_] += self.missing[state[open_]]
            state[open_] = self.shorter[state[open_]]
        return np.bincount(spelling.word, result, len(words))
