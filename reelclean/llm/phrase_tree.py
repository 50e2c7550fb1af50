"""A probabilistic suffix tree over the words of texts.

A state is a context: the words right before the next one, within the same
text.  The tree grows by one earlier word a level.  A longer context is kept
where some words follow it often and where that tells more than the context one
word shorter.  Words that are not among its frequent ones keep the proportions
of the shorter context, down to the root, which knows no earlier words.
"""

from __future__ import annotations

import numpy as np


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table that isn't empty, and which ones it holds."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class PhraseTree:
    """Contexts of numbered words; the last number, ``other``, stands for all words without one of their own.

    ``contexts[state]`` is ``state of the shorter context * base + word before it``, and ``phrases`` holds
    ``state * base + next word``.  A new level has higher states than all before it, so both stay sorted.
    """

    def __init__(self, chances: np.ndarray) -> None:
        self.root = chances
        self.other, self.base = len(chances), len(chances) + 1
        self.levels, self.last = 0, 0
        self.contexts, self.missing = np.full(1, -1), np.zeros(1)
        self.phrases, self.gains = np.full(1, -1), np.zeros(1)

    def states(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest known context of each word of some texts in a row, and how many words stand before it."""
        room = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        state, alive = np.zeros(len(words), np.int64), np.arange(len(words))
        for level in range(1, self.levels + 1):
            alive = alive[room[alive] >= level]
            at, known = find(self.contexts, state[alive] * self.base + words[alive - level])
            alive = alive[known]
            state[alive] = at[known]
        return state, room

    def longer_phrases(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Contexts one word longer than the last level's, each with the word after it and with ``other`` for any word."""
        state, room = self.states(words, sizes)
        at = np.flatnonzero((state >= self.last) & (room > self.levels))
        before = words[at - self.levels - 1]
        at, before = at[before != self.other], before[before != self.other]
        context = (state[at] * self.base + before) * self.base
        return np.concatenate([context + self.other, (context + words[at])[words[at] != self.other]])

    def add_level(self, keys: np.ndarray, counts: np.ndarray, total: float) -> bool:
        """Keep the new contexts whose frequent next words tell enough; whether there were any.

        ``keys`` are sorted and hold every context of a phrase with ``other``, too.
        """
        contexts, owner = np.unique(keys // self.base, return_inverse=True)
        word = keys % self.base
        size, single = counts[word == self.other], word != self.other
        owner, word, counts = owner[single], word[single], counts[single]
        before = 10 ** (self.root[word] + self.gain((contexts // self.base)[owner], word))
        added = lambda values: np.bincount(owner, values, len(contexts))
        kinds, rest, open_ = added(None), size - added(counts), np.maximum(1 - added(before), 1e-9)
        told = added(counts * np.log(counts / size[owner] / before)) + rest * np.log(np.maximum(rest, 1) / size / open_)
        kept = (kinds > 0) & (told > kinds * np.log(total))
        if not kept.any():
            return False
        start, inside = len(self.contexts), kept[owner]
        number = start + np.cumsum(kept) - 1
        chance = (counts + kinds[owner] * before) / (size + kinds)[owner]
        left = (rest + kinds * open_) / (size + kinds) / open_
        self.levels, self.last = self.levels + 1, start
        self.contexts = np.append(self.contexts, contexts[kept])
        self.missing = np.append(self.missing, np.log10(left[kept]))
        self.phrases = np.append(self.phrases, (number[owner] * self.base + word)[inside])
        self.gains = np.append(self.gains, (np.log10(chance) - self.root[word])[inside])
        return True

    def gain(self, state: np.ndarray, words: np.ndarray) -> np.ndarray:
        """What the contexts add to the log10 probabilities that the root gives to the words."""
        result, state = np.zeros(len(state)), state.copy()
        open_ = np.flatnonzero(state)
        while len(open_):
            at, seen = find(self.phrases, state[open_] * self.base + words[open_])
            result[open_[seen]] += self.gains[at[seen]]
            open_ = open_[~seen]
            result[open_] += self.missing[state[open_]]
            state[open_] = self.contexts[state[open_]] // self.base
            open_ = open_[state[open_] > 0]
        return result

    def text_gains(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What the contexts add to the log10 probability of each text."""
        gains = self.gain(self.states(words, sizes)[0], words)
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), gains, len(sizes))
