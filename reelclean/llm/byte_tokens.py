"""Byte-level token ids of whole texts, with every distinct word encoded once per worker.

The split pattern of byte-level vocabularies always starts a new word at a
space that is followed by another character, so text can be cut there and the
ids of its chunks joined without changing the result.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 1 << 18
CHUNK_START = re.compile(r"(?= \S)")
SPACE_RUN = re.compile(r" (?!\S)")
# White space as the split pattern knows it.  The pattern looks ahead from every place of a run, which takes too
# much memory for very long ones.
LONG_RUN = 1 << 14
LONG_SPACE = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [value for value in range(256) if value not in plain]
    return {chr(v): v for v in plain} | {chr(256 + at): v for at, v in enumerate(others)}


class ByteTokens(dict):
    """Maps a word to the ids of the word with a space before it, as little-endian 32-bit numbers."""

    def __init__(self, vocabulary_path: str) -> None:
        import tiktoken

        with open(vocabulary_path, encoding="utf-8") as file:
            content = json.load(file)
        alphabet, special = byte_alphabet(), {token["content"] for token in content["added_tokens"]}
        ranks = {
            bytes(alphabet[c] for c in token): i
            for token, i in content["model"]["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.runs = tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self.chunk(f" {word}")
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def chunk(self, text: str) -> bytes:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            # The last character of a run belongs to the word after it, if there is one.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : run.start()]) + self.runs.encode_ordinary(text[run.start() : end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; strings of special tokens count as ordinary text."""
        if not text:
            return b""
        if SPACE_RUN.search(text):
            first, *rest = CHUNK_START.split(text)
            rest = [chunk[1:] for chunk in rest]
        else:
            first, *rest = text.split(" ")
        return self.chunk(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def byte_tokens(vocabulary_path: str) -> ByteTokens:
    return ByteTokens(vocabulary_path)
