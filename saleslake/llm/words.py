"""Words and word runs of whole texts as hash arrays, for operators that compare texts by words."""

from __future__ import annotations

import numpy as np

from .hashing import PrefixHash, mix, string_hashes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """Which bytes belong to words: all but the given inclusive ranges."""
    table = np.ones(256, bool)
    for first, last in excluded:
        table[first: last + 1] = False
    return table


#: Runs of anything but ASCII white space.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Runs of digits, letters and non-ASCII characters, once A-Z are lower-cased.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


class Words:
    """The words of the texts in `data`, lower-cased (A-Z): hashes, byte spans and words per text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, inside: np.ndarray):
        lower = LOWER[data]
        word = inside[lower]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
        self.starts = np.flatnonzero(word & (~before | edge[:-1])) if len(data) else np.zeros(0, np.int64)
        self.ends = np.flatnonzero(word & (~after | edge[1:])) + 1 if len(data) else np.zeros(0, np.int64)
        self.hashes = string_hashes(lower, self.starts, self.ends)
        #: Words first[i] to first[i + 1] belong to text i.
        self.first = np.searchsorted(self.starts, bounds)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of `length` words inside one text, and the run's first word.

        A text of fewer words, but not none, has one run: all its words."""
        counts = np.diff(self.first)
        prefix = PrefixHash(self.hashes)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(np.arange(len(text)) + length <= self.first[1:][text])
        short = self.first[:-1][(counts > 0) & (counts < length)]
        at = np.sort(np.concatenate([at, short])) if len(short) else at
        return prefix.of(at, np.minimum(at + length, self.first[1:][text[at]])), at


def distinct_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of word runs as sorted distinct hashes, laid end to end, and the sets' bounds."""
    hashes, at = words.runs(length)
    text = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(words.first)))


__all__ = ["ALPHANUMERIC", "SPACED", "Words", "byte_class", "distinct_runs", "mix"]
