"""Token ids of whole texts from a byte-level tokenizer file, with every repeated word encoded once.

The tokenizer splits a text into words before it merges bytes, and always splits before a space
that follows something other than white space. Texts are cut there, each distinct piece is encoded
once and remembered by the worker, and the ids are put together in order. New pieces are encoded in
one run; as a byte-level token stands for a known number of bytes, the ids of each are found in it. The
result equals that of encoding the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from .hashing import string_hashes

#: Pieces that a worker remembers; beyond it, those that were not met again since are forgotten.
REMEMBERED = 600_000


def tokenizer_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's text, for the executors; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class Encoder:
    """Encodes batches of texts that lie end to end in a byte array."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        #: Bytes that each token stands for; a byte-level vocabulary writes every byte as one character.
        self.bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.keys, self.again = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.at, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Keep the pieces that were met again since the last time, half of REMEMBERED at most."""
        kept = np.flatnonzero(self.again)[: REMEMBERED // 2]
        sizes = self.sizes[kept]
        ends = np.cumsum(sizes)
        self.pool = self.pool[np.repeat(self.at[kept] - (ends - sizes), sizes) + np.arange(int(sizes.sum()))]
        self.keys, self.at, self.sizes, self.again = self.keys[kept], ends - sizes, sizes, np.zeros(len(kept), bool)

    def learn(self, keys: np.ndarray, texts: list[bytes], joined: np.ndarray) -> None:
        """Encode and remember new pieces, in order of their keys. All `joined` ones are encoded in one run,
        unless the tokenizer is no byte-level one, whose tokens do not add up to the pieces' bytes."""
        order = np.argsort(~joined, kind="stable")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))[order]
        run = int(joined.sum())
        parts = [b"".join([texts[i] for i in order[:run].tolist()]), *(texts[i] for i in order[run:].tolist())]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast([x.decode() for x in parts], add_special_tokens=False)]
        if self.bytes[found[0]].sum() != lengths[:run].sum():
            return self.learn(keys, texts, np.zeros(len(texts), bool))
        sizes = np.zeros(len(texts), np.int64)
        sizes[order[:run]] = np.diff(np.searchsorted(np.cumsum(self.bytes[found[0]]), np.cumsum(lengths[:run])) + 1, prepend=0)
        sizes[order[run:]] = list(map(len, found[1:]))
        at = np.empty(len(texts), np.int64)
        at[order] = len(self.pool) + np.cumsum(sizes[order]) - sizes[order]
        self.pool = np.concatenate([self.pool, *found])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.at, self.sizes, self.again = (np.insert(old, place, add) for old, add in (
            (self.keys, keys), (self.at, at), (self.sizes, sizes), (self.again, np.zeros(len(texts), bool))))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids, text after text, and the n + 1 bounds of the texts' ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        solid = (data > 32) & (data < 127)
        # The second byte of a two-byte letter; these lead bytes begin no white space.
        solid[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 32) & solid[:-1]
        cut[bounds] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(string_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        known = np.isin(keys, self.keys, assume_unique=True)
        self.again[np.searchsorted(self.keys, keys[known])] = True
        if not known.all():
            a, b = starts[first[~known]], ends[first[~known]]
            raw = data.tobytes()
            # Between two such pieces the tokenizer always splits.
            self.learn(keys[~known], [raw[i:j] for i, j in zip(a.tolist(), b.tolist())], (data[a] == 32) & solid[b - 1])
        place = np.searchsorted(self.keys, keys)
        at, sizes = self.at[place][which], self.sizes[place][which]
        ends_of = np.cumsum(sizes)
        ids = self.pool[np.repeat(at - (ends_of - sizes), sizes) + np.arange(ends_of[-1])]
        return ids, np.concatenate([[0], ends_of])[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder, kept from task to task."""
    return Encoder(definition)
