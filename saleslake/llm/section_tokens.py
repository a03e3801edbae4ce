"""How many tokens each section of a document takes.

Encoding sections one by one gives other tokens than encoding the document, because tokens reach
across the borders. So each document is encoded once as a whole. Every token of a byte-level
vocabulary stands for a known number of bytes, which gives its span in the text; the spans are then
joined with those of the sections. A token that reaches across a border counts for the section in
which it begins, so the counts of a document add up to its length in tokens.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .hashing import pieces
from .tables import read_table
from .tokens import encoder, tokenizer_file


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> np.ndarray:
    """Bytes that each token id stands for; in the vocabulary, one character is one byte."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    out = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        out[number] = len(token)
    return out


def _count(definition, separator: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        border = ord(separator)
        for rows, data, bounds in pieces(batches):
            ids, ends = encoder(definition.value).encode(data, bounds)
            size = token_bytes(definition.value)[ids]
            token_at = np.cumsum(size) - size
            # A section starts with its text and behind each separator.
            breaks = np.flatnonzero(data == border)
            text = np.concatenate([np.arange(rows.num_rows), np.searchsorted(bounds, breaks, "right") - 1])
            starts = np.concatenate([bounds[:-1], breaks + 1])
            order = np.lexsort((starts, text))
            text, starts = text[order], starts[order]
            section = np.arange(len(starts)) - np.searchsorted(text, text)
            end = bounds[text + 1].copy()
            end[:-1] = np.where(text[1:] == text[:-1], starts[1:], end[:-1])
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            # The last section that starts at or before a token, of the token's own text.
            token_text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            held = np.searchsorted(text * (len(data) + 1) + starts, token_text * (len(data) + 1) + token_at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), pa.array(section), pa.array(chars[starts] - chars[bounds[text]]),
                 pa.array(chars[end] - chars[starts]), pa.array(np.bincount(held, minlength=len(starts)))],
                ["doc_id", "section", "start", "n_chars", "n_tokens"])

    return run


def section_tokens(docs: DataFrame, separator: str = "\n", tokenizer: str | None = None) -> DataFrame:
    """Tokens of every section of `docs` (doc_id, text); a section ends behind a one-byte separator.

    Returns doc_id, section (from 0), start and n_chars (characters, separator included) and n_tokens.
    A null or empty text has one section without tokens; so has a text's end behind a last separator."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _count(tokenizer_file(docs.sparkSession, tokenizer), separator), f"doc_id {kind}, section long, start long, n_chars long, n_tokens long")


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents"))
