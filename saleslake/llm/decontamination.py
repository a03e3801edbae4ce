"""Benchmark passages in training texts, found by winnowing.

Both sides are cut into windows of 10 words. The fingerprint of a window is the least hash among
the 6-word runs inside it, so equal windows have equal fingerprints and neighbouring windows mostly
share one. Training fingerprints that no benchmark item can have are dropped against a bitmap of
fixed size; the rest are joined with the benchmark's and extended to their whole windows, which
must agree as well. Every shared passage of 10 words or more is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import PrefixHash, mix, pieces, sliding_min
from .tables import cut, read_table
from .words import ALPHANUMERIC, Words

WINDOW_WORDS = 10
RUN_WORDS = 6
#: Size of the bitmap of benchmark fingerprints: 2 MB, whatever the benchmark's size.
BITMAP_BITS = 24


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and full hash of each window of `length` words inside one text."""
    prefix = PrefixHash(words.hashes)
    full = prefix.sliding(length)
    run = min(length, RUN_WORDS)
    least = mix(sliding_min(prefix.sliding(run), length - run + 1) + np.uint64(length))
    text = np.searchsorted(words.first, np.arange(len(full)), "right") - 1
    at = np.flatnonzero(np.arange(len(full)) + length <= words.first[text + 1])
    return at, least[at], full[at]


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each item; an item of fewer words, but not none, is one window."""
    for rows, data, bounds in pieces(batches):
        words = Words(data, bounds, ALPHANUMERIC)
        sizes = np.diff(words.first)
        for length in range(1, WINDOW_WORDS + 1):
            at, least, full = windows(words, length)
            text = np.searchsorted(words.first, at, "right") - 1
            own = (sizes[text] == length) | (length == WINDOW_WORDS)
            yield pa.RecordBatch.from_arrays(
                [rows.column("item").take(pa.array(text[own])), pa.array(least[own].view(np.int64)),
                 pa.array(full[own].view(np.int64)), pa.array(np.full(own.sum(), length, np.int32))],
                ["item", "fingerprint", "window", "words"])


def _search(bitmap, lengths: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per text: its other columns, its word count, and its windows whose fingerprint may be a benchmark's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())])
        for rows, data, bounds in pieces(batches):
            words = Words(data, bounds, ALPHANUMERIC)
            found = []
            for length in lengths:
                at, least, full = windows(words, length)
                bit = least >> np.uint64(64 - BITMAP_BITS)
                hit = (bitmap.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                found.append((at[hit], np.full(hit.sum(), length), least[hit].view(np.int64), full[hit].view(np.int64)))
            at, size, least, full = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
            order = np.argsort(at, kind="stable")
            text = np.searchsorted(words.first, at[order], "right") - 1
            start = at[order] - words.first[text]
            fields = [pa.array(start.astype(np.int32)), pa.array(size[order].astype(np.int32)), pa.array(least[order]), pa.array(full[order])]
            ends = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
            hits = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(kind)))
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(np.diff(words.first)), hits], ["key", "n_words", "hits"])

    return run


def benchmark_hits(docs: DataFrame, key: F.Column, benchmark: DataFrame) -> DataFrame:
    """Per row of `docs` (text): key, n_words, n_hit, n_items, items (item ids as sorted text).

    A word is hit if it lies in a passage that is a window of a benchmark item (item_id, text). A null
    text has no words; a null item id counts as an item named ''. Repeated rows count on their own.
    """
    items = cut(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
                .mapInArrow(_item_windows, "item string, fingerprint long, window long, words int"))
    bit = F.shiftrightunsigned("fingerprint", 64 - BITMAP_BITS)
    bits = items.groupBy((bit / 64).cast("long").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - BITMAP_BITS}) % 64 as int))")).alias("bits")).collect()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    for row in bits:
        bitmap[row["at"]] = np.uint64(row["bits"] & (2**64 - 1))
    lengths = sorted(row[0] for row in items.select("words").distinct().collect())
    spark = docs.sparkSession
    kind = docs.select(key.alias("key")).schema["key"].dataType.simpleString()
    rows = cut(docs.select(key.alias("key"), "text").mapInArrow(
        _search(spark.sparkContext.broadcast(bitmap), lengths),
        f"key {kind}, n_words long, hits array<struct<start: int, words: int, fingerprint: long, window: long>>")
        .withColumn("row", F.monotonically_increasing_id()))
    known = items.groupBy("fingerprint", "window", "words").agg(F.collect_set("item").alias("items"))
    hits = (rows.select("row", F.inline("hits")).join(known, ["fingerprint", "window", "words"])
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("words")).alias("end")))).alias("spans"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda a, x: F.struct(
        (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], a["to"]))).alias("n"),
        F.greatest(a["to"], x["end"]).alias("to")))["n"]
    return rows.join(hits.select("row", covered.cast("long").alias("n_hit"), "items"), "row", "left").select(
        "key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` with all its columns, without the rows that hold a passage of the benchmark."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text"))
    bad = benchmark_hits(docs, key, benchmark).where("n_hit > 0").select("key").distinct()
    return docs.join(bad, key.eqNullSafe(bad["key"]), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words and which benchmark items are shared."""
    found = benchmark_hits(read_table(spark, data_dir, "documents"), F.col("doc_id"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
