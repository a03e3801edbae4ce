"""Every stretch of 200 bytes that a corpus holds more than once, found by suffix sorting.

Comparing all suffixes of a corpus is not needed: two equal 200-byte strings have the same least
64-byte run (their anchor) at the same place. The strings of a text that share an anchor are one
span. Spans that are equal as a whole settle all their strings at once, already in the task that
reads them. Only where an anchor stands in different surroundings are the suffixes themselves
compared: they are merge-sorted, with prefix hashes and a binary search giving the common length
of two suffixes in a few steps, and equal neighbours are confirmed on their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import BYTE_VALUES, PrefixHash, mix, pieces, sliding_min, text_bytes
from .tables import read_table, stored

REPEAT_BYTES = 200
#: Bytes of an anchor, for strings of 200 bytes.
ANCHOR_BYTES = 64
#: Spans that one task sorts of one anchor; the strings of more are dealt out by their hash.
ANCHOR_SPANS = 500
#: Spans whose strings one task sorts at once, of many anchors.
COMPARED_SPANS = 2_000


def spans(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first string, last string, anchor's distance from the first, anchor hash, span hash) of each span.

    Strings are named by their start in `data`."""
    run = min(ANCHOR_BYTES, max(1, length // 2))
    prefix = PrefixHash(BYTE_VALUES[data])
    hashes = prefix.sliding(run)
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (sliding_min((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - run + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= bounds[1:][text])
    anchor, text = least[start], text[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    first, last, anchor = start[at], start[np.append(at[1:], len(start)) - 1] if len(at) else start[:0], anchor[at]
    whole = mix(prefix.of(first, last + length) + mix((anchor - first).astype(np.uint64)))
    return text[at], first, last, anchor - first, hashes[anchor], whole


def _find(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The spans of each text. Of equal spans in a batch, one stands for all and has `times` 2.

    The others need no comparison any more: they have `times` 0 and an anchor that no other span has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, row = [], 0
            for rows, data, bounds in pieces([batch]):
                text, first, last, shift, anchor, whole = spans(data, bounds, length)
                parts.append((text + row, first - bounds[text], last - first, shift, anchor, whole))
                row += rows.num_rows
            if not parts:
                continue
            text, first, more, shift, anchor, whole = (np.concatenate(x) for x in zip(*parts))
            _, one, which, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            times = np.minimum(times, 2)[which]
            others = np.ones(len(whole), bool)
            others[one] = False
            times[others] = 0
            anchor[others] = mix(whole[others] + mix(np.flatnonzero(others).astype(np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), batch.column("text_key").take(pa.array(text)),
                 *(pa.array(x.astype(np.int32)) for x in (first, more, shift, times)), *(pa.array(x.view(np.int64)) for x in (anchor, whole))],
                ["doc_id", "text_key", "first", "more", "shift", "times", "anchor", "span"])

    return run


class Suffixes:
    """Suffixes of a byte array, cut off after `length` bytes, ordered by merge sort on hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, length: int):
        self.data, self.starts, self.length = data, starts, length
        self.prefix = PrefixHash(BYTE_VALUES[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of suffixes a and b, by binary search over prefix hashes."""
        a, b = self.starts[a], self.starts[b]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        for _ in range(int(self.length).bit_length()):
            middle = (low + high + 1) // 2
            same = self.prefix.of(a, a + middle) == self.prefix.of(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before suffix b; equal ones do not."""
        common = self.common(a, b)
        inside = np.minimum(common, self.length - 1)
        return (common < self.length) & (self.data[self.starts[a] + inside] < self.data[self.starts[b] + inside])

    def sort(self, group: np.ndarray) -> np.ndarray:
        """The suffixes in order within their groups; `group` is ascending."""
        order = np.arange(len(group))
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - first
        width = 1
        while (active := np.flatnonzero(size > width)).size:
            # Each suffix goes behind those of the neighbouring run that come before it.
            place = active - first[active]
            block, own = place // (2 * width), place % (2 * width)
            right = own >= width
            start = first[active] + block * 2 * width
            low = start + np.where(right, 0, width)
            end = np.minimum(low + width, first[active] + size[active])
            low = np.minimum(low, end)
            base = low.copy()
            while (open_ := np.flatnonzero(low < end)).size:
                middle = (low[open_] + end[open_]) // 2
                mine, other = order[active[open_]], order[middle]
                ahead = np.empty(len(open_), bool)
                r = right[open_]
                ahead[r] = ~self.before(mine[r], other[r])
                ahead[~r] = self.before(other[~r], mine[~r])
                low[open_], end[open_] = np.where(ahead, middle + 1, low[open_]), np.where(ahead, end[open_], middle)
            moved = order.copy()
            moved[start + np.where(right, own - width, own) + (low - base)] = order[active]
            order = moved
            width *= 2
        return order

    def repeated(self, group: np.ndarray) -> np.ndarray:
        """Which suffixes equal another one of their group in `length` bytes."""
        order = self.sort(group)
        a, b = order[:-1], order[1:]
        pair = np.flatnonzero(group[a] == group[b])
        pair = pair[self.common(a[pair], b[pair]) == self.length]
        offsets = np.arange(self.length)
        for at in range(0, len(pair), 2_000):  # confirm on the bytes themselves
            some = pair[at: at + 2_000]
            same = (self.data[self.starts[a[some], None] + offsets] == self.data[self.starts[b[some], None] + offsets]).all(axis=1)
            pair[at: at + 2_000] = np.where(same, some, -1)
        pair = pair[pair >= 0]
        out = np.zeros(len(group), bool)
        out[a[pair]] = out[b[pair]] = True
        return out


def _slices(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each wanted span; the strings of crowded anchors one by one, dealt out by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            prefix, raw = PrefixHash(BYTE_VALUES[data]), data.tobytes()
            out: list[tuple] = []
            for i, wanted in enumerate(rows.column("wanted").to_pylist()):
                for w in wanted:
                    begin, w["last"] = int(bounds[i]), w["first"] + w["more"]
                    if w["parts"] == 1:
                        out.append((i, w["first"], w["last"], w["anchor"], 0, w["shift"], raw[begin + w["first"]: begin + w["last"] + length]))
                        continue
                    at = np.arange(w["first"], w["last"] + 1)
                    part = prefix.of(at + begin, at + begin + length) % np.uint64(w["parts"])
                    out += [(i, s, s, w["anchor"], p, w["shift"] - (s - w["first"]), raw[begin + s: begin + s + length]) for s, p in zip(at.tolist(), part.tolist())]
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(columns[0], pa.int64())), rows.column("text_key").take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns[1:], (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary())))],
                ["doc_id", "text_key", "first", "last", "anchor", "part", "shift", "bytes"])

    return run


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The strings of the spans that repeat, as ranges; rows come sorted by anchor and part."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        column = table.column("bytes").combine_chunks()
        data, bounds = text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))
        first, last, shift, anchor, part = (table.column(c).to_numpy() for c in ("first", "last", "shift", "anchor", "part"))
        number = last - first + 1
        row = np.repeat(np.arange(len(number)), number)
        step = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        # Only strings with the anchor at the same place can be equal.
        group = mix(anchor.view(np.uint64) + mix(part.view(np.uint64)))[row] + (shift[row] - step).astype(np.uint64)
        order = np.argsort(group, kind="stable")
        found = np.zeros(len(row), bool)
        found[order] = Suffixes(data, (bounds[row] + step)[order], length).repeated(group[order])
        at = np.flatnonzero(found)
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (row[at][1:] != row[at][:-1])
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(at)) - 1 if len(start) else start
        rows, begin = row[at[start]], (first[row] + step)[at]
        return pa.table({"doc_id": table.column("doc_id").take(pa.array(rows)), "text_key": table.column("text_key").take(pa.array(rows)),
                         "first": pa.array(begin[start].astype(np.int32)), "last": pa.array(begin[end].astype(np.int32))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            while table.num_rows:
                # Compare about COMPARED_SPANS at once, cut where the anchor or part changes.
                keys = np.stack([table.column(c).to_numpy() for c in ("anchor", "part")])
                size = sum(t.num_rows for t in held)
                if held:
                    before = np.array([[held[-1].column(c)[-1].as_py()] for c in ("anchor", "part")])
                    keys = np.concatenate([before, keys], axis=1)
                change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + (0 if held else 1)
                change = change[change + size >= COMPARED_SPANS]
                if not len(change):
                    held.append(table)
                    break
                held.append(table.slice(0, int(change[0])))
                yield from ranges(pa.concat_tables(held)).to_batches()
                held, table = [], table.slice(int(change[0]))
        if held:
            yield from ranges(pa.concat_tables(held)).to_batches()

    return run


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of the strings of `length` bytes in `texts` (doc_id, text_key, text) that also start elsewhere.

    Returns doc_id, text_key, first and last: every string that starts from byte `first` to byte
    `last` of the text occurs again, in the same text or another. Ranges can repeat and overlap."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_find(length), f"doc_id {kind}, text_key int, first int, more int, shift int, times int, anchor long, span long")
    anchors = found.where("times > 0").groupBy("anchor").agg(F.sum("times").alias("all")).where("all > 1")
    members = stored(found.join(anchors, "anchor", "left").where("times = 0 or all is not null"), "spans")
    same = members.where("times > 0").groupBy("anchor", "span").agg(F.sum("times").alias("times"), F.min("doc_id").alias("doc_id"))
    crowds = same.groupBy("anchor").agg(F.count("*").alias("spans")).where("spans > 1")
    # Where an anchor stands in several different spans, one member of each takes part in the comparison.
    chosen = same.drop("times").join(crowds, "anchor").join(members.where("times > 0"), ["anchor", "span", "doc_id"])
    parts = F.ceil(F.col("spans") / ANCHOR_SPANS).cast("int").alias("parts")
    wanted = chosen.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "more", "shift", "anchor", parts)).alias("wanted"))
    own = f"doc_id {kind}, text_key int, first int, last int"
    compared = (texts.join(wanted, ["doc_id", "text_key"])
                .mapInArrow(_slices(length), f"{own}, anchor long, part long, shift int, bytes binary")
                .repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(_compare(length), own))
    repeated = same.where("times > 1").select("anchor", "span")
    whole = members.where("times = 0").unionByName(members.where("times > 0").join(repeated, ["anchor", "span"], "left_semi"))
    return whole.select("doc_id", "text_key", "first", (F.col("first") + F.col("more")).alias("last")).unionByName(compared)


def _kept(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text without the bytes of its ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            ranges = batch.column("ranges")
            ends = np.concatenate([[0], np.cumsum([0 if n is None else n for n in pc.list_value_length(ranges).to_pylist()])])
            first, last = (ranges.flatten().field(k).to_numpy() for k in (0, 1))
            removed, runs, kept = [], [], []
            for i in range(batch.num_rows):
                text, own = data[bounds[i]: bounds[i + 1]], slice(ends[i], ends[i + 1])
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, first[own], 1)
                np.add.at(depth, last[own] + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """The texts of `docs` (doc_id, text) without every byte of a string of `length` bytes that occurs again.

    Returns per row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept (the other
    bytes, which need not be valid UTF-8). All copies go, the first as well. A null text is empty;
    rows that repeat an id and text are copies of each other; null ids are allowed."""
    # Keys that are never null let both joins with the texts use one shuffle of them.
    texts = docs.select(F.xxhash64("doc_id").alias("doc_id"), F.hash("doc_id", "text").alias("text_key"), F.col("doc_id").alias("id"), "text")
    ranges = repeated_ranges(texts, length).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(ranges, ["doc_id", "text_key"], "left").mapInArrow(
        _kept(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs again in stretches of 200 bytes, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
