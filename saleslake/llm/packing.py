"""Packing documents into sequences of a fixed length with as little padding as possible.

How well lengths fit together depends only on how many pieces of each length there are. So the
packing is planned on that histogram: a configuration is a set of lengths that fits one sequence,
and a linear program asks how often to use each so that all pieces are covered by the fewest
sequences. Multiplicative weights solve it: lengths that lag behind gain weight, and a knapsack
over the weights finds the next configuration. Small steps, in which all lengths run out together, suit
few lengths with many pieces; where nearly every length occurs, larger steps that favour long pieces come
closer in the same time. Both are tried. The better solution is rounded down and the few pieces left
over are packed largest first. The plan has a bounded size; Spark deals the pieces out by it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .hashing import pieces
from .tables import cut, read_table
from .tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Configurations that the linear program tries at most.
ROUNDS = 1500
#: Ways to solve it: how much more a token of a long piece weighs, how strongly lengths that lag behind
#: gain weight, and the least number of steps.
SCHEDULES = ((0.0, 2.0, 400), (0.5, 0.05, 1))


def best_configuration(lengths: np.ndarray, values: np.ndarray, room: int) -> np.ndarray:
    """How often to take each length (ascending) so that they fit in `room` with the greatest total value."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    # Lengths that are worth more than the best that shorter ones make of the same room; the others are never needed.
    useful, own, sizes, worth = 0, 0, np.empty_like(lengths), np.empty(len(lengths))
    which = np.empty(len(lengths), np.int64)
    for size in range(1, room + 1):
        if useful:
            total = best[size - sizes[:useful]] + worth[:useful]
            k = int(total.argmax())
            best[size], taken[size] = total[k], which[k]
        if own < len(lengths) and lengths[own] == size:
            if values[own] > best[size]:
                best[size], taken[size] = values[own], own
                sizes[useful], worth[useful], which[useful] = size, values[own], own
                useful += 1
            own += 1
    out = np.zeros(len(lengths), np.int64)
    while room > 0 and taken[room] >= 0:
        out[taken[room]] += 1
        room -= int(lengths[taken[room]])
    return out


def plan(counts: np.ndarray, room: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Configurations (lengths, how often each, number of sequences) that hold counts[n] pieces of n tokens exactly."""
    solutions = [{}, *(solved(counts, room, *schedule) for schedule in SCHEDULES)]  # with few pieces, rounding can cost more than it gains
    return min((rounded(counts, room, solution) for solution in solutions), key=lambda found: sum(times for *_, times in found))


def solved(counts: np.ndarray, room: int, long: float, rate: float, steps: int) -> dict[bytes, tuple[np.ndarray, float]]:
    """A solution of the linear program: configurations and how often to use each, in fractions."""
    used: dict[bytes, tuple[np.ndarray, float]] = {}
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    need, most = counts.astype(float), counts @ np.arange(len(counts)) / room / steps
    for _ in range(ROUNDS):
        live = lengths[need[lengths] >= 1]
        if not len(live):
            break
        weight = live * np.exp(long * live / room + rate * need[live] / counts[live])
        taken = best_configuration(live, weight, room)
        some = taken > 0
        amount = min(float((need[live[some]] / taken[some]).min()), max(most, 1.0))
        need[live] -= taken * amount
        whole = np.zeros(room + 1, np.int64)
        whole[live] = taken
        key = whole.tobytes()
        used[key] = whole, used.get(key, (whole, 0.0))[1] + amount
    return used


def rounded(counts: np.ndarray, room: int, used: dict[bytes, tuple[np.ndarray, float]]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Whole numbers of sequences for a solution; the pieces left over are packed largest first."""
    left, found = counts.copy(), []
    for whole, amount in used.values():
        some = np.flatnonzero(whole)
        times = min(int(amount + 1e-9), int((left[some] // whole[some]).min()))
        if times:
            left -= whole * times
            found.append((some, whole[some], times))
    while left[1:].any():
        whole, space = np.zeros(room + 1, np.int64), room
        while len(fit := np.flatnonzero(left[1: space + 1] > whole[1: space + 1])):
            size = int(fit[-1]) + 1
            number = min(space // size, int(left[size] - whole[size]))
            whole[size] += number
            space -= number * size
        some = np.flatnonzero(whole)
        times = int((left[some] // whole[some]).min())
        left -= whole * times
        found.append((some, whole[some], times))
    return found


def _encode(definition, room: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of every document; `number` counts the task's pieces of each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(room + 1, np.int64)
        for rows, data, bounds in pieces(batches):
            ids, ends = encoder(definition.value).encode(data, bounds)
            ids = np.insert(ids, ends[1:], END_ID).astype("<u4")
            ends = ends + np.arange(len(ends))
            sizes = np.diff(ends)
            number = -(-sizes // room)
            text = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
            # Only the first piece can be shorter than a sequence.
            last = ends[1:][text] - (number[text] - 1 - piece) * room
            first = np.maximum(last - room, ends[text])
            length = last - first
            order = np.argsort(length, kind="stable")
            ranks = np.empty(len(length), np.int64)
            ranks[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            raw = ids.tobytes()
            crc = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(first.tolist(), last.tolist())]
            columns = [rows.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(first - ends[text]),
                       pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(text), task)), pa.array(seen[length] + ranks)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, ids.size).astype(np.int32)), pa.array(ids.view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)
            seen += np.bincount(length, minlength=room + 1)

    return run


def _placed(table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each piece the place that the plan has for its number among the pieces of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, start, sequence, times, offset = table.value
        key = length * (1 << 50) + start
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(key, own * (1 << 50) + rank, "right") - 1
            turn, place = np.divmod(rank - start[at], times[at])
            columns = [batch.column(n) for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[at] + place), pa.array(offset[at] + turn * own)],
                                             [*(n for n in batch.schema.names if n != "rank"), "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, room: int = SEQUENCE_TOKENS, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack the texts of `docs` (doc_id, text) into sequences of at most `room` tokens.

    Every text ends with an end id; a null or empty one is only that id. Longer texts are cut into
    pieces of `room` tokens, of which the first can be shorter. Rows that repeat an id, or have none, are
    packed like any other. Returns per piece: doc_id, piece,
    start (in its text), length, ids_crc32, sequence_id and offset (its place), and its ids if asked.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    ids = ", ids array<int>" * with_ids
    encoded = cut(docs.select("doc_id", "text").mapInArrow(
        _encode(tokenizer_file(spark, tokenizer), room, with_ids), f"{kinds}, task long, number long{ids}"))
    # A piece's rank among all of its length: the counts of the tasks before, then its number in its own.
    tasks = cut(encoded.groupBy("length", "task").agg(F.count("*").alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = np.zeros(room + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row for each length
        counts[row["length"]] = row["n"]
    rows, sequence, used = [], 0, np.zeros(room + 1, np.int64)
    for lengths, takes, times in plan(counts, room):
        offset = 0
        for size, take in zip(lengths.tolist(), takes.tolist()):
            rows.append((size, used[size], sequence, times, offset))
            used[size] += times * take
            offset += size * take
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    ranked = encoded.join(tasks.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), ["length", "task"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, (F.col("before") + F.col("number")).alias("rank")).mapInArrow(
        _placed(spark.sparkContext.broadcast(table)), f"{kinds}{ids}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack(read_table(spark, data_dir, "documents"))
