"""Fuzzy passages that repeat across documents, found by collinear chaining.

Seeds are 5-word runs picked by their hash, so that equal passages pick equal seeds. A seed that
several documents hold links each of them to the first, never to each other: one shuffle brings the
holders of a seed together in order. Of a seed that very many documents hold, each batch of texts sends
only its own first holder there and links the others to that one. As other documents can
hold the seeds of a passage before the first one that holds all of it, whole 50-word windows are
seeds as well, wherever the text around them varies between its copies. The links of a
document with one first document are chained: a chain runs forward in both texts and pays for what
it skips, and its best predecessor comes from a Fenwick tree of prefix maxima, or from the matches
nearby if that one lies too far back. Each chain is then aligned on the words of both texts, which
gives the passage's exact ends and its identity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .hashing import PrefixHash, mix, pieces, sliding_min, text_bytes
from .tables import cut, read_table
from .words import SPACED, Words

SEED_WORDS = 5
#: One run in this many is a seed, by its hash alone: words that change nearby do not matter.
SEED_SHARE = 3
#: Passages have this many words and this share of equal words at least.
PASSAGE_WORDS = 50
IDENTITY = 0.75
#: A chain is split where it skips more bytes than this; about 40 words.
GAP_BYTES = 300
#: What a chain pays for each skipped byte, in seeds.
GAP_COST = 1 / 1000
#: Bytes on both sides of a chain in which the passage's ends are looked for.
MARGIN_BYTES = 400
#: Every window of a passage's least length holds so many runs of CORE_WORDS words; the least of them is its core.
CORE_WINDOW = 16
CORE_WORDS = PASSAGE_WORDS - CORE_WINDOW + 1
#: Bits in a map for each repeated core, and its smallest and largest size. Cores that share a bit only add seeds.
CORE_BITS, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 30
#: Bits of a stretch's own hash beside those of its core.
WHOLE_BITS = 24
#: A seed that stands more often in one batch of texts is linked there already.
BUSY_SEED = 64


class Stretches:
    """Neighbouring windows of PASSAGE_WORDS words in one text that have the same core."""

    def __init__(self, words: Words):
        self.hashes = PrefixHash(words.hashes)
        counts = np.diff(words.first)
        last = np.repeat(words.first[1:], counts)
        #: The first word of every window.
        self.windows = np.flatnonzero(np.arange(len(last)) + PASSAGE_WORDS <= last)
        low = np.uint64((1 << 24) - 1)
        cores = self.hashes.sliding(CORE_WORDS)
        order = cores & ~low | (np.arange(len(cores), dtype=np.uint64) & low)
        at = (sliding_min(order, CORE_WINDOW) & low).astype(np.int64)[self.windows]
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (np.diff(self.windows) != 1)
        self.starts = np.flatnonzero(new)
        self.sizes = np.diff(np.r_[self.starts, len(at)])
        self.cores = cores[at[self.starts]].view(np.int64)

    def whole(self) -> np.ndarray:
        """Hash of all words of each stretch."""
        first = self.windows[self.starts]
        return self.hashes.of(first, first + self.sizes - 1 + PASSAGE_WORDS)


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, bounds in pieces(batches):
        found = Stretches(Words(data, bounds, SPACED))
        # Both hashes share one number: these rows are many, and each is shuffled.
        low = np.uint64((1 << WHOLE_BITS) - 1)
        both = np.sort(found.cores.view(np.uint64) << np.uint64(WHOLE_BITS) | found.whole() & low)
        # Of the stretches here with one core, the lowest and the highest tell whether there are several and whether they differ.
        new = np.diff(both >> np.uint64(WHOLE_BITS)) != 0
        ends = np.ones(len(both), bool)
        ends[1:-1] = new[:-1] | new[1:]
        yield pa.RecordBatch.from_arrays([pa.array(both[ends].view(np.int64))], ["stretch"])


def _core_maps(texts: DataFrame) -> np.ndarray:
    """Two bit maps: cores that stand in several stretches, and those whose stretches differ."""
    core = F.shiftrightunsigned("stretch", WHOLE_BITS)
    cores = cut(texts.mapInArrow(_cores, "stretch long").repartition(core).groupBy(core.alias("core")).agg(
        F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("n > 1"))
    size = min(max(1 << (CORE_BITS * cores.count()).bit_length(), LEAST_BITS), MOST_BITS)
    bit = F.pmod("core", F.lit(size)) + 1
    both = F.when(F.col("low") != F.col("high"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    bits = cores.select(F.explode(both).alias("map"), F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    maps = np.zeros((2, size // 8), np.uint8)
    found = bits.groupBy("map", "bucket").agg(F.bitmap_construct_agg("position").alias("bits")).toArrow()  # MOST_BITS at most
    for number, bucket, part in zip(*(found.column(c).to_pylist() for c in ("map", "bucket", "bits"))):
        maps[number, (bucket - 1) * len(part): bucket * len(part)] = np.frombuffer(part, np.uint8)
    return maps


def _window_seeds(words: Words, maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of repeated stretches: as a whole if all copies are alike, else window by window."""
    found = Stretches(words)
    bit = (found.cores & (1 << 64 - WHOLE_BITS) - 1) % (8 * maps.shape[1])
    repeated, varied = (maps[:, bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
    alike = repeated & ~varied
    windows = found.windows[np.repeat(varied, found.sizes)]
    return (np.concatenate([found.whole()[alike], found.hashes.of(windows, windows + PASSAGE_WORDS)]),
            np.concatenate([found.windows[found.starts[alike]], windows]))


def _linked_here(seeds: np.ndarray, text: np.ndarray, place: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link the holders of each busy seed to its first one among these texts, whose order is `rank`.

    Returns the seeds, where linked ones are replaced by numbers of their own, and the row that each is linked to or -1."""
    which, counts = np.unique(seeds, return_inverse=True, return_counts=True)[1:]
    first, busy = np.full(len(seeds), -1), np.flatnonzero(counts[which] > BUSY_SEED)
    if not len(busy):
        return seeds, first
    busy = busy[np.lexsort((place[busy], text[busy], rank[text[busy]], which[busy]))]
    new = np.ones(len(busy), bool)
    new[1:] = which[busy][1:] != which[busy][:-1]
    leader = busy[new][np.cumsum(new) - 1]
    # The first text itself stays, with all places where it holds the seed.
    linked = rank[text[busy]] != rank[text[leader]]
    busy, seeds = busy[linked], seeds.copy()
    first[busy] = leader[linked]
    own = mix(seeds[busy] + mix(text[busy].astype(np.uint64) << np.uint64(32) | place[busy].astype(np.uint64)))
    seeds[busy] = own & ~np.uint64(1) | seeds[busy] & np.uint64(1)
    return seeds, first


def packed(place: F.Column) -> F.Column:
    """A place, `copy` << 32 | byte, with its zero bytes in one run, as that compresses best."""
    return F.shiftleft(place, 48).bitwiseOR(place.bitwiseAND(0xFFFF << 32)).bitwiseOR(F.shiftright(place, 16).bitwiseAND(0xFFFF))


def unpacked(place: str, copy: str, at: str) -> list[F.Column]:
    """Both numbers of a packed place as columns."""
    return [F.expr(f"int(({place} >> 32) & 65535)").alias(copy), F.expr(f"int(shiftrightunsigned({place}, 48) | ({place} & 65535) << 16)").alias(at)]


def _seeds(maps) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Picked 5-word runs, as even hashes, and windows, as odd ones.

    Seeds are most of what is shuffled, so 48 bits of the hash share a number with the low 16 bits of the place in
    the text, and its high bits one with the text's `copy`. Columns stand in an order that leaves their zero bytes
    in one run, as that compresses best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in pieces(batches):
            words = Words(data, bounds, SPACED)
            runs = PrefixHash(words.hashes).sliding(SEED_WORDS)
            at = np.flatnonzero(runs < np.uint64(2**64 // SEED_SHARE))
            at = at[at + SEED_WORDS <= words.first[np.searchsorted(words.first, at, "right")]]
            windows, first = _window_seeds(words, maps.value)
            seeds = np.concatenate([runs[at] & ~np.uint64(1), windows | np.uint64(1)])
            at = np.concatenate([at, first])
            text = np.searchsorted(words.first, at, "right") - 1
            place = (words.starts[at] - bounds[text]).astype(np.int32)
            seeds, first = _linked_here(seeds, text, place, pc.rank(rows.column("doc_id"), tiebreaker="dense").to_numpy())
            copy, place = rows.column("copy").to_numpy().astype(np.int64)[text], place.astype(np.int64)
            high, seeds = pa.array(copy << 48 | place >> 16), seeds.view(np.int64) << 16 | place & 65535
            ids = rows.column("doc_id").take(pa.array(text))
            own = pa.StructArray.from_arrays([ids, pa.array(copy << 32 | place)], ["doc_id", "place"])
            yield pa.RecordBatch.from_arrays([own.take(pa.array(first, mask=first < 0)), high, pa.array(seeds), ids],
                                             ["first", "high", "seed", "doc_id"])

    return run


def chains(x: np.ndarray, y: np.ndarray, enough: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Chains of matches (x, y), given in order of x, as (first, last) indices.

    They have two or more matches, or a single one that is `enough`."""
    rank = np.unique(y, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    tree: list[tuple[float, int]] = [(0.0, -1)] * size
    before, after = [-1] * len(x), [True] * len(x)
    score = [1.0] * len(x)
    start = 0
    for i in range(len(x)):
        # Matches at the same x are not each other's predecessors: they enter the tree together.
        if x[i] != x[start]:
            for j in range(start, i):
                value, k = (score[j] + GAP_COST * float(x[j] + y[j]), j), int(rank[j])
                while k < size:
                    tree[k] = max(tree[k], value)
                    k += k & -k
            start = i
        best, k = (0.0, -1), int(rank[i]) - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        j = best[1]
        if j >= 0 and max(x[i] - x[j], y[i] - y[j]) > GAP_BYTES:
            # The best one belongs to another passage, which must not hide those nearby.
            near = range(int(np.searchsorted(x, x[i] - GAP_BYTES)), start)
            best = max(((score[k] + GAP_COST * float(x[k] + y[k]), k) for k in near if 0 < y[i] - y[k] <= GAP_BYTES), default=(0.0, -1))
            j = best[1]
        if j >= 0 and best[0] > GAP_COST * float(x[i] + y[i]):
            score[i], before[i] = 1 + best[0] - GAP_COST * float(x[i] + y[i]), j
            after[j] = False
    found = []
    for last in (i for i in range(len(x)) if after[i] and (before[i] >= 0 or enough is not None and enough[i])):
        first = last
        while before[first] >= 0:
            first = before[first]
        found.append((first, last))
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each document with each first document; rows come sorted by both and `at`."""
    names, held = ["doc_id", "copy", "first_id", "first_copy"], None

    def run(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        x, y, window = (table.column(c).to_numpy() for c in ("at", "first_at", "window"))
        # Rows that repeat an id and its text give the same matches again.
        new = np.ones(len(x), bool)
        new[1:] = (x[1:] != x[:-1]) | (y[1:] != y[:-1])  # a window comes before a run at the same place
        new[starts[:-1]] = True
        rows = np.flatnonzero(new)
        bounds = np.searchsorted(rows, starts)
        # Matches that all run forward in small steps are one chain, whatever they score.
        steps = np.stack([np.diff(x[rows]), np.diff(y[rows])])
        wide = np.r_[0, np.cumsum(((steps <= 0) | (steps > GAP_BYTES)).any(axis=0))]
        straight = wide[bounds[1:] - 1] == wide[bounds[:-1]]
        enough = (np.diff(bounds) > 1) | window[rows[bounds[:-1]]]
        pairs = [np.stack([rows[bounds[:-1]], rows[bounds[1:] - 1]], axis=1)[straight & enough]]
        for a, b in zip(bounds[:-1][~straight], bounds[1:][~straight]):
            own = rows[a:b]
            pairs.append(own[np.array(chains(x[own], y[own], window[own]), np.int64).reshape(-1, 2)])
        first, last = np.concatenate(pairs).T
        out = table.select(names).take(pa.array(first)).combine_chunks()
        spans = {"start": x[first], "end": x[last], "first_start": y[first], "first_end": y[last]}
        return pa.table({**{n: out.column(n) for n in names}, **{k: pa.array(v.astype(np.int32)) for k, v in spans.items()}})

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
        if not table.num_rows:
            continue
        new = np.zeros(table.num_rows - 1, bool)
        for name in names:
            column = table.column(name)
            new |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        yield from run(table, starts).to_batches()
        held = table.slice(int(starts[-1]))
    if held is not None:
        yield from run(held, np.array([0, held.num_rows])).to_batches()


def word_distance(a: list[int], b: list[int]) -> int:
    """Edit distance of two word sequences, with one bit per word of `a` (Myers' bit vectors)."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    plus, minus, distance = full, 0, len(a)
    for word in b:
        match = places.get(word, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(diagonal | up)), up & diagonal
    return distance


def extended(a: np.ndarray, b: np.ndarray, start: np.ndarray, room: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words agree in `a` from each of start[0] on and in `b` from start[1] on, as counts for both.

    They agree past single edits that a seed's worth of equal words follows, and past changed words as
    long as the share of equal ones stays above IDENTITY. In both, `room` words are looked at; with a
    `step` of -1, backwards."""
    done, left = np.zeros_like(start), np.arange(start.shape[1])

    def equal(at: np.ndarray, width: int) -> np.ndarray:
        places = np.arange(width)
        own, other = (words.take(first[:, None] + step * places, mode="clip") for words, first in zip((a, b), start[:, left] + step * at))
        return (own == other) & (places < (room[:, left] - at).min(axis=0)[:, None])

    while len(left):
        at = done[:, left]
        # One place more than any row has left, so that every row's agreement ends.
        same = equal(at, int((room[:, left] - at).min(axis=0).max(initial=0)) + 1)
        agreed = (~same).argmax(axis=1)
        gain = np.cumsum(np.where(same, 1 - IDENTITY, -IDENTITY), axis=1)
        best = gain.argmax(axis=1)
        moved = np.where((best >= agreed) & (gain[np.arange(len(left)), best] > 0), best + 1, agreed)
        on, going = at + moved, moved > agreed
        for edit in ((1, 0), (0, 1), (1, 1)):
            behind = at + agreed + np.array(edit)[:, None]
            after = equal(behind, SEED_WORDS).all(axis=1)
            on, going = np.where(after, behind, on), going | after
        done[:, left] = on
        left = left[going]
    return done


def completed(a: np.ndarray, b: np.ndarray, ends: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many words short stretches grow at their start and end to have PASSAGE_WORDS words.

    `ends` are the words before and behind each stretch and `room` the words that may be looked at there, both
    for `a` and `b`. The new ends are equal words as well, with the fewest changed ones between; 0 where that
    would leave too few equal words."""
    reach, gains = np.arange(PASSAGE_WORDS), []
    for at, left, step in zip(ends, room, (-1, 1)):
        own, other = (words.take(first[:, None] + step * reach, mode="clip") for words, first in zip((a, b), at))
        same = (own == other) & (reach < left.min(axis=0)[:, None])
        gain = np.where(same, np.cumsum(np.where(same, 1 - IDENTITY, -IDENTITY), axis=1), -np.inf)
        gains.append(np.pad(gain, ((0, 0), (1, 0))).astype(np.float32))
    size = (ends[1] - ends[0] - 1).min(axis=0)
    total = gains[0][:, :, None] + gains[1][:, None, :]
    total[size[:, None, None] + np.add.outer(np.arange(PASSAGE_WORDS + 1), np.arange(PASSAGE_WORDS + 1)) < PASSAGE_WORDS] = -np.inf
    total = total.reshape(len(size), (PASSAGE_WORDS + 1) ** 2)
    best = total.argmax(axis=1)
    enough = total[np.arange(len(size)), best] + (1 - IDENTITY) * size >= 0
    return np.where(enough, np.stack(np.divmod(best, PASSAGE_WORDS + 1)), 0)


def edits(a: np.ndarray, b: np.ndarray) -> int:
    """Edit distance of two word sequences; equal words at both ends do not count."""
    for _ in range(2):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        n = int(differ[0]) if len(differ) else n
        a, b = a[n:][::-1], b[n:][::-1]
    return word_distance(a.tolist(), b.tolist())


def equal_stretches(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches of PASSAGE_WORDS words or more that `a` shares with `b`: first word in both, and words."""
    own, other = (PrefixHash(x).sliding(PASSAGE_WORDS) for x in (a, b))
    kinds, places = np.unique(other, return_index=True)
    at = np.flatnonzero(np.isin(own, kinds))
    to = places[np.searchsorted(kinds, own[at])]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(to) != 1)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(at)]) - 1 + PASSAGE_WORDS
    return list(zip(at[starts].tolist(), to[starts].tolist(), sizes.tolist()))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ends and identity of the passage around each chain, from the words of both slices."""
    names = ["doc_id", "text_key", "start", "end", "first_id", "first_start", "n_words", "identity"]
    for batch in batches:
        sides = [Words(*text_bytes(batch.column(c).cast(pa.large_binary()).view(pa.large_string())), SPACED) for c in ("slice", "first_slice")]
        bases = [text_bytes(batch.column(c).cast(pa.large_binary()).view(pa.large_string()))[1] for c in ("slice", "first_slice")]
        column = {c: batch.column(c).to_numpy() for c in ("start", "end", "slice_at", "first_start", "first_end", "first_slice_at")}
        spans = []
        for words, base, names_of in zip(sides, bases, (("start", "end", "slice_at"), ("first_start", "first_end", "first_slice_at"))):
            start, end, at = (column[c] for c in names_of)
            # A slice can begin and end inside a word, or even inside a character.
            low, high = words.first[:-1] + (at > 0), words.first[1:] - (np.diff(base) == end + 2 * MARGIN_BYTES - at)
            first, last = (np.clip(np.searchsorted(words.starts, base[:-1] + place - at), low, high) for place in (start, end))
            spans.append([low, first, np.minimum(last + SEED_WORDS, high), high])
        low, first, last, high = np.array(spans, np.int64).transpose(1, 0, 2)
        left, right = sides[0].hashes, sides[1].hashes
        first = first - extended(left, right, first - 1, first - low, -1)
        last = last + extended(left, right, last, high - last)
        # A changed word near an end must not cost a passage the words behind it that it needs.
        short = np.flatnonzero((last - first).min(axis=0) < PASSAGE_WORDS)
        before, behind = completed(left, right, np.stack([first - 1, last])[:, :, short], np.stack([first - low, high - last])[:, :, short])
        first[:, short] -= before
        last[:, short] += behind
        same = (np.diff(last - first, axis=0)[0] == 0) & (PrefixHash(left).of(first[0], last[0]) == PrefixHash(right).of(first[1], last[1]))
        rows, out = [], []
        for i in np.flatnonzero((last - first).min(axis=0) >= PASSAGE_WORDS).tolist():
            (a, c), (b, d) = first[:, i].tolist(), last[:, i].tolist()
            identity = 1.0 if same[i] else 1 - edits(left[a:b], right[c:d]) / max(b - a, d - c)
            # Different words between two passages can spoil both, but not the equal stretches.
            kept = [(a, c, b - a, identity)] if identity >= IDENTITY else [
                (a + x, c + y, n, 1.0) for x, y, n in equal_stretches(left[a:b], right[c:d])]
            at = column["slice_at"][i] - bases[0][i]
            for a, c, n, identity in kept:
                rows.append(i)
                out.append((sides[0].starts[a] + at, sides[0].ends[a + n - 1] + at, sides[1].starts[c] + column["first_slice_at"][i] - bases[1][i], n, identity))
        start, end, first_start, n_words, identity = np.array(out, np.float64).reshape(-1, 5).T
        whole = [pa.array(v.astype(np.int64)) for v in (start, end, first_start, n_words)]
        own = {c: batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "text_key", "first_id")}
        yield pa.RecordBatch.from_arrays([own["doc_id"], own["text_key"], *whole[:2], own["first_id"], *whole[2:], pa.array(identity)], names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of `docs` (doc_id, text) that an earlier document, by id, holds as well.

    Returns doc_id, text_key, start, end (bytes of the UTF-8 text), first_id, first_start, n_words
    and identity. Passages of one document can overlap. Null ids and null or short texts have none;
    rows that repeat an id are no copies of each other.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # `copy` tells apart the texts of a repeated id. Two that agree in it are both compared, word by word.
    texts = docs.where("doc_id is not null").selectExpr("doc_id", "hash(text) & 65535 AS copy", "text")
    maps = docs.sparkSession.sparkContext.broadcast(_core_maps(texts))
    seeds = texts.mapInArrow(_seeds(maps), f"first struct<doc_id: {kind}, place: long>, high long, seed long, doc_id {kind}")
    seeds = seeds.repartition(F.expr("seed >> 16")).selectExpr(
        "seed >> 16 AS seed", "first", "doc_id", "shiftrightunsigned(high, 48) << 32 | (high & 65535) << 16 | seed & 65535 AS place")
    in_order = Window.partitionBy("seed").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = {c: F.coalesce(f"first.{c}", F.first(c).over(in_order)) for c in ("place", "doc_id")}
    hits = (seeds.select("seed", "place", "doc_id", first["place"].alias("first_place"), first["doc_id"].alias("first_id")).where("doc_id != first_id")
            .select(F.expr("seed % 2 != 0").alias("window"), packed(F.col("place")).alias("place"), "doc_id", packed(F.col("first_place")).alias("first_place"), "first_id"))
    found = (hits.repartition("doc_id", "first_id")
             .select("doc_id", "first_id", *unpacked("place", "copy", "at"), *unpacked("first_place", "first_copy", "first_at"), "window")
             .sortWithinPartitions("doc_id", "copy", "first_id", "first_copy", "at", "first_at", F.desc("window"))
             .mapInArrow(_chained, f"doc_id {kind}, copy int, first_id {kind}, first_copy int, start int, end int, first_start int, first_end int"))

    def cut_out(text: str, start: str, end: str, name: str) -> list[F.Column]:
        at = F.greatest(F.col(start) - MARGIN_BYTES, F.lit(0))
        return [F.substring(F.col(text).cast("binary"), at + 1, F.col(end) + 2 * MARGIN_BYTES - at).alias(name), at.alias(f"{name}_at")]

    texts = texts.repartition("doc_id", "copy")  # one shuffle for both joins
    firsts_text = texts.select(F.col("doc_id").alias("first_id"), F.col("copy").alias("first_copy"), F.col("text").alias("first_text"))
    slices = (found.join(texts, ["doc_id", "copy"])
              .select(*found.columns, F.hash("text").alias("text_key"), *cut_out("text", "start", "end", "slice"))
              .join(firsts_text, ["first_id", "first_copy"])
              .select(*found.columns, "text_key", "slice", "slice_at", *cut_out("first_text", "first_start", "first_end", "first_slice")))
    return slices.mapInArrow(_aligned, f"doc_id {kind}, text_key int, start long, end long, first_id {kind}, first_start long, n_words long, identity double")


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("~spans").to_pylist()):
            if spans:
                data, kept, at = text.encode(), [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    kept.append(data[at: max(at, span["start"])])
                    at = max(at, span["end"])
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        names = [n for n in batch.schema.names if n != "~spans"]
        yield pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.field("text").type) if n == "text" else batch.column(n) for n in names], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with all its columns; passages that an earlier document holds are cut from the texts."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("~id"), F.col("text_key").alias("~key")).agg(
        F.collect_set(F.struct("start", "end")).alias("~spans"))
    joined = docs.join(spans, (docs["doc_id"] == spans["~id"]) & (F.hash(docs["text"]) == spans["~key"]), "left")
    return joined.select(*(docs[c] for c in docs.columns), "~spans").mapInArrow(_without, docs.schema)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "end", "n_words", F.col("first_id").alias("first_doc_id"), "first_start", "identity").distinct()
