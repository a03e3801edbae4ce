"""Groups spelling variants: rare words that differ from a far more frequent one by a single letter.

Two words that differ by one inserted, deleted or replaced letter agree in one half of the longer one,
letter for letter. So words meet in groups that share a half, and each group's words are laid end to end,
with delimiters, in an index of sorted suffixes. A search reads a word from its end: the equal half narrows an
interval of suffix ranks step by step, and across the other half one error is allowed, for which the search
branches into the letters that the interval offers. For words that agree in their first half all are
reversed, so that the index is read from both ends.

At scale: a word is sent to the groups of its halves, four in all, and a group that many words share
is dealt to several tasks in which every two parts meet. Results grow with the pairs of near words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import cut

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words have this many letters and occurrences at least.
LEAST_LETTERS, LEAST_OCCURRENCES = 7, 2
#: A word is a variant of a near one that occurs this many times as often.
RATIO = 10
#: Words of a group that one task searches at once, and rows for which it builds one index.
PART_WORDS, INDEX_ROWS = 50_000, 100_000
#: Codes of the end of an indexed text and of the delimiters in it; letters follow.
END, DELIMITER = 0, 1


class SuffixIndex:
    """Suffixes of delimited words in sorted order, searched backwards by intervals of their ranks."""

    def __init__(self, words: list[np.ndarray]):
        """`words` are arrays of letter codes above DELIMITER, all different."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(sizes + 1) - sizes - 1  # the delimiter before each word
        text = np.full(int(sizes.sum()) + len(words) + 2, DELIMITER, np.int64)
        text[-1] = END
        text[np.arange(int(sizes.sum())) + np.repeat(np.arange(1, len(words) + 1), sizes)] = np.concatenate(words)
        self.size = len(text)
        self.order = self.sorted_suffixes(text)
        self.before = text[self.order - 1]
        self.letters = int(text.max()) + 1
        self.places = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    @staticmethod
    def sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Starts of the suffixes in order, from ranks of their first 1, 2, 4, ... letters."""
        rank, reach = text.copy(), 1
        while True:
            key = rank * (len(text) + text.max() + 2)
            key[:-reach] += rank[reach:] + 1
            order = np.argsort(key, kind="stable")
            new = np.ones(len(text), np.int64)
            new[1:] = key[order][1:] != key[order][:-1]
            rank[order] = np.cumsum(new) - 1
            if new.all():
                return order
            reach *= 2

    def extended(self, letter: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Interval bounds after one more letter to the left."""
        return np.searchsorted(self.places, letter * (self.size + 1) + bound)

    def offered(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for each letter that stands before suffixes of each interval."""
        number = np.minimum(high - low, self.letters)
        interval = np.repeat(np.arange(len(low)), number)
        k = np.arange(len(interval)) - np.repeat(np.cumsum(number) - number, number)
        # Of a wide interval all letters are tried, of a narrow one those that are there.
        letter = np.where((high - low > self.letters)[interval], k, self.before[np.minimum(low[interval] + k, self.size - 1)])
        both = np.unique(interval * self.letters + letter)
        return both // self.letters, both % self.letters

    def near(self, queries: list[np.ndarray], free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) where a word is the query with one of its first `free` letters replaced or left out."""
        sizes = np.fromiter(map(len, queries), np.int64, len(queries))
        codes, starts = np.concatenate(queries), np.cumsum(sizes) - sizes
        start = self.extended(np.array([DELIMITER] * 2), np.array([0, self.size]))
        query, low, high = np.arange(len(queries)), np.full(len(queries), start[0]), np.full(len(queries), start[1])

        def read(at, letter):
            """Extend intervals by a letter each and drop those that end there."""
            own, a, b = at
            a, b = self.extended(letter, a), self.extended(letter, b)
            return own[a < b], a[a < b], b[a < b]

        same = query, low, high
        for k in range(int((sizes - free).max())):
            exact = k < (sizes - free)[same[0]]
            done, rest = tuple(x[~exact] for x in same), tuple(x[exact] for x in same)
            more = read(rest, codes[(starts + sizes)[rest[0]] - 1 - k])
            same = tuple(np.concatenate(pair) for pair in zip(done, more))
        changed = tuple(np.zeros(0, np.int64) for _ in range(3))
        for left in range(int(free.max()), 0, -1):
            ready = free[same[0]] >= left
            waiting, at = tuple(x[~ready] for x in same), tuple(x[ready] for x in same)
            own = codes[starts[at[0]] + left - 1]
            interval, letter = self.offered(at[1], at[2])
            other = (letter > DELIMITER) & (letter != own[interval])
            interval, letter = interval[other], letter[other]
            replaced = read(tuple(x[interval] for x in at), letter)
            changed = read(changed, codes[starts[changed[0]] + left - 1])
            changed = tuple(np.concatenate(three) for three in zip(changed, replaced, at))  # `at` leaves its letter out
            same = tuple(np.concatenate(pair) for pair in zip(waiting, read(at, own)))
        query, low, _ = read(changed, np.full(len(changed[0]), DELIMITER))
        word = np.searchsorted(self.starts, self.order[low])
        both = np.unique(query * len(self.starts) + word)
        return both // len(self.starts), both % len(self.starts)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about INDEX_ROWS rows, cut between groups."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        if held.num_rows >= INDEX_ROWS:
            new = np.zeros(held.num_rows, bool)
            for name in ("half", "part", "other"):
                column = held.column(name).to_numpy()
                new[1:] |= column[1:] != column[:-1]
            if new.any():
                last = int(np.flatnonzero(new)[-1])
                yield held.slice(0, last)
                held = held.slice(last)
    if held is not None and held.num_rows:
        yield held


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group's searching words among its indexed ones, with their occurrences."""
    for table in _whole_groups(batches):
        indexed = table.filter(table.column("indexed")).group_by("text").aggregate([("n", "max")])
        asking = table.filter(table.column("asking")).group_by(["text", "free"]).aggregate([("n", "max")])
        if not indexed.num_rows or not asking.num_rows:
            continue
        sides = []
        for words in (indexed, asking):
            sizes = pc.utf8_length(words.column("text")).to_numpy()
            sides.append((np.frombuffer("".join(words.column("text").to_pylist()).encode("utf-32-le"), np.uint32), np.cumsum(sizes)[:-1]))
        codes = np.unique(np.concatenate([text for text, _ in sides]), return_inverse=True)[1] + DELIMITER + 1
        split = len(sides[0][0])
        words, queries = (np.split(part, ends) for part, (_, ends) in zip((codes[:split], codes[split:]), sides))
        query, word = SuffixIndex(words).near(queries, asking.column("free").to_numpy())
        found, near = asking.take(pa.array(query)), indexed.take(pa.array(word))
        yield from pa.table({"text": found.column("text"), "n": found.column("n_max"),
                             "near": near.column("text"), "near_n": near.column("n_max")}).to_batches()


def _pairs(words: DataFrame, turned: bool) -> DataFrame:
    """Near words that share the second half of the longer one; the first half, if `turned`."""
    texts = words.select((F.reverse("word") if turned else F.col("word")).alias("text"), "n", F.length("word").alias("size"))
    # A word is found by searching words that are as long, or longer by a letter.
    rows = texts.withColumn("longer", F.explode(F.array(F.lit(0), F.lit(1))))
    length = F.col("size") + F.col("longer")
    free = (length - F.floor(length / 2) if turned else F.floor(length / 2)).cast("int")
    rows = rows.select("text", "n", free.alias("free"), (F.col("longer") == 0).alias("own"),
                       F.xxhash64(length, F.right("text", (length - free).cast("int"))).alias("half"))
    rows = cut(rows)
    large = rows.groupBy("half").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts")).where("parts > 1")
    rows = rows.join(large, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("at", F.pmod(F.xxhash64("text"), F.col("parts")).cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    meetings = F.array_union(F.transform(every, lambda k: F.struct(F.col("at").alias("part"), k.alias("other"))),
                             F.transform(every, lambda k: F.struct(k.alias("part"), F.col("at").alias("other"))))
    met = rows.withColumn("meeting", F.explode(meetings)).select(
        "text", "n", "free", "half", "meeting.*", (F.col("own") & (F.col("meeting.part") == F.col("at"))).alias("asking"),
        (F.col("meeting.other") == F.col("at")).alias("indexed"))
    near = (met.repartition("half", "part", "other").sortWithinPartitions("half", "part", "other")
            .mapInArrow(_near, "text string, n long, near string, near_n long"))
    return near.withColumns({c: F.reverse(c) for c in ("text", "near")}) if turned else near


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of words (word, n) that differ by exactly one inserted, deleted or replaced letter, both ways round.

    Returns word, near and near_n."""
    pairs = _pairs(words, False).unionByName(_pairs(words, True))
    return pairs.select(F.col("text").alias("word"), "near", "near_n").union(pairs.select("near", "text", "n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that the forms (word, form) of each word lead to. They grow more frequent, so they never run in a circle."""
    found = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = cut(found.join(found.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        found = further.drop("moved")
        if further.where("moved").isEmpty():
            return found


def variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of a vocabulary (word, n), without nulls or repeated words.

    Returns word, n, form (the most frequent near word, if it occurs RATIO times as often or more;
    ties go to the first in code-point order), root (where the forms lead to, or the word itself),
    n_near (near words) and form_n. Words can hold any characters.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= RATIO * F.col("n")
    known = cut(words.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """doc_id and word for every run of `least` letters or more in the texts, with A-Z in lower case; null texts have none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def vocabulary(runs: DataFrame) -> DataFrame:
    """The words of `runs` (word) that are long and frequent enough to compare, with their occurrences n."""
    return runs.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)
