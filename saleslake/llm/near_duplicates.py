"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct 5-word shingles. One permutation scatters the shingles over
the 32-bit numbers; a second one, shifted by k, gives the k-th signature coordinate as the minimum
over the set. Documents that agree on all coordinates of a band are candidates. Candidates are
confirmed on their full shingle sets, and confirmed links are closed transitively.

At scale: documents with the same set are one class from the first shuffle on, so thousands of
copies cost one row; a bucket links its members to its smallest one, never to each other; and the
full sets of candidates are compared in groups of bounded size, where a link is sought only between
documents that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .hashing import mix, pieces, text_bytes
from .tables import components, cut, groups, read_table, text_key
from .words import SPACED, Words, distinct_runs

SHINGLE_WORDS = 5
#: A link needs 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75
#: 40 bands of 5 coordinates miss a pair at the threshold with a probability of 2 in 100,000.
BANDS, ROWS = 40, 5
#: Shingles of the documents that one task compares at once.
GROUP_SHINGLES = 1_000_000


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates, one row per set; sets must not be empty."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((BANDS * ROWS, len(bounds) - 1), np.uint32)
    value, shifted = np.empty_like(scattered), np.empty_like(scattered)
    for k in range(BANDS * ROWS):
        np.add(scattered, np.uint32(k), out=value)
        for factor, shift in ((0x85EBCA6B, 16), (0xC2B2AE35, 13)):
            np.right_shift(value, np.uint32(shift), out=shifted)
            np.bitwise_xor(value, shifted, out=value)
            np.multiply(value, np.uint32(factor), out=value)
        out[k] = np.minimum.reduceat(value, bounds[:-1])
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; bands do not share keys."""
    keys = np.zeros((len(signature), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys + signature[:, row::ROWS].astype(np.uint64))
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in pieces(batches):
        shingles, ends = distinct_runs(Words(data, bounds, SPACED), SHINGLE_WORDS)
        sizes = np.diff(ends)
        full = np.flatnonzero(sizes)
        sums = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
        keys = np.zeros((0, BANDS), np.uint64)
        if len(full):
            starts = np.append(ends[full], len(shingles))
            sums[0][full] = np.add.reduceat(mix(shingles), starts[:-1])
            sums[1][full] = np.add.reduceat(mix(~shingles), starts[:-1])
            keys = band_keys(signatures(shingles, starts))
        offsets = np.concatenate([[0], np.cumsum(sizes > 0) * BANDS]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("text_key"), pa.array(sizes.astype(np.int64)),
             *(pa.array(x.view(np.int64)) for x in sums),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64).ravel()))],
            ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"])


def linked(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, the first set of its component under exact links.

    Every pair of sets that end in different components has been compared: sets of the smallest
    components are compared with all others first, until the rest is one component.
    """
    n, sizes = len(bounds) - 1, np.diff(bounds)
    item = np.unique(shingles, return_inverse=True)[1]
    label, pending, marked = np.arange(n), np.ones(n, bool), np.zeros(len(shingles), bool)
    while True:
        members = np.bincount(label, minlength=n)[label]
        left = np.flatnonzero(pending)
        if not len(left) or (label[left] == label[left[0]]).all():
            return label
        one = left[np.argmin(members[left])]
        own = item[bounds[one]: bounds[one + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[item], bounds[:-1], dtype=np.int64)
        marked[own] = False
        pending[one] = False
        near = 100 * common >= SIMILARITY * (sizes + sizes[one] - common)
        joined = np.zeros(n, bool)
        joined[label[near]] = True
        joined = joined[label]
        label[joined] = label[joined].min()


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["cluster", "part", "other"]):
        texts = group.column("text").combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        sets, bounds = distinct_runs(Words(*text_bytes(texts), SPACED), SHINGLE_WORDS)
        first = linked(sets, bounds)
        ids = group.column("doc_id").combine_chunks()
        yield from pa.table({"a": ids, "b": ids.take(pa.array(first))}).to_batches()


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles, two sums that identify its set, and its band keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_key().alias("text_key"), "text")
    return cut(rows.mapInArrow(_sketch, f"doc_id {kind}, text_key long, n_shingles long, set_a long, set_b long, bands array<long>"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of every row of `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, text_key, n_shingles, component_id (the smallest doc_id of the group) and kept
    (whether the row has that id). A null or wordless text has no shingles and is alone in its
    group. Repeated rows share their values. Rows without an id start no group: they are in that of
    the rows with ids that they resemble, and kept if there are none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = shingle_sets(docs)
    classes = cut(sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(
        F.min_by(F.struct("doc_id", "text_key", "bands"), F.struct("doc_id", "text_key")).alias("first"),
        F.first("n_shingles").alias("n_shingles")).select("set_a", "set_b", "n_shingles", "first.*"))
    buckets = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    clusters = components(buckets.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    members = clusters.join(classes.select(F.col("doc_id").alias("node"), "text_key", "n_shingles"), "node")
    # A large cluster is dealt to several parts, and every two parts meet in one task.
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = (members.join(parts, "component").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 2, F.lit(0)))))
               .withColumn("other", F.col("other") + F.when((F.col("parts") > 1) & (F.col("other") >= F.col("own")), 1).otherwise(0))
               .select(F.col("node").alias("doc_id"), "text_key", F.col("component").alias("cluster"),
                       F.least("own", "other").alias("part"), F.greatest("own", "other").alias("other")))
    texts = docs.select("doc_id", text_key().alias("text_key"), "text").join(members, ["doc_id", "text_key"])
    near = (texts.repartition("cluster", "part", "other").sortWithinPartitions("cluster", "part", "other", "doc_id")
            .mapInArrow(_link, f"a {kind}, b {kind}"))
    found = components(near)
    groups_of = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("group_id"))
    return (sets.join(groups_of, ["set_a", "set_b"], "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with all its columns and one row of every near-duplicate group: the one with the smallest id.

    Of rows that repeat an id and its text, one stays."""
    # Hashes of the id are never null, so rows without an id find themselves again as well.
    names = {"~id": F.xxhash64("doc_id"), "~text": text_key()}
    kept = near_duplicates(docs).where("kept").select(F.xxhash64("doc_id").alias("~id"), F.col("text_key").alias("~text")).distinct()
    chosen = docs.withColumns(names).join(kept, list(names), "left_semi")
    number = F.row_number().over(Window.partitionBy(*names).orderBy(*names))
    return chosen.withColumn("~number", number).where(F.col("~number") == 1).drop(*names, "~number")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count, near-duplicate group and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")
