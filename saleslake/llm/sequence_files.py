"""Token ids in Arrow files of equal-length sequences.

The ids of all texts, in order of their id, form one stream that is cut into sequences of equal
length. A file holds record batches of fixed-size lists, so a reader maps it into memory and finds
any sequence at a known place without copying or parsing. The mask of a sequence tells its ids from
the padding, which only the last sequence of a file can have.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.session import scratch_dir

from .hashing import pieces
from .tables import read_table, stored
from .tokens import encoder, tokenizer_file

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Sequences in a record batch.
BATCH_SEQUENCES = 256


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a path or URI, as Spark names it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


class SequenceWriter:
    """Writes one file of sequences. Ids are stored in 16 bits; larger vocabularies need `kind` uint32."""

    def __init__(self, path: str, length: int = SEQUENCE_TOKENS, kind: pa.DataType = pa.uint16()):
        self.length, self.kind, self.path = length, kind, path
        self.system, self.final = file_system(path)
        # Under a name of its own until it is whole, so that a repeated task leaves no half file.
        self.partial = f"{self.final}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}.partial"
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.system.create_dir(self.final.rpartition("/")[0], recursive=True)
        self.out = self.system.open_output_stream(self.partial)
        self.writer = pa.ipc.new_file(self.out, self.schema)
        self.waiting, self.size = [], 0

    def write(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind.to_pandas_dtype()))
        self.size += len(ids)
        full = self.length * BATCH_SEQUENCES
        if self.size >= full:
            ids = np.concatenate(self.waiting)
            for at in range(0, len(ids) - full + 1, full):
                self._batch(ids[at: at + full], full)
            self.waiting = [ids[len(ids) // full * full:]]
            self.size = len(self.waiting[0])

    def _batch(self, ids: np.ndarray, size: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < size)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            ids = np.concatenate(self.waiting)
            self._batch(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()
        self.out.close()
        self.system.move(self.partial, self.final)


class SequenceReader:
    """Reads sequences, or any stretch of the stream, from one file without loading the rest."""

    def __init__(self, path: str):
        system, plain = file_system(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(plain) if local else system.open_input_file(plain))
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        batch = self.reader.get_batch(number // BATCH_SEQUENCES)
        row = slice(number % BATCH_SEQUENCES * self.length, (number % BATCH_SEQUENCES + 1) * self.length)
        return batch.column("ids").values.to_numpy()[row], batch.column("mask").values[row].to_numpy(zero_copy_only=False)

    def stretch(self, start: int, size: int) -> np.ndarray:
        """`size` ids of the stream from `start`."""
        full = self.length * BATCH_SEQUENCES
        parts = [self.reader.get_batch(k).column("ids").values.to_numpy()[max(0, start - k * full): start + size - k * full]
                 for k in range(start // full, -(-(start + size) // full))]
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def id_kind(ids: Iterable[int]) -> pa.DataType:
    """The smallest type that holds every id of a vocabulary."""
    return pa.uint16() if max(ids, default=0) < 1 << 16 else pa.uint32()


def _write(definition, folder: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, writer, at = TaskContext.get().partitionId(), None, 0
        for rows, data, bounds in pieces(batches):
            path = f"{folder}/tokens-{number:06d}.arrow"
            tokens = encoder(definition.value)
            writer = writer or SequenceWriter(path, length, id_kind(tokens.tokenizer.get_vocab().values()))
            ids, ends = tokens.encode(data, bounds)
            writer.write(np.insert(ids, ends[1:], END_ID))
            sizes = np.diff(ends) + 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.full(len(sizes), number)), pa.array(at + np.cumsum(sizes) - sizes), pa.array(sizes)],
                ["doc_id", "file", "at", "n_tokens"])
            at += int(sizes.sum())
        if writer:
            writer.close()

    return run


def write_sequences(docs: DataFrame, folder: str, length: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Write the texts of `docs` (doc_id, text) to files tokens-<number>.arrow in a new shared folder.

    Every text ends with the id 0; a null or empty one is only that. Returns the index: doc_id, file
    (number), at (place in the file's stream), n_tokens and start (place in the stream of all files).
    Rows that repeat an id stand next to each other; null ids come first."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.mapInArrow(_write(tokenizer_file(docs.sparkSession, tokenizer), folder, length),
                                      f"doc_id {kind}, file long, at long, n_tokens long"), "index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return index.join(files, "file").select("doc_id", "file", "at", "n_tokens", (F.col("before") + F.col("at")).alias("start"))


def _checked(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, reader = None, None
        for batch in batches:
            crc = []
            for file, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != number:
                    number, reader = file, SequenceReader(f"{folder}/tokens-{file:06d}.arrow")
                crc.append(zlib.crc32(reader.stretch(at, size).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_checksums(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of every text, as the files hold them."""
    kind = index.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(_checked(folder), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences and report every document from the written files."""
    folder = scratch_dir(spark, "sequences")
    return read_checksums(write_sequences(read_table(spark, data_dir, "documents"), folder), folder)
