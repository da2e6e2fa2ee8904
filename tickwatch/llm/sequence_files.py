"""Token ids in Arrow files of equal-length sequences, open to zero-copy random access.

Documents are encoded in ascending ``doc_id`` order, one file for each range
of ids. A file is an Arrow IPC file whose record batches hold fixed-size lists:
``ids`` and ``mask`` (false on the padding after the file's last id). A memory-
mapped file gives any sequence as a numpy view, without reading the others.
An index table names the place of every document.

Files are written under names of their own, and the index lists only those of
tasks that ended well, so a repeated task leaves at most an unused file.

Defined cases: a null text is an empty text, whose only token is the end
token; a null ``doc_id`` comes first; rows that repeat a ``doc_id`` stand next
to each other in order of their text; an empty table gives an empty index.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.encoding import encoder
from tickwatch.llm.tables import saved
from tickwatch.llm.words import text_chunks

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 256


class SequenceWriter:
    """Writes a stream of ids as sequences, a record batch at a time."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.written = self.held = 0

    def add(self, ids: np.ndarray) -> int:
        """Append a document's ids; returns the position of the first."""
        position = self.written + self.held
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= SEQUENCES_PER_BATCH * self.length:
            self._flush(SEQUENCES_PER_BATCH * self.length)
        return position

    def _flush(self, batch: int) -> None:
        ids = np.concatenate(self.waiting)
        while len(ids) >= batch:
            self._write(ids[:batch], batch)
            ids = ids[batch:]
        self.waiting, self.held = [ids], len(ids)

    def _write(self, ids: np.ndarray, size: int) -> None:
        padded = np.zeros(size, self.dtype)
        padded[:len(ids)] = ids
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(size) < len(ids))]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.written += len(ids)

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            self._write(ids, -(-len(ids) // self.length) * self.length)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to a file of sequences; on a local disk without copying."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.source = pa.memory_map(name) if local else system.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def _values(self, batch: int, column: str) -> pa.Array:
        if batch != self._at:
            self._at, self._batch = batch, self.file.get_batch(batch)
        return self._batch.column(column).flatten()

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        part = slice(row * self.length, (row + 1) * self.length)
        return (self._values(batch, "ids").to_numpy()[part],
                self._values(batch, "mask")[part].to_numpy(zero_copy_only=False))

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file on."""
        size, parts = SEQUENCES_PER_BATCH * self.length, []
        while count > 0:
            batch, begin = divmod(start, size)
            part = self._values(batch, "ids").to_numpy()[begin:begin + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_sequences(docs: DataFrame, definition: str, end_id: int, folder: str, length: int = SEQUENCE) -> DataFrame:
    """Encode all documents into sequence files under ``folder``; returns their index.

    The index has ``doc_id, file, part, position`` (in that file), ``start`` (ids of
    all documents before it) and ``n_tokens``, the end token included.
    ``definition`` is the content of a tokenizer file. Executors write to
    ``folder`` directly, so it must be one that all of them share.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def write(batches):
        part = TaskContext.get().partitionId()
        path, codec, writer = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow", encoder(definition), None
        for chunk in text_chunks(batches):
            writer = writer or SequenceWriter(path, codec.dtype, length)
            ids = codec.encode(chunk.column("text").to_pylist(), end_id)
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array([path] * len(ids)), pa.array([part] * len(ids), pa.int32()),
                pa.array([writer.add(x) for x in ids], pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
            ], ["doc_id", "file", "part", "position", "n_tokens"])
        if writer:
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = saved(ordered.mapInArrow(
        write, f"doc_id {kind}, file string, part int, position long, n_tokens long"), "sequence-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").select(
        "doc_id", "file", "part", "position", (F.col("before") + F.col("position")).alias("start"), "n_tokens")


def read_documents(index: DataFrame) -> DataFrame:
    """The index with each document's ``ids`` read back from the files, as little-endian unsigned 32-bit integers."""
    def read(batches):
        path, reader = None, None
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part, ids = batch.slice(begin, 1000), []
                for name, position, count in zip(*(part.column(x).to_pylist() for x in ("file", "position", "n_tokens"))):
                    if name != path:
                        path, reader = name, SequenceReader(name)
                    ids.append(reader.ids(position, count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, "ids"])

    return index.mapInArrow(read, ", ".join(f"`{k}` {t}" for k, t in index.dtypes) + ", ids binary")
