"""Files of token ids: independent zstandard frames, with a table at the end that tells where each document is.

A file is a row of frames, each the ids of whole documents as little-endian unsigned 32-bit
integers, and then a skippable frame, which ordinary zstandard readers ignore. That
frame holds the seek table, compressed, its length, and ``MAGIC``. The table has
``doc_id`` and number of ids of each document, and length, number of documents and CRC-32 of
the ids of each frame.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from diaryfuse.llm.encoding import encoder
from diaryfuse.llm.files import create, open_file
from diaryfuse.llm.tables import slices, texts, written

MAGIC = b"TOKSEEK1"
#: Ids in a frame, about; a longer document has a frame of its own.
FRAME_IDS = 1 << 18
_SKIPPABLE = 0x184D2A5E
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("ids", "<u8")])
_FRAME = np.dtype([("bytes", "<u8"), ("documents", "<u8"), ("crc32", "<u4")])


class TokenFileWriter:
    """Writes documents in the order given."""

    def __init__(self, stream):
        self.stream, self.compress = stream, zstandard.ZstdCompressor(level=3).compress
        self.documents, self.frames, self.open, self.held = [], [], [], 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        if self.open and self.held + ids.size > FRAME_IDS:
            self._end_frame()
        self.open.append(ids.astype("<u4").tobytes())
        self.held += ids.size
        self.documents.append((doc_id, ids.size))

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = self.compress(struct.pack("<QQ", len(self.documents), len(self.frames))
                              + np.array(self.documents, _DOCUMENT).tobytes() + np.array(self.frames, _FRAME).tobytes())
        tail = table + struct.pack("<Q", len(table)) + MAGIC
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(tail)) + tail)
        self.stream.close()

    def _end_frame(self) -> None:
        raw = b"".join(self.open)
        frame = self.compress(raw)
        self.stream.write(frame)
        self.frames.append((len(frame), len(self.open), zlib.crc32(raw)))
        self.open, self.held = [], 0


def read_documents(stream, wanted: set[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """``doc_id``, number of ids before it in the file, and ids; frames without a wanted document are not read."""
    size = stream.size()
    stream.seek(size - 16)
    length, magic = struct.unpack("<Q8s", stream.read(16))
    if magic != MAGIC:
        raise ValueError("not a complete token file: its seek table is missing")
    stream.seek(size - 16 - length)
    unpack = zstandard.ZstdDecompressor().decompress
    table = unpack(stream.read(length))
    n_documents, n_frames = struct.unpack_from("<QQ", table)
    documents = np.frombuffer(table, _DOCUMENT, n_documents, 16)
    frames = np.frombuffer(table, _FRAME, n_frames, 16 + documents.nbytes)
    at, first, before = 0, 0, 0
    for packed, count, crc in frames.tolist():
        own = documents[first:first + count].tolist()
        if wanted is None or any(doc in wanted for doc, _ in own):
            stream.seek(at)
            raw = unpack(stream.read(packed))
            if zlib.crc32(raw) != crc:
                raise ValueError(f"damaged frame at byte {at}")
            ids, start = np.frombuffer(raw, "<u4"), 0
            for doc, n in own:
                if wanted is None or doc in wanted:
                    yield doc, before + start, ids[start:start + n]
                start += n
        before += sum(n for _, n in own)
        at, first = at + packed, first + count


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    path, writer = None, None
    end = np.array([end_id], "<u4")
    for batch in slices(batches):
        if writer is None:
            path, stream = create(folder, ".tokens.zst")
            writer, encode = TokenFileWriter(stream), encoder(tokenizer).ids
        for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
            writer.add(doc, np.concatenate([encode(text), end]))
    if writer:
        writer.close()
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path],
                                          "n_ids": [sum(n for _, n in writer.documents)]})


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode all documents and write them to files in ``folder``, in ascending order of their ids.

    ``tokenizer`` is the text of a tokenizer's JSON file; ``end_id`` follows every
    document. Returns one row for each file, in order: ``path``, and ``start``, the number of ids in
    all files before it. A null or empty text is ``end_id`` alone; rows with a null id are
    left out, as no reader could ask for them. An empty table gives no files.
    """
    ordered = texts(docs, id_col, text_col).where("id is not null").repartitionByRange("id").sortWithinPartitions("id")
    files = written(ordered.mapInArrow(partial(_write, tokenizer=tokenizer, end_id=end_id, folder=folder),
                                       "part long, path string, n_ids long"), "token-file-list")
    rows, start = [], 0
    for part in files.orderBy("part").collect():  # one row for each file
        rows.append((part.path, start))
        start += part.n_ids
    return docs.sparkSession.createDataFrame(rows, "path string, start long")


def read_token_files(spark: SparkSession, files: DataFrame, wanted: set[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 4 bytes each).

    With ``wanted`` only the frames that hold these documents are read and decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, held = [], 0
                with open_file(file["path"]) as stream:
                    for doc, before, ids in read_documents(stream, wanted):
                        rows.append((doc, file["start"] + before, ids.size, ids.tobytes()))
                        held += ids.size
                        if held > FRAME_IDS:
                            yield _rows(rows)
                            rows, held = [], 0
                if rows:
                    yield _rows(rows)

    count = max(1, files.count())
    return files.repartition(count, F.col("start")).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(("doc_id", "start", "n_tokens", "ids"), zip(*rows))))
