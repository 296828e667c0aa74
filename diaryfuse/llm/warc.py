"""Web archives (WARC) in zstandard: one frame for each record, behind a dictionary in a skippable frame."""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from diaryfuse.llm.files import create, open_file
from diaryfuse.llm.tables import slices, written

#: Payloads from this size on are stored once; later captures refer to the first.
SMALLEST_REVISITED = 100
_DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
_DICTIONARY_BYTES = 64_000
_READ_BYTES = 1 << 20
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "payload_bytes long, payload binary, problem string")


def _uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _record(page: dict, date: str) -> bytes:
    """A response, or a revisit, which has the response's HTTP headers but no payload."""
    payload = page["payload"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _uri(page["page_id"])),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if page["url"]:
        fields.append(("WARC-Target-URI", re.sub(r"\s+", "%20", page["url"])))
    if revisit:
        fields += [("WARC-Refers-To", _uri(page["refers_to"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> bytes:
    """Trained on the first records of a file; too few or too small ones serve as they are."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    path, stream = None, None
    for batch in slices(batches, "payload"):
        records = [_record(page, date) for page in batch.to_pylist()]
        if stream is None:
            path, stream = create(folder, ".warc.zst")
            trained = _dictionary(records)
            if trained:
                packed = zstandard.ZstdCompressor().compress(trained)
                stream.write(struct.pack("<II", _DICTIONARY_FRAME, len(packed)) + packed)
            compress = zstandard.ZstdCompressor(
                level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None).compress
        for record in records:
            stream.write(compress(record))
    if stream:
        stream.close()
        yield pa.RecordBatch.from_pydict({"path": [path]})


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Archive all pages in ``folder``; returns the ``path`` of each file.

    Of equal payloads of ``SMALLEST_REVISITED`` bytes or more, the page with the smallest
    id is a response and the others are revisits of it. A null payload is empty. Pages
    with a null id are responses, each with its own payload. Rows that share an id are kept as they come.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (F.octet_length("payload") >= SMALLEST_REVISITED) & F.col("page_id").isNotNull()
    first = rows.where(shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first.select("digest", "first"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(shared & (F.col("first") != F.col("page_id")), F.col("first")).alias("refers_to"))
    return written(rows.mapInArrow(partial(_write, folder=folder, date=date), "path string"), "archive-list")


def frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive; the dictionary is loaded from the leading skippable frame."""
    start, options = stream.read(8), {}
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == _DICTIONARY_FRAME:
        data = stream.read(struct.unpack("<I", start[4:])[0])
        if data[:4] == _ZSTD_FRAME:
            data = zstandard.ZstdDecompressor().decompress(data)
        options, start = {"dict_data": zstandard.ZstdCompressionDict(data)}, b""
    reader = zstandard.ZstdDecompressor(**options)
    rest = start + stream.read(_READ_BYTES)
    while rest:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("the archive ends within a frame")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(_READ_BYTES)
        yield b"".join(parts)
        rest = rest or stream.read(_READ_BYTES)


def parse(record: bytes) -> dict:
    """Fields and payload of a record; ``problem`` says what is wrong with its headers or lengths, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    found = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
             "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
             "payload_digest": None, "payload_bytes": None, "payload": None, "problem": None}
    missing = [name for name in _REQUIRED if name not in fields]
    if not version.startswith("WARC/1.") or missing:
        return found | {"problem": f"no {missing[0]}" if missing else f"no version line but {version[:20]!r}"}
    if not length.isdecimal() or rest[int(length):] != b"\r\n\r\n":
        return found | {"problem": f"content-length {length} does not fit the record"}
    http, _, payload = rest[:int(length)].partition(b"\r\n\r\n")
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if found["record_type"] == "revisit":  # the payload is that of the record referred to
        return found | {"payload_digest": digest, "payload_bytes": int(told[1]) if told else None}
    own = hashlib.sha256(payload).hexdigest()
    problem = None
    if told and int(told[1]) != len(payload):
        problem = f"payload has {len(payload)} bytes, not {int(told[1])}"
    elif digest and digest != own:
        problem = "payload differs from its digest"
    return found | {"payload_digest": own, "payload_bytes": len(payload), "payload": payload, "problem": problem}


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (column.split() for column in _RECORDS.split(", "))])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows, held = [], 0
            with open_file(path) as stream:
                for record in frames(stream):
                    rows.append(parse(record) if payloads else parse(record) | {"payload": None})
                    held += len(record)
                    if held > _READ_BYTES * 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives at ``path``.

    ``payload_digest`` and ``payload_bytes`` are those of the full payload, also for revisits,
    which have no ``payload`` themselves. ``problem`` is null for a sound record. A file
    that ends within a record raises an error. ``payloads=False`` leaves the payloads out.
    """
    return files.repartition(max(1, files.count()), "path").mapInArrow(partial(_read, payloads=payloads), _RECORDS)
