"""Web archives as seekable Zstandard bundles.

Each task writes one bundle: WARC/1.1 records grouped into independent
Zstandard frames, closed by the seek table of the Zstandard seekable format in a
skippable frame, so that ordinary decompressors read the file too. The index
maps each record to its bundle, its frame and its place inside the decompressed
frame; a reader fetches and decompresses only the frames it needs.

Bundles are named afresh by every attempt of a task, and the index lists only
those of attempts that finished, so a lost executor leaves at most an unlisted
file behind.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str):
    """File system and path of a folder given as a local path or any URI that pyarrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (fs.LocalFileSystem(), uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>", f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of one record; ``payload`` is None for revisits."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:") : -1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": None if revisit else payload,
    }


class BundleWriter:
    """Appends records to frames of about ``frame_bytes`` and closes with the seek table."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        from zstandard import ZstdCompressor

        self.out, self.frame_bytes, self.compressor = out, frame_bytes, ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.parts: list[bytes] = []
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number of the record and its offset in the decompressed frame."""
        if self.size and self.size + len(data) > self.frame_bytes:
            self._end_frame()
        place = len(self.frames), self.size
        self.parts.append(data)
        self.size += len(data)
        return place

    def _end_frame(self) -> None:
        packed = self.compressor.compress(b"".join(self.parts))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.parts, self.size = [], 0

    def close(self) -> None:
        if self.parts:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table; keeps the last frame."""

    def __init__(self, source):
        from zstandard import ZstdDecompressor

        self.source, self.decompressor, self.held = source, ZstdDecompressor(), (-1, b"")
        size = source.size()
        source.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable Zstandard file")
        source.seek(size - 9 - 8 * count)
        table = struct.unpack(f"<{2 * count}I", source.read(8 * count))
        self.sizes, self.offsets = table[::2], [0]
        for packed in self.sizes:
            self.offsets.append(self.offsets[-1] + packed)

    def frame(self, number: int) -> bytes:
        if self.held[0] != number:
            self.source.seek(self.offsets[number])
            self.held = number, self.decompressor.decompress(self.source.read(self.sizes[number]))
        return self.held[1]


def mark_revisits(pages: DataFrame, id_column: str, payload_column: str) -> DataFrame:
    """Adds ``refers_to``: of rows with equal payloads, the largest id; null on that row itself.

    Only digests and ids are grouped, with partial maxima before the shuffle, and
    only payloads that occur more than once are matched back.
    """
    digest = F.sha2(F.col(payload_column), 256)
    repeated = (
        pages.select(digest.alias("__digest"), F.col(id_column).alias("__id")).groupBy("__digest")
        .agg(F.max("__id").alias("__keeper"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    )
    joined = pages.withColumn("__digest", digest).join(repeated, "__digest", "left")
    refers = F.when(F.col("__keeper") != F.coalesce(F.col(id_column), F.col("__keeper") - 1), F.col("__keeper"))
    return joined.withColumn("refers_to", refers).drop("__digest", "__keeper")


_INDEX = pa.schema([
    ("record_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
])


def write_bundles(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    date: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Writes one record per row into ``folder`` and returns the index, stored beside the bundles.

    The payload is the text in UTF-8, empty for null. Rows with null ids are
    archived without an id in their record; rows that share id and payload are
    both responses.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"),
    )
    rows = mark_revisits(rows, "id", "payload").select("id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, bundle = f"{uuid.uuid4().hex}.warc.zst", None
        for batch in batches:
            if bundle is None:
                store.create_dir(root, recursive=True)
                bundle = BundleWriter(store.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
            index = []
            for values in zip(*(column.to_pylist() for column in batch.columns)):
                data = record(*values, date)
                index.append((values[0], name, *bundle.add(data), len(data)))
            columns = list(zip(*index)) or [()] * len(_INDEX)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _INDEX)], schema=_INDEX)
        if bundle is not None:
            bundle.close()

    index = rows.mapInArrow(write, "record_id long, bundle string, frame int, start long, length long")
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_bundles(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that ``index`` lists, one row each; pass a filtered index to fetch only some.

    Frames are dealt over the tasks, and each is read and decompressed once.
    """
    fields = [("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
    fields += [("payload", pa.binary())] * payloads
    schema = pa.schema(fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name, bundle = None, None
        for batch in batches:
            found, held = [], 0
            for bundle_name, frame, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                if bundle_name != name:
                    name, bundle = bundle_name, BundleReader(store.open_input_file(f"{root}/{bundle_name}"))
                found.append(parse(bundle.frame(frame)[start : start + length]))
                held += length if payloads else 0
                if held > 32 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema=schema)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    names = {"int64": "long", "string": "string", "binary": "binary"}
    return (
        index.select("bundle", "frame", "start", "length").repartition("bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "start")
        .mapInArrow(read, ", ".join(f"{f.name} {names[str(f.type)]}" for f in schema))
    )
