"""Token ids on disk, coded by a canonical Huffman code of limited length.

Ids are counted over the whole corpus, and every file carries the code lengths
made from those counts, from which the code itself follows. Documents lie in
ascending order of their ids, each starting on a whole byte. Within a document
every ``BLOCK`` ids form a block whose bit offset is noted, so blocks are decoded
independently: numpy steps through many of them at once, one table look-up per
id and step.

Layout of a file: coded documents; their table (Arrow, compressed); the code
lengths (compressed); the sizes of both and a closing mark.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.text import add_columns, map_columns
from platewise.llm.tokens import encoder
from platewise.llm.warc import open_folder
from platewise.session import materialize

LONGEST = 18
BLOCK = 1024
FILE_DOCUMENTS = 20_000
_MARK = b"HUFTOK1\n"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits per id of an optimal prefix code with none over ``longest``; 0 for ids that never occur.

    Package-merge: at each length the ids join the pairs formed one length
    below, and each time an id is among the cheapest it gains a bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    level, packages = single, [np.zeros(len(single), bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        packages.append(order >= len(single))
    bits, taken = np.zeros(len(used), np.int64), 2 * len(used) - 2
    for is_package in reversed(packages):
        merged = int(is_package[:taken].sum())
        bits[: taken - merged] += 1
        taken = 2 * merged
    lengths[used] = bits
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray, longest: int = LONGEST):
        self.lengths, self.longest = lengths.astype(np.int64), longest
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        room = np.int64(1) << (longest - self.lengths[ids])  # table entries that begin with an id's code
        first = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[ids] = first >> (longest - self.lengths[ids])
        table = np.repeat(ids << 5 | self.lengths[ids], room)
        self.table = np.zeros(1 << longest, np.int32)
        self.table[: len(table)] = table

    def encode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Documents, given end to end with their ``sizes``, as bytes; byte offsets of documents; bit offsets of ids."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        last = np.cumsum(sizes)
        of_document = np.diff(ends[last - 1], prepend=0)
        bytes_of = (of_document + 7) // 8
        offsets = np.cumsum(bytes_of) - bytes_of
        at = ends - bits + np.repeat(offsets * 8 - (ends[last - 1] - of_document), sizes)
        # A code lies in one or two 32-bit words; no two codes share a bit, so adding sets them.
        value = self.codes[ids] << (63 - bits - (at & 31))
        word, size = at >> 5, int(bytes_of.sum())
        out = np.bincount(word, weights=value >> 31, minlength=size // 4 + 2)
        out[1:] += np.bincount(word, weights=(value & 0x7FFFFFFF) << 1, minlength=size // 4 + 1)[: len(out) - 1]
        return out.astype(">u4").tobytes()[:size], offsets, at

    def decode(self, data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of the blocks that begin at bit ``starts`` and hold ``sizes`` ids, end to end."""
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.int64)
        word = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        order = np.argsort(-sizes, kind="stable")
        at, counts = starts[order].astype(np.int64), sizes[order]
        ids = np.zeros((int(counts[0]) if len(counts) else 0, len(counts)), np.uint32)
        for step in range(len(ids)):
            n = int(np.searchsorted(-counts, -step, "left"))  # blocks with more than ``step`` ids
            here = at[:n]
            found = self.table[(word[here >> 3] >> (32 - self.longest - (here & 7))) & ((1 << self.longest) - 1)]
            ids[step, :n] = found >> 5
            here += found & 31
        blocks = np.empty_like(order)
        blocks[order] = np.arange(len(order))
        rows = ids.T[blocks]
        return rows[np.arange(rows.shape[1]) < sizes[:, None]]


_DOCUMENT = pa.schema([("id", pa.int64()), ("n_tokens", pa.int64()), ("byte", pa.int64()), ("blocks", pa.list_(pa.int64()))])


class TokenFileWriter:
    """Appends batches of documents; ``close`` writes their table and the code."""

    def __init__(self, out, code: Code):
        self.out, self.code, self.size, self.tables = out, code, 0, []

    def add(self, keys: list[int | None], documents: list[np.ndarray]) -> None:
        sizes = np.array([len(d) for d in documents], np.int64)
        data, offsets, at = self.code.encode(np.concatenate(documents).astype(np.int64), sizes)
        first = np.cumsum(sizes) - sizes
        blocks = [(at[a : a + n : BLOCK] - 8 * o).tolist() for a, n, o in zip(first, sizes, offsets)]
        columns = [pa.array(c, f.type) for c, f in zip((keys, sizes, offsets + self.size, blocks), _DOCUMENT)]
        self.tables.append(pa.record_batch(columns, schema=_DOCUMENT))
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _DOCUMENT, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for table in self.tables:
                stream.write_batch(table)
        table, lengths = sink.getvalue().to_pybytes(), zlib.compress(self.code.lengths.astype(np.uint8).tobytes())
        self.out.write(table + lengths + struct.pack("<QQ", len(table), len(lengths)) + _MARK)
        self.out.close()


class TokenFileReader:
    """Reads the documents of a file, all or some."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 24)
        table, lengths, mark = struct.unpack("<QQ8s", source.read(24))
        if mark != _MARK:
            raise ValueError("not a token file")
        self.end = size - 24 - lengths - table
        source.seek(self.end)
        self.documents = pa.ipc.open_stream(source.read(table)).read_all()
        self.code = Code(np.frombuffer(zlib.decompress(source.read(lengths)), np.uint8))

    def read(self, first: int = 0, last: int | None = None) -> Iterator[np.ndarray]:
        """Ids of the documents at places ``first`` to ``last`` of the table, about a million ids in memory at a time."""
        last = len(self.documents) if last is None else last
        sizes = self.documents["n_tokens"].to_numpy()
        offsets = np.append(self.documents["byte"].to_numpy(), self.end)
        groups = np.cumsum(sizes[first:last]) // 1_000_000
        for lo, hi in zip(edges := [first, *(first + 1 + np.flatnonzero(np.diff(groups))).tolist(), last], edges[1:]):
            if lo == hi:
                continue
            self.source.seek(int(offsets[lo]))
            data = self.source.read(int(offsets[hi] - offsets[lo]))
            part = self.documents.slice(lo, hi - lo)
            blocks = part["blocks"].combine_chunks()
            count = blocks.value_lengths().to_numpy()
            starts = blocks.flatten().to_numpy() + np.repeat(8 * (offsets[lo:hi] - offsets[lo]), count)
            held = np.full(len(starts), BLOCK)
            held[np.cumsum(count) - 1] = sizes[lo:hi] - BLOCK * (count - 1)
            yield from np.split(self.code.decode(data, starts, held), np.cumsum(sizes[lo:hi])[:-1])


def _encode(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> DataFrame:
    """``id`` and ``ids`` (integers of numpy type ``kind``) of every document."""

    def start():
        encode = encoder(tokenizer_file).encode
        end = np.array([end_id], kind).tobytes()
        return lambda keys, texts: {"id": keys, "ids": [ids.astype(kind).tobytes() + end for ids in encode(texts)]}

    return map_columns(docs, start, "id long, ids binary")


def count_ids(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; every task sends one row per id it has seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    rows = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["token"]] = rows["n"]
    return counts


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id",
    text_column: str = "text", file_documents: int = FILE_DOCUMENTS,
) -> DataFrame:
    """Writes every document's ids and ``end_id`` into token files in ``folder``; returns the list of files.

    The list has ``file``, its ``place`` in the order of document ids and
    ``before``, the ids in all files before it. Null and empty texts are the
    ``end_id`` alone; null document ids come first; of rows that share an id any
    may come first. Files are named afresh by every attempt of a task, and only
    those of attempts that finished are listed.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    kind = "<u2" if max(end_id, encoder(tokenizer_file).tokenizer.get_vocab_size()) < 1 << 16 else "<u4"
    encoded = materialize(_encode(docs, tokenizer_file, end_id, kind), "token-ids", compression="zstd")
    lengths = docs.sparkSession.sparkContext.broadcast(code_lengths(count_ids(encoded, kind)))
    parts = max(1, -(-encoded.count() // file_documents))
    shares = [i / parts for i in range(1, parts)]
    bounds = sorted(set(encoded.agg(F.percentile_approx("id", shares, 20 * parts)).first()[0] or [])) if shares else []
    bounds = np.array(bounds, np.int64)

    def placed():
        return lambda keys: {"place": np.searchsorted(bounds, [-(2**63) if k is None else k for k in keys], "right")}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        code, held, listed = Code(lengths.value), {}, []
        for batch in batches:
            places = batch.column(0).to_numpy()
            for lo, hi in zip(cuts := [0, *(1 + np.flatnonzero(np.diff(places))).tolist(), len(places)], cuts[1:]):
                if lo == hi:
                    continue
                place = int(places[lo])
                if place not in held:
                    for _, _, writer in held.values():
                        writer.close()
                    store.create_dir(root, recursive=True)
                    name = f"{place:08d}-{uuid.uuid4().hex}.tok"
                    held = {place: [name, 0, TokenFileWriter(store.open_output_stream(f"{root}/{name}", compression=None), code)]}
                    listed.append((place, held[place]))
                documents = [np.frombuffer(x, kind) for x in batch.column(2).slice(lo, hi - lo).to_pylist()]
                for at in range(0, len(documents), 500):
                    held[place][2].add(batch.column(1).slice(lo + at, min(500, hi - lo - at)).to_pylist(), documents[at : at + 500])
                held[place][1] += sum(map(len, documents))
        for _, _, writer in held.values():
            writer.close()
        rows = [(place, name, tokens) for place, (name, tokens, _) in listed]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["place", "file", "n_tokens"])

    dealt = add_columns(encoded, ["id"], placed, "place long").select("place", "id", "ids")
    dealt = dealt.repartition(parts, "place").sortWithinPartitions("place", "id")
    files = dealt.mapInArrow(write, "place long, file string, n_tokens long")
    files.write.parquet(f"{folder}/files")
    files = docs.sparkSession.read.parquet(f"{folder}/files")
    before = F.sum("n_tokens").over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("place", "file", F.coalesce(before, F.lit(0)).alias("before"))


def read_token_files(files: DataFrame, folder: str, id_column: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """One row per document of the listed files: its id, ``start``, ``n_tokens`` and checksum, and its ids if asked."""
    names = [id_column, "start", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids
    kinds = [pa.int64()] * 4 + [pa.binary()] * keep_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                reader = TokenFileReader(store.open_input_file(f"{root}/{name}"))
                keys, rows = reader.documents["id"].to_pylist(), []
                for i, ids in enumerate(reader.read()):
                    data = ids.astype("<u4").tobytes()
                    rows.append((keys[i], start, len(ids), zlib.crc32(data)) + (data,) * keep_ids)
                    start += len(ids)
                    if len(rows) == 2000 or i == len(keys) - 1:
                        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                        yield pa.RecordBatch.from_arrays(columns, names)
                        rows = []

    schema = f"`{id_column}` long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids
    return files.select("file", "before").repartition(max(1, files.count()), "file").mapInArrow(read, schema)
