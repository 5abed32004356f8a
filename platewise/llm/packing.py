"""Packs tokenised documents into sequences of a fixed length, best-fit.

Pieces are dealt into groups of bounded size and each group packs its own by
best-fit decreasing. Sequences that are nearly full are done. The underfull ones
go on as items of the next round, in fewer groups, where they fill each other;
the rounds end when one group has seen them all or merging no longer pays.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import map_columns
from platewise.llm.tokens import encoder
from platewise.session import materialize

CAPACITY = 1024
GROUP_ITEMS = 50_000
NEARLY_FULL = 0.99


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item positions: largest items first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room for r more
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        if left := room - size:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def cut(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Token pieces of every document, stored: ids plus ``end_id``, cut only where longer than ``capacity``.

    All pieces but the first are full. ``row`` numbers the pieces uniquely.
    """

    def start():
        encode, made = encoder(tokenizer_file).encode, TaskContext.get().partitionId() << 36

        def work(keys, texts):
            nonlocal made
            out = {name: [] for name in ("row", id_column, "piece", "start", "length", "ids_crc32", "ids")}
            for key, ids in zip(keys, encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    data = ids[a:b].tobytes()
                    for name, value in zip(out, (made, key, piece, a, b - a, zlib.crc32(data), data)):
                        out[name].append(value)
                    made += 1
            return out

        return work

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"row long, `{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, ids binary"
    return map_columns(docs.select(id_column, text_column), start, schema)


_BIN = "rows array<long>, offsets array<int>, fill int"
_ARROW_BIN = pa.schema([("rows", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int32())), ("fill", pa.int32())])


def _merge(capacity: int):
    def merge(table: pa.Table) -> pa.Table:
        rows, offsets, fills = (table[name].to_pylist() for name in ("rows", "offsets", "fill"))
        order = sorted(range(len(fills)), key=lambda i: rows[i][0])  # the same packing whatever the order of arrival
        out = {name: [] for name in _ARROW_BIN.names}
        for members in best_fit([fills[i] for i in order], capacity):
            all_rows, all_offsets, fill = [], [], 0
            for i in (order[m] for m in members):
                all_rows += rows[i]
                all_offsets += [fill + o for o in offsets[i]]
                fill += fills[i]
            for name, value in zip(out, (all_rows, all_offsets, fill)):
                out[name].append(value)
        return pa.table(out, schema=_ARROW_BIN)

    return merge


def place(pieces: DataFrame, capacity: int = CAPACITY, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` for pieces given as ``row`` and ``length``."""
    full = pieces.where(F.col("length") >= capacity).select("row", (F.col("row") * 2).alias("sequence_id"), F.lit(0).alias("offset"))
    bins = pieces.where(F.col("length") < capacity).select(
        F.array("row").alias("rows"), F.array(F.lit(0)).alias("offsets"), F.col("length").cast("int").alias("fill")
    )
    count, groups, done = bins.count(), None, []
    while count:
        groups = min(-(-count // group_items), groups or count)
        dealt = bins.withColumn("group", F.pmod(F.xxhash64(F.col("rows")[0], F.lit(count)), F.lit(groups)))
        packed = materialize(dealt.groupBy("group").applyInArrow(lambda t: _merge(capacity)(t), _BIN), "packed")
        bins = packed.where(F.col("fill") < NEARLY_FULL * capacity)
        done.append(packed.where(F.col("fill") >= NEARLY_FULL * capacity))
        before, count = count, bins.count()
        saved = before - packed.count()
        if groups == 1 or saved < before / 1000:
            done.append(bins)
            break
        groups = -(-groups // 8)
    placed = full
    for part in done:
        each = part.select(
            (F.col("rows")[0] * 2 + 1).alias("sequence_id"), F.explode(F.arrays_zip("rows", "offsets")).alias("x")
        )
        placed = placed.union(each.select("x.rows", "sequence_id", "x.offsets"))
    return placed.withColumn("offset", F.col("offset").cast("long"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 2, keep_ids: bool = False,
    id_column: str = "doc_id", text_column: str = "text", group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """One row per piece: its document, ``piece``, ``start``, ``length``, checksum, ``sequence_id`` and ``offset``.

    A document is its token ids and ``end_id``; null and empty texts are that
    one id. ``keep_ids`` adds the ids themselves (little-endian, four bytes
    each). Repeated rows are packed each for itself.
    """
    pieces = cut(docs, tokenizer_file, capacity, end_id, id_column, text_column)
    pieces = materialize(pieces if keep_ids else pieces.drop("ids"), "pieces")
    placed = place(pieces.select("row", "length"), capacity, group_items)
    return pieces.join(placed, "row").drop("row")
