"""Groups of nearly parallel vectors, by exact cosine.

All vectors are turned onto the principal axes of a sample, which changes no
cosine but moves most of their length into the leading dimensions. Two vectors
are first multiplied over a few leading dimensions only; what the others can
still add is at most the product of the lengths of the two remainders. Where
even that does not reach the threshold, the pair is done. The rest go on over
more and more dimensions, so the answer is exact whatever the sample was.

Vectors are cut into strips along the first axis and strips into blocks of
bounded size. Each pair of blocks is one unit of work, compared tile by tile;
strips too far apart to hold a close pair never meet. A unit returns how many
links each vector has and one link that ties it to its group, never all pairs,
and equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.vectors import usable, vector_width
from platewise.session import materialize

SIMILARITY = 0.95
STRIPS = 6
BLOCK_BYTES = 32 << 20
TILE = 2048

_SLACK = 1e-5  # covers the rounding of the first, single-precision products


def _units(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and unit vectors of the usable vectors that are not zero."""
    rows, values = usable(column, width)
    values = values.astype(np.float64)
    largest = np.abs(values).max(axis=1, initial=0)
    rows, values = rows[largest > 0], values[largest > 0] / largest[largest > 0, None]
    return rows, values / np.linalg.norm(values, axis=1, keepdims=True)


class Side:
    """Turned unit vectors by their first coordinate, with what the comparison needs of them."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values[:, 0], kind="stable")
        self.values = values[self.order]
        self.width = values.shape[1]
        self.lead = max(1, self.width // 4)
        squares = np.cumsum(self.values[:, ::-1] ** 2, axis=1)[:, ::-1]
        #: Length of what follows after so many dimensions.
        self.rest = np.sqrt(np.column_stack([squares, np.zeros(len(values))]))
        self.head = np.column_stack([self.values[:, : self.lead], self.rest[:, self.lead]]).astype(np.float32)


def _close_in_tile(a: Side, b: Side, rows: slice, columns: slice, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted positions of the close pairs of a tile."""
    i, j = np.nonzero(a.head[rows] @ b.head[columns].T >= similarity - _SLACK)
    if len(i) * 8 > (rows.stop - rows.start) * (columns.stop - columns.start):
        i, j = np.nonzero(a.values[rows] @ b.values[columns].T >= similarity)
        return i + rows.start, j + columns.start
    i, j = i + rows.start, j + columns.start
    total, done = np.zeros(len(i)), 0
    while done < a.width:
        upto = min(a.width, max(a.lead, 2 * done))
        total += np.einsum("ij,ij->i", a.values[i, done:upto], b.values[j, done:upto])
        # The last remainder is nothing, so the last test is that of the full product.
        slack = _SLACK if upto < a.width else 0
        kept = total + a.rest[i, upto] * b.rest[j, upto] >= similarity - slack
        i, j, total, done = i[kept], j[kept], total[kept], upto
    return i, j


def close_pairs(a: Side, b: Side, similarity: float, tile: int = TILE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of close pairs, tile by tile; each pair once if ``a`` is ``b``."""
    reach = np.sqrt(max(0.0, 2 - 2 * similarity)) + _SLACK
    for at in range(0, len(a.order), tile):
        rows = slice(at, min(at + tile, len(a.order)))
        low, high = a.values[rows.start, 0] - reach, a.values[rows.stop - 1, 0] + reach
        first, last = np.searchsorted(b.values[:, 0], [low, high], side="left")
        for to in range(max(first, at) if a is b else first, last, tile):
            i, j = _close_in_tile(a, b, rows, slice(to, min(to + tile, last)), similarity)
            if a is b:
                i, j = i[i < j], j[i < j]
            yield a.order[i], b.order[j]


def join_groups(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``group`` (the smallest member of each element's group) after linking all ``i`` with ``j``."""
    while len(i):
        a, b = group[i], group[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (further := group[group] != group).any():
            group[further] = group[group[further]]
    return group


_FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("tied", pa.int64())])


def _compare(similarity: float, width: int):
    def compare(unit: pa.Table) -> pa.Table:
        node, copies, block = (unit[c].to_numpy() for c in ("node", "copies", "block"))
        values = np.frombuffer(b"".join(unit["direction"].to_pylist()), np.float64).reshape(-1, width)
        lower = block == unit["low"][0].as_py()
        left = right = np.flatnonzero(lower)
        a = b = Side(values[left])
        if unit["low"][0] != unit["high"][0]:
            right = np.flatnonzero(~lower)
            b = Side(values[right])
        links, group = np.zeros(len(node), np.int64), np.arange(len(node))
        for i, j in close_pairs(a, b, similarity):
            i, j = left[i], right[j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            group = join_groups(group, i, j)
        linked = links > 0
        return pa.table([node[linked], links[linked], node[group[linked]]], schema=_FOUND)

    return compare


def _directions(vectors: DataFrame, column: str, width: int, similarity: float, sample: int) -> DataFrame:
    """Adds the turned unit vector, its strip and the strips within reach; null where a vector cannot be compared."""
    drawn = vectors.select("id", column).orderBy(F.xxhash64("id", column), "id").limit(sample).select(column).toArrow()
    _, units = _units(drawn[column].combine_chunks(), width)
    units = units if len(units) else np.eye(width)
    axes = np.linalg.eigh(units.T @ units)[1][:, ::-1]
    # The axis along which the vectors differ most goes first; a mean common to all would not tell them apart.
    widest = (units @ axes).std(axis=0).argmax()
    axes = np.column_stack([axes[:, widest], np.delete(axes, widest, axis=1)])
    bounds = np.quantile(units @ axes[:, 0], np.arange(1, STRIPS) / STRIPS)
    reach = np.sqrt(max(0.0, 2 - 2 * similarity)) + _SLACK
    schema = "id long, direction binary, strip int, first_strip int, last_strip int"

    def turn(batches):
        for batch in batches:
            rows, units = _units(batch.column(1), width)
            turned = units @ axes
            direction, strips = np.full(batch.num_rows, None, object), np.zeros((3, batch.num_rows), np.int32)
            direction[rows] = [v.tobytes() for v in turned]
            strips[:, rows] = [np.searchsorted(bounds, turned[:, 0] + shift, side="right") for shift in (0, -reach, reach)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(direction, pa.binary()), *map(pa.array, strips)],
                names=["id", "direction", "strip", "first_strip", "last_strip"],
            )

    return vectors.select("id", column).mapInArrow(turn, schema)


def find_close_vectors(
    df: DataFrame, similarity: float = SIMILARITY, id_column: str = "vec_id", vector_column: str = "embedding",
    sample: int = 4000, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``id_column``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other rows whose vector has a cosine of at least
    ``similarity`` with this one, repeated rows included; ``component_id`` is
    the smallest id that links lead to. A vector that is null, zero, holds null
    or non-finite components, or has another length than most has no links and
    its own id. Rows may share an id; each counts for itself. Other columns of
    ``df`` are not read. ``sample`` rows choose the axes, which changes the
    speed alone.
    """
    vectors = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    width = vector_width(vectors, "vector")
    if not width:
        return vectors.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    turned = _directions(vectors, "vector", width, similarity, sample).withColumn("content", F.md5("direction"))
    kept = [F.any_value(c).alias(c) for c in ("direction", "strip", "first_strip", "last_strip")]
    different = turned.where("content IS NOT NULL").groupBy("content").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"), *kept)
    different = materialize(different.withColumn("node", F.monotonically_increasing_id()), "directions")

    parts = F.lit(-(-different.count() * width * 8 // (STRIPS * block_bytes)) or 1)
    block = F.col("strip") * parts + F.pmod(F.xxhash64("content"), parts)
    other = F.explode(F.sequence(F.col("first_strip") * parts, (F.col("last_strip") + 1) * parts - 1))
    meeting = different.select("node", "copies", "direction", block.alias("block"), other.alias("other"))
    meeting = meeting.select("node", "copies", "direction", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = meeting.groupBy("low", "high").applyInArrow(_compare(similarity, width), "node long, links long, tied long")
    found = materialize(found, "close-vectors")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    nodes = different.select("node", "content", "least", "copies").join(groups, "node", "left")
    nodes = nodes.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    named = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    classes = materialize(nodes.join(named, "component").select("content", "copies", n_links, "component_id"), "classes")

    # Fewer than a thousand vectors can each make up a thousandth of the rows; their copies need no shuffle.
    rows = turned.select("id", "content")
    total = classes.agg(F.sum("copies")).first()[0] or 0
    common = classes.where(F.col("copies") > total // 1000 + 1)
    common = F.broadcast(common.select("content", "n_links", "component_id"))
    others = rows.join(common.select("content"), "content", "left_anti")
    joined = rows.join(common, "content").unionByName(others.join(classes.drop("copies"), "content", "left"))
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
