"""Words, word hashes and word shingles, shared by the text operators.

A word is a run of letters, digits or underscores in the lower-cased text, so
case, punctuation and spacing never tell two texts apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5

_MULTIPLIER = 0x9E3779B97F4A7C15


class Memo(dict):
    """Remembers ``compute(key)``; empties itself at ``limit`` keys, so memory stays bounded.

    Keys longer than ``longest`` characters are computed each time.
    """

    def __init__(self, compute: Callable, limit: int = 250_000, longest: int = 48):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def word_memo() -> Memo:
    """Word to 64-bit hash; the same in every process."""
    return Memo(lambda word: xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")))


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, memo: Memo, width: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` words, in order, repeats included.

    A shorter text gives one hash over all its words; a text without words (or
    null) gives none.
    """
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    rows = len(words) - width + 1
    out = np.full(rows, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : k + rows]) * np.uint64(_MULTIPLIER)
        out ^= out >> np.uint64(29)
    return mix(out)


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Jobs that run inside hand rows to Python in batches of about ``size``, to keep long texts from piling up."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _slices(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``limit`` bytes, so that the values of long texts fit in memory."""
    rows = max(1, int(batch.num_rows * limit / max(batch.nbytes, limit)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_columns(df: DataFrame, start: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """Turns the columns of ``df`` into those of ``schema``, batch by batch, on executors.

    ``start()`` runs once per task and returns a function that takes the columns
    of a batch as lists and returns the new columns by name, of any common length.
    """
    arrow = _arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in chain.from_iterable(map(_slices, batches)):
            out = work(*(column.to_pylist() for column in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, inputs: list[str], start: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """Adds the columns of ``schema``, worked out from the ``inputs`` as in ``map_columns``.

    Columns of ``df`` whose names clash with added ones, in any case, are replaced.
    """
    arrow = _arrow(schema)
    new = {name.lower() for name in arrow.names}
    kept = [f for f in df.schema if f.name.lower() not in new]
    df = df.select(*(F.col(f"`{f.name}`") for f in kept))
    at = [df.columns.index(name) for name in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in chain.from_iterable(map(_slices, batches)):
            out = work(*(batch.column(i).to_pylist() for i in at))
            added = [pa.array(out[f.name], f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *arrow.names])

    return df.mapInArrow(run, StructType([*kept, *StructType.fromDDL(schema)]))
