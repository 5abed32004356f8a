"""Near-duplicate documents by BagMinHash signatures.

A document is a bag of five-word shingles, weighted by how often each occurs.
For every shingle a hierarchy of Poisson processes covers the weights from 0
up, one process per doubling of the weight; each of its points has a time, a
place on the weight axis and a signature register. Points beyond the shingle's
weight do not count, and each register keeps its earliest point. Two documents
then agree in a register with probability equal to their weighted Jaccard
similarity. Since a large weight is one more process, not one more per unit,
very frequent shingles stay cheap.

Signatures are cut into bands, and documents that share a band meet in a
bucket. Each is compared, by exact bag overlap, with the bucket's leader: the
document that meets the most others, which among edited copies is the one they
were made from. That links most copies without comparing them pair by pair.

Where a bucket still holds documents of several components, the others are
compared too, since any pair may join two of them. Buckets that few links come
from are mostly texts with a common passage. Their documents meet anew by their
rarest shingles, of which two close documents always share one, and every pair
of different components that the sizes and parities of the bags do not rule out
is compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.text import Memo, map_columns, mix, shingles, small_batches, word_memo
from platewise.session import discard, materialize

SIMILARITY = 0.8
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
WORDS = 16

_STEP = 0x9E3779B97F4A7C15
_UNIT = 2.0**-53


def signature(found: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """``registers`` 32-bit values; expects distinct shingle hashes and weights of at least 1."""
    # Process 0 covers weights [0, 1), process k covers [2**(k-1), 2**k).
    seeds, lower, width = [found], [np.zeros(len(found))], [np.ones(len(found))]
    k = 1
    while len(over := np.flatnonzero(weights > 2 ** (k - 1))):
        seeds.append(mix(found[over] + np.uint64(k * _STEP % 2**64)))
        lower.append(np.full(len(over), 2.0 ** (k - 1)))
        width.append(np.full(len(over), 2.0 ** (k - 1)))
        k += 1
    limit = np.concatenate([weights, *(weights[weights > 2 ** (j - 1)] for j in range(1, k))]).astype(float)
    seeds, lower, width = np.concatenate(seeds), np.concatenate(lower), np.concatenate(width)
    # By this time all registers have a point, but for one signature in fifty.
    until = registers * (np.log(registers) + 4) / weights.sum()
    while True:
        times, places, values = [], [], []
        active, clock, drawn = np.arange(len(seeds)), np.zeros(len(seeds)), 0
        while len(active):
            draws = max(1, min(int(until * width[active].max() * 1.5) + 1, 100_000 // len(active)))
            number = np.arange(drawn, drawn + draws, dtype=np.uint64) * np.uint64(_STEP)
            bits = mix(seeds[active, None] + number)
            steps = -np.log1p(-((bits >> np.uint64(11)) * _UNIT))
            steps[:, 0] += clock[active]
            unscaled = np.cumsum(steps, axis=1)
            at = unscaled / width[active, None]
            other = mix(bits)
            place = lower[active, None] + (other >> np.uint64(32)) * 2.0**-32 * width[active, None]
            counts = (at < until) & (np.floor(place) < limit[active, None])
            times.append(at[counts])
            places.append(((other & np.uint64(0xFFFFFFFF)) % np.uint64(registers))[counts])
            values.append(bits[counts])
            clock[active] = unscaled[:, -1]
            active = active[at[:, -1] < until]
            drawn += draws
        times, places, values = np.concatenate(times), np.concatenate(places), np.concatenate(values)
        order = np.argsort(-times, kind="stable")  # of several points in a register, the earliest is written last
        kept = np.zeros(registers, np.uint64)
        kept[places[order]] = values[order]
        if len(np.unique(places)) == registers:
            return (kept >> np.uint64(32)).astype(np.uint32).view(np.int32)
        until *= 2


def bag(text: str | None, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and how often each occurs."""
    return np.unique(shingles(text, memo), return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][left], b[1][right]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def elements(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A bag as a set: each further occurrence of a shingle is an element of its own."""
    nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return mix(np.repeat(found, weights) + nth.astype(np.uint64) * np.uint64(_STEP)).view(np.int64)


def parities(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of elements falls to each of ``64 * WORDS`` places, as bits of 64-bit integers."""
    return np.packbits(np.bincount(found & (64 * WORDS - 1), minlength=64 * WORDS).astype(np.uint8) & 1).view(np.int64)


def _may_be_close(a: str, b: str, similarity: float) -> Column:
    """False only for texts that cannot be close, by the ``size`` and ``parities`` of the structs ``a`` and ``b``.

    Each place where the parities differ has an element that only one text holds.
    """
    differ = sum(F.bit_count(F.col(f"{a}.parities")[i].bitwiseXOR(F.col(f"{b}.parities")[i])) for i in range(WORDS))
    return differ <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6


def _signatures(docs: DataFrame) -> DataFrame:
    """``id``, a hash of the word sequence, the signature and a ``sketch`` of the bag, for every text that has words."""

    def start():
        memo = word_memo()

        def work(ids, texts):
            out = {"id": [], "content": [], "signature": [], "size": [], "parities": []}
            for key, text in zip(ids, texts):
                found = shingles(text, memo)
                if len(found):
                    out["id"].append(key)
                    out["content"].append(hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest())
                    counted = np.unique(found, return_counts=True)
                    out["signature"].append(signature(*counted))
                    out["size"].append(len(found))
                    out["parities"].append(parities(elements(*counted)))
            return out

        return work

    signed = map_columns(docs, start, "id long, content string, signature array<int>, size long, parities array<long>")
    return signed.select("id", "content", "signature", F.struct("size", "parities").alias("sketch"))


def _close(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The components ``a``, ``b`` of the pairs whose bags overlap by at least ``similarity``.

    ``pairs`` has the texts' ids ``a`` and ``b`` and their components ``c`` and ``d``.
    """

    def start():
        memo = word_memo()

        def work(b, c, d, left, right):
            out = {"a": [], "b": []}
            leader, held = None, None
            for y, one, other, first, second in zip(b, c, d, left, right):
                if y != leader:
                    leader, held = y, bag(second, memo)
                if overlap(bag(first, memo), held) >= similarity - 1e-9:
                    out["a"].append(one)
                    out["b"].append(other)
            return out

        return work

    texts = docs.select(F.col("id").alias("a"), F.col("text").alias("left"), F.col("sketch").alias("one"))
    others = docs.select(F.col("id").alias("b"), F.col("text").alias("right"), F.col("sketch").alias("other"))
    joined = pairs.join(texts, "a").join(others, "b").where(_may_be_close("one", "other", similarity))
    return map_columns(joined.select("b", "c", "d", "left", "right"), start, "a long, b long")


def _rare_elements(texts: DataFrame, similarity: float, sample: int = 2000, most: int = 200_000) -> DataFrame:
    """``id`` and ``bucket``, a row for each of a text's rarest elements.

    Close texts share at least ``similarity`` of the elements of either. So if
    all texts put their elements in one order, the first that two close texts
    share stands early in both: only that many elements are kept. Any order
    finds every pair. This one puts those last that are frequent in a sample,
    since they would bring together texts with little else in common.
    """

    def all_elements():
        memo = word_memo()
        return lambda texts: {"element": np.concatenate([elements(*bag(t, memo)) for t in texts])}

    drawn = texts.orderBy(F.xxhash64("id"), "id").limit(sample).select("text")
    counts = map_columns(drawn, all_elements, "element long").groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    common = counts.where("n > 1").orderBy(F.desc("n"), "element").limit(most).toArrow().sort_by("element")
    shared = texts.sparkSession.sparkContext.broadcast([np.append(common[c].to_numpy(), 0) for c in ("element", "n")])

    def start():
        memo = word_memo()
        known, often = shared.value

        def work(ids, texts):
            out = {"id": ids, "buckets": []}
            for text in texts:
                found = elements(*bag(text, memo))
                at = np.searchsorted(known[:-1], found)
                order = np.lexsort((found, np.where(known[at] == found, often[at], 0)))
                out["buckets"].append(found[order[: len(found) - math.ceil(similarity * len(found) - 1e-9) + 1]])
            return out

        return work

    kept = map_columns(texts.select("id", "text"), start, "id long, buckets array<long>")
    return kept.select("id", F.explode("buckets").alias("bucket"))


def _parted(members: DataFrame) -> DataFrame:
    """The members of buckets that hold texts of several components."""
    several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(members.join(several.where("low < high").select("bucket"), "bucket"), "parted")


def _pairs(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct pairs of ids ``a``, ``b`` with their components ``c``, ``d``, from the named columns."""
    return rows.select(*(F.col(column).alias(name) for column, name in zip(columns, "abcd"))).distinct()


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` after new ``links`` between components."""
    found = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return components.join(found, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))


def _led(members: DataFrame, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, bool]:
    """Compares each bucket's leader with the members of other components.

    Returns links between components, the members without the leaders, which are
    done with, and whether at least a tenth of the comparisons gave a link.
    """
    first = F.max(F.struct("meets", F.xxhash64("id").alias("draw"), "id", "component")).alias("first")
    leaders = members.groupBy("bucket").agg(first).select("bucket", F.col("first.id").alias("leader"), F.col("first.component").alias("led"))
    rest = materialize(members.join(leaders, "bucket").where("id <> leader"), "led")
    pairs = materialize(_pairs(rest.where("component <> led"), "id", "leader", "component", "led"), "pairs")
    close = materialize(_close(pairs, texts, similarity), "close-pairs")
    fruitful = close.count() * 10 >= pairs.count() > 0
    discard(pairs)
    return close, rest, fruitful


def _classes(signed: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``component`` (the smallest id of its class) of every text that shares a band with another.

    The first links are between texts. Later ones are between the components
    that texts belong to by then, so each search has only those to connect.
    """
    band = F.explode(F.array(*(F.xxhash64(F.lit(b), F.slice("signature", b * ROWS + 1, ROWS)) for b in range(BANDS))))
    banded = signed.select("id", band.alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(banded.join(shared, "bucket"), "members")
    meets = materialize(members.groupBy("id").agg(F.sum("n").alias("meets")), "documents-that-meet")
    sketches = signed.select("id", "sketch").join(meets.select("id"), "id")
    texts = materialize(docs.join(sketches, "id").select("id", "text", "sketch").dropDuplicates(["id"]), "texts-that-meet")
    components = meets.select("id", F.col("id").alias("component"))

    def follow_leaders(members, components):
        fruitful = True
        while fruitful and not members.isEmpty():
            close, rest, fruitful = _led(members, texts, similarity)
            components = materialize(_merged(components, close), "components")
            before, members = members, _parted(rest.select("bucket", "id", "meets").join(components, "id"))
            discard(before, rest)
        return members, components

    with small_batches(docs.sparkSession):
        members = members.drop("n").join(meets, "id").join(components, "id")
        members, components = follow_leaders(members, components)
        if members.isEmpty():
            return components
        # What is left may be many texts that share a passage and little else: they meet anew by rare elements.
        left = materialize(texts.join(members.select("id").distinct(), "id"), "texts-left")
        rare = materialize(_rare_elements(left, similarity), "rare-elements")
        members = _parted(rare.join(meets, "id").join(components, "id"))
        members, components = follow_leaders(members, components)
        members = members.join(left.select("id", "sketch"), "id")
        one = members.select("bucket", F.col("id").alias("a"), F.col("sketch").alias("one"), F.col("component").alias("c"))
        other = members.select("bucket", F.col("id").alias("b"), F.col("sketch").alias("other"), F.col("component").alias("d"))
        pairs = one.join(other, "bucket").where((F.col("c") < F.col("d")) & _may_be_close("one", "other", similarity))
        pairs = materialize(_pairs(pairs, "a", "b", "c", "d"), "pairs")
        return _merged(components, materialize(_close(pairs, texts, similarity), "close-pairs"))


def find_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``id_column`` and ``cluster_id`` (the smallest id of its class) for every row with an id.

    Texts with the same words in the same order are copies; other texts are
    linked when their bags of shingles overlap by ``similarity``, and classes
    are the connected groups. A null text, or one without words, is a class of
    its own. Rows that share an id share a class.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    with small_batches(docs.sparkSession):
        signed = materialize(_signatures(docs), "signatures")
    first = materialize(signed.groupBy("content").agg(F.min("id").alias("id")), "distinct-texts")
    distinct = materialize(signed.join(first, ["content", "id"]).select("id", "signature", "sketch").dropDuplicates(["id"]), "signatures")
    groups = first.join(_classes(distinct, docs, similarity), "id", "left")
    groups = groups.select("content", F.coalesce("component", "id").alias("cluster"))
    classes = signed.select("id", "content").join(groups, "content").groupBy("id").agg(F.min("cluster").alias("cluster"))
    return (
        docs.select("id").join(classes, "id", "left")
        .select(F.col("id").alias(id_column), F.coalesce("cluster", "id").alias("cluster_id"))
    )
