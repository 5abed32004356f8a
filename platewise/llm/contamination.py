"""Finds benchmark items inside documents by MinHash containment.

Short items are searched in documents of any length, so the two sets differ
widely in size and Jaccard similarity says little. The search therefore
sketches the items only: an item's sketch is its smallest shingle hashes, and a
document becomes a candidate when it holds any of them. Items are partitioned
by their number of shingles ``n``; each size keeps the ``n - ceil(t * n) + 1``
smallest hashes, the least number of which a document that contains a share
``t`` of the item must hold one. So no match is missed. Candidates are then
verified by exact containment of the item's shingles.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import SHINGLE_WORDS, WORD, Memo, map_columns, shingles, word_memo

CONTAINMENT = 0.8
BLOCK_CHARS = 20_000_000
_BITS = 21


class ItemIndex:
    """Sketches of one block of items, searched with a document's shingle hashes."""

    def __init__(self, items: list[tuple], threshold: float):
        memo = word_memo()
        self.threshold, self.ids, self.sets = threshold, [], []
        by_size: dict[int, list[int]] = {}
        short: set[int] = set()
        for item_id, text in items:
            if 0 < (words := len(WORD.findall((text or "").lower()))) < SHINGLE_WORDS:
                short.add(words)
            found = np.unique(shingles(text, memo))
            if len(found):
                by_size.setdefault(len(found), []).append(len(self.ids))
                self.ids.append(item_id)
                self.sets.append(found)
        #: Items of fewer words than a shingle are found as runs of just so many.
        self.short = sorted(short)
        hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for size, members in by_size.items():
            kept = size - math.ceil(threshold * size - 1e-9) + 1
            hashes += [self.sets[i][:kept] for i in members]
            owners.append(np.repeat(members, kept))
        order = np.argsort(flat := np.concatenate(hashes), kind="stable")
        self.hashes, self.owners = flat[order], np.concatenate(owners)[order]
        # One bit per hash prefix turns away nearly all shingles before the search proper.
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _BITS)] = True

    def search(self, text: str | None, memo: Memo) -> list[tuple[int, float]]:
        """Positions and containments of the items that a document holds."""
        found = np.concatenate([shingles(text, memo, width) for width in (SHINGLE_WORDS, *self.short)])
        some = found[self.maybe[found >> np.uint64(64 - _BITS)]]
        if not len(some):
            return []
        first, last = (np.searchsorted(self.hashes, np.unique(some), side) for side in ("left", "right"))
        candidates = {int(i) for a, b in zip(first, last) if a < b for i in self.owners[a:b]}
        if not candidates:
            return []
        found, out = np.unique(found), []
        for i in sorted(candidates):
            item = self.sets[i]
            at = np.minimum(np.searchsorted(found, item), len(found) - 1)
            share = float((found[at] == item).mean())
            if share >= self.threshold - 1e-9:
                out.append((i, share))
        return out


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT, doc_id: str = "doc_id", doc_text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and item it contains: both ids and ``containment``, at least ``threshold``.

    Shingles are five words; an item of fewer words is found wherever they stand
    in a row. The result has no other columns, whatever those of the inputs are.
    Null, empty and wordless texts match nothing. Items go to the executors in
    blocks of about ``block_chars`` characters, each block searched in all
    documents, so memory stays bounded for any number of items. Repeated input
    rows give repeated matches.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_chars) or 1
    kinds = {f"`{doc_id}`": docs.schema[doc_id].dataType.simpleString(), "`item_id`": items.schema["item"].dataType.simpleString()}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + ", containment double"
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in rows], threshold))

        def start(index=index):
            memo = word_memo()

            def work(ids, texts):
                out = {doc_id: [], "item_id": [], "containment": []}
                for key, text in zip(ids, texts):
                    for i, share in index.value.search(text, memo):
                        for name, value in zip(out, (key, index.value.ids[i], share)):
                            out[name].append(value)
                return out

            return work

        found = map_columns(docs.select(doc_id, doc_text), start, schema)
        result = found if result is None else result.unionAll(found)
    return result
