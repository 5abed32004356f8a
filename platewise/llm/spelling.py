"""Spelling variants: frequent words and the rare words one letter away from them.

Words within one edit are found by bit-sliced search. For every position and
letter a bitset tells which words of a vocabulary have that letter there. A word
is looked up by walking its letters: two bitsets follow all words that agree so
far and all that differ by one edit so far, 64 words to a machine word. For words
of one letter more, the bitset of the next position is read once the extra letter
is passed.

Two words that are one edit apart still share their first or their last few
letters. So only words that share either are brought together, in vocabularies of
bounded size, and the work grows with the number of words, not with its square.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import map_columns
from platewise.session import materialize

MIN_LENGTH, MIN_COUNT, DOMINANCE = 6, 5, 5
GROUP_WORDS = 20_000

#: Latin-1 bytes with A-Z in lower case and a space for whatever is not within A-Z, a-z or U+00C0 to U+00FF.
_FOLD = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).islower() else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, as Latin-1 bytes with A-Z in lower case. Characters beyond Latin-1 separate words."""
    return text.encode("latin-1", "replace").translate(_FOLD).split() if text else []


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts; null texts have no words."""

    def start():
        def work(texts):
            found = Counter()
            for text in texts:
                found.update(words_of(text))
            kept = [(word.decode("latin-1"), n) for word, n in found.items() if len(word) >= min_length]
            return {"word": [w for w, _ in kept], "n": [n for _, n in kept]}

        return work

    counts = map_columns(docs.select(text_column), start, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SlicedIndex:
    """Words of one length, as a bitset per (position, letter)."""

    def __init__(self, codes: np.ndarray, letters: int):
        self.size, self.length = codes.shape
        self.bits = np.zeros((self.length, letters, -(-self.size // 64)), np.uint64)
        word, bit = np.divmod(np.arange(self.size), 64)
        for p in range(self.length):
            np.bitwise_or.at(self.bits[p], (codes[:, p], word), np.uint64(1) << bit.astype(np.uint64))

    def one_edit_away(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) exactly one edit apart, for queries as long as the words or one letter shorter."""
        longer = self.length - queries.shape[1]
        every = np.packbits(np.arange(self.bits.shape[2] * 64) < self.size, bitorder="little").view(np.uint64)
        same = np.tile(every, (len(queries), 1))
        differ = np.zeros_like(same)
        for p, letter in enumerate(queries.T):
            here = self.bits[p, letter]
            if longer:
                differ = (differ | same) & self.bits[p + 1, letter]
            else:
                differ = (differ & here) | (same & ~here)
            same &= here
        if longer:
            differ |= same  # the extra letter is the last one
        rows = np.flatnonzero(differ.any(axis=1))
        query, word = np.nonzero(np.unpackbits(differ[rows].view(np.uint8), axis=1, bitorder="little"))
        return rows[query], word


def near_words(words: list[str], together: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of different words that are one edit apart, each pair once."""
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    letters = {c: k for k, c in enumerate(sorted(set("".join(words))))}
    found = [(np.empty(0, np.int64),) * 2]
    codes = {n: np.array([[letters[c] for c in words[i]] for i in at], np.int32) for n, at in by_length.items()}
    for length, at in by_length.items():
        index, at = SlicedIndex(codes[length], len(letters)), np.array(at)
        for shorter in (length, length - 1):
            if shorter not in by_length:
                continue
            asked, step = np.array(by_length[shorter]), max(1, together // index.bits.shape[2])
            for lo in range(0, len(asked), step):
                query, word = index.one_edit_away(codes[shorter][lo : lo + step])
                a, b = asked[lo + query], at[word]
                once = (a < b) | (shorter < length)
                found.append((a[once], b[once]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return a, b


_PAIR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def _pairs_of_group(group: pa.Table) -> pa.Table:
    counts = dict(zip(group["word"].to_pylist(), group["n"].to_pylist()))
    words, n = np.array(list(counts), object), np.array(list(counts.values()), np.int64)
    a, b = near_words(list(counts))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table([pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), n[b]], schema=_PAIR)


def find_near_words(words: DataFrame, min_length: int = MIN_LENGTH, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of words one edit apart.

    ``words`` has distinct ``word`` of at least ``min_length`` characters, and ``n``.
    """
    ends = min_length // 2
    sides = F.array(F.concat(F.lit("<"), F.substring("word", 1, ends)), F.concat(F.lit(">"), F.substring("word", -ends, ends) if ends else F.lit("")))
    shared = words.select("word", "n", F.explode(sides).alias("side"))
    sizes = shared.groupBy("side").agg(F.ceil(F.count(F.lit(1)) / F.lit(group_words)).cast("int").alias("blocks"))
    # A side that very many words share is cut into blocks, and each pair of its blocks meets.
    dealt = shared.join(sizes, "side").withColumn("block", F.pmod(F.xxhash64("word"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = F.xxhash64("side", F.least("block", "other"), F.greatest("block", "other"))
    groups = -(-2 * words.count() // group_words) or 1
    dealt = dealt.select("word", "n", F.pmod(meeting, F.lit(groups)).alias("group"))
    pairs = dealt.groupBy("group").applyInArrow(_pairs_of_group, "word string, near string, near_n long")
    return pairs.distinct()


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word.

    ``n_near`` counts the words one inserted, deleted or replaced character
    away. ``form`` is the most frequent of them (of equally frequent ones the
    first by code point) if it occurs at least ``dominance`` times as often,
    else null; ``root`` is where the forms lead to in the end. An empty
    vocabulary gives no rows.
    """
    words = materialize(words.select("word", "n"), "words")
    near = find_near_words(words, min_length)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    found = words.join(near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "word", "left")
    dominant = -F.col("best.less") >= F.col("n") * dominance
    found = materialize(found.select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(dominant, -F.col("best.less")).alias("form_n"),
    ), "forms")
    # Each round doubles how many forms are followed; counts grow at every step, so the chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next IS NOT NULL").isEmpty():
            break
        roots = roots.drop("next")
    found = found.join(roots.select("word", "root"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
