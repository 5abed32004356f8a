"""Language identification by cross-parsing entropy.

A suffix automaton over labelled text of each language tells, from any point of
a new text, how long a stretch also occurs in that language. Cutting the text
greedily into such longest stretches gives its number of phrases per language;
the language that needs the fewest phrases per character wins.

The automata are laid out as one dense transition table, so that a batch of
texts is parsed in step by numpy, a window of each text per lane. A phrase never
crosses a window's edge, which costs every language at most one phrase a window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.text import add_columns

UNDETERMINED = "und"
WINDOW = 256
LANES = 4096

_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def normalise(text: str) -> bytes:
    """Lower-cased UTF-8 with every run of ASCII non-letters turned into one space."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split())


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton that accepts every substring; 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    return moves


@dataclass
class Model:
    """``table[state * width + symbol]`` holds the next state's row start, doubled, plus 1 where a phrase begins."""

    languages: list[str]
    weights: np.ndarray  # bits that a phrase costs: it names a place in the language's sample
    symbols: np.ndarray  # byte to symbol; 0 stands for bytes no language has, 1 for padding
    width: int
    starts: np.ndarray
    table: np.ndarray

    @classmethod
    def fit(cls, texts: dict[str, bytes]) -> Model:
        known = sorted({b for text in texts.values() for b in text})
        symbols = np.zeros(256, np.uint8)
        symbols[known] = np.arange(2, len(known) + 2)
        width = len(known) + 2
        starts, tables, rows = [], [np.empty((0, width), np.int64)], 0
        for _, text in sorted(texts.items()):
            moves = suffix_automaton(text)
            table = np.full((len(moves), width), -1, np.int64)
            for state, out in enumerate(moves):
                for byte, to in out.items():
                    table[state, symbols[byte]] = to
            # Where a stretch cannot go on, the next phrase begins with this symbol.
            begins = table < 0
            begins[0] = True
            table = np.where(table < 0, np.maximum(table[0], 0), table)
            table = (table + rows) * width * 2 + begins
            table[:, 1] = np.arange(rows, rows + len(moves)) * width * 2  # padding changes nothing
            starts.append(rows * width)
            tables.append(table)
            rows += len(moves)
        kind = np.int32 if rows * width * 2 < 2**31 else np.int64
        weights = np.array([np.log2(len(text) + 1) for _, text in sorted(texts.items())])
        return cls(sorted(texts), weights, symbols, width, np.array(starts, kind), np.concatenate(tables).astype(kind).ravel())

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text (row) needs in each language (column)."""
        windows = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
        ends = np.cumsum(windows)
        data = np.full(int(ends[-1]) * WINDOW if len(texts) else 0, 1, np.uint8)
        for text, end, n in zip(texts, ends, windows):
            at = int(end - n) * WINDOW
            data[at : at + len(text)] = self.symbols[np.frombuffer(text, np.uint8)]
        data = data.reshape(-1, WINDOW)
        counts = np.zeros((len(data) + 1, len(self.languages)), np.int64)
        for lo in range(0, len(data), LANES):
            steps = np.ascontiguousarray(data[lo : lo + LANES].T)
            state = np.repeat(self.starts[:, None], steps.shape[1], axis=1)
            begun = np.zeros(state.shape, np.int32)
            for step in steps:
                state += step
                state = self.table.take(state)
                begun += state & 1
                state >>= 1
            counts[lo + 1 : lo + 1 + steps.shape[1]] = begun.T
        total = np.cumsum(counts, axis=0)
        return total[ends] - total[ends - windows]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score per text.

        The language wins in which the phrases take the fewest bits, so that a
        larger sample, with its longer matches, has no advantage. The score is the
        share of bits that the winner saves against the next language. Texts without a letter are ``und`` with
        score 0; ties go to the language first in the alphabet.
        """
        clean = [normalise(t) if t and any(map(str.isalpha, t)) else b"" for t in texts]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        bits = self.phrases(clean) * self.weights
        best = bits.argmin(axis=1)
        ranked = np.sort(bits, axis=1)
        for i, text in enumerate(clean):
            if text:
                names[i] = self.languages[best[i]]
                scores[i] = 1.0 if len(self.languages) == 1 else float(1 - ranked[i, 0] / ranked[i, 1])
        return names, scores


def fit(
    df: DataFrame, labelled: Column, id_column: str, text_column: str, lang_column: str,
    excerpts: int = 64, excerpt_chars: int = 400,
) -> Model:
    """Learns from at most ``excerpts`` texts of each language, a stretch of up to ``excerpt_chars`` characters of each.

    Where a stretch begins is drawn by hash, since texts often open alike.

    ``labelled`` selects the rows to learn from; those without a language are
    left out. Every language gives one row per hash slot, so a language that
    fills most of the table gathers no more than a rare one.
    """
    draw = F.xxhash64(F.col(id_column).cast("string"))
    begin = F.pmod(F.xxhash64(draw), F.greatest(F.length(text_column) - excerpt_chars, F.lit(0)) + 1) + 1
    rows = df.where(labelled).select(
        F.col(lang_column).alias("lang"), draw.alias("draw"), F.substr(text_column, begin.cast("int"), F.lit(excerpt_chars)).alias("text")
    ).where("lang IS NOT NULL")
    slot = F.pmod("draw", F.lit(excerpts))
    drawn = rows.groupBy("lang", slot.alias("slot")).agg(F.min("draw").alias("draw")).select("lang", "draw")
    found = rows.join(F.broadcast(drawn), ["lang", "draw"]).dropDuplicates(["lang", "draw"]).collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(found, key=lambda r: (r.lang, r.draw)):
        texts.setdefault(row.lang, []).append(normalise(row.text or ""))
    return Model.fit({lang: joined for lang, parts in texts.items() if (joined := b" ".join(parts).strip())})


def identify(df: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` to every row, from its whole text alone.

    Input columns of those names are replaced. Null texts and texts without a
    letter are ``und``.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda texts: dict(zip(("lang_pred", "lang_score"), shared.value.predict(texts)))

    return add_columns(df, [text_column], start, "lang_pred string, lang_score double")
