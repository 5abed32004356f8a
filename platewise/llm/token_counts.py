"""Token counts of texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at
each character of a word; dynamic programming keeps, per position, the best
score and the number of tokens on the way there. A piece replaces another only
when its path scores strictly higher, and longer pieces come first, which is
the tie rule of the ``tokenizers`` unigram model, so counts equal the length of
its output. Pieces never reach across a space, so each distinct word is counted
once per task and remembered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewise.llm.text import Memo, add_columns

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


def load_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class Counter:
    """Counts the tokens of one word, or of a whole text, under a vocabulary.

    A character that no piece covers costs ``UNKNOWN_PENALTY`` below the lowest
    score and counts one token per UTF-8 byte (byte fallback).
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.words = Memo(lambda word: self.word(SPACE + word))

    def word(self, word: str) -> int:
        ending: dict[int, list[tuple[int, float]]] = {}
        for last, piece in self.automaton.iter(word):  # at one position, longer pieces come first
            ending.setdefault(last, []).append(piece)
        score, count = [0.0], [0]
        for at, character in enumerate(word):
            best, tokens, covered = float("-inf"), 0, False
            for length, value in ending.get(at, ()):
                start = at + 1 - length
                covered = covered or length == 1
                if score[start] + value > best:
                    best, tokens = score[start] + value, count[start] + 1
            if not covered and score[at] + self.unknown > best:
                best = score[at] + self.unknown
                tokens = count[at] + len(character.encode("utf-8", "surrogatepass"))
            score.append(best)
            count.append(tokens)
        return count[-1]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        # A leading space is itself the mark that every text starts with.
        return sum(map(self.words.__getitem__, words if words[0] or len(words) == 1 else words[1:]))


def count_tokens(df: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the count of the whole text, to every row, in place of any column of that name.

    Null and empty texts count 0.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def start():
        counter = Counter(vocabulary.value)
        return lambda texts: {"n_tokens": [counter.text(t) for t in texts]}

    return add_columns(df, [text_column], start, "n_tokens long")
