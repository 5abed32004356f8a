"""Token ids of whole texts with a byte-level BPE tokenizer file.

Byte-level BPE cuts a text before merging anything, and always cuts before a
single space that stands between two visible characters. So a text is split
there, each distinct part is encoded once by the ``tokenizers`` library, and
repeats are looked up: the ids are those of the whole text.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from threading import Timer

import numpy as np

_WIDE_SPACE = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _places(ids: list[bytes | None]) -> Iterator[int]:
    """Where ids are missing."""
    at = -1
    for _ in range(ids.count(None)):
        yield (at := ids.index(None, at + 1))


class Encoder:
    """Encodes texts to uint32 ids; strings that look like special tokens are ordinary text.

    Remembers the ids of about ``limit`` parts of up to ``longest`` characters,
    the first it meets, among which are the frequent ones. It starts afresh when
    most parts of the texts are new to it.
    """

    def __init__(self, tokenizer_file: str, limit: int = 500_000, longest: int = 32):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.limit, self.longest, self.used = limit, longest, time.monotonic()
        self.known: dict[str, bytes] = {}  # each part with the space before it
        self.signs = dict(zip(".,", self._library([".", ","])))
        # Every character of a byte-level token stands for one byte.
        size = self.tokenizer.get_vocab_size()
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _learn(self, parts: set[str], together: int = 1000) -> dict[str, bytes]:
        """Ids of new parts, encoded many to a string and cut apart by their length in bytes."""
        new, encoded = [], {}
        for part in parts:
            # A full stop or comma after a word is a piece of its own.
            if part[-1] in self.signs and part[-2:-1].isalpha() and (word := self.known.get(part[:-1])):
                encoded[part] = word + self.signs[part[-1]]
            else:
                new.append(part)
        groups = [new[lo : lo + together] for lo in range(0, len(new), together)]
        for group, ids in zip(groups, self._library([f" {' '.join(g)}" for g in groups])):
            ends = np.cumsum([len(p.encode()) + 1 for p in group])
            reached = np.cumsum(self.token_bytes[np.frombuffer(ids, np.uint32)])
            cuts = [0, *(4 * (np.searchsorted(reached, ends) + 1)).tolist()]
            encoded.update((p, ids[a:b]) for p, a, b in zip(group, cuts, cuts[1:]))
        if len(self.known) < self.limit:
            self.known.update((p, ids) for p, ids in encoded.items() if len(p) <= self.longest)
        return encoded

    def encode(self, texts: list[str | None], together: int = 500) -> list[np.ndarray]:
        """Ids per text; null and empty texts have none."""
        out: list[np.ndarray] = []
        for lo in range(0, len(texts), together):
            split = [self._split(t or "") for t in texts[lo : lo + together]]
            # Nothing stands before the first part, so it is encoded as it is.
            firsts = self._library([parts[0] for parts in split])
            found = [[first, *map(self.known.get, parts[1:])] for first, parts in zip(firsts, split)]
            missing = [list(_places(ids)) for ids in found]
            if len(self.known) >= self.limit and 2 * sum(map(len, missing)) > sum(map(len, found)):
                self.known.clear()
            new = self._learn({parts[i] for parts, places in zip(split, missing) for i in places})
            for ids, parts, places in zip(found, split, missing):
                for i in places:
                    ids[i] = new[parts[i]]
                out.append(np.frombuffer(b"".join(ids), np.uint32))
            self.used = time.monotonic()
        return out

    @staticmethod
    def _split(text: str) -> list[str]:
        if _WIDE_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace():
            return _SINGLE_SPACE.split(text)
        return text.split(" ")


IDLE_SECONDS = 3


def _free_idle(kept: dict[str, Encoder]) -> None:
    for file, one in list(kept.items()):
        if time.monotonic() - one.used > IDLE_SECONDS:
            del kept[file]
    if kept:
        _look_later(kept)


def _look_later(kept: dict[str, Encoder]) -> None:
    timer = Timer(IDLE_SECONDS, _free_idle, [kept])
    timer.daemon = True
    timer.start()


def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this process, with the parts that earlier tasks have taught it.

    A process outlives its tasks, so an encoder that has had no text for a few
    seconds is freed: its memory is needed by whatever runs next. Functions of this
    package reach executors by value, each time with fresh module variables, so the
    encoder is kept on the ``tokenizers`` module, of which a process has only one.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_kept_encoders", {})
    found = kept.get(tokenizer_file)
    if found is None:
        kept.clear()
        found = kept[tokenizer_file] = Encoder(tokenizer_file)
        _look_later(kept)
    found.used = time.monotonic()
    return found
