"""Byte-level BPE encoding of whole texts with the tokenizers library.

The vocabulary's splitting rule never joins characters across a space that
follows a non-space, so a text's ids are those of its words in turn. Each
distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from sys import getsizeof

import numpy as np
from tokenizers import Tokenizer

# How byte-level vocabularies spell a space.
SPACE = "Ġ"
# Words encoded as one text.
RUN = 200
# What a remembered word takes besides its text and ids, in bytes.
ENTRY = 120
# A task has one core; threads of its own would only cost memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class _Codes(dict):
    """Numbers for new keys in order; irregular ones get -1."""

    def __init__(self, encoder: TextEncoder, lead: str):
        self.encoder, self.lead = encoder, lead

    def __missing__(self, word: str) -> int:
        # An empty or indented part belongs to a longer run of white space.
        if not self.lead:
            code = self.encoder.number(self.encoder.opened(word))
        else:
            code = self.encoder.number(self.lead + word, True) if word and not word[0].isspace() else -1
        self[word] = code
        return code


class TextEncoder:
    """Ids of texts for a byte-level BPE vocabulary stored at ``path``.

    Words are remembered until they take about ``most_bytes``, which holds a
    million ordinary ones; then all are forgotten.
    """

    def __init__(self, path: str, most_bytes: int = 250_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_with_space[[i for piece, i in vocabulary.items() if piece.startswith(SPACE)]] = True
        self.most_bytes = most_bytes
        self.forget()

    def forget(self) -> None:
        self.ids, self.starts, self.new, self.follows = array("I"), array("q", [0, 0]), [], []
        self.firsts, self.others = _Codes(self, ""), _Codes(self, " ")
        self.taken = 0
        self.firsts[""] = 0  # a text that starts with a space has no ids before it

    def opened(self, text: str) -> str:
        """The start of a text as the vocabulary sees it."""
        return text

    def number(self, word: str, follows: bool = False) -> int:
        """The code of new text; ``follows`` says that it is a space and one word."""
        self.new.append(word)
        self.follows.append(follows)
        return len(self.starts) - 2 + len(self.new)

    def encode_new(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all new texts, and the number of ids of each. Words that
        follow a space are encoded many at a time: only their first id opens
        with a space, which tells them apart again."""
        runs, joined = [], []
        for follows, group in groupby(zip(self.follows, self.new, strict=True), itemgetter(0)):
            words = [word for _, word in group]
            step = RUN if follows else 1
            found = ["".join(words[i:i + step]) for i in range(0, len(words), step)]
            runs += found
            joined += [follows] * len(found)
        found = [x.ids for x in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found])
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
        first = self.opens_with_space[ids] & np.repeat(joined, sizes)
        first[np.cumsum(sizes) - sizes] = True
        return ids, np.diff(np.flatnonzero(first), append=len(ids))

    def _learn(self) -> None:
        if self.new:
            ids, sizes = self.encode_new()
            self.starts.frombytes((np.cumsum(sizes, dtype=np.int64) + len(self.ids)).tobytes())
            self.ids.frombytes(ids.astype(np.uint32).tobytes())
            self.taken += sum(map(getsizeof, self.new)) + ENTRY * len(self.new) + 4 * len(ids)
            self.new, self.follows = [], []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the offset of each text's first id."""
        if self.taken > self.most_bytes:
            self.forget()
        codes, places = array("q"), [0]
        for text in texts:
            if not text:
                places.append(len(codes))
                continue
            first, *others = text.split(" ")
            codes.append(self.firsts[first])
            codes.extend(map(self.others.__getitem__, others))
            if -1 in codes[places[-1]:]:
                del codes[places[-1]:]
                codes.append(self.number(self.opened(text)))
            places.append(len(codes))
        self._learn()
        if not self.ids:
            return np.zeros(0, np.uint32), np.zeros(len(places), np.int64)
        codes, starts, known = np.array(codes, np.int64), np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32)
        sizes = starts[codes + 1] - starts[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return known[np.repeat(starts[codes] - ends[:-1], sizes) + np.arange(ends[-1])], ends[places]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder that all tasks of a Python worker use in turn."""
    return TextEncoder(path)
