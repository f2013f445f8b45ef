"""Token ids of many texts, for tokenizers that drop white space: each distinct word is encoded once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Characters handled in one step.
STEP = 1 << 20
#: Words whose ids a worker keeps (about 200 MB), and the longest of them.
KNOWN, LONGEST = 1 << 20, 64
#: A word of letters and one of these is encoded as two.
STOPS = ".,;:!?"


class WordIds:
    """Ids of texts as little-endian unsigned 32-bit numbers, equal to those of the whole text.

    For byte-level tokenizers that normalise texts to NFC, lower case and single spaces, take runs of
    letters as words and mark the ends of words.
    """

    def __init__(self, config: str) -> None:
        self.tokenizer = Tokenizer.from_str(config)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix or self._ids(" a\n b ") != self._ids("a") + self._ids("b"):
            raise ValueError("the tokenizer must drop white space and mark the ends of words")
        self.letters = Tokenizer(self.tokenizer.model)  # the same ids for what is normalised and split already
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text. A long text passes in parts."""
        group, size = [], 0
        for text in texts:
            if len(text) > STEP:
                yield from self._words(group)
                yield b"".join(ids for part in _parts(text) for ids in self._words([part]))
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size > STEP:
                yield from self._words(group)
                group, size = [], 0
        yield from self._words(group)

    def _words(self, texts: list[str]) -> Iterator[bytes]:
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > KNOWN:
            self.known.clear()
        known = self.known
        new = set().union(*words) - known.keys()
        known |= dict(self._learn(new))
        for text in words:
            yield b"".join(map(known.__getitem__, text))
        for word in new:
            if len(word) > LONGEST:
                del known[word]

    def _learn(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """(word, ids). Words of small letters are encoded together and told apart by the ends of words."""
        stopped = [w for w in words if w[-1:] in STOPS and w[:-1].isalpha()]
        letters = {w: w.lower() if w.isascii() else w for w in {w[:-1] for w in stopped}.union(filter(str.isalpha, words))}
        plain = list({w for w in letters.values() if w.isascii() or w.islower() and is_normalized("NFC", w)})
        ids = np.array(self.letters.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
        data, starts = ids.tobytes(), [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
        found = {w: data[a:b] for w, a, b in zip(plain, starts, starts[1:], strict=False)}
        found = {w: found[low] if low in found else self._ids(w) for w, low in letters.items()}
        stops = {s: self._ids(s) for s in STOPS}
        found |= {w: found[w[:-1]] + stops[w[-1]] for w in stopped}
        others = [w for w in words if w not in found]
        for word, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[word] = np.array(encoded.ids, "<u4").tobytes()
        return ((w, found[w]) for w in words)


def _parts(text: str) -> Iterator[str]:
    """text in parts that end at spaces, about STEP characters each."""
    at = 0
    while at < len(text):
        to = text.find(" ", at + STEP)
        to = len(text) if to < 0 else to
        yield text[at:to]
        at = to


@lru_cache(maxsize=1)
def word_ids(config: str) -> WordIds:
    """One WordIds for all tasks of a worker process."""
    return WordIds(config)
