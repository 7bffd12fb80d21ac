"""Token ids of many texts at once, for vocabularies that split text into words before merging bytes.

The words of a chunk are found with array operations, and each distinct word is
encoded once per task. A text whose characters the array rules do not cover is
encoded whole by the tokenizer itself.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.text_arrays import Chunk, Fingerprints

KNOWN_WORDS = 2_000_000

LETTER, DIGIT, WHITE, OTHER, UNKNOWN = range(5)
#: Kind of each byte; bytes of two-byte Latin letters are letters.
KIND = np.full(256, UNKNOWN, np.uint8)
KIND[:128] = OTHER
KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xC9)]] = LETTER
KIND[48:58] = DIGIT
KIND[[32, *range(9, 14)]] = WHITE
KIND[0x1C:0x20] = UNKNOWN


def _byte(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The bytes at some positions, 0 beyond the end."""
    return np.where(at < len(data), data[np.minimum(at, len(data) - 1)], 0)


def word_starts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and which texts hold characters that these rules do not cover.

    The rules of the byte-level vocabularies: runs of letters, of digits or of
    other signs, each with one space before it; contractions such as 's apart;
    white space before a word up to its last character.
    """
    data, bounds = chunk.data, chunk.bounds
    kind = KIND[data]
    dash = np.flatnonzero(data == 0xE2)  # general punctuation: three bytes
    dash = dash[(_byte(data, dash + 1) == 0x80) & (_byte(data, dash + 2) >= 0x90) & (_byte(data, dash + 2) <= 0xA7)]
    for k in range(3):
        kind[dash + k] = OTHER
    sign = np.flatnonzero(data == 0xC3)  # the multiplication and division signs lie among the letters
    kind[sign[np.isin(_byte(data, sign + 1), (0x97, 0xB7))]] = UNKNOWN
    odd = chunk.per_text(kind == UNKNOWN) > 0

    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    new |= edge
    after = np.flatnonzero(new[1:-1] & ~edge[1:-1] & (kind[:-1] == WHITE)) + 1
    new[after - 1] = True
    new[after[data[after - 1] == 32]] = False
    quote = np.flatnonzero((data == 39) & new[:-1] & ~edge[1:])
    one, two = _byte(data, quote + 1), _byte(data, quote + 2)
    size = np.where(np.isin(one, list(b"stmd")), 2, 0)
    pair = (np.isin(one, list(b"rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    size[pair & ~edge[np.minimum(quote + 2, len(data))]] = 3
    quote, size = quote[size > 0], size[size > 0]
    new[quote + 1] = False
    new[quote + size] = True
    return np.flatnonzero(new[:-1]), odd


class WordEncoder:
    """The ids of every word met so far, by the word's fingerprint."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.words, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, prints: np.ndarray, words: list[str]) -> None:
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for word in encoded for i in word), np.uint32, int(count.sum()))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.words, prints)
        self.words = np.insert(self.words, at, prints)
        self.start = np.insert(self.start, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.used += len(ids)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, text by text, and where each text's begin."""
        if not len(chunk.data):
            return np.zeros(0, np.uint32), np.zeros(len(chunk) + 1, np.int64)
        starts, odd = word_starts(chunk)
        whole = chunk.data.tobytes()
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                odd[np.searchsorted(chunk.bounds, at, "right") - 1] = True
                at = whole.find(token, at + 1)
        ends = np.append(starts[1:], len(chunk.data))
        text = np.searchsorted(chunk.bounds, starts, "right") - 1
        if odd.any():
            plain = ~odd[text]
            starts, ends, text = starts[plain], ends[plain], text[plain]
        words, which = np.unique(Fingerprints(chunk.data).of(starts, ends), return_inverse=True)
        if len(self.words) + len(words) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.words, words)
        new = np.append(self.words, np.uint64(0))[at] != words if len(self.words) else np.ones(len(words), bool)
        new |= at == len(self.words)
        if new.any():
            example = np.empty(len(words), np.int64)
            example[which] = np.arange(len(which))
            example = example[new]
            self._learn(words[new], [whole[a:b].decode() for a, b in zip(starts[example].tolist(), ends[example].tolist())])
            at = np.searchsorted(self.words, words)
        count = self.count[at][which]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(self.start[at][which] - before, count) + np.arange(int(count.sum()))]
        sizes = np.bincount(text, count, len(chunk)).astype(np.int64)
        first = np.concatenate([[0], np.cumsum(sizes)])
        if odd.any():
            parts = np.split(ids, first[1:-1])
            for k in np.flatnonzero(odd):
                one = whole[chunk.bounds[k]:chunk.bounds[k + 1]].decode()
                parts[k] = np.array(self.tokenizer.encode(one, add_special_tokens=False).ids, np.uint32)
            ids, first = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(part) for part in parts])])
        return ids, first
