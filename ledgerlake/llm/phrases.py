"""Phrases of two or three words that occur together more often than their parts would suggest.

Every task counts its phrases in a trie over word ids whose lower levels are
hash containers. A container that outgrows its bound bursts into two, first by
the leading word and then by the second one. When the trie is full, its largest
subtrees leave as sorted runs, which Spark merges per prefix: all phrases that
begin with the same two words meet in one partition, as sums made beforehand.

Words and pairs are counted first. A Bloom filter of the frequent pairs then
keeps most phrases of three words, which cannot be frequent, out of the tries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.llm.text_arrays import mix
from ledgerlake.sources.tables import store

UNKNOWN_LANGUAGE = "und"
BURST = 1 << 14  # phrases in a container before it bursts
FULL = 1 << 20  # phrases in the tries of a task before subtrees are spilled
VOCABULARY = 1 << 20  # words with ids of their own before all is spilled and ids begin anew
BLOCK_BYTES = 1 << 21
ROWS_PER_BATCH = 1 << 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28  # of the filter of pairs; a full one costs shuffle, no results
RANKING_SHARES = 64
_ID_BITS = 21

_BREAK = b"\xff"  # never occurs in UTF-8
_MARKS = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\x09", _BREAK * 10 + b" ")


class PhraseTrie:
    """Counts of phrases, packed as three word ids each, in containers that cover ranges of leading words."""

    def __init__(self):
        self.starts = np.zeros(1, np.int64)
        self.containers: list[dict[int, int]] = [{}]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct phrases in rising order."""
        cuts = np.append(np.searchsorted(phrases, self.starts), len(phrases)).tolist()
        for container, low, high in zip(self.containers, cuts, cuts[1:]):
            known = container.get
            for phrase, count in zip(phrases[low:high].tolist(), counts[low:high].tolist()):
                container[phrase] = known(phrase, 0) + count
        at = 0
        while at < len(self.containers):
            at += not (len(self.containers[at]) > BURST and self._burst(at))

    def _burst(self, at: int) -> bool:
        """Split a container at a leading word, or at a second word if it has one leading word only."""
        phrases = np.sort(np.fromiter(self.containers[at], np.int64, len(self.containers[at])))
        for level in (2 * _ID_BITS, _ID_BITS):
            prefixes = phrases >> level
            cut = np.searchsorted(prefixes, prefixes[len(phrases) // 2]) or np.searchsorted(prefixes, prefixes[0], "right")
            if cut < len(phrases):
                start = int(prefixes[cut]) << level
                old = self.containers[at]
                self.containers[at:at + 1] = [{k: v for k, v in old.items() if k < start},
                                              {k: v for k, v in old.items() if k >= start}]
                self.starts = np.insert(self.starts, at + 1, start)
                return True
        return False

    def spill(self, share: float = 1.0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest containers with at least ``share`` of all phrases."""
        left = share * len(self)
        for at in sorted(range(len(self.containers)), key=lambda k: -len(self.containers[k])):
            container = self.containers[at]
            if left <= 0 or not container:
                return
            left -= len(container)
            self.containers[at] = {}
            yield np.fromiter(container, np.int64, len(container)), np.fromiter(container.values(), np.int64, len(container))


class _Words(dict):
    """Ids of words from 1 in the order of appearance; a break between pieces is 0."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _blocks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts, with breaks between them, in blocks that end between words."""
    parts, size = [], 0
    for text in texts:
        text, at = text.lower().translate(_MARKS).replace(_BREAK, b" \xff "), 0
        while len(text) - at > BLOCK_BYTES:
            cut = text.find(b" ", at + BLOCK_BYTES)
            if cut < 0:
                break
            yield b" ".join([*parts, text[at:cut]])
            parts, size, at = [], 0, cut
        parts += [text[at:], _BREAK]
        size += len(text) - at
        if size > BLOCK_BYTES:
            yield b" ".join(parts)
            parts, size = [], 0
    yield b" ".join(parts)


def _bits(first: np.ndarray, second: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits for each pair of word hashes in a filter of ``size`` bits (a power of two)."""
    both = mix(first * np.uint64(0x9E3779B97F4A7C15) + second)
    return both & np.uint64(size - 1), both >> np.uint64(32) & np.uint64(size - 1)


def _hashes(words: list[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class _TaskCounts:
    """The phrases of one task, with a trie for each language.

    Counts words and pairs, or, given the filter of frequent pairs, phrases of
    three words that consist of such pairs.
    """

    def __init__(self, frequent_pairs: np.ndarray | None = None):
        self.frequent_pairs = frequent_pairs
        self.words = _Words()
        self.hashes = np.zeros(0, np.uint64)
        self.tries: dict[str, PhraseTrie] = {}
        self.totals: dict[str, int] = {}

    def _is_frequent(self, language: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        if len(self.hashes) < len(self.words):
            self.hashes = np.append(self.hashes, _hashes(list(islice(self.words, len(self.hashes), None))))
        salt = _hashes([language])
        found = np.ones(len(first), bool)
        for bit in _bits(self.hashes[first] ^ salt, self.hashes[second] ^ salt, 8 * len(self.frequent_pairs)):
            found &= (self.frequent_pairs[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found

    def read(self, language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        before = np.zeros(2, np.int64)
        trie = self.tries.setdefault(language, PhraseTrie())
        for block in _blocks(texts):
            tokens = block.split()
            ids = np.concatenate([before, np.fromiter(map(self.words.__getitem__, tokens), np.int64, len(tokens))])
            pair = (ids[1:] > 0) & (ids[:-1] > 0)
            if self.frequent_pairs is None:
                word, pair = ids[2:] > 0, pair[1:]
                phrases = np.concatenate([ids[2:][word] << 2 * _ID_BITS,
                                          ids[1:-1][pair] << 2 * _ID_BITS | ids[2:][pair] << _ID_BITS])
                self.totals[language] = self.totals.get(language, 0) + int(word.sum())
            else:
                pair[pair] = self._is_frequent(language, ids[:-1][pair], ids[1:][pair])
                at = np.flatnonzero(pair[:-1] & pair[1:])
                phrases = ids[at] << 2 * _ID_BITS | ids[at + 1] << _ID_BITS | ids[at + 2]
            trie.add(*np.unique(phrases, return_counts=True))
            before = ids[-2:]
            if len(self.words) > VOCABULARY:
                yield from self.spill()
                before = self._renamed(before)
            elif sum(map(len, self.tries.values())) > FULL:
                yield from self.spill(0.5)

    def _renamed(self, ids: np.ndarray) -> np.ndarray:
        """Ids in a new vocabulary of words that have ids in the old one."""
        old, self.words, self.hashes = list(self.words), _Words(), np.zeros(0, np.uint64)
        return np.array([self.words[old[k]] for k in ids])

    def spill(self, share: float = 1.0) -> Iterator[pa.RecordBatch]:
        """Rows of the largest subtrees: language, prefix number, phrase and count, each subtree in order of its words."""
        words = list(self.words)
        rank = np.empty(len(words), np.int64)
        rank[pc.array_sort_indices(pa.array(words, pa.binary())).to_numpy()] = np.arange(len(words))
        checks = np.fromiter(map(crc32, words), np.int64, len(words))
        text = pa.array([None, *words[1:]], pa.binary())
        for language, trie in self.tries.items():
            for phrases, counts in trie.spill(share):
                ids = [phrases >> 2 * _ID_BITS, phrases >> _ID_BITS & (1 << _ID_BITS) - 1, phrases & (1 << _ID_BITS) - 1]
                run = np.lexsort([np.where(part > 0, rank[part], -1) for part in reversed(ids)])
                for start in range(0, len(run), ROWS_PER_BATCH):
                    rows = run[start:start + ROWS_PER_BATCH]
                    parts = [part[rows] for part in ids]
                    phrase = pc.binary_join_element_wise(*(text.take(pa.array(part)) for part in parts), pa.scalar(b" "),
                                                         null_handling="skip")
                    prefix = (checks[parts[0]] * 31 + checks[parts[1]]) & 0x7FFFFFFF
                    yield _rows(language, prefix, phrase, counts[rows])


def _rows(language: str, prefix: np.ndarray, phrase: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([language] * len(counts), pa.string()), pa.array(prefix.astype(np.int32)),
         phrase.cast(pa.string()), pa.array(counts)], ["lang", "prefix", "phrase", "count"])


def _counted(docs: DataFrame, min_count: int, frequent_pairs: np.ndarray | None = None) -> DataFrame:
    shared = None if frequent_pairs is None else docs.sparkSession.sparkContext.broadcast(frequent_pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _TaskCounts(shared and shared.value)
        for batch in batches:
            texts: dict[str, list[bytes]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                if text:
                    texts.setdefault(language, []).append(text)
            for language, group in texts.items():
                yield from task.read(language, group)
        yield from task.spill()
        for language, total in task.totals.items():
            yield _rows(language, np.zeros(1), pa.array([""]), np.array([total]))

    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    runs = docs.select(language, "text").mapInArrow(count, "lang string, prefix int, phrase string, count long")
    merged = runs.repartition("prefix").groupBy("prefix", "lang", "phrase").agg(F.sum("count").alias("count"))
    return store(merged.where((F.col("count") >= min_count) | (F.col("phrase") == "")).drop("prefix"), "phrase-counts")


def _pair_filter(counts: DataFrame) -> np.ndarray:
    """Bytes of a Bloom filter of all pairs in ``counts``, 16 bits for each up to ``MOST_BITS``."""
    pairs = counts.where(F.col("phrase").contains(" "))
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (16 * pairs.count()).bit_length()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salt = _hashes(batch.column(0).to_pylist())
            words = [phrase.split(b" ") for phrase in batch.column(1).cast(pa.binary()).to_pylist()]
            first, second = (_hashes([pair[k] for pair in words]) ^ salt for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_bits(first, second, size)).astype(np.int64) + 1)], ["bit"])

    slices = pairs.select("lang", "phrase").mapInArrow(place, "bit long").groupBy(
        F.bitmap_bucket_number("bit").alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    merged = np.zeros(size // 8, np.uint8)
    for row in slices.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        merged[(row["slice"] - 1) * len(part):][:len(part)] = part
    return merged


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces) and ``count`` of all phrases of one to three words.

    Phrases under ``min_count`` are left out. The row of the empty phrase has
    the number of words of the language.
    """
    short = _counted(docs, min_count)
    return short.union(_counted(docs, min_count, _pair_filter(short)))


def _words(phrase: Column, first: int, last: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, last - first + 1), " ")


def mine_phrases(docs: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Texts
    are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends and
    into words at spaces and tabs. A phrase that occurs ``a`` >= ``min_count``
    times is cut into two parts, which occur ``l`` and ``r`` times; its score is
    floor(10^6 a^2 / (l r)) at the cut where that is lowest, equal ones at the
    first. A phrase within a longer one that occurs ``covered_percent`` of
    its times or more is dropped. Ties rank by ``a``, then by phrase. ``n`` is the number of words of the language.
    Null texts count as empty, a null language as ``und``; repeated rows count
    as often as they are there, and other columns are not read.
    """
    counts = phrase_counts(docs, min_count)
    size = F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase") != "").withColumn("words", size)
    longer = phrases.where("words = 3").select(
        "lang", "count", F.explode(F.array(_words(F.col("phrase"), 1, 2), _words(F.col("phrase"), 2, 3))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    candidates = phrases.where("words > 1").join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("count")))

    cuts = candidates.select(
        "lang", "phrase", F.col("count").alias("a"), "words",
        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(F.col("phrase"), 1, F.col("k")).alias("first"),
        _words(F.col("phrase"), F.col("k") + 1, F.col("words")).alias("rest"))
    scored = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"]) \
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = scored.select("lang", "phrase", "a", "l", "r", "k",
                           F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r).alias("score"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SHARES))  # no task ranks a whole language
    for keys in ([F.col("lang"), share], [F.col("lang")]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                              "score")
