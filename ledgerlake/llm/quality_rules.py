"""Quality rules for documents as a short-circuit cascade.

Each rule rejects a text by one statistic of it. What a rule costs and how much
it rejects is measured on a sample; the rules then run in order of rejection
per cost, and the costly statistics are only computed for texts that no earlier
rule rejected. The order never changes a verdict: a text is kept when no rule
rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.text_arrays import SPACE, Chunk, Fingerprints, chunks, keyed, owners, windows_of

_SYMBOL, _UPPER, _LETTER = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER |= _UPPER


class TextStatistics:
    """Statistics of the texts of one chunk, computed on demand; those of texts not in ``alive`` may stay 0."""

    def __init__(self, chunk: Chunk):
        self.chunk = chunk
        self.alive = np.ones(len(chunk), bool)
        self._known: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    @property
    def _prints(self) -> Fingerprints:
        if "prints" not in self._known:
            self._known["prints"] = Fingerprints(self.chunk.data)
        return self._known["prints"]

    def _n_words(self) -> np.ndarray:
        return np.diff(self.chunk.words[2])

    def _word_chars(self) -> np.ndarray:
        """Code points in words: bytes that are neither white space nor the continuation of a character."""
        data = self.chunk.data
        return self.chunk.per_text(~SPACE[data] & ((data & 0xC0) != 0x80))

    def _n_symbols(self) -> np.ndarray:
        return self.chunk.per_text(_SYMBOL[self.chunk.data])

    def _n_upper(self) -> np.ndarray:
        return self.chunk.per_text(_UPPER[self.chunk.data])

    def _n_letters(self) -> np.ndarray:
        return self.chunk.per_text(_LETTER[self.chunk.data])

    def _n_dup_lines(self) -> np.ndarray:
        """Lines holding a word that equal an earlier line of their text."""
        starts, ends, first = self.chunk.lines
        word_starts = self.chunk.words[0]
        text = owners(first)
        use = (np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)) & self.alive[text]
        text = text[use]
        lines = np.sort(keyed(text, self._prints.of(starts[use], ends[use]), len(self.chunk)))
        again = lines[1:][lines[1:] == lines[:-1]] >> np.uint64(64 - max(1, len(self.chunk).bit_length()))
        return np.bincount(again.astype(np.int64), minlength=len(self.chunk))

    def _n_repeat_words(self) -> np.ndarray:
        """Words inside a three-word window that the text holds at least twice."""
        starts, ends, first = self.chunk.words
        text = owners(first)
        use = self.alive[text]
        text = text[use]
        if len(text) < 3:
            return np.zeros(len(self.chunk), np.int64)
        windows = windows_of(self._prints.of(starts[use], ends[use]), 3)
        at = np.flatnonzero(text[2:] == text[:-2])
        keys = keyed(text[at], windows[at], len(self.chunk))
        order = np.argsort(keys)
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        at = at[order[repeated]]
        inside = np.zeros(len(text), bool)
        for k in range(3):
            inside[at + k] = True
        return np.bincount(text[inside], minlength=len(self.chunk))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextStatistics], np.ndarray]


BASE_RULES = (
    Rule("too_few_words", lambda s: s["n_words"] < 50),
    Rule("repeated_phrases", lambda s: 100 * s["n_repeat_words"] > 50 * s["n_words"]),
)
#: Limits in the manner of published web-text filters: symbols per word, share of repeated lines, word length, capitals.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda s: 10 * s["n_symbols"] > 2 * s["n_words"]),
    Rule("repeated_lines", lambda s: 100 * s["n_dup_lines"] > 60 * np.diff(s.chunk.lines[2])),
    Rule("word_length", lambda s: (s["word_chars"] < 3 * s["n_words"]) | (s["word_chars"] > 12 * s["n_words"])),
    Rule("capitals", lambda s: 2 * s["n_upper"] > s["n_letters"]),
)
SAMPLE_TEXT_BYTES = 1 << 16
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> tuple[Rule, ...]:
    """The rules by falling rejection per second, each measured alone on up to ``sample_rows`` documents.

    Only the speed of the cascade depends on the sample, which is taken from the
    first partitions that have enough rows, without texts over ``SAMPLE_TEXT_BYTES``. Rules
    that reject nothing there come last, the cheapest first.
    """
    seconds, rejected = [0.0] * len(rules), [0] * len(rules)
    sample = docs.select("text").where(F.octet_length("text") <= SAMPLE_TEXT_BYTES).take(sample_rows)
    for chunk in chunks(pa.array([row["text"] for row in sample], pa.string())):
        for k, rule in enumerate(rules):
            began = time.perf_counter()
            rejected[k] += int(rule.rejects(TextStatistics(Chunk(chunk.first, chunk.data, chunk.bounds))).sum())
            seconds[k] += time.perf_counter() - began
    best = sorted(range(len(rules)), key=lambda k: (-rejected[k] / max(seconds[k], 1e-9), seconds[k]))
    return tuple(rules[k] for k in best)


def cascade(statistics: TextStatistics, rules: tuple[Rule, ...]) -> np.ndarray:
    """For each text the position of the rule that rejects it, or -1; a later rule sees only what is left."""
    verdict = np.full(len(statistics.chunk), -1)
    for k, rule in enumerate(rules):
        hit = statistics.alive & rule.rejects(statistics)
        verdict[hit] = k
        statistics.alive = statistics.alive & ~hit
        if not statistics.alive.any():
            break
    return verdict


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, with_statistics: bool = False,
                    sample_rows: int = 1000) -> DataFrame:
    """Every document's ``doc_id``, ``kept`` and ``rejected_by`` (the first of ``rules`` that rejects it, or null).

    With ``with_statistics`` the whole statistics of every text come too, and
    ``base_failed``: whether one of ``BASE_RULES`` rejects it. A null or empty
    text has no words and is rejected; repeated rows are judged alike; other
    columns of ``docs`` are not read.
    """
    ordered = order_rules(docs, rules, sample_rows)
    names = [rule.name for rule in rules]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                statistics = TextStatistics(chunk)
                more = {}
                if with_statistics:
                    more = {name: pa.array(statistics[name]) for name in STATISTICS}
                    more["base_failed"] = pa.array(np.logical_or.reduce([r.rejects(statistics) for r in BASE_RULES]))
                kept = cascade(statistics, ordered) < 0
                # The measured order differs between runs, so the name comes from the given order. What the cascade
                # computed may lack texts that it had rejected before.
                rejected = statistics if with_statistics else TextStatistics(chunk)
                rejected.alive = ~kept
                verdict = cascade(rejected, rules)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(chunk.first, len(chunk)), "kept": pa.array(kept),
                    "rejected_by": pa.array([names[k] if k >= 0 else None for k in verdict], pa.string()), **more})

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = "".join(f", {name} long" for name in STATISTICS) + ", base_failed boolean" if with_statistics else ""
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, kept boolean, rejected_by string{more}")


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns, in one pass without a shuffle."""
    ordered = order_rules(docs, rules, sample_rows)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(text)):
                good = cascade(TextStatistics(chunk), ordered) < 0
                yield batch.slice(chunk.first, len(chunk)).filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
