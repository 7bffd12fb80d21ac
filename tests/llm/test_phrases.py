"""Phrase mining against a plain count on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlake.llm import phrases
from ledgerlake.llm.phrases import PhraseTrie, mine_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, count string, prefix string"


def plain_phrases(rows, min_count: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        common = {phrase: a for phrase, a in count.items() if a >= min_count and len(phrase) > 1}
        covered = {part for phrase, a in common.items() if len(phrase) == 3
                   for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * count[part]}
        found = []
        for phrase in common.keys() - covered:
            a = common[phrase]
            score, k = min((10 ** 6 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows() -> list[tuple[str | None, str | None]]:
    draw = random.Random(7)
    words = ["a", "B", "the", "é", "ß\x1c", "x y", "New", "york", "city"] + [f"w{k}" for k in range(30)]

    def prose(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", " ,", "\x0b"]) for _ in range(n))

    rows = [(draw.choice(["en", "de", None]), prose(draw.randint(0, 120))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("fr", None), ("en", "new york city " * 40), ("en", "hot pair " * 400_000),
                   (None, "und"), ("und", "same language as none " * 12)] + [rows[0]] * 15


def as_table(spark, rows):
    return spark.createDataFrame([(1, text, lang, "x", "x", "x") for lang, text in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("min_count, top", [(10, 2000), (3, 25)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    rows = made_up_rows()
    found = sorted(tuple(row) for row in mine_phrases(as_table(spark, rows), min_count, top).collect())
    assert found == plain_phrases(rows, min_count, top)
    assert len(found) > 10


def test_no_documents_have_no_phrases(spark):
    assert mine_phrases(as_table(spark, [("en", "a b")]).limit(0)).columns == [
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert mine_phrases(as_table(spark, [("en", "a b")]).where("doc_id = 2")).count() == 0


def test_containers_burst_and_leave_whole(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 50)
    draw, trie, plain = np.random.default_rng(3), PhraseTrie(), Counter()
    spilled = Counter()
    for _ in range(40):
        first = np.where(draw.random(300) < 0.5, 7, draw.integers(1, 40, 300))
        packed = first << 42 | draw.integers(0, 30, 300) << 21 | draw.integers(0, 5, 300)
        plain.update(packed.tolist())
        trie.add(*np.unique(packed, return_counts=True))
        for keys, counts in trie.spill(0.2):
            spilled.update(dict(zip(keys.tolist(), counts.tolist())))
    assert len(trie.containers) > 10 and list(trie.starts) == sorted(trie.starts)
    for keys, counts in trie.spill():
        spilled.update(dict(zip(keys.tolist(), counts.tolist())))
    assert spilled == plain and len(trie) == 0


@pytest.mark.parametrize("full, vocabulary", [(100, 1 << 20), (1 << 20, 20)])
def test_a_full_task_spills_and_loses_no_phrase(monkeypatch, full, vocabulary):
    monkeypatch.setattr(phrases, "FULL", full)
    monkeypatch.setattr(phrases, "VOCABULARY", vocabulary)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 64)
    texts = [text.encode() for _, text in made_up_rows()[:100] if text]
    task, found = phrases._TaskCounts(), Counter()
    for batch in [*task.read("en", texts), *task.spill()]:
        for phrase, count in zip(batch["phrase"].to_pylist(), batch["count"].to_pylist()):
            found[phrase] += count
    plain = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            plain.update(words)
            plain.update(map(" ".join, zip(words, words[1:])))
    assert found == plain
