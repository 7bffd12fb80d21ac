"""Document operators against plain Python on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import near_dedup, quality_rules
from ledgerlake.llm.line_dedup import drop_repeated_lines
from ledgerlake.llm.near_dedup import banding, near_duplicate_groups
from ledgerlake.llm.packing import place_pieces, plan_windows, tokenized_pieces
from ledgerlake.llm.passage_dedup import _groups, _suffix_entries, drop_repeated_passages
from ledgerlake.llm.quality_rules import RULES, STATISTICS, judge_documents, keep_good_documents
from ledgerlake.llm.sharding import best_fit, shard_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: The last columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n_lines string, spans string, shard string, _rank string"


def made_up_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared lines and passages, and odd texts."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ".\n", ","]) for _ in range(n))

    shared = prose(40)
    texts: list[str | None] = [None, "", "\n\n", " ", "one", "a b c", "a b c", "A  B c", "x" * 150, "x" * 150, "é" * 300]
    for _ in range(40):
        text = prose(draw.randint(5, 200))
        near = text.split(" ")
        near[draw.randrange(len(near))] = "changed"
        texts += [text, text, " ".join(near), text + shared, shared + "\n" + text[: len(text) // 2]]
    return texts + [prose(6000), "the same line again\n" * 60, "# $ % " * 80]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, None, "x", "x", "x", "x") for k, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_lines_stay_in_their_first_document(docs, texts):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    for row in drop_repeated_lines(docs).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == row.doc_id]
        assert ((row.text or "").split("\n"), row.n_lines, row.n_dropped) == (kept or [""], len(lines), len(lines) - len(kept))


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int, bool]]:
    """Size of the shingle set, least connected document and whether that is itself, from all pairs of texts."""
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def found_groups(docs) -> dict[int, tuple[int, int, bool]]:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}


def test_near_duplicate_groups_are_the_connected_pairs(docs, texts):
    assert found_groups(docs) == plain_groups(texts)


@pytest.mark.parametrize("shingles_per_cell", [1 << 16, 2000])
def test_a_large_family_of_near_copies_is_connected_across_cells(spark, monkeypatch, shingles_per_cell):
    # Made-up variants of three texts, most pairs just below or above the threshold.
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_CELL", shingles_per_cell)
    draw, texts = random.Random(8), {}
    for family in range(3):
        words = [f"f{family}w{k}" for k in range(120)]
        for _ in range(90):
            variant = words.copy()
            for at in draw.sample(range(120), draw.randint(1, 4)):
                variant[at] = f"new{draw.randrange(10 ** 6)}"
            texts[len(texts)] = " ".join(variant)
    expected = plain_groups(texts)
    assert 20 < sum(kept for _, _, kept in expected.values()) < 250
    assert found_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == expected


def test_the_corpus_keeps_one_of_two_texts_at_80_percent(spark):
    words = [f"w{k}" for k in range(100)]
    near, unlike = words.copy(), words.copy()
    near[30] = near[60] = "changed"  # 86 of 106 shingles are shared
    unlike[20] = unlike[50] = unlike[80] = "other"  # 81 of 111
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate([words, near, unlike])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()} == {0, 2}


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_pairs_at_the_threshold_share_a_band(percent):
    bands, rows = banding(percent)
    assert (1 - (percent / 100) ** rows) ** bands <= 1 / 80_000


def test_passages_seen_earlier_are_removed(docs, texts):
    seen, expected = set(), {}
    for k in sorted(texts):
        data = (texts[k] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[k] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs).collect()}
    assert got == expected
    for row in drop_repeated_passages(docs, whole_characters=True).collect():
        assert len(bytes(row.kept).decode()) <= len(texts[row.doc_id] or "")


def test_statistics_and_verdicts(docs, texts):
    for row in judge_documents(docs, with_statistics=True).collect():
        text = texts[row.doc_id] or ""
        words, lines, seen, again = WORD.findall(text), text.split("\n"), set(), 0
        triples = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in range(3)}
        for line in filter(WORD.search, lines):
            again += line in seen
            seen.add(line)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside))
        assert tuple(row[name] for name in STATISTICS) == expected
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row.kept and row.base_failed) and row.kept == (row.rejected_by is None)
    kept = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    good = keep_good_documents(docs)
    assert {r.doc_id for r in good.collect()} == kept and good.columns == docs.columns


@pytest.mark.parametrize("with_statistics", [False, True])
def test_the_named_rule_does_not_depend_on_the_measured_order(docs, monkeypatch, with_statistics):
    named = []
    for order in (RULES, RULES[::-1]):
        monkeypatch.setattr(quality_rules, "order_rules", lambda *_, order=order: order)
        named.append({r.doc_id: r.rejected_by for r in judge_documents(docs, with_statistics=with_statistics).collect()})
    assert named[0] == named[1] and len(set(named[0].values())) > 2


def test_pieces_hold_every_token_once(docs, texts):
    tokenizer, whole, filled = Tokenizer.from_file(VOCABULARY), defaultdict(bytes), defaultdict(int)
    rows = place_pieces(tokenized_pieces(docs, VOCABULARY, 256), 256).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(whole[row.doc_id]) // 4 and row.length == len(row.ids) // 4
        whole[row.doc_id] += bytes(row.ids)
    for k, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert whole[k] == b"".join(i.to_bytes(4, "little") for i in ids)
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.02 * sum(filled.values()) / 256 + 1


def test_planned_runs_equal_best_fit_piece_by_piece():
    draw = random.Random(1)
    counts = Counter(draw.randint(1, 64) for _ in range(2000))
    rooms: list[int] = []
    for length in sorted(counts.elements(), reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        best = min(fitting, key=rooms.__getitem__) if fitting else rooms.append(64) or len(rooms) - 1
        rooms[best] -= length
    filled, plan = Counter(), plan_windows(dict(counts), 64).tolist()
    for length, rank, each, first, offset in plan:
        end = min((row[1] for row in plan if row[0] == length and row[1] > rank), default=counts[length])
        for k in range(end - rank):
            assert filled[first + k // each] == offset + k % each * length
            filled[first + k // each] += length
    assert sorted(filled.values()) == sorted(64 - room for room in rooms)


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = shard_documents(docs, 3).collect()
    by_shard, place = Counter(), defaultdict(set)
    for row in rows:
        assert row.size == len((texts[row.doc_id] or "").encode()) + 8
        by_shard[row.shard] += row.size
        place[texts[row.doc_id] or ""].add(row.shard)
    assert len(rows) == len(texts) and all(len(shards) == 1 for shards in place.values())
    assert max(by_shard.values()) - min(by_shard.values()) < 0.02 * sum(by_shard.values())
    for shard in by_shard:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert best_fit([9, 6, 5, 4, 1], 10) == [0, 1, 2, 1, 0]


def test_empty_tables_give_empty_results(nothing):
    for result in (drop_repeated_lines(nothing), near_duplicate_groups(nothing), drop_repeated_passages(nothing),
                   judge_documents(nothing), place_pieces(tokenized_pieces(nothing, VOCABULARY)), shard_documents(nothing)):
        assert result.count() == 0


def test_digest_of_kept_text_is_that_of_its_bytes(docs):
    row = drop_repeated_passages(docs).select("kept", F.sha2("kept", 256).alias("digest")).first()
    assert row.digest == hashlib.sha256(bytes(row.kept)).hexdigest()


def test_runs_of_suffixes_spread_over_all_slices(spark):
    rng = random.Random(5)
    texts = [(k, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400))) for k in range(40)]
    entries = _suffix_entries(spark.createDataFrame(texts, "doc_id long, text string"), 100, 16)
    sizes = [r.size for r in entries.groupBy("slice").agg(F.sum(F.octet_length("doc")).alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * min(sizes)


def test_groups_of_a_sorted_stream_stay_whole_across_batches():
    batches = [pa.record_batch({"k": pa.array(k, pa.int32())}) for k in ([], [1, 1, 2], [2], [2, 3, 5], [6])]
    assert [t["k"].to_pylist() for t in _groups(iter(batches), "k")] == [[1, 1], [2, 2, 2], [3], [5], [6]]
    assert not list(_groups(iter(batches[:1]), "k"))


def test_pipeline_stages_hand_python_a_bounded_number_of_rows(spark):
    import corpus_pipeline

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "10000")
    try:
        docs = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, n_chars long")
        corpus_pipeline.line_dedup(spark, docs, "")
        sizes = spark.range(6000, numPartitions=1).mapInArrow(
            lambda batches: (b.from_pydict({"id": [len(b)]}) for b in batches), "id long").collect()
        assert sum(r.id for r in sizes) == 6000 and max(r.id for r in sizes) <= 2500
    finally:
        spark.conf.set(name, before)
