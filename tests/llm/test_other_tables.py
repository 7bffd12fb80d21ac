"""Scores, pieces, vectors and page archives on small made-up tables with odd rows."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm.pieces import PieceTransducer, encode_documents
from ledgerlake.llm.quality_model import score_documents, tree_rules
from ledgerlake.llm.top_k import SortedLists, _best_of_block, top_k
from ledgerlake.llm.warc import archive_folder, page_records, read_archives, write_archives

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_shortest_paths_equal_the_library(spark):
    draw, library, transducer = random.Random(3), sentencepiece.SentencePieceProcessor(model_file=MODEL), PieceTransducer(MODEL)
    parts = ["a", "the", "ing", " ", "  ", "\n", "中文", "😀", "é", "<s>", "<0x41>", "tion", "aaaa", "it's.", "3.5", "\x00"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(2000)]
    for text in texts:
        ids = np.frombuffer(transducer.encode(text), "<i4").tolist()
        assert ids == library.encode(text) and transducer.decode(ids) == text
    rows = encode_documents(spark.createDataFrame([(1, None), (2, "a  b"), (2, "a  b")], "doc_id long, text string"), MODEL).collect()
    assert [(r.doc_id, r.n_pieces, r.restored) for r in rows] == [(1, 0, True), (2, 3, True), (2, 3, True)]


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_a_character_map_rewrites_as_in_the_library(workdir, kind):
    draw, model = random.Random(6), io.BytesIO()
    words = ["".join(draw.choices("abcdefi", k=draw.randint(2, 6))) for _ in range(200)]
    lines = (" ".join(draw.choices(words, k=12)) for _ in range(500))
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=lines, model_writer=model, model_type=kind, vocab_size=400,
                                             byte_fallback=True, user_defined_symbols=["①"], minloglevel=2)
    path = os.path.join(workdir, "mapped.model")
    with open(path, "wb") as file:
        file.write(model.getvalue())
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), PieceTransducer(path)
    parts = [*words[:9], " ", "  ", "\n", "\t", "ﬁ", "②", "e\u0301", "é", "Ａ", "\u200b", "½", "가", "\u1100\u1161", "😀"]
    for _ in range(1000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert transducer.normalise(text).replace("▁", " ").strip() == library.normalize(text).replace("▁", " ").strip()
        assert np.frombuffer(transducer.encode(text), "<i4").tolist() == library.encode(text)
    assert transducer._rewritten("①②") == "①2"


def test_scores_tell_made_up_junk_from_prose(spark):
    draw = random.Random(2)
    rows = []
    for k in range(300):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(80)]
        rows.append((k, " ".join(words) if k % 3 else " ".join(w + "$$#" for w in words)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    held_out = F.col("doc_id") % 5 == 0
    scored = {r.doc_id: r for r in score_documents(docs, labels, held_out).collect()}
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored.values())
    tested = [r for k, r in scored.items() if k < 300 and r.held_out]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in tested) >= 0.95 * len(tested)
    nobody = score_documents(docs, labels.limit(0), held_out)
    assert {r.score for r in nobody.collect()} == {0.5}


def test_rules_are_the_paths_of_printed_trees():
    printed = "  Tree 0 (weight 1.0):\n    If (feature 1 <= 0.5)\n     If (feature 0 <= 2.0)\n      Predict: 0.0\n" \
              "     Else (feature 0 > 2.0)\n      Predict: 1.0\n    Else (feature 1 > 0.5)\n     Predict: 1.0\n"
    low, small, large, high = (1, "<=", 0.5), (0, "<=", 2.0), (0, ">", 2.0), (1, ">", 0.5)
    assert tree_rules(printed) == [(low,), (low, small), (low, large), (high,)]


@pytest.mark.parametrize("passes", [1000, 3])
def test_top_k_equals_full_scoring(spark, passes):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 6)).astype(np.float32)
    vectors[50:90] = vectors[0]  # ties
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1002, [float("nan")] * 6, 1), (1003, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    whole = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64)
    expected = set()
    for q in range(0, 300, 20):
        order = [k for k in np.lexsort((np.arange(300), -(whole @ whole[q]))) if k != q][:10]
        expected |= {(q, place + 1, int(k), int(whole[k] @ whole[q])) for place, k in enumerate(order)}
    found = top_k(table, table.where("vec_id % 20 = 0"), 10, passes)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_only_vectors_left_by_the_bounds_are_scored():
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    vectors = np.floor(np.random.default_rng(1).normal(size=(1000, 2)) * 1024)
    lists = SortedLists(vectors)
    lists.vectors = vectors.view(Counted)
    (_, found, scores), = _best_of_block(lists, np.arange(1000), np.array([7]), vectors[7:8], 3)
    whole = vectors @ vectors[7]
    whole[7] = -np.inf
    assert found.tolist() == np.argsort(-whole)[:3].tolist() and scores.tolist() == whole[found].tolist()
    assert sum(scored) < 500


@pytest.mark.parametrize("split", [700, 1 << 20])
def test_archives_round_trip_in_any_split(spark, split):
    html = ["<p>é</p>" * 40, None, "", "short", "short", "<p>é</p>" * 40, "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 30, "<b>" * 9000]
    pages = [(k, "http://a.example/é b\n" if k else None, text, "x") for k, text in enumerate(html)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, first string").repartition(3)
    written = read_archives(write_archives(table, archive_folder(table)), split)
    records = {r.page_id: r for r in page_records(written).collect()}
    assert len(records) == len(html)
    for k, text in enumerate(html):
        data = (text or "").encode()
        assert (records[k].payload_bytes, records[k].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (records[k].record_type, records[k].refers_to) == (("revisit", 0) if k == 5 else ("response", None))
        assert k == 5 or bytes(records[k].payload) == data
    assert read_archives(write_archives(table.limit(0), archive_folder(table)), split).count() == 0


def test_archives_of_other_writers_are_read(spark, workdir):
    # Made-up records in the manner of a crawler's archive.
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    made_up = [("warcinfo", "application/warc-fields", b"software: x\r\n", ""),
               ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", ""),
               ("response", "application/http; msgtype=response", http + b"<p>", "warc-payload-digest:sha1:ABC\r\n"),
               ("revisit", "application/http; msgtype=response", http, "WARC-Refers-To: <urn:uuid:2>\r\n")]
    path = os.path.join(workdir, "other.warc.gz")
    with open(path, "wb") as file:
        for k, (kind, content, block, more) in enumerate(made_up):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{k}>\r\nContent-Type: {content}\r\n{more}"
            file.write(gzip.compress(f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"))
    archives = spark.createDataFrame([(path, os.path.getsize(path))], "path string, size long")
    rows = sorted(read_archives(archives).collect(), key=lambda r: r.record_id)
    assert [(r.record_id, r.record_type, r.payload and bytes(r.payload), r.payload_bytes, r.payload_digest, r.refers_to)
            for r in rows] == [("<urn:uuid:0>", "warcinfo", b"software: x\r\n", 13, None, None),
                               ("<urn:uuid:1>", "request", b"", 0, None, None),
                               ("<urn:uuid:2>", "response", b"<p>", 3, "sha1:ABC", None),
                               ("<urn:uuid:3>", "revisit", None, None, None, "<urn:uuid:2>")]
    assert ("Content-Type", "application/warc-fields") in [tuple(h) for h in rows[0].headers]
    assert page_records(read_archives(archives)).count() == 0
