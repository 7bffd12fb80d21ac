"""Remove lines that repeat across documents, keeping each in the first document that holds it.

Two Bloom filters hold the keys seen in one document and in a second one. Only
keys that the second filter knows are shuffled, to be confirmed exactly and
given their first document; unique lines never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.sources.tables import store

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BITS = 1 << 18


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit digest of a line without white space at its ends and with A-Z lower-cased; None if it is too short."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def _keys_by_document(batch: pa.RecordBatch, min_chars: int) -> Iterator[set[bytes]]:
    for text in batch.column("text").cast(pa.binary()).to_pylist():
        keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
        keys.discard(None)
        yield keys


def _bits(keys: np.ndarray, size: int) -> np.ndarray:
    """The two bits of each digest in a filter of ``size`` bits (a power of two)."""
    return keys.reshape(-1, 2) & np.uint64(size - 1)


def seen_twice_filter(docs: DataFrame, min_chars: int, max_bits: int) -> tuple[np.ndarray, int]:
    """The bits of the filter of keys seen in two documents, and its size.

    Sized at 16 bits per line up to ``max_bits``; beyond that more unique lines
    are taken for suspects, which costs shuffle but no correctness. Each task
    sends only the bits it has set, by slices of the filter, and each slice is
    merged as a stream.
    """
    lines = docs.agg(F.sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1)).first()[0]
    size = min(max_bits, max(SLICE_BITS * 64, 1 << (16 * (lines or 1)).bit_length()))

    def collect_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = b"".join(key for keys in _keys_by_document(batch, min_chars) for key in keys)
            bits, times = np.unique(_bits(np.frombuffer(digests, np.uint64), size), return_counts=True)
            cuts = np.searchsorted(bits, np.arange(0, size + 1, SLICE_BITS, dtype=np.uint64))
            rows = [(k, bits[a:b] % SLICE_BITS, times[a:b] > 1) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _, _ in rows], pa.int32()),
                 pa.array([x.astype(np.uint32).tobytes() for _, x, _ in rows], pa.binary()),
                 pa.array([x[twice].astype(np.uint32).tobytes() for _, x, twice in rows], pa.binary())],
                ["slice", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, once, twice in zip(*(column.to_pylist() for column in batch.columns)):
                known = filters.setdefault(k, np.zeros((2, SLICE_BITS), bool))
                new = np.frombuffer(once, np.uint32)
                known[1, new] |= known[0, new]
                known[0, new] = True
                known[1, np.frombuffer(twice, np.uint32)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(filters), pa.int32()),
             pa.array([np.packbits(x[1], bitorder="little").tobytes() for x in filters.values()], pa.binary())],
            ["slice", "bits"])

    parts = docs.select("text").mapInArrow(collect_bits, "slice int, once binary, twice binary")
    merged = np.zeros(size // 8, np.uint8)
    for row in parts.repartition("slice").mapInArrow(merge, "slice int, bits binary").toLocalIterator():
        at = row["slice"] * (SLICE_BITS // 8)
        merged[at:at + SLICE_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return merged, size


def repeated_lines(docs: DataFrame, min_chars: int = 10, max_bits: int = 1 << 30) -> DataFrame:
    """``doc_id`` and ``drop_keys``: the digests of the lines that an earlier document holds too."""
    docs = docs.where(F.col("doc_id").isNotNull())
    bits, size = seen_twice_filter(docs, min_chars, max_bits)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_document = list(_keys_by_document(batch, min_chars))
            owner = np.repeat(np.arange(len(by_document)), [len(keys) for keys in by_document])
            keys = np.frombuffer(b"".join(key for keys in by_document for key in keys), np.uint64)
            at = _bits(keys, size)
            hit = ((shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in keys.reshape(-1, 2)[hit]], pa.binary()),
                 batch.column("doc_id").take(pa.array(owner[hit]))], ["line", "doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = store(docs.select("doc_id", "text").mapInArrow(suspects, f"line binary, doc_id {kind}"), "line-suspects")
    first = store(found.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where(F.col("first") != F.col("last")).drop("last"), "line-owners")
    return found.join(first, "line").where(F.col("doc_id") != F.col("first")).groupBy("doc_id").agg(
        F.collect_set("line").alias("drop_keys"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_bits: int = 1 << 30) -> DataFrame:
    """The rows of ``docs`` with repeated lines taken out of ``text``, and ``n_lines`` and ``n_dropped``.

    A line is compared without white space at its ends and with A-Z lower-cased.
    Lines of at least ``min_chars`` characters that two or more documents hold
    stay only in the document of the smallest ``doc_id``, there as often as
    they occur. Rows of one ``doc_id`` are one document; rows without one are
    returned as they are. A null text counts as one empty line and stays null.
    Input columns named like an added one are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "drop_keys")
    text = docs.columns.index("text")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for whole, drop in zip(batch.column(text).cast(pa.binary()).to_pylist(), batch.column("drop_keys").to_pylist()):
                parts = (whole or b"").split(b"\n")
                drop = set(drop or ())
                kept = [part for part in parts if line_key(part, min_chars) not in drop] if drop else parts
                texts.append(b"\n".join(kept) if drop else whole)
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept))
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*batch.schema.names[:-1], "n_lines", "n_dropped"])

    joined = docs.join(repeated_lines(docs, min_chars, max_bits), "doc_id", "left").select(*docs.columns, "drop_keys")
    counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    return joined.mapInArrow(rewrite, StructType([*docs.schema, *counts]))
