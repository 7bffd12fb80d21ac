"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

Every document gets one pass: its set of word shingles is reduced to registers,
each the leading-zero count and ten mantissa bits of the least hash in a bucket.
Bands of registers bring similar documents together; the sketches of those that
meet estimate their similarity, and pairs that may reach the threshold are
confirmed on their full sets. Documents with the same set are one class from the
start, so any number of copies costs one sketch. A large family of near copies
is compared in small cells first; only what these leave unconnected is compared
across cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import ceil, log, log1p, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.text_arrays import LOWER, Chunk, Fingerprints, chunks, mix, owners, windows_of
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.tables import bounded_broadcast, store

MISSED = 1 / 80_000  # of the pairs right at the threshold, those that may share no band
MOST_BUCKETS = 150
MANTISSA_BITS = 10
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SHINGLES_PER_CELL = 1 << 16
PAIRS_AT_ONCE = 1 << 17
TASKS_BROADCAST = 500_000


def banding(percent: int) -> tuple[int, int]:
    """How many bands a sketch has for a threshold, and how many registers each band.

    Longer bands bring fewer unlike sets together but need more of them, so they
    are as long as ``MOST_BUCKETS`` allows; a low threshold may take more.
    """
    similarity = min(percent, 99) / 100
    for rows in range(MOST_BUCKETS, 0, -1):
        bands = ceil(log(MISSED) / log1p(-similarity ** rows))
        if bands * rows <= MOST_BUCKETS:
            return bands, rows
    return bands, 1


@lru_cache
def _sources(buckets: int) -> np.ndarray:
    """For each bucket the others from which it borrows, in order."""
    return np.random.default_rng(7).integers(0, buckets, (256, buckets))


def shingle_sets(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text in rising order, and where each text's begin.

    A text with fewer than ``width`` words has its whole sequence as one shingle.
    """
    starts, ends, first = chunk.words
    prints = Fingerprints(LOWER[chunk.data]).of(starts, ends)
    text, counts = owners(first), np.diff(first)
    at = np.flatnonzero(text[width - 1:] == text[:len(text) - width + 1]) if len(text) >= width else np.zeros(0, int)
    values, text = [windows_of(prints, width)[at]], [text[at]]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            values.append(windows_of(prints, n)[first[short]])
            text.append(short)
    values, text = np.concatenate(values), np.concatenate(text)
    order = np.argsort(values)
    order = order[np.argsort(text[order].astype(np.uint16), kind="stable")]
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(chunk) + 1))


def sketches(shingles: np.ndarray, first: np.ndarray, buckets: int) -> np.ndarray:
    """One row of registers per set: leading zeros and mantissa of the least hash in each bucket.

    An empty bucket borrows from others in an order that is the same for all
    sets, so each register still agrees with the probability of the similarity.
    """
    sets = len(first) - 1
    least = np.full(sets * buckets, _EMPTY)
    bucket = ((shingles >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    np.minimum.at(least, owners(first) * buckets + bucket.astype(np.int64), mix(shingles ^ np.uint64(0x5BD1E995)))
    least = least.reshape(sets, buckets)
    zeros = np.uint64(64) - np.frexp(least.astype(np.float64))[1].clip(1, 64).astype(np.uint64)
    mantissa = (least << np.minimum(zeros + np.uint64(1), np.uint64(63))) >> np.uint64(64 - MANTISSA_BITS)
    registers = ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    own = least != _EMPTY
    filled = own.copy()
    rows = np.flatnonzero(own.any(axis=1) & ~own.all(axis=1))
    for source in _sources(buckets):
        take = ~filled[rows] & own[rows][:, source]
        registers[rows] = np.where(take, registers[rows][:, source], registers[rows]) if take.any() else registers[rows]
        filled[rows] |= take
        rows = rows[~filled[rows].all(axis=1)]
        if not len(rows):
            break
    return registers


def band_keys(registers: np.ndarray, bands: int) -> np.ndarray:
    """One key per set and band."""
    rows = registers.shape[1] // bands
    parts = registers.reshape(len(registers), rows, bands).astype(np.uint64)
    total = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(registers), bands)).copy()
    for row in range(rows):
        total = mix(total + parts[:, row])
    return total


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every sketch in ``a`` with every one in ``b``, without chance agreements.

    Two unrelated registers agree when their zero counts and their mantissas do.
    """
    agree, buckets = np.zeros((len(a), len(b)), np.float32), a.shape[1]
    for k in range(buckets):
        agree += a[:, k, None] == b[None, :, k]
    agree /= buckets
    levels = np.arange(40)

    def zero_counts(size: np.ndarray) -> np.ndarray:
        load = np.maximum(size / buckets, 1)[:, None]
        below = (1 - 2.0 ** -levels) ** load
        return np.diff(below, axis=1, append=1)

    chance = (zero_counts(size_a) @ zero_counts(size_b).T) / 2 ** MANTISSA_BITS
    return (agree - chance) / (1 - chance)


def _fingerprint_documents(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit digest of the set, and its band keys."""
    bands, rows = banding(percent)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                shingles, first = shingle_sets(chunk, width)
                digests = []
                for salt in (0x1234567, 0x89ABCDEF):
                    sums = np.zeros(len(shingles) + 1, np.uint64)
                    np.cumsum(mix(shingles ^ np.uint64(salt)), out=sums[1:])
                    digests.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
                keys = band_keys(sketches(shingles, first, bands * rows), bands).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(np.diff(first)), *map(pa.array, digests),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands),
                                              pa.array(keys.ravel()))],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        fingerprint, "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


def _links_within(members: pa.Table, percent: int, width: int) -> list[tuple[int, int]]:
    """Confirmed links between the probes of a cell and all its documents.

    Two documents whose labels are equal, or that earlier links connect, are not
    compared, so the links are fewer than the documents.
    """
    ids, group = members["doc_id"].to_numpy(), np.unique(members["label"].to_numpy(), return_inverse=True)[1]
    parts = [shingle_sets(chunk, width) for chunk in chunks(pa.concat_arrays(members["text"].chunks))]
    buckets = prod(banding(percent))
    registers = np.concatenate([sketches(*part, buckets) for part in parts])
    shingles, sizes = np.concatenate([part[0] for part in parts]), np.concatenate([np.diff(part[1]) for part in parts])
    first = np.append(0, np.cumsum(sizes))
    numbers = np.unique(shingles, return_inverse=True)[1]
    own = np.zeros(len(shingles), bool)
    probes = np.flatnonzero(members["probe"].to_numpy())
    links = []
    step = max(1, PAIRS_AT_ONCE // len(ids))
    for start in range(0, len(probes), step):
        rows = probes[start:start + step]
        estimate = estimated_similarity(registers[rows], registers, sizes[rows], sizes)
        small, large = np.minimum(sizes[rows][:, None], sizes), np.maximum(sizes[rows][:, None], sizes)
        slack = 5 * np.sqrt(0.25 / np.minimum(small, buckets).clip(1))
        likely = (estimate >= percent / 100 - slack) & (100 * small >= percent * large)
        for x, near in zip(rows, likely):
            others = np.flatnonzero(near & (group != group[x]))
            if not len(others):
                continue
            own[numbers[first[x]:first[x + 1]]] = True
            if len(others) > 16:
                common = np.add.reduceat(own[numbers], first[:-1], dtype=np.int64)[others]
            else:
                common = np.array([np.count_nonzero(own[numbers[first[y]:first[y + 1]]]) for y in others])
            own[numbers[first[x]:first[x + 1]]] = False
            for y in others[100 * common >= percent * (sizes[x] + sizes[others] - common)]:
                if group[x] != group[y]:
                    group[group == group[y]] = group[x]
                    links.append((int(ids[x]), int(ids[y])))
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Per document its ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles (A-Z lower-cased) is at least ``percent`` percent;
    ``component_id`` is the smallest ``doc_id`` reachable over links, and that
    document is kept. A text with fewer words has one shingle, a null or empty
    one has none and is linked with nothing. Rows need distinct ids; other
    columns are not read.
    """
    prints = store(_fingerprint_documents(docs, percent, width), "near-prints")
    filled = F.col("n_shingles") > 0
    classes = store(prints.where(filled).groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("class_id")),
                    "near-classes")
    members = store(prints.where(filled).drop("bands", "n_shingles").join(classes, ["digest_a", "digest_b"])
                    .select("doc_id", "class_id"), "near-members")
    # A set this small reaches the threshold with its equals only.
    able = F.col("n_shingles") * (100 - percent) >= percent
    banded = store(prints.where(filled & able).join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", F.explode("bands").alias("band")), "near-bands")
    centres = store(banded.groupBy("band").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
                    .where(F.col("centre") != F.col("last")).drop("last"), "near-centres")
    shared = store(banded.join(centres, "band"), "near-shared")
    links = _confirmed_links(docs, shared, percent, width)
    joined = connected_components(links, "a", "b")
    final = members.join(joined, members["class_id"] == joined["node"], "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component_id"))
    return prints.select("doc_id", "n_shingles").join(final, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def _confirmed_links(docs: DataFrame, shared: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that connect all similar documents of those that share a band.

    Documents connected through bands form a family, which is compared as one
    cell if it is small. In a larger one, a document's cell is one of its bands,
    the same for all that share the least one, and a crowded cell is dealt out
    at random. Most near copies are then connected, and ``_stragglers`` does the rest.
    """
    families = connected_components(shared, "doc_id", "centre")
    nodes = store(shared.groupBy("doc_id").agg(F.first("n_shingles").alias("n_shingles"),
                                               F.min(F.xxhash64("band")).alias("home"))
                  .join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id"), "near-nodes")
    weight = F.sum("n_shingles")
    large = nodes.groupBy("family").agg((weight > SHINGLES_PER_CELL).alias("large"))
    placed = store(nodes.join(large, "family").withColumn("cell", F.when(F.col("large"), F.col("home")).otherwise(F.col("family"))),
                   "near-placed")
    parts = placed.groupBy("large", "cell").agg(F.ceil(weight / SHINGLES_PER_CELL).alias("parts"))
    cells = placed.join(parts, ["large", "cell"]).select(
        "doc_id", F.xxhash64("large", "cell", F.pmod(F.xxhash64("doc_id"), "parts")).alias("cell"), "n_shingles",
        F.col("doc_id").alias("label"), F.lit(True).alias("probe"))
    links = _compared(docs, cells, percent, width)
    crowd = placed.where("large").select("doc_id")
    if not crowd.limit(1).count():
        return links
    return links.union(_compared(docs, _stragglers(shared.join(crowd, "doc_id", "left_semi"), links), percent, width))


def _stragglers(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Cells that compare, band by band, what is not yet connected to most of the band with all others of the band.

    Of two unconnected documents at least one is outside the largest group of a
    band, so no pair is left out. The cells grow with these stragglers, not with the
    square of the band.
    """
    joined = connected_components(links, "a", "b")
    labelled = store(shared.join(joined, shared["doc_id"] == joined["node"], "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("label")), "near-labels")
    groups = labelled.groupBy("band", "label").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("weight"))
    bands = groups.groupBy("band").agg(
        F.max(F.struct("members", "label", "weight")).alias("most"), F.sum("weight").alias("weight"), F.count("*").alias("groups")
    ).where("groups > 1").select(
        "band", F.col("most.label").alias("most"), F.ceil(F.col("weight") / SHINGLES_PER_CELL).alias("parts"),
        F.ceil((F.col("weight") - F.col("most.weight")) / SHINGLES_PER_CELL).alias("probe_parts"))
    rows = store(labelled.join(bands, "band").withColumn("probe", F.col("label") != F.col("most")), "near-open")
    number = F.xxhash64("doc_id")

    def dealt(rows: DataFrame, own: str, other: str, probe: bool) -> DataFrame:
        """Each row once for every part of the other side."""
        parts = rows.withColumn("_other", F.explode(F.sequence(F.lit(1).cast("long"), F.col(other)))).withColumn(
            "_own", F.pmod(number, own) + 1)
        probes, others = ("_own", "_other") if probe else ("_other", "_own")
        return parts.select("doc_id", F.xxhash64("band", probes, others).alias("cell"), "n_shingles", "label",
                            F.lit(probe).alias("probe"))

    return dealt(rows.where("probe"), "probe_parts", "parts", True).union(dealt(rows, "parts", "probe_parts", False))


def _compared(docs: DataFrame, cells: DataFrame, percent: int, width: int) -> DataFrame:
    """The links found in all cells; small cells share a task."""
    cells = store(cells, "near-cells")
    packs = cells.agg(F.ceil(F.sum("n_shingles") / SHINGLES_PER_CELL)).first()[0] or 1
    tasks = cells.drop("n_shingles").withColumn("pack", F.pmod("cell", F.lit(packs)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cuts = [0, *(np.flatnonzero(np.diff(table["cell"].to_numpy())) + 1), len(table)]
        links = [link for start, end in pairwise(cuts)
                 for link in _links_within(table.slice(start, end - start), percent, width)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    texts = docs.select("doc_id", "text").join(bounded_broadcast(tasks, TASKS_BROADCAST), "doc_id")
    return store(texts.groupBy("pack").applyInArrow(compare, "a long, b long"), "near-links")
