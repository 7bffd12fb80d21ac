"""Remove every passage of a given length that occurs earlier, in the same document or another.

The suffixes of all texts are sorted only as deep as the passage is long, most
significant digit first, and only suffixes that still have an equal go on to the
next digit:

1. The first digit of a suffix is the least-hashed 32-byte piece within its first
   ``length`` bytes. Equal passages have the same one, and so do the neighbours of
   a suffix, which therefore travel as one run.
2. The second digit is the whole text under a run. Runs with an equal are repeats
   of the first of them.
3. Runs that share the first digit only are sorted by every passage in them.

So one entry per 30 bytes or so is shuffled, not one per byte. Digits are dealt to
slices whose number follows the size of the texts. A task sorts its slices and
reads them one after another, so its memory is that of one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerlake.llm.text_arrays import Chunk, Fingerprints, binary_column, chunks, mix
from ledgerlake.sources.tables import store

DIGIT_BYTES = 32
TEXTS_AT_ONCE = 2500  # whose runs a task holds before it sends them on
BYTES_AT_ONCE = 1 << 17  # of text that are fingerprinted together
SLICE_BYTES = 1 << 23  # of text, on average, whose runs meet in one slice
TASK_BYTES = 1 << 26
MOST_TASKS = 50_000
_HIGH = np.uint64(0xFFFFFFFF00000000)


def suffix_runs(chunk: Chunk, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of suffixes with one first digit, the digit, and a fingerprint of the run's text."""
    data, n = chunk.data, len(chunk.data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    prints = Fingerprints(data)
    pieces = prints.of_length(DIGIT_BYTES)
    least = (pieces & _HIGH) | np.arange(len(pieces), dtype=np.uint64)
    width, span = length - DIGIT_BYTES + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    inside = np.zeros(len(data) + 1, np.int8)  # suffixes with a whole passage before the end of their text
    long = np.diff(chunk.bounds) >= length
    inside[chunk.bounds[:-1][long]] += 1
    inside[chunk.bounds[1:][long] - length + 1] -= 1
    inside = np.cumsum(inside[:n], dtype=np.int8) > 0
    change = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(np.append(True, change) & inside)
    last = np.flatnonzero(np.append(change, True) & inside)
    return first, last, pieces[(least[first] & ~_HIGH).astype(np.int64)], prints.of(first, last + length)


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join touching spans of an owner; they come sorted, with rising ends."""
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    return owner[first], start[first], end[np.append(first[1:], len(owner)) - 1] if len(owner) else end


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()],
                                      list(columns))


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one value of ``key`` after another, from batches that come sorted by it."""
    held, value = [], None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)] if len(keys) else []
        for start, end in pairwise(cuts):
            if held and keys[start] != value:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            value = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _suffix_entries(docs: DataFrame, length: int, slices: int) -> DataFrame:
    """Packed runs by slice of the first digit, each text under a run once per part of a batch; and the part's own repeats."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(ids, kind="stable")
            ids, found = ids[order], []
            for chunk in chunks(batch.column(1).take(pa.array(order)), BYTES_AT_ONCE):
                first, last, digit, content = suffix_runs(chunk, length)
                text = np.searchsorted(chunk.bounds, first, "right") - 1
                found.append((ids[chunk.first + text], first - chunk.bounds[text], last - first, digit, content))
            doc, start, more, digit, content = map(np.concatenate, zip(*found))
            _, own = np.unique(content, return_index=True)
            again = np.ones(len(doc), bool)
            again[own] = False
            spans = merge_spans(doc[again], start[again], (start + more + length)[again])
            digit = mix(digit)  # the least hashes are all small, so as they stand most would fall into one slice
            slice_of = ((digit[own] >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
            order = np.argsort(slice_of, kind="stable")
            own, slice_of = own[order], slice_of[order]
            filled, cuts = np.unique(slice_of, return_index=True)
            if not len(filled):
                continue
            cuts = np.append(cuts, len(own))
            packed = {"digit": digit[own].astype(np.uint32), "content": content[own], "doc": doc[own],
                      "start": start[own].astype(np.int32), "more": more[own].astype(np.int32)}
            yield _batch({"slice": filled.astype(np.int32), **{
                name: binary_column(values.view(np.uint8), cuts * values.itemsize) for name, values in packed.items()},
                "spans": pa.array([np.stack(spans).tobytes()] + [b""] * (len(filled) - 1), pa.binary())})

    return docs.mapInArrow(find, "slice int, digit binary, content binary, doc binary, start binary, more binary, "
                                 "spans binary")


def _second_digit(length: int):
    """Runs whose text has an earlier equal, as spans; and runs that share only the first digit with others."""
    kinds = {"digit": np.uint32, "content": np.uint64, "doc": np.int64, "start": np.int32, "more": np.int32}

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "slice"):
            for spans in filter(None, table["spans"].to_pylist()):
                doc, start, end = np.frombuffer(spans, np.int64).reshape(3, -1)
                yield _batch({"doc_id": doc, "start": start, "end": end, "digit": pa.nulls(len(doc), pa.int64())})
            yield from second_digit(table["slice"][0].as_py(), *(
                np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in kinds.items()))

    def second_digit(part: int, digit: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray,
                     more: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((start, doc, content))
        content, doc, start = content[order], doc[order], start[order].astype(np.int64)
        end = start + more[order] + length
        digit = (part << 32) | digit[order].astype(np.int64)
        again = np.zeros(len(doc), bool)
        again[1:] = content[1:] == content[:-1]
        yield _batch({"doc_id": doc[again], "start": start[again], "end": end[again],
                      "digit": pa.nulls(int(again.sum()), pa.int64())})
        doc, start, end, digit = doc[~again], start[~again], end[~again], digit[~again]
        _, which, count = np.unique(digit, return_inverse=True, return_counts=True)
        shared = count[which] > 1
        yield _batch({"doc_id": doc[shared], "start": start[shared], "end": end[shared], "digit": digit[shared]})

    return resolve


def _texts_under(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under each run that is still to be sorted."""
    for batch in batches:
        for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
            if runs.is_valid:
                whole, runs = text.as_py() or b"", runs.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["digit"] for r in runs]), pa.array([doc] * len(runs), pa.int64()),
                     pa.array([r["start"] for r in runs]), pa.array([whole[r["start"]:r["end"]] for r in runs], pa.binary())],
                    ["digit", "doc_id", "start", "text"])


def _every_passage(length: int):
    """Sort all passages of runs with the same first digit; those with an earlier equal are spans."""
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "slice"):
            yield every_passage(table)

    def every_passage(table: pa.Table) -> pa.RecordBatch:
        digit, doc, start = (table[name].to_numpy() for name in ("digit", "doc_id", "start"))
        parts = []
        for chunk in chunks(pa.concat_arrays(table.column("text").chunks), BYTES_AT_ONCE):
            passages = np.diff(chunk.bounds) - length + 1
            run = np.repeat(np.arange(len(chunk)), passages)
            step = np.arange(len(run)) - np.repeat(np.cumsum(passages) - passages, passages)
            parts.append((chunk.first + run, step, Fingerprints(chunk.data).of_length(length)[chunk.bounds[run] + step]))
        run, step, prints = map(np.concatenate, zip(*parts))
        prints = prints + mix(digit[run].view(np.uint64))
        doc, start = doc[run], start[run] + step
        order = np.lexsort((start, doc, prints))
        again = order[1:][prints[order[1:]] == prints[order[:-1]]]
        again = again[np.lexsort((start[again], doc[again]))]
        doc, start, end = merge_spans(doc[again], start[again], start[again] + length)
        return _batch({"doc_id": doc, "start": start, "end": end})

    return resolve


def drop_repeated_passages(docs: DataFrame, length: int = 100, whole_characters: bool = False) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    A byte of the UTF-8 text is removed when a string of ``length`` bytes that
    covers it also starts earlier: in a document with a smaller ``doc_id``, or
    before it in the same text. Matches never cross documents and are judged on
    the texts as given. ``kept`` is what remains, ``n_spans`` the number of
    removed stretches. With ``whole_characters`` a character of which any byte
    goes is removed whole, so that ``kept`` is valid text. A null text is empty;
    rows need distinct ids, and one without an id keeps its text. Input columns
    named like an added one are replaced. ``length`` must exceed 32.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "spans")
    text = docs.columns.index("text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(size // TASK_BYTES, MOST_TASKS))
    slices = max(2 * tasks, size // SLICE_BYTES)
    entries = _suffix_entries(docs.where("doc_id IS NOT NULL").select("doc_id", "text"), length, slices)
    found = store(entries.repartition(tasks, "slice").sortWithinPartitions("slice").mapInArrow(
        _second_digit(length), "doc_id long, start long, end long, digit long"), "passage-runs")
    runs = found.where("digit IS NOT NULL").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "digit")).alias("runs"))
    left = docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs")
    under = left.mapInArrow(_texts_under, "digit long, doc_id long, start long, text binary")
    late = under.withColumn("slice", F.pmod(F.xxhash64("digit"), F.lit(slices))).repartition(
        tasks, "slice").sortWithinPartitions("slice").mapInArrow(_every_passage(length), "doc_id long, start long, end long")
    spans = found.where("digit IS NULL").drop("digit").union(late).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(text), BYTES_AT_ONCE):
                rows = batch.slice(chunk.first, len(chunk))
                found = rows.column("spans")
                owner = pa.compute.list_parent_indices(found).to_numpy()
                flat = pa.compute.list_flatten(found)
                gone = np.zeros(len(chunk.data) + 1, np.int32)
                np.add.at(gone, chunk.bounds[owner] + flat.field("start").to_numpy(), 1)
                np.add.at(gone, chunk.bounds[owner] + flat.field("end").to_numpy(), -1)
                gone = np.cumsum(gone[:-1]) > 0
                if whole_characters and len(gone):
                    first = np.flatnonzero((chunk.data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(np.append(first, len(gone))))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edges = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
                begins[edges] = gone[edges]
                removed = chunk.per_text(gone)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], binary_column(chunk.data[~gone], chunk.bounds - np.append(0, np.cumsum(removed))),
                     pa.array(np.diff(chunk.bounds)), pa.array(removed), pa.array(chunk.per_text(begins))],
                    [*rows.schema.names[:-1], "kept", "n_bytes", "n_removed", "n_spans"])

    more = [StructField("kept", BinaryType()), *(StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans"))]
    return docs.join(spans, "doc_id", "left").select(*docs.columns, "spans").mapInArrow(
        cut, StructType([*docs.schema, *more]))
