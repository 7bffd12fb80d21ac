"""Pack tokenised documents into training sequences of a fixed length by best fit, longest piece first.

Only lengths matter to the packing, and there are no more of them than tokens in
a sequence. So the driver packs the counts of pieces by length, in runs of equal
sequences, and every task then looks up where its own pieces go. The plan stays
small for any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.ranks import rank_within
from ledgerlake.llm.text_arrays import binary_column, chunks
from ledgerlake.llm.tokens import WordEncoder

END_OF_TEXT = 1
BYTES_AT_ONCE = 1 << 18  # of text that are tokenized together


def tokenized_pieces(docs: DataFrame, vocabulary: str, window: int = 2048) -> DataFrame:
    """Every document's token ids and an end token, cut into full windows and a rest.

    Per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``ids`` (binary, little-endian 32-bit) and ``doc_tokens``. ``vocabulary`` is a
    tokenizer file on the driver, which is sent to the executors. A null or
    empty text gives the end token alone; repeated rows give their pieces again;
    other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    context.addFile(vocabulary)
    name = vocabulary.rsplit("/", 1)[-1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(SparkFiles.get(name))
        for batch in batches:
            for chunk in chunks(batch.column(1), BYTES_AT_ONCE):
                ids, first = encoder.encode(chunk)
                ids = np.insert(ids, first[1:], END_OF_TEXT).astype("<u4")
                first = first + np.arange(len(first))
                tokens = np.diff(first)
                pieces = -(-tokens // window)
                text = np.repeat(np.arange(len(tokens)), pieces)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                bounds = np.append(first[text] + start, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(chunk.first + text)), pa.array(start), pa.array(np.diff(bounds)),
                     binary_column(ids.view(np.uint8), 4 * bounds), pa.array(tokens[text])],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


class OpenWindows:
    """Open sequences by the room left in them, under a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on, each with ``room`` left."""
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """The room, first number and count of a run with the least room of at least ``length``."""
        node = self.leaves + length
        while not self.used[node]:
            while node % 2:  # a right child, or the root: nothing further right below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        run = self.runs[room].pop()
        self._mark(room)
        return room, *run


def plan_windows(counts: dict[int, int], window: int) -> np.ndarray:
    """Best fit for ``counts`` of pieces by length, longest first.

    Rows: length, first rank, pieces per sequence, first sequence, offset of the
    first piece. A row holds for the pieces of its length from its rank up to
    the next row's. Piece by piece, best fit fills the tightest sequence with
    pieces of one length until no more fit, so whole runs of sequences can be
    filled at once with the same result.
    """
    windows, rows, sequences = OpenWindows(window), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = windows.take(length)
            if found is None:
                count = -(-left // (window // length))
                found, sequences = (window, sequences, count), sequences + count
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each - 1) if full < count else 0
            for n, per in ((full, each), (1 if rest else 0, rest)):
                if n:
                    rows.append((length, rank, per, first, window - room))
                    windows.put(room - per * length, first, n)
                    rank, left, first, count = rank + n * per, left - n * per, first + n, count - n
            windows.put(room, first, count)
    return np.array(rows, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece by its ``length`` (1 to ``window``); all columns stay."""
    ranked = rank_within(pieces, "length", "_rank")
    counts = {row["length"]: row["n"] for row in ranked.groupBy("length").agg(F.max("_rank").alias("n")).collect()}
    plan = plan_windows({length: n + 1 for length, n in counts.items()}, window)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = shared.value
        sizes, ranks = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted((rows[:, 0] << 48) + rows[:, 1], (sizes << 48) + ranks, "right") - 1
        step = ranks - rows[at, 1]
        return pd.DataFrame({"sequence_id": rows[at, 3] + step // rows[at, 2],
                             "offset": rows[at, 4] + step % rows[at, 2] * sizes})

    return ranked.withColumn("_at", place("length", "_rank")).select(
        *pieces.columns, F.col("_at.sequence_id").alias("sequence_id"), F.col("_at.offset").alias("offset"))
