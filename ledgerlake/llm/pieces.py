"""SentencePiece encoding and decoding as a weighted transducer.

The normaliser's character map is a transducer of its own, whose arcs rewrite
characters; the text passes it first. The pieces and the byte fallback are arcs that
read characters and write piece ids. Composed with a text they span all its segmentations, and
the shortest path (weights add up along a path, the least path wins) is the
encoding. For a unigram model an arc weighs its negative score. A byte-pair model
ranks merges instead: there a path is finite only if merging would leave each two
neighbouring pieces as they are, which singles out one path.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNKNOWN_WEIGHT = 1e6  # of a character that no piece holds; more than any path of pieces
KEPT_ENTRIES = 1_200_000


def rewriting_arcs(charsmap: bytes) -> dict[str, str]:
    """What each string of a model's character map is rewritten to.

    The map is a double-array trie over UTF-8 bytes; its leaves point to
    zero-ended outputs, which follow the trie.
    """
    size = int.from_bytes(charsmap[:4], "little")
    units, outputs = np.frombuffer(charsmap, "<u4", size // 4, 4), charsmap[4 + size:]
    labels = np.arange(1, 256, dtype=np.uint32)

    def children(unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 512) >> 6)

    arcs: dict[str, str] = {}
    places, read = children(units[:1]), [b""]
    while len(places):
        following = places[:, None] ^ labels
        unit = units[np.minimum(following, len(units) - 1)]
        found = np.nonzero((unit & 0x800000FF == labels) & (following < len(units)))
        unit = unit[found]
        places = following[found] ^ children(unit)
        read = [read[k] + bytes([label + 1]) for k, label in zip(*(x.tolist() for x in found))]
        for k in np.flatnonzero(unit & 256).tolist():
            start = int(units[places[k]] & 0x7FFFFFFF)
            arcs[read[k].decode()] = outputs[start:outputs.index(b"\0", start)].decode()
    return arcs


class PieceTransducer:
    """Encodes and decodes texts by one model file."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.kind, self.rules = model.trainer_spec.model_type, model.normalizer_spec
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models can be compiled")
        rewrites = rewriting_arcs(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else {}
        # As with pieces below: what may be read on the way to the end of an arc, and what the arc writes if it ends there.
        self.rewrites = {read[:k]: rewrites.get(read[:k]) for read in rewrites for k in range(1, len(read) + 1)}
        fixed = sorted((p.piece for p in model.pieces if p.type == USER_DEFINED), key=len, reverse=True)
        self.fixed = re.compile("|".join(map(re.escape, fixed)) or r"(?!)")
        self.arcs = {p.piece: (k, p.score) for k, p in enumerate(model.pieces) if p.type in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(model.pieces) if p.type == BYTE}
        # The states of the transducer: what may be read on the way to the end of a piece, and whether it is one.
        self.states = {piece[:k]: piece[:k] in self.arcs for piece in self.arcs for k in range(1, len(piece) + 1)}
        self.neighbours = {piece[k:k + 2] for piece in self.arcs for k in range(len(piece) - 1)}
        self.written = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
                        if p.type in (NORMAL, USER_DEFINED) else b"" for p in model.pieces]
        # Where no piece has a space mark after another character, every such place is a cut of all paths.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.arcs)
        # So is the place between a letter and a sign that no piece has after a letter.
        letter = re.compile(r"[^\W\d_]")
        joined = {pair[1] for pair in self.neighbours if letter.match(pair)}
        signs = re.escape("".join({"\n", *string.punctuation} - joined))
        word = rf"{SPACE}*[^\W\d_]+(?=[{signs}])|" if signs else ""
        # A sign that no piece joins to anything, such as a line end, is a part of its own.
        alone = re.escape("".join(sorted({"\n", *string.punctuation} - set("".join(self.neighbours)))))
        lone = f"|[{alone}]" if alone else ""
        self.parts = re.compile(f"{word}{SPACE}*[^{SPACE}{alone}]+|{SPACE}+{lone}" if apart else r"(?s:.+)")
        self._stable: dict[tuple[str, str], bool] = {}
        self._encoded = _Encoded(self)

    def _rewritten(self, text: str) -> str:
        """The text after the longest rewriting arc at each place; user-defined pieces and other characters stay."""
        written, at, rewrites = [], 0, self.rewrites
        while at < len(text):
            fixed = self.fixed.match(text, at)
            end, output = (fixed.end(), fixed[0]) if fixed else (at + 1, text[at])
            if not fixed:
                for reach in range(at + 1, len(text) + 1):
                    read = text[at:reach]
                    if read not in rewrites:
                        break
                    if rewrites[read] is not None:
                        end, output = reach, rewrites[read]
            written.append(output)
            at = end
        return "".join(written)

    def normalise(self, text: str) -> str:
        if self.rewrites:
            text = self._rewritten(text)
        if self.rules.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        if self.rules.add_dummy_prefix and text:
            text = " " + text
        return text.replace(" ", SPACE) if self.rules.escape_whitespaces else text

    def _merged(self, text: str) -> list[str]:
        """What byte-pair merging makes of a short text: the best-ranked neighbours first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.arcs[a + b][1], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.arcs]
            if not ranked:
                break
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _finite(self, before: str, piece: str) -> bool:
        """Whether a byte-pair model has an arc of finite weight for ``piece`` after the arc for ``before``."""
        stable = self._merged(before + piece) == [x for x in (before, piece) if x]
        if len(self._stable) < KEPT_ENTRIES:
            self._stable[before, piece] = stable
        return stable

    def _ends(self, text: str, start: int) -> list[int]:
        """Where the arcs from a place in the text lead, the nearest place first."""
        ends, states = [start + 1], self.states
        if text[start:start + 1] in states:
            for end in range(start + 2, len(text) + 1):
                whole = states.get(text[start:end])
                if whole:
                    ends.append(end)
                elif whole is None:
                    break
        return ends

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the least path through the segmentations of a normalised text."""
        path = self._least_sum(text) if self.kind == UNIGRAM else self._only_finite(text)
        ids = []
        for piece in path:
            ids += [self.arcs[piece][0]] if piece in self.arcs else [self.bytes[b] for b in piece.encode()]
        return ids

    def _least_sum(self, text: str) -> list[str]:
        best: list[tuple[float, str]] = [(0.0, "")] + [(inf, "")] * len(text)
        for start in range(len(text)):
            so_far = best[start][0]
            for end in self._ends(text, start):
                piece = text[start:end]
                weight = so_far - self.arcs[piece][1] if piece in self.arcs else so_far + UNKNOWN_WEIGHT
                if weight < best[end][0]:
                    best[end] = (weight, piece)
        path, end = [], len(text)
        while end:
            path.append(best[end][1])
            end -= len(path[-1])
        return path[::-1]

    def _only_finite(self, text: str) -> list[str]:
        """The path of a byte-pair model, found depth first by long pieces.

        All finite paths weigh nothing, and only one leads to each place, so the
        search enters no place twice and may stop at the end of the text.
        """
        path, at, known = [""], 0, self._stable
        untried = [self._ends(text, 0)]
        while at < len(text):
            if not untried[-1]:
                untried.pop()
                at -= len(path.pop())
                continue
            piece = text[at:untried[-1].pop()]
            finite = known.get((path[-1], piece))
            if finite or finite is None and self._finite(path[-1], piece):
                path.append(piece)
                at += len(piece)
                untried.append(self._ends(text, at))
        return path[1:]

    def encode(self, text: str) -> bytes:
        """Piece ids as little-endian 32-bit integers."""
        return b"".join(map(self._encoded.__getitem__, self.parts.findall(self.normalise(text))))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


class _Encoded(dict):
    """The ids of each part met so far; a part is cut further where no piece holds both neighbouring characters."""

    def __init__(self, transducer: PieceTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, part: str) -> bytes:
        known = self.transducer.neighbours
        cuts = [0, *(k for k in range(1, len(part)) if part[k - 1:k + 1] not in known), len(part)]
        if len(cuts) > 2:
            ids = b"".join([self[part[a:b]] for a, b in zip(cuts, cuts[1:])])
        else:
            ids = np.array(self.transducer.shortest_path(part), "<i4").tobytes()
        if len(self) < KEPT_ENTRIES and len(part) <= 32:
            self[part] = ids
        return ids


@lru_cache(maxsize=1)
def piece_transducer(path: str) -> PieceTransducer:
    """One transducer per worker process, so that later tasks know the parts of earlier ones."""
    return PieceTransducer(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_pieces``, and ``restored``: whether decoding gives the text back.

    ``model`` is a model file on the driver, which is sent to the executors. A null
    or empty text has no pieces. A text that holds the mark for spaces itself is
    not restored, as it decodes to a space, nor is one whose characters the model's
    normaliser rewrites. Repeated rows are encoded again; other
    columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(model)
    name = model.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = piece_transducer(SparkFiles.get(name))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                encoded = [np.frombuffer(transducer.encode(text), "<i4") for text in texts]
                restored = [transducer.decode(ids.tolist()) == text for ids, text in zip(encoded, texts)]
                sizes = [len(ids) for ids in encoded]
                bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(encoded))),
                     pa.array(sizes, pa.int64()), pa.array(restored)], ["doc_id", "piece_ids", "n_pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece_ids array<int>, n_pieces long, restored boolean")
