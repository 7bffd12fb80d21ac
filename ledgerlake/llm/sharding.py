"""Deal documents into shards of nearly equal bytes, keeping documents with the same text together."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerlake.llm.ranks import rank_within
from ledgerlake.sources.tables import store

ITEMS_PER_SHARD = 1024
ROW_BYTES = 8


class BinTree:
    """Bins ordered by the room left in them, as a treap: a search tree kept balanced by random priorities."""

    def __init__(self):
        self.root = None
        self.random = random.Random(5)

    def _split(self, node, key):
        """The nodes below ``key`` and those from it on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _merge(self, left, right):
        if left is None or right is None:
            return left or right
        if left[3] > right[3]:
            left[2] = self._merge(left[2], right)
            return left
        right[1] = self._merge(left, right[1])
        return right

    def add(self, room: int, number: int) -> None:
        left, right = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(left, [(room, number), None, None, self.random.random()]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        best, node = None, self.root
        while node is not None:
            if node[0] >= (size, -1):
                best, node = node[0], node[1]
            else:
                node = node[2]
        if best is not None:
            left, rest = self._split(self.root, best)
            _, right = self._split(rest, (best[0], best[1] + 1))
            self.root = self._merge(left, right)
        return best


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """A bin for each size (given in falling order) by best fit; a size over ``capacity`` gets a bin of its own."""
    tree, bins, placed = BinTree(), 0, []
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, bins = (max(capacity, size), bins), bins + 1
        tree.add(found[0] - size, found[1])
        placed.append(found[1])
    return placed


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Best fit at the least capacity, to one part in 10,000, for which ``shards`` bins suffice."""
    low = max(1, -(-sum(sizes) // shards))
    high, best = 2 * low, None
    while best is None:
        placed = best_fit(sizes, high)
        best = placed if max(placed, default=0) < shards else None
        high = high if best is not None else 2 * high
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        placed = best_fit(sizes, middle)
        if max(placed, default=0) < shards:
            high, best = middle, placed
        else:
            low = middle
    return best


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per document: ``size`` (bytes of its text and 8), ``text_crc32``, ``shard`` and ``slot`` (gapless within the shard).

    Documents with equal texts are one group and share a shard. Groups that
    weigh at least a 1,024th of a shard are placed one by one; there are at most
    1,024 of them per shard. The others are first gathered by a hash into as
    many parcels. The largest enter first, each the shard with the tightest
    room, at the least capacity that needs no further shard. A group above that
    capacity has a shard of its own. A null text counts as an empty one; other
    columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    parcels = ITEMS_PER_SHARD * shards
    parcel = F.pmod(F.xxhash64("group"), F.lit(parcels)).cast("string")
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    item = F.when(F.col("bytes") * parcels >= total, F.col("group")).otherwise(parcel)
    items = groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    items.sort(key=lambda row: (-row["bytes"], row["item"]))
    placed = pd.DataFrame({"item": [row["item"] for row in items],
                           "shard": fill_shards([row["bytes"] for row in items], shards)})
    places = F.broadcast(docs.sparkSession.createDataFrame(placed.astype({"item": str, "shard": "int32"}),
                                                           "item string, shard int"))
    alone = places.toDF("group", "own_shard")
    dealt = rows.join(alone, "group", "left").join(places, parcel == places["item"], "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("own_shard", "shard").alias("shard"))
    return rank_within(dealt, "shard", "slot")
