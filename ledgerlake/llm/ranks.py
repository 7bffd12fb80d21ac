"""Gapless positions within a key without bringing the rows of a key together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlake.sources.tables import bounded_broadcast, store

_NUMBERS = [StructField("_part", LongType()), StructField("_place", LongType())]


def rank_within(rows: DataFrame, key: str, rank: str) -> DataFrame:
    """Add ``rank``: 0, 1, 2 ... over the rows of each value of the integer column ``key``, in any order.

    Each task numbers its own rows and stores them; the counts of the tasks
    before it are then added. Only those counts are shuffled, so a key with any
    share of the rows is no burden.
    """
    at = rows.columns.index(key)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), pd.Series(dtype=np.int64)
        for batch in batches:
            keys = batch.column(at).to_pandas()
            place = keys.groupby(keys).cumcount() + keys.map(seen).fillna(0).astype(np.int64)
            seen = seen.add(keys.value_counts(), fill_value=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), part)), pa.array(place.to_numpy(np.int64))],
                [*batch.schema.names, "_part", "_place"])

    placed = store(rows.mapInArrow(number, StructType([*rows.schema, *_NUMBERS])), "ranks")
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part", key).agg((F.max("_place") + 1).alias("_rows")).select(
        "_part", key, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(bounded_broadcast(before, 500_000), ["_part", key]).select(
        *rows.columns, (F.col("_before") + F.col("_place")).alias(rank))
