"""Access to the raw input tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.session import ensure_utc, scratch_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; filters and projections reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The check runs a limited count, so it stops after ``max_rows + 1`` rows.
    Past the bound the frame is returned as is and Spark shuffles both sides.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def store(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` to a new folder below the shared checkpoint folder and read it back.

    A lost executor then costs no earlier step, and what follows is planned from
    the size of the files instead of an estimate carried through all joins before.
    """
    path = f"{scratch_folder(table.sparkSession, purpose)}/rows"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
