"""Ingest of rate payloads by types learned from the data and remembered between runs.

Every entry of a payload's rates is kept: numbers as rates, anything else as text
set aside. The type of a currency's numbers starts as 'integer' and widens to
'double' with the first number that is no whole literal; it never narrows, and
widening changes no rate, since rates are stored as doubles throughout. Each
micro-batch reads what earlier ones learned, adds to it, and reports currencies that are new or widened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators.fx import accepted_bodies, rate_entries
from ledgerlake.sources.catalog import DEFAULT_ENVIRONMENT
from ledgerlake.sources.tables import bounded_broadcast
from ledgerlake.streaming.ingest import path_exists

_ENTRIES = "request_id long, currency string, rate double, set_aside string, batch long"
_TYPES = "currency string, remembered_type string, batch long"
_CHANGES = "currency string, change string, remembered_type string, batch long"
MOST_CURRENCIES = 100_000


@dataclass
class RateTypeStore:
    """Where one environment keeps its rate entries, the types it has learned and their changes."""

    root: str
    environment: str = DEFAULT_ENVIRONMENT

    def path(self, name: str) -> str:
        return f"{self.root}/{self.environment}/inferred_rates/{name}"

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """A table of this store, or no rows before the first run."""
        if not path_exists(spark, self.path(name)):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path(name))

    def types(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The remembered type of every currency, as of now or before a micro-batch."""
        learned = self.read(spark, "types", _TYPES)
        if before_batch is not None:
            learned = learned.where(F.col("batch") < before_batch)
        # 'double' is the wider type and the lesser text; null is a currency without any number.
        return learned.groupBy("currency").agg(F.min("remembered_type").alias("remembered_type"))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Currencies that each micro-batch found to be 'new' or 'widened'."""
        return self.read(spark, "changes", _CHANGES)


def ingest_by_learned_types(spark: SparkSession, responses: DataFrame, store: RateTypeStore) -> None:
    """Append the rate entries of all outstanding responses of a stream, and remember their types.

    Every batch writes folders of its own and compares only with earlier ones,
    so a batch replayed after a failure ends the same.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{store.path(name)}/batch={batch_id}")

        put(rate_entries(accepted_bodies(batch)).select("request_id", "currency", "kind", "rate", "set_aside"), "entries")
        kinds = spark.read.parquet(f"{store.path('entries')}/batch={batch_id}")
        found = kinds.groupBy("currency").agg(F.min(F.when(F.col("kind").isin("integer", "double"), F.col("kind"))).alias("found"))
        known = store.types(spark, before_batch=batch_id).withColumn("known", F.lit(True))
        compared = found.join(known, "currency", "left")
        change = F.when(F.col("known").isNull(), "new").when(
            F.col("found").isNotNull() & (F.col("remembered_type").isNull() | (F.col("found") < F.col("remembered_type"))), "widened")
        changed = compared.withColumn("change", change).where("change IS NOT NULL").select(
            "currency", "change", F.col("found").alias("remembered_type"))
        put(changed, "changes")
        put(spark.read.parquet(f"{store.path('changes')}/batch={batch_id}").drop("change"), "types")

    responses.writeStream.foreachBatch(apply).option("checkpointLocation", store.path("_checkpoint")).trigger(
        availableNow=True).start().awaitTermination()


def learned_rates(spark: SparkSession, store: RateTypeStore) -> DataFrame:
    """One row per accepted body and rates entry, with the type now remembered for its currency."""
    types = bounded_broadcast(store.types(spark), MOST_CURRENCIES)
    return store.read(spark, "entries", _ENTRIES).join(types, "currency", "left").select(
        "request_id", "currency", "remembered_type", "rate", "set_aside")
