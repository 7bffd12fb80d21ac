"""The lending job: loan extracts and payment drops -> bronze -> silver -> gold marts, for one environment.

Bronze appends each new file's lines through a checkpointed file stream.
Silver appends the winners of each micro-batch of bronze (the latest delivery of
a key counts) and quarantines lines that fail validation. Gold rebuilds every mart from
silver, publishing each as a new version behind a view so readers never see a
half-written mart, and then runs the declared data tests.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerlake.operators import fx, loans, marts, payments, quality
from ledgerlake.schemas import LOAN_SILVER_COLUMNS, PAYMENT_SILVER_COLUMNS
from ledgerlake.session import ensure_utc
from ledgerlake.sources.catalog import DEFAULT_ENVIRONMENT, ensure_layer, overwrite_table, publish_table
from ledgerlake.sources.tables import store
from ledgerlake.streaming.deliveries import DeliveryTable
from ledgerlake.streaming.ingest import drain_available, loan_extracts_bronze, payment_drops_bronze

GOLD_TABLES = ["fx_gold_daily_rates", "dim_currency", "dim_date", "dim_borrower", "fct_new_loans",
               "fct_collections_daily", "fct_settlements"]
MARTS_AT_ONCE = 3


@dataclass
class LendingLayout:
    """Where one environment keeps its lending tables, quarantine and checkpoints."""

    root: str
    environment: str = DEFAULT_ENVIRONMENT

    def db(self, layer: str) -> str:
        return f"{self.environment}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.db(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{self.db(layer)}.db/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/{self.environment}/_checkpoints/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/{self.environment}/quarantine/{name}"


def loan_table(layout: LendingLayout) -> DeliveryTable:
    """Silver loans keyed by loan id."""
    order = ["extract_file"] + [c for c in LOAN_SILVER_COLUMNS if c not in ("loan_id", "extract_file")]
    return DeliveryTable(layout.path("silver", "loan_deliveries"), ["loan_id"], order)


def payment_table(layout: LendingLayout) -> DeliveryTable:
    """Silver payments keyed by (transaction_id, loan_reference_id)."""
    order = ["source_file"] + [c for c in PAYMENT_SILVER_COLUMNS if c not in (*payments.KEY, "source_file")]
    return DeliveryTable(layout.path("silver", "payment_deliveries"), payments.KEY, order)


# ---------------------------------------------------------------- bronze

def ingest_loan_bronze(spark: SparkSession, landing: str, layout: LendingLayout) -> None:
    """Append new extract lines to the loan bronze table."""
    ensure_layer(spark, layout.environment, "bronze", layout.root)
    drain_available(loan_extracts_bronze(spark, landing), layout.table("bronze", "loans"),
                    layout.path("bronze", "loans"), layout.checkpoint("bronze_loans"))


def ingest_payment_bronze(spark: SparkSession, landing: str, layout: LendingLayout) -> None:
    """Append new drop lines to the payment bronze table."""
    ensure_layer(spark, layout.environment, "bronze", layout.root)
    drain_available(payment_drops_bronze(spark, landing), layout.table("bronze", "payments"),
                    layout.path("bronze", "payments"), layout.checkpoint("bronze_payments"))


# ---------------------------------------------------------------- silver upserts

def merge_loans(spark: SparkSession, raw_lines: DataFrame, lookup: DataFrame, layout: LendingLayout) -> None:
    """Upsert a stream of raw loan lines into silver by loan id; invalid lines go to quarantine."""
    ensure_layer(spark, layout.environment, "silver", layout.root)
    table = loan_table(layout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed = loans.typed_loan_lines(batch, lookup)
        tag = f"{batch_id:012d}"
        typed.where(F.col("quarantine_reason").isNotNull()).select("raw.*", "extract_file", "quarantine_reason") \
            .write.mode("overwrite").parquet(f"{layout.quarantine('loans')}/batch={tag}")
        table.append(typed.where(F.col("quarantine_reason").isNull()), batch_id)

    query = raw_lines.writeStream.foreachBatch(apply).option("checkpointLocation", layout.checkpoint("silver_loans")) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    table.merge_runs(spark)


def merge_payments(spark: SparkSession, raw_lines: DataFrame, layout: LendingLayout) -> None:
    """Upsert a stream of raw payment lines into silver by payment key; failing lines go to quarantine."""
    ensure_layer(spark, layout.environment, "silver", layout.root)
    table = payment_table(layout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        payments.payment_rejects(batch).write.mode("overwrite").parquet(
            f"{layout.quarantine('payments')}/batch={tag}")
        table.append(payments.typed_payment_lines(batch), batch_id)

    query = raw_lines.writeStream.foreachBatch(apply) \
        .option("checkpointLocation", layout.checkpoint("silver_payments")).trigger(availableNow=True).start()
    query.awaitTermination()
    table.merge_runs(spark)


def silver_loans(spark: SparkSession, layout: LendingLayout) -> DataFrame:
    """The current silver loans (None before the first upsert)."""
    table = loan_table(layout)
    current = table.read(spark)
    return current.select(*LOAN_SILVER_COLUMNS) if current is not None else None


def silver_payments(spark: SparkSession, layout: LendingLayout) -> DataFrame:
    """The current silver payments (None before the first upsert)."""
    table = payment_table(layout)
    current = table.read(spark)
    return current.select(*PAYMENT_SILVER_COLUMNS) if current is not None else None


def expose_silver(spark: SparkSession, layout: LendingLayout, loan_schema: T.StructType,
                  payment_schema: T.StructType) -> None:
    """Publish the current rows as <env>_silver.loans and .payments (empty until the first rows land).

    They are resolved and written once here, so the marts that follow scan plain files.
    """
    for name, rows, schema in (("loans", silver_loans(spark, layout), loan_schema),
                               ("payments", silver_payments(spark, layout), payment_schema)):
        publish_table(spark, spark.createDataFrame([], schema) if rows is None else rows,
                      layout.table("silver", name), layout.root)


# ---------------------------------------------------------------- batch silver load

def load_silver_batch(spark: SparkSession, raw_loans: DataFrame, raw_payments: DataFrame, lookup: DataFrame,
                      layout: LendingLayout) -> dict[str, int]:
    """Build the silver loan and payment tables in one batch; returns rows kept and duplicates removed."""
    ensure_utc(spark)
    ensure_layer(spark, layout.environment, "silver", layout.root)
    typed = loans.typed_loan_lines(raw_loans, lookup)
    typed.where(F.col("quarantine_reason").isNotNull()).select("raw.*", "extract_file", "quarantine_reason") \
        .write.mode("overwrite").parquet(layout.quarantine("loans_batch"))
    loan_rows = loans.latest_loan_rows(typed.drop("raw"), keep_raw=False).select(*LOAN_SILVER_COLUMNS)
    overwrite_table(loan_rows, layout.table("silver", "loans"), layout.path("silver", "loans"))
    payments.payment_rejects(raw_payments).write.mode("overwrite").parquet(layout.quarantine("payments_batch"))
    overwrite_table(payments.payments_silver(raw_payments), layout.table("silver", "payments"),
                    layout.path("silver", "payments"))
    kept_loans = spark.table(layout.table("silver", "loans")).count()
    kept_payments = spark.table(layout.table("silver", "payments")).count()
    valid_loans = typed.where(F.col("quarantine_reason").isNull()).count()
    valid_payments = payments.valid_payment_lines(raw_payments).count()
    return {"loans": kept_loans, "loan_duplicates": valid_loans - kept_loans,
            "payments": kept_payments, "payment_duplicates": valid_payments - kept_payments}


def load_fx_silver_batch(spark: SparkSession, landed: DataFrame, layout: LendingLayout) -> None:
    """The FX silver table from landed payloads in one batch (the FX job's stream gives the same rows)."""
    ensure_layer(spark, layout.environment, "silver", layout.root)
    bronze = landed.withColumn("ingestion_timestamp", F.current_timestamp())
    overwrite_table(fx.fx_silver_rows(bronze), layout.table("silver", "exchange_rates"),
                    layout.path("silver", "exchange_rates"))


# ---------------------------------------------------------------- gold

def refresh_gold_marts(spark: SparkSession, lookup: DataFrame, layout: LendingLayout) -> DataFrame:
    """Rebuild every gold mart from silver, publish each atomically, then run the data tests.

    Returns one row per gold table with its row count.
    """
    ensure_utc(spark)
    gold = ensure_layer(spark, layout.environment, "gold", layout.root)
    fx_silver = spark.table(layout.table("silver", "exchange_rates"))
    loan_rows = spark.table(layout.table("silver", "loans"))
    payment_rows = spark.table(layout.table("silver", "payments"))
    fx_silver.createOrReplaceTempView("stg_exchange_rates")
    loan_rows.createOrReplaceTempView("stg_loan_collections")
    payment_rows.createOrReplaceTempView("stg_payments")
    stg_fx, stg_loans, stg_pay = (spark.table("stg_exchange_rates"), spark.table("stg_loan_collections"),
                                  spark.table("stg_payments"))
    # Most marts need daily rates, so the quotes are searched for them once.
    quotes = store(fx.opening_quotes(stg_fx), "opening-quotes")
    adjusted = payments.payments_currency_adjusted(stg_pay, quotes)
    builders = {
        "fx_gold_daily_rates": lambda: fx.fx_gold(quotes, ordered=False),
        "dim_currency": lambda: marts.dim_currency(lookup, quotes, stg_loans),
        "dim_date": lambda: marts.dim_date(stg_loans, stg_pay, quotes),
        "dim_borrower": lambda: marts.dim_borrower(stg_loans),
        "fct_new_loans": lambda: marts.fct_new_loans(stg_loans, lookup, quotes),
        "fct_collections_daily": lambda: marts.fct_collections_daily(adjusted),
        "fct_settlements": lambda: marts.fct_settlements(adjusted),
    }

    def build(name: str) -> tuple[str, int]:
        publish_table(spark, builders[name](), f"{gold}.{name}", layout.root)
        return name, spark.table(f"{gold}.{name}").count()

    # No mart reads another one; side by side, one fills the cores that the last tasks of another leave idle.
    with ThreadPoolExecutor(MARTS_AT_ONCE) as pool:
        builds = [pool.submit(inheritable_thread_target(spark)(build), name) for name in GOLD_TABLES]
        counts = [done.result() for done in builds]
    tests = quality.lending_data_tests(stg_loans, stg_pay, spark.table(f"{gold}.fx_gold_daily_rates"), lookup)
    publish_table(spark, tests, f"{gold}.data_tests", layout.root)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_lending_pipeline(spark: SparkSession, loans_landing: str, payments_landing: str, lookup: DataFrame,
                         layout: LendingLayout) -> DataFrame:
    """Bronze appends, silver upserts and a full gold rebuild; safely rerunnable.

    The FX silver table <env>_silver.exchange_rates must exist (the FX job builds it).
    """
    ensure_utc(spark)
    ingest_loan_bronze(spark, loans_landing, layout)
    ingest_payment_bronze(spark, payments_landing, layout)
    merge_loans(spark, spark.readStream.table(layout.table("bronze", "loans")), lookup, layout)
    merge_payments(spark, spark.readStream.table(layout.table("bronze", "payments")), layout)
    loan_schema = loans.typed_loan_lines(spark.table(layout.table("bronze", "loans")), lookup) \
        .select(*LOAN_SILVER_COLUMNS).schema
    payment_schema = payments.typed_payment_lines(spark.table(layout.table("bronze", "payments"))).schema
    expose_silver(spark, layout, loan_schema, payment_schema)
    return refresh_gold_marts(spark, lookup, layout)
