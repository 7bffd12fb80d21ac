"""Jobs that write files or tables: landing, extract and drop writers, the FX job and the gold refresh.

Each takes (spark, root) like the batch jobs, plus a fresh working folder below
the session's checkpoint root (``spark.checkpoint.dir``), which on a cluster must
be shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators.loans import loan_quarantine
from ledgerlake.operators.payments import reconcile_drops
from ledgerlake.plans import batch_jobs
from ledgerlake.plans.fx_job import FxLayout, land_responses, profile_payload_fields, run_fx_pipeline
from ledgerlake.plans.lending_job import LendingLayout, load_fx_silver_batch, load_silver_batch, refresh_gold_marts
from ledgerlake.session import checkpoint_root, ensure_utc, scratch_folder
from ledgerlake.sources.catalog import DEFAULT_ENVIRONMENT, ensure_layer, publish_table
from ledgerlake.sources.files import (
    read_csv_drops, read_landed_bodies, read_ndjson_extracts, write_csv_drops, write_ndjson_extracts,
)
from ledgerlake.sources.tables import read_table


def _published(spark: SparkSession, rows: DataFrame, layer: str, name: str,
               environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Replace the table ``name`` of a layer, rows and schema, and return it as stored."""
    root = scratch_folder(spark, f"{layer}-{name.replace('_', '-')}")
    database = ensure_layer(spark, environment, layer, root)
    publish_table(spark, rows, f"{database}.{name}", root)
    return spark.table(f"{database}.{name}")


def fx_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land accepted responses under landing_date folders, keep the rejected ones, and read the landed bodies back."""
    ensure_utc(spark)
    layout = FxLayout(scratch_folder(spark, "fx-landing"))
    land_responses(spark, read_table(spark, root, "fx_responses"), layout).count()
    return read_landed_bodies(spark, layout.landing)


def fx_schema_drift(spark: SparkSession, root: str, pin_path: str | None = None) -> DataFrame:
    """Field profile of accepted payloads, pinned at ``pin_path`` by the first run.

    The pin defaults to a folder below ``spark.checkpoint.dir`` that later runs
    share. Each run writes its drift against the pin beside it.
    """
    checkpoint_root(spark)
    pin = pin_path or f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/fx-schema/pinned_fields"
    profile, drift = profile_payload_fields(spark, read_table(spark, root, "fx_responses"), pin)
    drift.write.parquet(f"{pin}_drift/run={uuid.uuid4().hex[:16]}")
    return profile


def payment_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payment lines that fail a check, as stored in quarantine."""
    return _published(spark, batch_jobs.payment_rejects(spark, root), "silver", "payments_quarantine")


def payments_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the silver payments, their quarantine and the account of lines superseded per file."""
    payment_rejects(spark, root)
    _published(spark, batch_jobs.payment_load_audit(spark, root), "silver", "payments_load_audit")
    return _published(spark, batch_jobs.payments_silver(spark, root), "silver", "payments_rebuilt")


def loans_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the silver loans, their quarantine and the account of lines superseded per file."""
    rejected = loan_quarantine(read_table(spark, root, "loan_extracts"), read_table(spark, root, "currency_lookup"))
    _published(spark, rejected, "silver", "loans_quarantine")
    _published(spark, batch_jobs.loan_load_audit(spark, root), "silver", "loans_load_audit")
    return _published(spark, batch_jobs.loans_silver(spark, root), "silver", "loans_rebuilt")


def payment_reconciliation_daily(spark: SparkSession, root: str) -> DataFrame:
    """Compare every gateway drop with the silver payments as stored."""
    silver = _published(spark, batch_jobs.payments_silver(spark, root), "silver", "payments_rebuilt")
    return reconcile_drops(read_table(spark, root, "payment_drops"), silver)


def loan_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the history of loan states."""
    return _published(spark, batch_jobs.loan_status_history(spark, root), "gold", "loan_status_history")


def fx_gold_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the gold daily rates, returned in presentation order."""
    gold = _published(spark, batch_jobs.fx_gold_daily_rates(spark, root), "gold", "fx_gold_daily_rates")
    return gold.orderBy(F.desc("exchange_date"), "target_currency", "source_currency")


def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the currency dimension."""
    return _published(spark, batch_jobs.dim_currency(spark, root), "gold", "dim_currency")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the date dimension."""
    return _published(spark, batch_jobs.dim_date(spark, root), "gold", "dim_date")


def dim_borrower(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the borrower dimension."""
    return _published(spark, batch_jobs.dim_borrower(spark, root), "gold", "dim_borrower")


def fct_new_loans(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact of new loans."""
    return _published(spark, batch_jobs.fct_new_loans(spark, root), "gold", "fct_new_loans")


def fct_collections_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact of daily collections."""
    return _published(spark, batch_jobs.fct_collections_daily(spark, root), "gold", "fct_collections_daily")


def fct_settlements(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the fact of settlement outcomes."""
    return _published(spark, batch_jobs.fct_settlements(spark, root), "gold", "fct_settlements")


def fx_end_to_end(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Run the whole FX job over the fetched responses; returns the gold table."""
    work = scratch_folder(spark, "fx-job")
    return run_fx_pipeline(spark, read_table(spark, root, "fx_responses"), work, environment)


def write_loan_ndjson(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON-lines file per extract and read the files back."""
    ensure_utc(spark)
    out = scratch_folder(spark, "loan-extracts")
    write_ndjson_extracts(read_table(spark, root, "loan_extracts"), out).count()
    return read_ndjson_extracts(spark, out)


def write_payment_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write one CSV file per drop and read the files back as text."""
    ensure_utc(spark)
    out = scratch_folder(spark, "payment-drops")
    write_csv_drops(read_table(spark, root, "payment_drops"), out).count()
    return read_csv_drops(spark, out)


def gold_marts_refresh(spark: SparkSession, root: str, environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Build silver from the raw tables, then rebuild and test every gold mart; returns row counts."""
    layout = LendingLayout(scratch_folder(spark, "lending-gold"), environment)
    lookup = read_table(spark, root, "currency_lookup")
    load_silver_batch(spark, read_table(spark, root, "loan_extracts"), read_table(spark, root, "payment_drops"),
                      lookup, layout)
    load_fx_silver_batch(spark, read_table(spark, root, "fx_landed"), layout)
    return refresh_gold_marts(spark, lookup, layout)
