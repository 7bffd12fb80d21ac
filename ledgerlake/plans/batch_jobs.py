"""Batch jobs over the raw tables in one folder: each takes (spark, root) and returns a DataFrame.

``root`` holds the raw tables as Parquet (``currency_lookup``, ``fx_responses``,
``fx_landed``, ``loan_extracts``, ``payment_drops``). Every job derives its
silver inputs from them with the same rules the incremental pipelines use, so
a batch result always equals what the pipelines would publish.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import (
    credit_history, fx, identity, ledger, loans, marts, matching, outlook, payments, quality, restatements, returns, risk_model,
)
from ledgerlake.session import ensure_utc
from ledgerlake.schemas import LOAN_SILVER_COLUMNS
from ledgerlake.sources.tables import read_table, store


class LendingInputs:
    """The raw tables of one folder and the silver frames derived from them (lazily)."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def lookup(self) -> DataFrame:
        return self.table("currency_lookup")

    @cached_property
    def fx_responses(self) -> DataFrame:
        return self.table("fx_responses")

    @cached_property
    def fx_landed(self) -> DataFrame:
        return self.table("fx_landed")

    @cached_property
    def loan_extracts(self) -> DataFrame:
        return self.table("loan_extracts")

    @cached_property
    def payment_drops(self) -> DataFrame:
        return self.table("payment_drops")

    @cached_property
    def fx_silver(self) -> DataFrame:
        return fx.fx_quotes(self.fx_landed)

    @cached_property
    def loans_silver(self) -> DataFrame:
        return loans.loans_silver(self.loan_extracts, self.lookup)

    @cached_property
    def payments_silver(self) -> DataFrame:
        return payments.payments_silver(self.payment_drops)

    @cached_property
    def stored_loans(self) -> DataFrame:
        """Silver loans, derived once for jobs that read them several times."""
        return store(self.loans_silver, "loans-silver")

    @cached_property
    def stored_payments(self) -> DataFrame:
        """Silver payments, derived once for jobs that read them several times."""
        return store(self.payments_silver, "payments-silver")

    @cached_property
    def adjusted(self) -> DataFrame:
        return payments.payments_currency_adjusted(self.payments_silver, self.fx_silver)

    @cached_property
    def attached(self) -> DataFrame:
        return payments.attach_loan_attributes(self.payments_silver, self.loans_silver)

    @cached_property
    def new_loans(self) -> DataFrame:
        return marts.fct_new_loans(self.loans_silver, self.lookup, self.fx_silver)

    def state(self, as_of: str = ledger.DEFAULT_AS_OF, default_days: int = ledger.DEFAULT_DAYS) -> DataFrame:
        return ledger.loan_state(self.loans_silver, self.payments_silver, as_of, default_days)


# ---------------------------------------------------------------- FX

def fx_accept_responses(spark: SparkSession, root: str) -> DataFrame:
    return fx.accept_responses(LendingInputs(spark, root).fx_responses)


def fx_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return fx.payload_field_profile(fx.accepted_bodies(LendingInputs(spark, root).fx_responses))


def fx_gold_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return fx.fx_gold(LendingInputs(spark, root).fx_silver)


def fx_monthly_average_rates(spark: SparkSession, root: str) -> DataFrame:
    return fx.monthly_average_rates(LendingInputs(spark, root).fx_silver)


def fx_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    return fx.rolling_stats(LendingInputs(spark, root).fx_silver)


def fx_rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    return fx.rate_outliers(LendingInputs(spark, root).fx_silver)


def fx_quote_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fx.quote_gaps(LendingInputs(spark, root).fx_silver)


def fx_rate_calendar(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return fx.lookup_rate_calendar(i.fx_silver, i.lookup)


def fx_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return fx.cross_rates(i.fx_silver, i.lookup)


def fx_payload_audit(spark: SparkSession, root: str) -> DataFrame:
    return fx.payload_audit(LendingInputs(spark, root).fx_landed)


def fx_stale_payloads(spark: SparkSession, root: str) -> DataFrame:
    return fx.stale_payloads(LendingInputs(spark, root).fx_landed)


# ---------------------------------------------------------------- loans

def flatten_loan_records(spark: SparkSession, root: str) -> DataFrame:
    return loans.flatten_structs(LendingInputs(spark, root).loan_extracts)


def loans_silver(spark: SparkSession, root: str) -> DataFrame:
    return LendingInputs(spark, root).loans_silver


def read_latest_extract(spark: SparkSession, root: str) -> DataFrame:
    return loans.latest_extract(LendingInputs(spark, root).loan_extracts)


def loan_quality_flags(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return loans.loan_quality_flags(i.loan_extracts, i.lookup)


def instalment_recheck(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return loans.instalment_recheck(i.loan_extracts, i.lookup)


def borrower_contact_history(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return loans.borrower_contact_history(i.loan_extracts, i.lookup)


def loan_load_audit(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return loans.loan_load_audit(i.loan_extracts, i.lookup, i.loans_silver)


# ---------------------------------------------------------------- payments

def payment_rejects(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_rejects(LendingInputs(spark, root).payment_drops)


def payments_silver(spark: SparkSession, root: str) -> DataFrame:
    return LendingInputs(spark, root).payments_silver


def attach_loan_attributes(spark: SparkSession, root: str) -> DataFrame:
    return LendingInputs(spark, root).attached


def payment_amount_classes(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_amount_classes(LendingInputs(spark, root).attached)


def payments_currency_adjusted(spark: SparkSession, root: str) -> DataFrame:
    return LendingInputs(spark, root).adjusted


def payment_redelivery_audit(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_redelivery_audit(LendingInputs(spark, root).payment_drops)


def transaction_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    return payments.transaction_id_collisions(LendingInputs(spark, root).payment_drops)


def pending_payment_outcomes(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return payments.pending_payment_outcomes(i.payment_drops, i.payments_silver)


def late_payment_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return payments.late_payment_deliveries(LendingInputs(spark, root).payment_drops)


def payment_load_audit(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return payments.payment_load_audit(i.payment_drops, i.payments_silver)


def top_loans_by_payments(spark: SparkSession, root: str) -> DataFrame:
    return payments.top_loans_by_payments(LendingInputs(spark, root).payments_silver)


def approx_distinct_payers_daily(spark: SparkSession, root: str) -> DataFrame:
    return payments.approx_distinct_payers_daily(LendingInputs(spark, root).payments_silver)


def payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_amount_quantiles(LendingInputs(spark, root).payments_silver)


def channel_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    return payments.channel_failure_rates(LendingInputs(spark, root).payments_silver)


# ---------------------------------------------------------------- ledger

def due_loans(spark: SparkSession, root: str) -> DataFrame:
    return ledger.due_loans(LendingInputs(spark, root).loans_silver)


def sample_payment_pools(spark: SparkSession, root: str, seed: int = 42, due_fraction: float = 0.85,
                         off_cycle_fraction: float = 0.02) -> DataFrame:
    pools = ledger.due_loans(LendingInputs(spark, root).loans_silver)
    return ledger.sample_pools(pools, {"due": due_fraction, "off_cycle": off_cycle_fraction}, seed)


def missed_payments(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.missed_payments(ledger.due_loans(i.loans_silver), i.payments_silver)


def loan_state(spark: SparkSession, root: str) -> DataFrame:
    return LendingInputs(spark, root).state()


def delinquency_buckets(spark: SparkSession, root: str) -> DataFrame:
    return ledger.delinquency_buckets(LendingInputs(spark, root).state())


def portfolio_at_risk(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.portfolio_at_risk(ledger.delinquency_buckets(i.state()), i.fx_silver)


def overpaid_loans(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.overpaid_loans(ledger.loan_ledger(i.loans_silver, i.payments_silver))


def risk_tier_performance(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.risk_tier_performance(i.state(), i.loans_silver)


def borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.borrower_exposure(i.state(), marts.borrower_keys(i.loans_silver), i.fx_silver)


def payment_schedule(spark: SparkSession, root: str) -> DataFrame:
    return ledger.payment_schedule(LendingInputs(spark, root).loans_silver)


def instalment_allocation(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.instalment_allocation(i.loans_silver, i.payments_silver)


def loan_status_history(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.loan_status_history(ledger.month_end_snapshots(i.loans_silver, i.payments_silver))


def roll_rates(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return ledger.roll_rates(ledger.month_end_snapshots(i.loans_silver, i.payments_silver))


# ---------------------------------------------------------------- marts

def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.dim_currency(i.lookup, i.fx_silver, i.loans_silver)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.dim_date(i.loans_silver, i.payments_silver, i.fx_silver)


def dim_borrower(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_borrower(LendingInputs(spark, root).loans_silver)


def fct_new_loans(spark: SparkSession, root: str) -> DataFrame:
    return LendingInputs(spark, root).new_loans


def fct_collections_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_collections_daily(LendingInputs(spark, root).adjusted)


def fct_settlements(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_settlements(LendingInputs(spark, root).adjusted)


def originations_daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.originations_daily(LendingInputs(spark, root).new_loans)


def collections_monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.collections_monthly_rollup(marts.fct_collections_daily(i.adjusted), i.lookup)


def collection_efficiency_monthly(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.collection_efficiency_monthly(ledger.payment_schedule(i.loans_silver), i.attached)


def vintage_curves(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.vintage_curves(i.new_loans, i.adjusted)


def fx_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.fx_gain_loss(i.new_loans, i.adjusted)


# ---------------------------------------------------------------- identity, quality, model

def borrower_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.borrower_identity_clusters(LendingInputs(spark, root).loans_silver)


def shared_device_ips(spark: SparkSession, root: str) -> DataFrame:
    return identity.shared_device_ips(LendingInputs(spark, root).loans_silver)


def data_tests(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return quality.lending_data_tests(i.loans_silver, i.payments_silver, fx.fx_gold(i.fx_silver, ordered=False),
                                      i.lookup)


def default_risk_model(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return risk_model.default_risk_model(i.loans_silver, i.new_loans, i.state())


def portfolio_fx_translation(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return marts.portfolio_fx_translation(ledger.month_end_snapshots(i.loans_silver, i.payments_silver), i.fx_silver)


# ---------------------------------------------------------------- returns, matching and restatements

def realised_yield(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return returns.realised_yield(i.stored_loans, i.payments_silver)


def loan_loss_provisions(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return returns.loan_loss_provisions(i.stored_loans, i.stored_payments)


def unapplied_payment_matching(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    attached = payments.attach_loan_attributes(i.stored_payments, i.stored_loans)
    return matching.unapplied_payments(attached, i.stored_loans, i.stored_payments)


def balance_restatements(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    loan_lines = loans.typed_loan_lines(i.loan_extracts, i.lookup).where("quarantine_reason IS NULL").select(*LOAN_SILVER_COLUMNS)
    return restatements.balance_restatements(loan_lines, payments.typed_payment_lines(i.payment_drops))


def fx_rate_gaps_filled_by_cross(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return fx.rates_filled_by_cross(fx.fx_quotes(i.table("fx_base_landed")), i.lookup)


# ---------------------------------------------------------------- credit history, outlook and schema failures

def credit_history_at_application(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return credit_history.credit_history_at_application(i.stored_loans, i.payments_silver, i.fx_silver)


def collections_forecast(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return outlook.collections_forecast(i.loans_silver, i.payments_silver)


def fx_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return outlook.fx_value_at_risk(i.state(), i.fx_silver)


def strict_schema_report(spark: SparkSession, root: str) -> DataFrame:
    i = LendingInputs(spark, root)
    return quality.strict_schema_report(i.loan_extracts, i.payment_drops, i.lookup)
