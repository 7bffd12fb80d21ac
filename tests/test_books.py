"""Yields, provisions, restated balances, unapplied payments and rates through other bases, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import fx, ledger, loans, matching, payments, restatements, returns
from ledgerlake.plans import batch_jobs
from ledgerlake.schemas import LOAN_SILVER_COLUMNS
from ledgerlake.sources.tables import store
from tests.frames import spark_rows

AS_OF = "2025-12-31"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def books(request, spark, data_root):
    inputs = batch_jobs.LendingInputs(spark, str(data_root / request.param))
    return inputs.loans_silver.cache(), inputs.payments_silver.cache(), inputs


# ---------------------------------------------------------------- yields

@pytest.mark.parametrize("seed", range(40))
def test_the_solver_finds_the_rate_of_random_cash_flows(seed):
    draw = random.Random(seed)
    days = np.array(sorted(draw.sample(range(1, 1100), draw.randint(1, 60))), float)
    amounts = np.array([draw.choice([0.01, 50.0, 1e6]) * draw.random() + 0.01 for _ in days])
    principal = draw.choice([0.5, 1.0, 2.0, 1000.0]) * amounts.sum()
    rate = returns.continuous_yield(principal, amounts.sum() - principal, days, amounts)
    low, high = -1e6, 1e6
    for _ in range(200):  # bisection on the logarithm of the present value
        middle = (low + high) / 2
        exponents = np.log(amounts) - middle * days / 365
        worth = exponents.max() + math.log(np.exp(exponents - exponents.max()).sum())
        low, high = (middle, high) if worth > math.log(principal) else (low, middle)
    assert rate == pytest.approx(low, rel=1e-7, abs=1e-9)
    assert (rate < 0) == (amounts.sum() < principal)


def test_yields_discount_the_flows_to_the_principal(books):
    silver_loans, silver_payments, _ = books
    found = {(r.currency, r.risk_tier): r for r in returns.realised_yield(silver_loans, silver_payments).collect()}
    terms, groups = {}, defaultdict(lambda: [0, 0, []])
    for r in silver_loans.withColumn("end", F.add_months("origination_date", F.col("term_months"))).collect():
        if r.principal_amount > 0 and r.term_months >= 1 and str(r.end) <= AS_OF:
            terms[r.loan_id] = r
            groups[r.currency, r.risk_tier][0] += 1
            groups[r.currency, r.risk_tier][1] += r.principal_amount
    for p in silver_payments.collect():
        r = terms.get(p.loan_reference_id)
        if r and p.status == "SETTLED" and p.amount > 0 and p.currency == r.currency and r.origination_date < p.payment_date \
                and str(p.payment_date) <= AS_OF:
            groups[r.currency, r.risk_tier][2].append((p.amount, (p.payment_date - r.origination_date).days))
    assert found.keys() == groups.keys()
    for key, (count, principal, flows) in groups.items():
        row = found[key]
        assert (row.loan_count, row.principal, row.collected) == (count, principal, sum(a for a, _ in flows))
        assert (row.annual_yield is None) == (not flows)
        if flows:
            assert sum(float(a) * math.exp(-row.annual_yield * d / 365) for a, d in flows) == pytest.approx(float(principal), rel=1e-9)
            assert (row.annual_yield < 0) == (row.collected < row.principal)


# ---------------------------------------------------------------- unapplied payments

def test_candidates_are_the_loans_that_missed_that_instalment_that_day(books):
    silver_loans, silver_payments, _ = books
    attached = payments.attach_loan_attributes(silver_payments, silver_loans)
    found = matching.unapplied_payments(attached, silver_loans, silver_payments).collect()
    orphans = attached.where("is_orphan AND status = 'SETTLED'").collect()
    assert Counter((r.transaction_id, r.loan_reference_id) for r in found) == Counter(
        (r.transaction_id, r.loan_reference_id) for r in orphans)
    days = sorted({r.payment_date for r in found if r.candidate_loans} | {r.payment_date for r in found[:3]})[:12]
    for day in days:
        missed = ledger.missed_payments(ledger.due_loans(silver_loans, day), silver_payments, day).collect()
        for row in (r for r in found if r.payment_date == day):
            names = [m.loan_id for m in missed if m.currency == row.currency and m.monthly_emi == row.amount]
            assert (row.candidate_loans, row.suggested_loan_id) == (len(names), names[0] if len(names) == 1 else None)


def test_an_instalment_that_many_loans_share_is_counted_not_guessed(spark):
    # Made-up loans with one instalment; all but loan 7 paid it in the week before.
    day = dt.date(2025, 3, 10)
    silver_loans = spark.range(500).select(
        F.col("id").cast("string").alias("loan_id"), F.lit("2024-11-10").cast("date").alias("origination_date"),
        F.lit("PHP").alias("currency"), F.lit("X").alias("customer_location"), F.lit(100).cast("decimal(18,2)").alias("monthly_emi"),
        F.lit("p").alias("product_type"))
    paid = [(f"T{k}", str(k), day - dt.timedelta(days=k % 7), "PHP", "SETTLED") for k in range(500) if k != 7]
    lost = [("U1", "?", day, "PHP", "SETTLED"), ("U2", "?", day - dt.timedelta(days=90), "PHP", "SETTLED"), ("U3", "?", day, "PHP", "FAILED")]
    silver_payments = spark.createDataFrame(
        paid + lost, "transaction_id string, loan_reference_id string, payment_date date, currency string, status string"
    ).selectExpr("*", "100BD AS amount", "'c' AS payment_channel").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    found = matching.unapplied_payments(payments.attach_loan_attributes(silver_payments, silver_loans), silver_loans, silver_payments)
    assert {r.transaction_id: (r.candidate_loans, r.suggested_loan_id) for r in found.collect()} == {"U1": (1, "7"), "U2": (500, None)}


# ---------------------------------------------------------------- provisions

def test_provisions_follow_the_loans_of_a_year_ago(books):
    silver_loans, silver_payments, _ = books
    base = ledger.delinquency_buckets(ledger.loan_state(silver_loans, silver_payments, "2024-12-31")).where("bucket != 'paid_off'").collect()
    fallen = set()
    for month in range(1, 13):
        day = (dt.date(2025 + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1)).isoformat()
        fallen |= {r.loan_id for r in ledger.loan_state(silver_loans, silver_payments, day).where("state = 'Default'").collect()}
    cohort = defaultdict(lambda: [0, 0])
    for r in base:
        cohort[r.bucket][0] += 1
        cohort[r.bucket][1] += r.loan_id in fallen
    now = defaultdict(list)
    for r in ledger.delinquency_buckets(ledger.loan_state(silver_loans, silver_payments, AS_OF)).where("bucket != 'paid_off'").collect():
        now[r.currency, r.bucket].append(r.balance)
    found = {(r.currency, r.bucket): r for r in returns.loan_loss_provisions(silver_loans, silver_payments).collect()}
    assert found.keys() == now.keys()
    for (currency, bucket), balances in now.items():
        row, (count, fell), balance = found[currency, bucket], cohort[bucket], sum(balances)
        cents = (int(balance * 100) * fell * 2 + count) // (2 * count) if count else None
        assert (row.loan_count, row.balance, row.base_loans, row.defaulted_loans) == (len(balances), balance, count, fell)
        assert (None if row.provision is None else int(row.provision * 100)) == cents
        assert row.default_rate == (fell / count if count else None)
        assert row.provision is None or row.provision <= row.balance


# ---------------------------------------------------------------- restatements

def test_reported_balances_equal_rebuilds_from_the_files_known_at_each_close(books):
    inputs = books[2]
    loan_lines = loans.typed_loan_lines(inputs.loan_extracts, inputs.lookup).where("quarantine_reason IS NULL").select(*LOAN_SILVER_COLUMNS)
    reported = restatements.reported_balances(loan_lines, payments.typed_payment_lines(inputs.payment_drops)).cache()
    columns = ["loan_id", "currency", "balance", "state"]
    for day, known in [("2023-06-30", "2023-07-01"), ("2024-12-31", "2025-01-01"), (AS_OF, "2026-01-01")]:
        def by_then(table, file):
            return table.where(F.regexp_extract(file, r"\d{4}-\d{2}-\d{2}", 0).between("2000", known))
        state = ledger.loan_state(loans.loans_silver(by_then(inputs.loan_extracts, "extract_file"), inputs.lookup),
                                  payments.payments_silver(by_then(inputs.payment_drops, "source_file")), day)
        assert spark_rows(reported.where(F.col("month_end") == day), columns) == spark_rows(state, columns)


def test_without_late_or_corrected_files_nothing_is_restated(spark, books):
    silver_loans, silver_payments, _ = books
    # Every file is renamed as if it had arrived on the day of its loan or payment.
    loan_lines = silver_loans.withColumn("extract_file", F.concat(F.lit("e_"), F.col("origination_date").cast("string")))
    lines = silver_payments.withColumn("source_file", F.concat(F.lit("p_"), F.col("payment_date").cast("string")))
    assert restatements.balance_restatements(loan_lines, lines, silver_loans, silver_payments).count() == 0
    late = lines.withColumn("source_file", F.lit("no date"))
    changed = restatements.balance_restatements(loan_lines, late, silver_loans, silver_payments)
    assert changed.where("balance_change > 0").count() == 0 and changed.count() > 0


def test_late_and_corrected_files_are_restated_in_one_pass_over_the_payments(spark, capsys):
    loan_lines = spark.createDataFrame([
        ("a", "2025-01-10", "PHP", 100, 12, "e_2025-01-11"),
        ("b", "2025-11-03", "PHP", 10, 2, "e_2025-11-04"), ("b", "2025-11-03", "EUR", 15, 2, "e_2025-12-20"),  # corrected
        ("c", "2025-10-05", "PHP", 10, 1, "no date"),
    ], "loan_id string, day string, currency string, emi int, term_months int, extract_file string").selectExpr(
        "loan_id", "date(day) AS origination_date", "currency", "CAST(emi AS decimal(18,2)) AS monthly_emi", "term_months", "extract_file")
    lines = spark.createDataFrame([
        ("t1", "a", 100, "SETTLED", "2025-02-10", "p_2025-02-11"),
        ("t2", "a", 100, "SETTLED", "2025-03-10", "p_2025-05-02"),  # late
        ("t3", "a", 50, "SETTLED", "2025-06-05", "p_2025-06-06"), ("t3", "a", 50, "FAILED", "2025-06-05", "p_2025-07-05"),  # corrected
    ], "transaction_id string, loan_reference_id string, paid int, status string, day string, source_file string").selectExpr(
        "transaction_id", "loan_reference_id", "CAST(paid AS decimal(18,2)) AS amount", "'PHP' AS currency", "status",
        "date(day) AS payment_date", "source_file")
    restated = restatements.balance_restatements(loan_lines, lines)
    capsys.readouterr()
    restated.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(transaction_id") == 1
    found = {(str(r.month_end), r.loan_id): (r.currency, r.reported_balance, r.restated_balance, r.balance_change) for r in restated.collect()}
    assert found == {
        ("2025-03-31", "a"): ("PHP", 1100, 1000, -100), ("2025-04-30", "a"): ("PHP", 1100, 1000, -100),
        ("2025-06-30", "a"): ("PHP", 950, 1000, 50), ("2025-11-30", "b"): ("EUR", 20, 30, 10),
        **{(day, "c"): ("PHP", None, 10, 10) for day in ("2025-10-31", "2025-11-30", "2025-12-31")}}


# ---------------------------------------------------------------- rates through other bases

def test_only_missing_rates_come_through_another_base(spark, books):
    _, _, inputs = books
    quotes = store(fx.fx_quotes(inputs.table("fx_base_landed")), "quotes")
    first = {}
    for r in quotes.where("exchange_rate_timestamp IS NOT NULL").collect():
        if 0 < r.exchange_rate < math.inf:
            key = (r.source_currency, r.target_currency, r.exchange_rate_timestamp.date())
            first[key] = min(first.get(key, (dt.datetime.max, 0)), (r.exchange_rate_timestamp, r.exchange_rate))
    expected = {}
    for currency in {r.currency for r in inputs.lookup.collect()}:
        for day in {key[2] for key in first}:
            ways = {base: first[base, currency, day][1] / first[base, "USD", day][1] for base in {key[0] for key in first} - {"USD", None}
                    if (base, currency, day) in first and (base, "USD", day) in first}
            if ("USD", currency, day) in first:
                expected[currency, day] = (first["USD", currency, day][1], None)
            elif ways:
                expected[currency, day] = (ways[min(ways)], min(ways))
    found = {(r.currency, r.exchange_date): (r.usd_rate, r.via_base) for r in fx.rates_filled_by_cross(quotes, inputs.lookup).collect()}
    assert found == expected and any(base for _, base in found.values())
    assert spark_rows(fx.rates_filled_by_cross(quotes.union(quotes), inputs.lookup), ["currency", "exchange_date", "usd_rate"]) == \
        spark_rows(fx.rates_filled_by_cross(quotes, inputs.lookup), ["currency", "exchange_date", "usd_rate"])
