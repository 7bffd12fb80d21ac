"""Credit history, collections forecast, value at risk and schema failures, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import credit_history, fx, ledger, loans, marts, outlook, payments, quality
from ledgerlake.plans import batch_jobs

AS_OF = dt.date(2025, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def books(request, spark, data_root):
    inputs = batch_jobs.LendingInputs(spark, str(data_root / request.param))
    return inputs.loans_silver.cache(), inputs.payments_silver.cache(), inputs.fx_silver.cache(), inputs


def test_history_is_the_exposure_on_the_day_before(books):
    silver_loans, silver_payments, quotes, _ = books
    found = credit_history.credit_history_at_application(silver_loans, silver_payments, quotes).collect()
    assert len(found) == silver_loans.count()
    keys = marts.borrower_keys(silver_loans).cache()
    granted = defaultdict(list)
    for r in found:
        granted[r.borrower_key].append(r.origination_date)
    repeated = sorted((r for r in found if r.prior_loans), key=lambda r: (-r.prior_loans, r.loan_id))
    for r in found:
        before = [d for d in granted[r.borrower_key] if d < r.origination_date]
        assert r.prior_loans == len(before)
        assert r.days_since_last_loan == ((r.origination_date - max(before)).days if before else None)
        if not before:
            assert (r.open_loans, r.defaulted_loans, r.outstanding_usd, r.worst_days_past_due) == (0, 0, 0, None)
    for cut_off in list(dict.fromkeys(r.origination_date - dt.timedelta(1) for r in repeated))[:6]:
        state = ledger.loan_state(silver_loans, silver_payments, cut_off).cache()
        exposure = {r.borrower_key: r for r in ledger.borrower_exposure(state, keys, quotes, cut_off).collect()}
        worst = {r.borrower_key: r.worst for r in state.join(keys, "loan_id").groupBy("borrower_key").agg(
            F.max("days_past_due").alias("worst")).collect()}
        for r in repeated:
            if r.origination_date - dt.timedelta(1) == cut_off:
                want = exposure[r.borrower_key]
                assert (r.prior_loans, r.open_loans, r.defaulted_loans, r.outstanding_usd, r.worst_days_past_due) == (
                    want.total_loans, want.open_loans, want.defaulted_loans, want.outstanding_usd, worst[r.borrower_key])


def test_history_of_a_made_up_borrower(spark):
    # Made-up loans of one borrower: two on one day, then a third after one payment and one late payment.
    day = dt.date
    rows = [("a", "Ann", "Lee", day(1990, 1, 1), day(2024, 1, 10), "USD", Decimal(100), 2),
            ("b", "ann ", "LEE", day(1990, 1, 1), day(2024, 1, 10), "USD", Decimal(50), 1),
            ("c", "Ann", "Lee", day(1990, 1, 1), day(2024, 3, 20), "USD", Decimal(10), 1)]
    held = spark.createDataFrame(rows, "loan_id string, first_name string, last_name string, dob date, origination_date date, "
                                       "currency string, monthly_emi decimal(18,2), term_months int")
    paid = spark.createDataFrame([("a", "USD", day(2024, 3, 19), Decimal(100), "SETTLED"), ("a", "USD", day(2024, 3, 20), Decimal(100), "SETTLED"),
                                  ("b", "USD", day(2024, 3, 1), Decimal(50), "FAILED"), ("b", "PHP", day(2024, 3, 1), Decimal(50), "SETTLED")],
                                 "loan_reference_id string, currency string, payment_date date, amount decimal(18,2), status string")
    quotes = spark.createDataFrame([("USD", dt.datetime(2024, 1, 1), "USD", 1.0)],
                                   "source_currency string, exchange_rate_timestamp timestamp, target_currency string, exchange_rate double")
    found = {r.loan_id: tuple(r)[3:] for r in credit_history.credit_history_at_application(held, paid, quotes).collect()}
    assert found["a"] == found["b"] == (0, 0, 0, 0, None, None)
    assert found["c"] == (2, 2, 0, Decimal(150), 38, 70)  # b was due on 10 February, a's second instalment on 10 March


def test_forecast_follows_the_cohorts_of_last_year(books):
    silver_loans, silver_payments, _, _ = books
    found = outlook.collections_forecast(silver_loans, silver_payments).collect()
    emi = {r.loan_id: r.monthly_emi for r in silver_loans.collect()}

    def months_after(start: dt.date, k: int) -> dt.date:
        year, month = divmod(start.year * 12 + start.month - 1 + k, 12)
        last = (dt.date(year + (month == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(1)).day
        return dt.date(year, month + 1, min(start.day, last))

    base = months_after(AS_OF, -12)
    balances = [{r.loan_id: r.balance for r in ledger.loan_state(silver_loans, silver_payments, months_after(base, k)).collect()}
                for k in range(13)]
    cohort = defaultdict(list)
    for r in ledger.delinquency_buckets(ledger.loan_state(silver_loans, silver_payments, base)).collect():
        if r.bucket != "paid_off" and emi[r.loan_id] and emi[r.loan_id] > 0:
            cohort[r.bucket].append(r.loan_id)
    held = defaultdict(Counter)
    for r in ledger.delinquency_buckets(ledger.loan_state(silver_loans, silver_payments, AS_OF)).collect():
        if r.bucket != "paid_off":
            held[r.currency][r.bucket] += r.balance
    open_now = {c: b for c, b in held.items() if sum(b.values()) > 0}
    assert {(r.currency, r.months_ahead) for r in found} == {(c, k) for c in open_now for k in range(1, 13)}
    assert len(found) == 12 * len(open_now)
    for r in found:
        expected = 0.0
        for bucket, balance in open_now[r.currency].items():
            fell, total = 0.0, 0.0
            for loan in cohort[bucket]:
                fell += float((balances[r.months_ahead - 1][loan] - balances[r.months_ahead][loan]) / emi[loan])
                total += float(balances[0][loan] / emi[loan])
            expected += float(balance) * (fell / total if total else 0.0)
        assert r.open_balance == sum(open_now[r.currency].values())
        assert r.period_end == months_after(AS_OF, r.months_ahead)
        assert r.expected_amount == pytest.approx(expected, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("horizon,window,confidence", [(10, 730, 0.99), (3, 40, 0.9)])
def test_value_at_risk_replays_past_moves(books, horizon, window, confidence):
    silver_loans, silver_payments, quotes, _ = books
    state = ledger.loan_state(silver_loans, silver_payments)
    found = outlook.fx_value_at_risk(state, quotes, AS_OF, horizon, window, confidence).collect()
    balance = Counter()
    for r in state.collect():
        balance[r.currency] += r.balance
    first = {}
    for r in quotes.where("source_currency = 'USD' AND exchange_rate_timestamp IS NOT NULL").select(
            "target_currency", "exchange_rate", F.to_date("exchange_rate_timestamp").alias("day"),
            F.unix_micros("exchange_rate_timestamp").alias("time")).collect():
        if math.isfinite(r.exchange_rate) and r.exchange_rate > 0:
            key = r.target_currency, r.day
            first[key] = min(first.get(key, (math.inf, 0)), (r.time, r.exchange_rate))
    days = defaultdict(list)
    for currency, day in first:
        days[currency].append(day)

    def rate(currency, day):
        known = [d for d in days[currency] if d <= day]
        return first[currency, max(known)][1] if known else None

    worst = math.floor(Decimal(window) * (1 - Decimal(str(confidence)))) + 1
    book, total, want = [0.0] * window, 0.0, {}
    for currency in (c for c, b in balance.items() if b > 0):
        now = rate(currency, AS_OF)
        if now is None:
            want[currency] = (None, None, None)
            continue
        exposure, losses = float(balance[currency]) / now, []
        for back in range(window):
            day = AS_OF - dt.timedelta(back)
            before = rate(currency, day - dt.timedelta(horizon))
            losses.append(exposure * (1 - before / rate(currency, day)) if before else 0.0)
            book[back] += losses[-1]
        total += exposure
        top = sorted(losses, reverse=True)[:worst]
        want[currency] = (exposure, top[-1], sum(top) / worst)
    top = sorted(book, reverse=True)[:worst]
    want[None] = (total, top[-1], sum(top) / worst)
    assert len(found) == len(want)
    for r in found:
        for got, expected in zip(tuple(r)[1:], want[r.currency]):
            assert got == (expected if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-6))


def test_value_at_risk_of_an_empty_book_is_nothing(books):
    silver_loans, silver_payments, quotes, _ = books
    found = outlook.fx_value_at_risk(ledger.loan_state(silver_loans.where("false"), silver_payments), quotes).collect()
    assert [tuple(r) for r in found] == [(None, 0.0, 0.0, 0.0)]


def test_every_failing_value_is_counted_in_its_file(books):
    inputs = books[3]
    found = {(r.feed, r.file_name, r.column_name): (r.line_count, r.missing_count, r.invalid_count)
             for r in quality.strict_schema_report(inputs.loan_extracts, inputs.payment_drops, inputs.lookup).collect()}
    lines, missing, invalid = Counter(), Counter(), Counter()
    for r in inputs.payment_drops.select("source_file").collect():
        lines["payments", r.source_file] += 1
    for r in inputs.loan_extracts.select("extract_file").collect():
        lines["loans", r.extract_file] += 1
    for r in payments.payment_rejects(inputs.payment_drops).collect():
        for name in r.failed_columns:
            (invalid if (r[name] or "").strip(" ") else missing)["payments", r.source_file, name] += 1
    typed = loans.typed_loan_lines(inputs.loan_extracts, inputs.lookup)
    assert typed.where("(quarantine_reason IS NULL) != (size(failed_columns) = 0)").count() == 0
    for r in typed.where("quarantine_reason IS NOT NULL").collect():
        for name in r.failed_columns:
            raw = r.raw[name] if name in r.raw else r.raw.loan_terms and r.raw.loan_terms[name]
            (invalid if str("" if raw is None else raw).strip(" ") else missing)["loans", r.extract_file, name] += 1
    assert found == {k: (lines[k[:2]], missing[k], invalid[k]) for k in missing.keys() | invalid.keys()}


def test_a_line_with_several_faults_counts_in_each_column(spark):
    # Made-up lines: one loan without terms and with an unknown currency, one whose term no integer holds.
    record = "loan_id string, origination_date string, currency string, customer_location string, status string, borrower_details " \
             "struct<personal_info:struct<first_name:string,last_name:string,psn:string,dob:string>,contact:struct<email:string,phone:string>>, " \
             "loan_terms struct<product_type:string,principal_amount:double,apr_pct:double,term_months:bigint,monthly_emi:double>, " \
             "risk_profile struct<internal_credit_score:bigint,risk_tier:string,decision_latency_ms:bigint,liveness_check_status:string>, " \
             "device_metadata struct<device_os:string,app_version:string,ip_address:string,gps_coordinates:struct<lat:double,lon:double>>, " \
             "funding_status struct<disbursement_method:string,destination_bank:string>, extract_file string"
    rows = [("x", "2024-01-01", "ZZZ", None, None, None, None, None, None, None, "f"),
            ("  ", "soon", "USD", None, None, None, ("p", 1.0, 1.0, 1 << 40, None), None, None, None, "f")]
    lookup = spark.createDataFrame([("USD",)], "currency string")
    drops = spark.createDataFrame([], "transaction_id string, loan_reference_id string, amount string, currency string, "
                                      "customer_location string, payment_channel string, status string, transaction_timestamp string, source_file string")
    found = {r.column_name: tuple(r)[3:] for r in quality.strict_schema_report(spark.createDataFrame(rows, record), drops, lookup).collect()}
    assert found == {"loan_id": (2, 1, 0), "origination_date": (2, 0, 1), "currency": (2, 0, 1),
                     "principal_amount": (2, 1, 0), "term_months": (2, 1, 1)}
