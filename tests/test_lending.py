"""Loan, payment and ledger operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F, types as T

from ledgerlake.functions import convert_to_usd, monthly_emi, normalize_email, parse_origination_date
from ledgerlake.operators import identity, ledger, loans, payments
from ledgerlake.schemas import LOAN_RECORD_SCHEMA, PAYMENT_DROP_SCHEMA

LOANS = ("loan_id string, origination_date date, currency string, customer_location string, "
         "monthly_emi decimal(18,2), term_months int")
PAYMENTS = ("transaction_id string, loan_reference_id string, amount decimal(18,2), currency string, "
            "status string, payment_date date")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_origination_dates_in_both_formats(spark):
    df = spark.createDataFrame([("2024-01-05",), ("01/05/2024",), ("2024-1-5",), ("2024-02-30",), ("N/A",), (None,)],
                               "s string")
    got = [r[0] for r in df.select(parse_origination_date(F.col("s"))).collect()]
    assert got == [d("2024-01-05")] * 3 + [None, None, None]


def test_monthly_instalment_is_flat_and_half_up(spark):
    df = spark.createDataFrame([(1200.0, 10.0, 12), (1200.0, 10.0, 24), (1000.0, 0.5, 0), (2.675, 0.0, 1)],
                               "p double, a double, t int")
    got = [r[0] for r in df.select(monthly_emi(F.col("p"), F.col("a"), F.col("t"))).collect()]
    assert got == [Decimal("110.00"), Decimal("55.00"), None, Decimal("2.68")]


def test_email_tag_is_removed(spark):
    # A made-up address for the test.
    df = spark.createDataFrame([(" A.B+17@example.com ",)], "e string")
    assert df.select(normalize_email(F.col("e"))).first()[0] == "a.b@example.com"


def test_due_pool_boundaries(spark):
    loans = spark.createDataFrame(
        [("a", d("2024-01-05"), "PHP", None, Decimal("1"), 3), ("b", d("2024-01-06"), "PHP", "X", Decimal("1"), 3),
         ("c", d("2024-01-29"), "PHP", "X", Decimal("1"), 3), ("e", d("2024-01-28"), "PHP", "X", Decimal("1"), 3)],
        LOANS)
    got = {r.loan_id: r for r in ledger.due_loans(loans, "2024-03-02").collect()}
    assert [got[k].pool for k in "abce"] == ["due", "off_cycle", "due", "off_cycle"]
    assert got["a"].customer_location == "Philippines"
    young = spark.createDataFrame(
        [("f", d("2023-02-04"), "PHP", "X", Decimal("1"), 3), ("g", d("2023-02-03"), "PHP", "X", Decimal("1"), 3)], LOANS)
    got = {r.loan_id: (r.age_days, r.pool) for r in ledger.due_loans(young, "2023-03-01").collect()}
    assert got == {"f": (25, "off_cycle"), "g": (26, "due")}


def test_default_after_ninety_days(spark):
    loans = spark.createDataFrame([("L1", d("2024-01-15"), "PHP", "X", Decimal("100.00"), 3)], LOANS)
    pays = spark.createDataFrame([], PAYMENTS)
    before = ledger.loan_state(loans, pays, "2024-05-14").first()
    after = ledger.loan_state(loans, pays, "2024-05-15").first()
    assert (before.state, before.days_past_due) == ("Active", 89)
    assert (after.state, after.days_past_due) == ("Default", 90)
    assert after.balance == Decimal("300.00") and after.next_due_date == d("2024-02-15")


def test_state_counts_only_settled_payments_in_the_loan_currency(spark):
    loans = spark.createDataFrame([("L1", d("2024-01-31"), "PHP", "X", Decimal("100.00"), 2)], LOANS)
    pays = spark.createDataFrame([
        ("T1", "L1", Decimal("100.00"), "PHP", "SETTLED", d("2024-02-20")),
        ("T2", "L1", Decimal("100.00"), "USD", "SETTLED", d("2024-02-21")),
        ("T3", "L1", Decimal("100.00"), "PHP", "FAILED", d("2024-02-22")),
        ("T4", "L1", Decimal("100.00"), "PHP", "SETTLED", d("2024-06-01")),
    ], PAYMENTS)
    s = ledger.loan_state(loans, pays, "2024-04-01").first()
    assert (s.paid, s.paid_instalments, s.next_due_date, s.state) == (Decimal("100.00"), 1, d("2024-03-31"), "Active")
    s = ledger.loan_state(loans, pays, "2024-06-01").first()
    assert (s.state, s.balance, s.next_due_date, s.days_past_due) == ("Paid Off", Decimal("0.00"), None, 0)


def test_schedule_clamps_to_month_end_from_origination(spark):
    loans = spark.createDataFrame([("L1", d("2024-01-31"), "PHP", "X", Decimal("10.00"), 3),
                                   ("L2", d("2024-01-31"), "PHP", "X", Decimal("10.00"), 0)], LOANS)
    got = [(r.instalment_no, r.due_date) for r in ledger.payment_schedule(loans).orderBy("instalment_no").collect()]
    assert got == [(1, d("2024-02-29")), (2, d("2024-03-31")), (3, d("2024-04-30"))]


def test_allocation_fills_oldest_first(spark):
    loans = spark.createDataFrame([("L1", d("2024-01-10"), "PHP", "X", Decimal("100.00"), 3)], LOANS)
    pays = spark.createDataFrame([
        ("T1", "L1", Decimal("150.00"), "PHP", "SETTLED", d("2024-02-12")),
        ("T2", "L1", Decimal("60.00"), "PHP", "SETTLED", d("2024-03-20")),
    ], PAYMENTS)
    got = ledger.instalment_allocation(loans, pays, "2024-05-01").orderBy("instalment_no").collect()
    assert [(r.paid_amount, r.fully_paid_date, r.days_late, r.status) for r in got] == [
        (Decimal("100.00"), d("2024-02-12"), 2, "paid"),
        (Decimal("100.00"), d("2024-03-20"), 10, "paid"),
        (Decimal("10.00"), None, 21, "partial"),
    ]


def test_history_collapses_runs(spark):
    snaps = spark.createDataFrame(
        [("L1", d("2024-01-31"), "Active"), ("L1", d("2024-02-29"), "Active"), ("L1", d("2024-03-31"), "Default"),
         ("L1", d("2024-04-30"), "Active")], "loan_id string, snapshot_date date, state string")
    got = ledger.loan_status_history(snaps).orderBy("valid_from").collect()
    assert [(r.state, r.valid_from, r.valid_to, r.is_current) for r in got] == [
        ("Active", d("2024-01-31"), d("2024-03-31"), False),
        ("Default", d("2024-03-31"), d("2024-04-30"), False),
        ("Active", d("2024-04-30"), None, True),
    ]


def test_sample_sizes_are_exact_and_partitioning_free(spark):
    rows = [(f"L{i}", "due" if i < 10 else "off_cycle", Decimal("1.00"), "PHP", "X") for i in range(59)]
    pools = spark.createDataFrame(rows, "loan_id string, pool string, monthly_emi decimal(18,2), currency string, "
                                        "customer_location string")
    fractions = {"due": 0.85, "off_cycle": 0.02}
    a = ledger.sample_pools(pools, fractions, seed=7, bucket_bits=3)
    b = ledger.sample_pools(pools.repartition(5), fractions, seed=7, bucket_bits=3)
    counts = {r.pool: r["count"] for r in a.groupBy("pool").count().collect()}
    assert counts == {"due": 8}
    assert sorted(r.loan_id for r in a.collect()) == sorted(r.loan_id for r in b.collect())
    big = spark.createDataFrame([(f"L{i}", "due", Decimal("1.00"), "PHP", "X") for i in range(1000)],
                                pools.schema)
    picked = ledger.sample_pools(big, {"due": 0.333}, seed=1, bucket_bits=4)
    assert picked.count() == 333 and picked.select("loan_id").distinct().count() == 333


def test_payment_checks_and_latest_delivery(spark):
    # Made-up gateway lines for the test, including broken values.
    raw = spark.createDataFrame([
        ("TXN-1", "l1", "1,000.50", "php", "X", " GCash ", "pending", "2024-01-02 10:00:00", "raw_payments_2024-01-03.csv"),
        (" txn-1", "L1 ", "1000.50", "PHP", "X", "GCash", "SETTLED ", "2024-01-02T10:00:00Z", "raw_payments_2024-01-09.csv"),
        ("TXN-2", "l2", "NaN", "PHP", "X", "GCash", "SETTLED", "", "raw_payments_2024-01-03.csv"),
        ("", None, "5.123", "PESO", "X", "GCash", "LOST", "2024-02-30 10:00:00", "raw_payments_2024-01-03.csv"),
    ], "transaction_id string, loan_reference_id string, amount string, currency string, customer_location string, "
       "payment_channel string, status string, transaction_timestamp string, source_file string")
    rejects = {r.transaction_id: r.failed_columns for r in payments.payment_rejects(raw).collect()}
    assert rejects["TXN-2"] == ["amount", "transaction_timestamp"]
    assert rejects[""] == ["transaction_id", "loan_reference_id", "amount", "currency", "status",
                           "transaction_timestamp"]
    silver = payments.payments_silver(raw).collect()
    assert len(silver) == 1
    row = silver[0]
    assert (row.transaction_id, row.loan_reference_id, row.amount, row.status, row.payment_channel) == (
        "TXN-1", "l1", Decimal("1000.50"), "SETTLED", "GCash")
    assert row.source_file == "raw_payments_2024-01-09.csv" and row.payment_date == d("2024-01-02")


def test_attach_keeps_orphans(spark):
    pays = spark.createDataFrame([("T1", "l1", Decimal("5.00"), "PHP", "SETTLED", d("2024-01-01")),
                                  ("T2", "zz", Decimal("7.00"), "PHP", "SETTLED", d("2024-01-01")),
                                  ("T3", "l1", Decimal("5.00"), "USD", "SETTLED", d("2024-01-01"))],
                                 PAYMENTS).withColumn("payment_channel", F.lit("GCash"))
    loans = spark.createDataFrame([("l1", d("2023-12-01"), "PHP", "PH", Decimal("5.00"), 3)], LOANS) \
        .withColumn("product_type", F.lit("Personal_Cash_Loan"))
    got = {r.transaction_id: r for r in payments.attach_loan_attributes(pays, loans).collect()}
    assert (got["T2"].is_orphan, got["T2"].currency_matches, got["T2"].loan_currency) == (True, None, None)
    assert (got["T1"].is_orphan, got["T1"].currency_matches) == (False, True)
    assert got["T3"].currency_matches is False
    classes = {r.transaction_id: (r.amount_class, r.ratio) for r in
               payments.payment_amount_classes(payments.attach_loan_attributes(pays, loans)).collect()}
    assert classes == {"T1": ("exact", Decimal("1.0000")), "T2": ("orphan", None), "T3": ("currency_mismatch", None)}


def test_usd_restatement_uses_latest_earlier_rate(spark):
    silver = spark.createDataFrame([
        ("USD", dt.datetime(2024, 1, 1, 0, 5), "PHP", 56.0), ("USD", dt.datetime(2024, 1, 5, 0, 5), "PHP", 55.5)],
        "source_currency string, exchange_rate_timestamp timestamp, target_currency string, exchange_rate double")
    pays = spark.createDataFrame([
        ("T1", "l1", Decimal("5600.00"), "PHP", "SETTLED", d("2024-01-01")),
        ("T2", "l1", Decimal("5550.00"), "PHP", "SETTLED", d("2024-01-07")),
        ("T3", "l1", Decimal("10.00"), "PHP", "SETTLED", d("2023-12-31")),
    ], PAYMENTS).withColumn("payment_channel", F.lit("GCash"))
    got = {r.transaction_id: (r.rate_date, r.amount_usd) for r in
           payments.payments_currency_adjusted(pays, silver).collect()}
    assert got == {"T1": (d("2024-01-01"), Decimal("100.00")), "T2": (d("2024-01-05"), Decimal("100.00")),
                   "T3": (None, None)}


def test_conversion_is_exact_around_half_a_cent(spark):
    draw, rows = random.Random(3), []
    for _ in range(4000):
        rate = round(10 ** draw.uniform(-3, 5), draw.choice([0, 2, 6]))
        half = Decimal(draw.randrange(-10**6, 10**6)) / 100 + Decimal("0.005")
        close = (half * Decimal(str(rate))).quantize(Decimal("0.01"))
        rows.append((draw.choice([close, Decimal(draw.randrange(-10**12, 10**12)) / 100]), rate))
    rows += [(Decimal("0.01"), 2.0), (Decimal("-0.01"), 2.0), (Decimal("9999999999999999.99"), 1.0), (Decimal("5.00"), 0.0),
             (Decimal("5.00"), float("nan")), (Decimal("5.00"), float("inf")), (None, 2.0), (Decimal("5.00"), None)]

    def exact(amount, rate):
        if amount is None or not rate or not math.isfinite(rate):
            return None
        with localcontext(prec=80, rounding=ROUND_HALF_UP):
            quotient = (amount / Decimal(str(rate))).quantize(Decimal("1e-10"))
            return quotient.quantize(Decimal("0.01"))

    df = spark.createDataFrame(rows, "amount decimal(18,2), rate double")
    got = df.select("amount", "rate", convert_to_usd(F.col("amount"), F.col("rate")).alias("usd")).collect()
    assert [r for r in got if r.usd != exact(r.amount, r.rate)] == []


def test_recovered_failures_within_seven_days(spark):
    pays = spark.createDataFrame([
        ("T1", "l1", Decimal("5.00"), "PHP", "FAILED", d("2024-01-01")),
        ("T2", "l1", Decimal("5.00"), "PHP", "SETTLED", d("2024-01-08")),
        ("T3", "l2", Decimal("5.00"), "PHP", "FAILED", d("2024-01-01")),
        ("T4", "l2", Decimal("5.00"), "PHP", "SETTLED", d("2024-01-09")),
        ("T5", "l2", Decimal("5.00"), "PHP", "SETTLED", d("2024-01-01")),
    ], PAYMENTS).withColumn("payment_channel", F.lit("GCash"))
    r = payments.channel_failure_rates(pays).first()
    assert (r.attempts, r.failed, r.recovered, r.recovery_rate) == (5, 2, 1, 0.5)


def test_recoveries_are_found_without_sending_payments_to_every_task(spark, workdir):
    spark.createDataFrame([
        ("T1", "l1", Decimal("5.00"), "PHP", "FAILED", d("2024-01-01")),
        ("T2", "l1", Decimal("5.00"), "PHP", "SETTLED", d("2024-01-03")),
        ("T3", "l1", Decimal("5.00"), "PHP", "FAILED", None),
        ("T4", "l1", Decimal("5.00"), "PHP", "SETTLED", None),
    ], PAYMENTS).withColumn("payment_channel", F.lit("GCash")).write.parquet(f"{workdir}/payments")
    rates = payments.channel_failure_rates(spark.read.parquet(f"{workdir}/payments"))
    assert {r.year_month: (r.attempts, r.failed, r.recovered) for r in rates.collect()} == {
        "2024-01": (2, 1, 1), None: (2, 1, 0)}
    assert "Broadcast" not in rates._jdf.queryExecution().executedPlan().toString()


def test_identity_clusters_follow_chains(spark):
    # Made-up borrower details for the test.
    loans = spark.createDataFrame([
        ("a", "111", "x@mail.test", "555-0001", "Ana", "Cruz"),
        ("b", None, "x@mail.test", "555-0002", "Ana", "Cruz"),
        ("c", None, "y@mail.test", "(555) 0002", "Bo", "Lim"),
        ("d", "999", None, "12", "Di", "Tan"),
        ("e", "", None, None, "Ed", "Go"),
        ("f", "", None, None, "Fa", "Lu"),
    ], "loan_id string, psn string, email string, phone string, first_name string, last_name string") \
        .withColumn("dob", F.lit(None).cast("date"))
    got = {r.loan_id: (r.cluster_id, r.cluster_size, r.borrower_keys)
           for r in identity.borrower_identity_clusters(loans).collect()}
    assert got["a"] == got["b"] == got["c"] == ("a", 3, 2)
    assert got["d"] == ("d", 1, 1)
    assert got["e"] == ("e", 1, 1) and got["f"] == ("f", 1, 1)  # a blank id is missing


def test_fx_translation_of_the_open_book(spark):
    from ledgerlake.operators.marts import portfolio_fx_translation

    snaps = spark.createDataFrame([
        ("L1", d("2024-01-31"), "PHP", Decimal("5600.00"), "Active"),
        ("L2", d("2024-01-31"), "PHP", Decimal("0.00"), "Paid Off"),
        ("L1", d("2024-02-29"), "PHP", Decimal("5600.00"), "Active"),
    ], "loan_id string, snapshot_date date, currency string, balance decimal(18,2), state string")
    silver = spark.createDataFrame([
        ("USD", dt.datetime(2024, 1, 2, 0, 5), "PHP", 56.0), ("USD", dt.datetime(2024, 2, 20, 0, 5), "PHP", 50.0)],
        "source_currency string, exchange_rate_timestamp timestamp, target_currency string, exchange_rate double")
    got = portfolio_fx_translation(snaps, silver).orderBy("month_end").collect()
    assert [(r.loan_count, r.outstanding_usd, r.translation_usd) for r in got] == [
        (1, Decimal("100.00"), None), (1, Decimal("112.00"), Decimal("12.00"))]


def test_clusters_with_a_hot_identifier(spark):
    # Made-up borrower details for the test: one phone shared by a third of the loans, plus chains.
    rows = []
    for i in range(300):
        phone = "+63 900 000 0000" if i % 3 == 0 else f"+63 900 {i:03d} {i:04d}"
        email = f"user{i // 2}@mail.test" if i % 3 == 1 else None
        rows.append((f"L{i:04d}", None, email, phone, f"N{i}", "X"))
    loans = spark.createDataFrame(rows, "loan_id string, psn string, email string, phone string, "
                                        "first_name string, last_name string").withColumn("dob", F.lit(None).cast("date"))
    a = {r.loan_id: (r.cluster_id, r.cluster_size) for r in identity.borrower_identity_clusters(loans).collect()}
    b = {r.loan_id: (r.cluster_id, r.cluster_size)
         for r in identity.borrower_identity_clusters(loans.repartition(7)).collect()}
    assert a == b
    assert a["L0000"] == ("L0000", 100) and a["L0003"] == ("L0000", 100)
    # Loans i and i+1 share an email when both are 1 mod 3 and i // 2 matches; otherwise they stand alone.
    singles = [k for k, v in a.items() if v[1] == 1]
    assert all(int(k[1:]) % 3 != 0 for k in singles)
    assert sum(1 for v in a.values() if v[0] == "L0000") == 100


@pytest.mark.parametrize("loans_in_chain", [500, 5000])
def test_a_chain_of_loans_is_one_cluster(spark, loans_in_chain):
    # Made-up loans: neighbours share an e-mail or a national id in turn; blank ids link nothing.
    links = [(f"loan{k:04d}", f"{(k + 1) // 2}-id" if k % 2 else " ", f"m{k // 2}@example.com") for k in range(loans_in_chain)]
    rows = [(a, b if k % 2 else f"{k // 2}-id", c, None) for k, (a, b, c) in enumerate(links)] + [
        ("zz1", " ", None, None), ("zz2", " ", None, None)]
    loans = spark.createDataFrame(rows, "loan_id string, psn string, email string, phone string")
    labels = {r.loan_id: r.label for r in identity.connected_loans(loans, identity.identity_links(loans)).collect()}
    assert set(labels.values()) == {"loan0000", "zz1", "zz2"} and len(labels) == loans_in_chain + 2


def test_lines_that_never_reached_silver_are_missing(spark):
    # Made-up drop lines: one payment in silver from a later file, one that silver lacks.
    columns = "transaction_id string, loan_reference_id string, amount string, currency string, status string, source_file string"
    raw = spark.createDataFrame([("T1", "a", "1.50", "php", "SETTLED", "f1"), ("T1", "a", "1.50", "PHP", "settled ", "f1"),
                                 ("T2", "a", "2.00", "PHP", "SETTLED", "f1"), ("T3", "a", "x", "PHP", None, "f1")],
                                columns).selectExpr("*", "'2024-01-01 10:00:00' AS transaction_timestamp")
    silver = spark.createDataFrame([("T1", "a", "f2")], "transaction_id string, loan_reference_id string, source_file string")
    got = {r.status: tuple(map(float, r[3:])) for r in payments.reconcile_drops(raw, silver).collect()}
    assert got == {"SETTLED": (3, 5.0, 2, 3.0, 1, 2.0), None: (1, 0, 0, 0, 1, 0)}


def test_a_line_end_behind_a_value_is_no_valid_value(spark):
    # Made-up drop lines, one of them with line ends where only a number and a code may be.
    row = {"transaction_id": "T1", "loan_reference_id": "a", "customer_location": "x", "payment_channel": "Maya",
           "status": "SETTLED", "transaction_timestamp": "2024-01-01 10:00:00", "source_file": "f1"}
    raw = spark.createDataFrame([{**row, "amount": "12.50\n", "currency": "PHP\n"}, {**row, "amount": "12.50", "currency": "PHP"}])
    assert [r.failed_columns for r in payments.payment_rejects(raw).collect()] == [["amount", "currency"]]
    assert payments.payments_silver(raw).count() == 1


def test_contact_versions_are_numbered_even_within_one_extract(spark):
    # Made-up lines: the second extract holds two contacts, the third repeats the later one.
    def line(file: str, email: str) -> dict:
        return {"loan_id": "A ", "origination_date": "2024-01-01", "currency": "PHP", "status": "Active", "extract_file": file,
                "borrower_details": {"contact": {"email": email, "phone": "1"}},
                "loan_terms": {"principal_amount": 100.0, "apr_pct": 6.0, "term_months": 3}}

    schema = T.StructType([*LOAN_RECORD_SCHEMA.fields, T.StructField("extract_file", T.StringType())])
    raw = spark.createDataFrame([line("f1", "a@x.io"), line("f2", "c@x.io"), line("f2", "b@x.io"), line("f3", "c@x.io")], schema)
    lookup = spark.createDataFrame([("PHP",)], "currency string")
    found = loans.borrower_contact_history(raw, lookup).orderBy("version").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, "a@x.io", "1", "f1", "f2", False), ("a", 2, "b@x.io", "1", "f2", "f2", False),
        ("a", 3, "c@x.io", "1", "f2", None, True)]


def test_identifiers_of_a_single_loan_link_nothing(spark):
    # Made-up identifiers for the test.
    edges = spark.createDataFrame([("l3", "psn:1"), ("l2", "psn:1"), ("l3", "email:a"), ("l7", "email:a"), ("l4", "psn:9"),
                                   ("l4", "phone:7"), ("l5", "phone:8"), (None, "psn:9")], "loan_id string, node string")
    assert {(r.loan_id, r.label) for r in identity.linked_groups(edges).collect()} == {("l2", "l2"), ("l3", "l2"), ("l7", "l2")}


def test_only_failing_lines_have_their_columns_named(spark, capsys):
    good = ("TXN-1", "loan", "10.00", "PHP", "Philippines", "Stripe", "SETTLED", "2024-01-01 10:00:00", "f.csv")
    raw = spark.createDataFrame([good, ("TXN-2", None, "ten", *good[3:])], PAYMENT_DROP_SCHEMA)
    rejects = payments.payment_rejects(raw)
    capsys.readouterr()
    rejects.explain()
    conditions = [line for line in capsys.readouterr().out.splitlines() if "Filter " in line]
    assert conditions and not any("array(" in line for line in conditions)
    assert [(r.transaction_id, r.failed_columns) for r in rejects.collect()] == [("TXN-2", ["loan_reference_id", "amount"])]
