"""Distributed jobs against straightforward single-machine versions on the sample and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import identity, ledger
from ledgerlake.plans import batch_jobs
from tests.frames import spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return str(data_root / request.param)


def _add_months(d: dt.date, n: int) -> dt.date:
    import calendar

    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def test_allocation_matches_sequential_filling(spark, tables):
    loans = batch_jobs.loans_silver(spark, tables)
    pays = batch_jobs.payments_silver(spark, tables)
    as_of = dt.date(2025, 12, 31)
    got = {(r.loan_id, r.instalment_no): r for r in ledger.instalment_allocation(loans, pays).collect()}
    terms = {r.loan_id: r for r in loans.select("loan_id", "currency", "monthly_emi", "term_months",
                                                "origination_date").collect()}
    by_loan = defaultdict(list)
    for p in pays.where("status = 'SETTLED'").collect():
        t = terms.get(p.loan_reference_id)
        if t is not None and p.currency == t.currency and p.payment_date <= as_of:
            by_loan[p.loan_reference_id].append(p)
    checked = 0
    for loan_id, t in terms.items():
        if not t.term_months or t.term_months < 1:
            continue
        emi = t.monthly_emi
        paid = [Decimal("0.00")] * t.term_months
        done = [None] * t.term_months
        for p in sorted(by_loan[loan_id], key=lambda p: (p.payment_date, p.transaction_id)):
            left = p.amount
            for i in range(t.term_months):
                if left <= 0:
                    break
                room = emi - paid[i]
                if room <= 0:
                    continue
                take = min(room, left)
                paid[i] += take
                left -= take
                if paid[i] >= emi and done[i] is None:
                    done[i] = p.payment_date
        for i in range(t.term_months):
            r = got[(loan_id, i + 1)]
            due = _add_months(t.origination_date, i + 1)
            assert r.due_date == due
            assert r.paid_amount == paid[i], (loan_id, i + 1)
            assert r.fully_paid_date == done[i], (loan_id, i + 1)
            assert r.days_late == max(0, ((done[i] or as_of) - due).days)
            checked += 1
    assert checked == len(got)


def test_month_end_snapshots_equal_state_on_those_days(spark, tables):
    loans = batch_jobs.loans_silver(spark, tables)
    pays = batch_jobs.payments_silver(spark, tables)
    snaps = ledger.month_end_snapshots(loans, pays, "2025-12-31")
    cols = ["loan_id", "currency", "total_due", "paid", "balance", "paid_instalments", "next_due_date",
            "days_past_due", "state"]
    for day in ["2023-06-30", "2024-02-29", "2025-12-31"]:
        direct = ledger.loan_state(loans, pays, day)
        from_snaps = snaps.where(F.col("snapshot_date") == F.lit(day).cast("date"))
        assert spark_rows(from_snaps, cols) == spark_rows(direct, cols), day


def test_history_rows_are_contiguous(spark, tables):
    hist = batch_jobs.loan_status_history(spark, tables).collect()
    by_loan = defaultdict(list)
    for r in hist:
        by_loan[r.loan_id].append(r)
    for rows in by_loan.values():
        rows.sort(key=lambda r: r.valid_from)
        for a, b in zip(rows, rows[1:]):
            assert a.valid_to == b.valid_from and a.state != b.state and not a.is_current
        assert rows[-1].valid_to is None and rows[-1].is_current


def test_clusters_match_union_find(spark, tables):
    loans = batch_jobs.loans_silver(spark, tables)
    got = {r.loan_id: (r.cluster_id, r.cluster_size) for r in identity.borrower_identity_clusters(loans).collect()}
    rows = loans.select("loan_id", "psn", "email", "phone").collect()
    parent = {r.loan_id: r.loan_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        digits = "".join(ch for ch in (r.phone or "") if ch.isdigit())
        keys = []
        if r.psn is not None and r.psn.strip(" "):
            keys.append(("psn", r.psn.strip(" ")))
        if r.email is not None:
            keys.append(("email", r.email))
        if len(digits) >= 7:
            keys.append(("phone", digits))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.loan_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.loan_id
    members = defaultdict(list)
    for loan_id in parent:
        members[find(loan_id)].append(loan_id)
    want = {}
    for group in members.values():
        for loan_id in group:
            want[loan_id] = (min(group), len(group))
    assert got == want
