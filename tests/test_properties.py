"""Property checks on generated payment lines: the winner rule and independence from partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from ledgerlake.operators import payments
from ledgerlake.schemas import PAYMENT_DROP_SCHEMA

# Made-up gateway lines for the test: few ids and files so that keys and deliveries collide.
LINES = st.lists(
    st.tuples(
        st.sampled_from(["TXN-A", " txn-a", "TXN-B", "TXN-C"]),
        st.sampled_from(["l1", "L1 ", "l2"]),
        st.sampled_from(["10.00", "1,000.5", "7", "bad", ""]),
        st.sampled_from(["PHP", "php", "USD"]),
        st.sampled_from(["Philippines", None]),
        st.sampled_from(["GCash", " Maya "]),
        st.sampled_from(["SETTLED", "pending", "FAILED ", "LOST"]),
        st.sampled_from(["2024-01-02 10:00:00", "2024-01-03T08:00:00Z", "2024-02-30 10:00:00"]),
        st.sampled_from(["raw_payments_2024-01-03.csv", "raw_payments_2024-01-05.csv", "raw_payments_2024-01-09.csv"]),
    ),
    min_size=1, max_size=12,
)


def _expected(rows):
    """Latest valid delivery per normalised key, by file name then the typed row, computed in plain Python."""
    best = {}
    for txn, loan, amount, ccy, loc, channel, status, ts, source in rows:
        text = amount.strip().replace(",", "")
        parts = text.lstrip("-").split(".")
        ok_amount = parts[0].isdigit() and (len(parts) == 1 or (len(parts) == 2 and 1 <= len(parts[1]) <= 2
                                                                  and parts[1].isdigit()))
        status_n = status.strip().upper()
        try:
            stamp = dt.datetime.strptime(ts.strip().replace("T", " ").rstrip("Z"), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            stamp = None
        if not (ok_amount and status_n in ("SETTLED", "FAILED", "PENDING") and stamp is not None):
            continue
        key = (txn.strip().upper(), loan.strip().lower())
        typed = (source, Decimal(text).quantize(Decimal("0.01")), ccy.strip().upper(),
                 "" if loc is None else loc.strip(), channel.strip(), status_n, stamp)
        if key not in best or typed > best[key]:
            best[key] = typed
    return {k: (v[0], v[1], v[5]) for k, v in best.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=LINES)
def test_latest_delivery_wins_whatever_the_partitioning(spark, rows):
    raw = spark.createDataFrame(rows, PAYMENT_DROP_SCHEMA)
    want = _expected(rows)
    for frame in (raw.repartition(1), raw.repartition(5)):
        got = {(r.transaction_id, r.loan_reference_id): (r.source_file, r.amount, r.status)
               for r in payments.payments_silver(frame).collect()}
        assert got == want
