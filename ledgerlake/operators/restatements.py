"""Month-end balances as they were first reported, against what all files delivered since say.

Two times matter: the month-end that a balance is for, and the day by which a
file had been delivered. Every delivery of a payment or a loan is valid for the
month-ends closed between its arrival and that of a better one, so one pass
over the deliveries gives the state of the books at every close, and today's,
without rebuilding them once per month. Both books are kept as the months in which they
change; single month-ends are only made where they are asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.dates import file_name_date
from ledgerlake.functions.money import MONEY, money_sum
from ledgerlake.operators.ledger import DEFAULT_AS_OF, DEFAULT_DAYS, state_columns

SIDES = ("reported", "restated")


def _month(day: Column) -> Column:
    """Months since year 0, so that consecutive months have consecutive numbers."""
    return F.year(day) * 12 + F.month(day) - 1


def _first_close(day: Column, end: Column, delay: int) -> Column:
    """Number of the first month whose end, ``delay`` days later, is not before ``day``; the month after ``end`` if there is none.

    The last month is closed at ``end``, which need not be a month's last day.
    """
    known = F.date_sub(day, delay)
    return F.when(known <= end, _month(known)).otherwise(_month(end) + 1)


def _winning_spans(deliveries: DataFrame, key: list[str], file: str, end: Column, close_days: int) -> DataFrame:
    """The delivery that counts for each key at every close: its columns, ``since`` and ``until`` (exclusive, null if it still counts).

    Greater files win, then greater rows. Among the deliveries known by the same
    close only the best is kept; a key then has at most one row per month. All
    deliveries of a key meet in one shuffle, which serves every step here.
    """
    rest = [c for c in deliveries.columns if c not in (*key, file)]
    arrived = deliveries.withColumn("since", _first_close(file_name_date(F.col(file)), end, close_days)).repartition(*key)
    best = arrived.groupBy(*key, "since").agg(F.max(F.struct(file, *rest)).alias("row"))
    by_key = Window.partitionBy(*key).orderBy("since")
    earlier = F.max("row").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    better = best.withColumn("_earlier", earlier).where(F.col("_earlier").isNull() | (F.col("row") > F.col("_earlier")))
    return better.select(*key, *(F.col("row")[c].alias(c) for c in rest), "since", F.lead("since").over(by_key).alias("until"))


def _changes(spans: DataFrame, day: str, value: Column, ended: Column, current: Column) -> DataFrame:
    """Per loan and currency, the months in which a value enters the reported or the restated books, or leaves the reported ones.

    A value counts from the month of its ``day``, in the reported books not before it was
    delivered. ``current`` says which spans the restated books hold.
    """
    first = _month(F.col(day))
    since = F.greatest("since", first)
    change = F.explode(F.array(
        F.struct(since.alias("month"), value.alias("reported"), F.when(current & (since == first), value).alias("restated")),
        F.struct(F.col("until").alias("month"), ended.alias("reported"), F.when(F.lit(False), value).alias("restated")),
        F.struct(F.when(current & (since > first), first).alias("month"), F.when(F.lit(False), value).alias("reported"),
                 value.alias("restated"))))
    return spans.where(F.col("until").isNull() | (since < F.col("until"))).select("loan_id", "currency", change.alias("change")) \
        .select("loan_id", "currency", "change.*").where("month IS NOT NULL")


def _books(loan_lines: DataFrame, payment_lines: DataFrame, loans: DataFrame | None, payments: DataFrame | None,
           end: Column, close_days: int) -> DataFrame:
    """Terms and paid amount of each loan, reported and restated, over runs of months (``month`` to ``last``) without a change.

    Terms without an origination date stand for a loan that these books do not hold.
    Payments are summed per loan and month before they meet the loan, so a loan with very many is as small as any other.
    """
    def settled(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("status") == "SETTLED") & (F.col("payment_date") <= end)).withColumnRenamed("loan_reference_id", "loan_id")

    still = F.col("until").isNull()
    amount = F.col("amount")
    paid = _changes(settled(_winning_spans(payment_lines, ["transaction_id", "loan_reference_id"], "source_file", end, close_days)),
                    "payment_date", amount, (-amount).cast(MONEY), still if payments is None else F.lit(False))
    if payments is not None:
        paid = paid.unionByName(settled(payments).select("loan_id", "currency", _month(F.col("payment_date")).alias("month"),
                                                         amount.alias("restated")), allowMissingColumns=True)
    paid = paid.groupBy("loan_id", "currency", "month").agg(
        money_sum("reported").alias("reported_paid"), money_sum("restated").alias("restated_paid"))

    names = ["origination_date", "monthly_emi", "term_months"]
    value = F.struct(*names)
    nothing = F.struct(*(F.when(F.lit(False), F.col(c)).alias(c) for c in names))
    terms = _changes(_winning_spans(loan_lines, ["loan_id"], "extract_file", end, close_days).where(F.col("origination_date") <= end),
                     "origination_date", value, nothing, still if loans is None else F.lit(False))
    if loans is not None:
        terms = terms.unionByName(loans.where(F.col("origination_date") <= end).select(
            "loan_id", "currency", _month(F.col("origination_date")).alias("month"), value.alias("restated")), allowMissingColumns=True)
    terms = terms.withColumnsRenamed({"reported": "reported_terms", "restated": "restated_terms"})

    # Terms that end come before those that begin in the same month.
    by_month = Window.partitionBy("loan_id", "currency").orderBy("month", "reported_terms.origination_date")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    return paid.unionByName(terms, allowMissingColumns=True).repartition("loan_id").select(
        "loan_id", "currency", "month", F.least(F.lead("month").over(by_month) - 1, _month(end)).alias("last"),
        *(F.last(f"{side}_terms", ignorenulls=True).over(so_far).alias(f"{side}_terms") for side in SIDES),
        *(F.coalesce(F.sum(f"{side}_paid").over(so_far), F.lit(0)).alias(f"{side}_paid") for side in SIDES),
    ).where("month <= last")


def _month_ends(books: DataFrame, sides: tuple[str, ...], end: Column, default_days: int) -> DataFrame:
    """Balance and state at each month-end of ``books``, one row per side that holds the loan."""
    rows = books.select("loan_id", "currency", F.explode(F.sequence("month", "last")).alias("month"), F.array(*(
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_terms").alias("terms"), F.col(f"{side}_paid").alias("paid")) for side in sides)).alias("sides"))
    rows = rows.select("loan_id", "currency", "month", F.inline("sides")).where("terms.origination_date IS NOT NULL")
    closed = F.least(F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))), end)
    return rows.select("loan_id", "currency", closed.alias("month_end"), "side", "terms.*", "paid").select(
        "month_end", "loan_id", "currency", "side", *state_columns(F.col("paid"), F.col("month_end"), default_days)).select(
        "month_end", "loan_id", "currency", "side", "balance", "state")


def reported_balances(loan_lines: DataFrame, payment_lines: DataFrame, end: str | dt.date = DEFAULT_AS_OF,
                      close_days: int = 1, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Balance and state of each loan at each month-end, from the files delivered up to ``close_days`` after it.

    Takes valid typed lines, not yet deduplicated. Files without a date in their
    name came after every close.
    """
    last = F.lit(str(end)).cast("date")
    return _month_ends(_books(loan_lines, payment_lines, None, None, last, close_days), ("reported",), last, default_days).drop("side")


def balance_restatements(loan_lines: DataFrame, payment_lines: DataFrame, loans: DataFrame | None = None,
                         payments: DataFrame | None = None, end: str | dt.date = DEFAULT_AS_OF, close_days: int = 1) -> DataFrame:
    """Month-end balances and states that late or corrected files changed, per month-end and loan.

    The restated side holds the winners among all lines, or the deduplicated
    tables ``loans`` and ``payments`` where they are given. A side
    that lacks the loan at that month-end has nulls and counts as 0 in the change.
    """
    last = F.lit(str(end)).cast("date")
    # Equal terms and payments give equal balances, so only the other months are looked at one by one.
    differ = ~(F.col("reported_terms").eqNullSafe(F.col("restated_terms")) & (F.col("reported_paid") == F.col("restated_paid")))
    rows = _month_ends(_books(loan_lines, payment_lines, loans, payments, last, close_days).where(differ), SIDES, last, DEFAULT_DAYS)
    both = rows.groupBy("loan_id", "month_end").agg(*(
        F.max(F.when(F.col("side") == side, F.struct("currency", "balance", "state"))).alias(side) for side in SIDES)).select(
        "month_end", "loan_id", *(F.col(side)[c].alias(f"{side}_{c}") for side in SIDES for c in ("currency", "balance", "state")))
    same = F.col("reported_balance").eqNullSafe(F.col("restated_balance")) & F.col("reported_state").eqNullSafe(F.col("restated_state"))
    none = F.lit(0).cast(MONEY)
    return both.where(~same).select(
        "month_end", "loan_id", F.coalesce("restated_currency", "reported_currency").alias("currency"),
        "reported_balance", "restated_balance",
        (F.coalesce("restated_balance", none) - F.coalesce("reported_balance", none)).cast(MONEY).alias("balance_change"),
        "reported_state", "restated_state")
