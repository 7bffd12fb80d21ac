"""Loan ledger operators: payment pools, loan state, instalment schedules, delinquency and history.

Loan state is derived from the immutable payment ledger: what a loan has paid
in its own currency up to a day decides how many instalments are covered, when
the oldest unpaid one fell due and so whether the loan is Active, Paid Off or in
Default. Payments are always aggregated per loan (and per day or month where a
running total is needed) before they meet the loans, so a revolving credit line
that receives a large share of all payments is reduced on the map side and never
lands whole in one task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.money import MONEY, convert_to_usd, money_sum
from ledgerlake.operators.fx import usd_daily_rates
from ledgerlake.sources.tables import bounded_broadcast

DEFAULT_AS_OF = "2025-12-31"
DEFAULT_DAYS = 90
# Hash buckets per pool used to cut an exact sample without ranking a whole pool.
SAMPLE_BUCKET_BITS = 16


def _date(value: str | dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


# ---------------------------------------------------------------- payment pools

def is_due_on(day: Column, origination_date: Column) -> Column:
    """Whether a loan is due for payment on ``day``: near its due day of the month, and more than 25 days old.

    Near is within 3 days, or 27 or more apart, which wraps round a month whatever its length.
    """
    diff = F.abs(F.dayofmonth(day) - F.dayofmonth(origination_date))
    return ((diff <= 3) | (diff >= 27)) & (F.datediff(day, origination_date) > 25)


def due_loans(loans: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Classify loans originated on or before ``as_of`` as 'due' or 'off_cycle'."""
    d = _date(as_of)
    due_day = F.dayofmonth("origination_date")
    age = F.datediff(d, F.col("origination_date"))
    diff = F.abs(F.dayofmonth(d) - due_day)
    pool = F.when(is_due_on(d, F.col("origination_date")), F.lit("due")).otherwise(F.lit("off_cycle"))
    return loans.where(F.col("origination_date") <= d).select(
        "loan_id", "origination_date", due_day.cast("int").alias("due_day"), age.cast("int").alias("age_days"),
        diff.cast("int").alias("day_diff"), pool.alias("pool"), "monthly_emi", "currency",
        F.coalesce(F.col("customer_location"), F.lit("Philippines")).alias("customer_location"),
    )


def sample_pools(pools: DataFrame, fractions: dict[str, float], seed: int,
                 bucket_bits: int = SAMPLE_BUCKET_BITS) -> DataFrame:
    """Exactly floor(n x fraction) loans per pool, chosen by a seeded hash, then concatenated.

    Loans are ordered by xxhash64(seed, loan_id). Counts per (pool, hash bucket)
    locate the cut-off: whole buckets below it are taken as they are, and only
    the one boundary bucket per pool is ranked. The result does not depend on
    partitioning, and every loan can be chosen.
    """
    h = F.xxhash64(F.lit(seed), F.col("loan_id"))
    keyed = pools.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 64 - bucket_bits))
    frac = F.lit(None).cast("decimal(20,10)")
    for pool, f in fractions.items():
        frac = F.when(F.col("pool") == pool, F.lit(Decimal(str(f))).cast("decimal(20,10)")).otherwise(frac)
    counts = keyed.groupBy("pool", "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_pool = Window.partitionBy("pool")
    upto = Window.partitionBy("pool").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cut = counts.select(
        "pool", "_b", "_n",
        F.floor(F.sum("_n").over(by_pool) * frac).alias("_k"),
        F.sum("_n").over(upto).alias("_cum"),
    ).select("pool", "_b", (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need"), "_n")
    cut = cut.where(F.col("_need") > 0)
    cut = bounded_broadcast(cut, 2 << bucket_bits)
    chosen = keyed.join(cut, ["pool", "_b"])
    whole = chosen.where(F.col("_need") >= F.col("_n"))
    edge = chosen.where(F.col("_need") < F.col("_n"))
    rank = F.row_number().over(Window.partitionBy("pool", "_b").orderBy("_h", "loan_id"))
    edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).drop("_r")
    cols = ["loan_id", "pool", "monthly_emi", "currency", "customer_location"]
    return whole.select(*cols).unionByName(edge.select(*cols))


def missed_payments(pools: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Due loans with no settled payment (any currency) in the seven days ending on ``as_of``."""
    d = _date(as_of)
    settled = (
        payments.where((F.col("status") == "SETTLED") & (F.col("payment_date") <= d))
        .groupBy(F.col("loan_reference_id").alias("loan_id"))
        .agg(F.max("payment_date").alias("last_settled_date"),
             F.count_if(F.col("payment_date") >= F.date_sub(d, 6)).alias("_recent"))
    )
    due = pools.where(F.col("pool") == "due")
    return (
        due.join(settled, "loan_id", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("loan_id", "due_day", "monthly_emi", "currency", "last_settled_date",
                F.datediff(d, F.col("last_settled_date")).cast("int").alias("days_since_settled"))
    )


# ---------------------------------------------------------------- state

def settled_in_currency(payments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Settled payments per loan and currency on or before ``as_of``: total, count and last date."""
    d = _date(as_of)
    return (
        payments.where((F.col("status") == "SETTLED") & (F.col("payment_date") <= d))
        .groupBy(F.col("loan_reference_id").alias("loan_id"), "currency")
        .agg(money_sum("amount").alias("paid"), F.count(F.lit(1)).alias("settled_count"),
             F.max("payment_date").alias("last_payment_date"))
    )


def state_columns(paid: Column, as_of: Column, default_days: int) -> list[Column]:
    """Balance and state of a loan row holding origination_date, monthly_emi and term_months."""
    emi = F.col("monthly_emi")
    total_due = (emi * F.col("term_months")).cast(MONEY)
    paid = F.coalesce(paid, F.lit(0).cast(MONEY)).cast(MONEY)
    instalments = F.floor(F.try_divide(paid, F.when(emi != 0, emi))).cast("int")
    paid_off = paid >= total_due
    next_due = F.when(~F.coalesce(paid_off, F.lit(False)), F.add_months("origination_date", instalments + 1))
    dpd = F.coalesce(F.greatest(F.lit(0), F.datediff(as_of, next_due)), F.lit(0)).cast("int")
    state = (
        F.when(F.coalesce(paid_off, F.lit(False)), F.lit("Paid Off"))
        .when(dpd >= default_days, F.lit("Default"))
        .otherwise(F.lit("Active"))
    )
    return [
        total_due.alias("total_due"),
        paid.alias("paid"),
        F.greatest(total_due - paid, F.lit(0).cast(MONEY)).cast(MONEY).alias("balance"),
        instalments.alias("paid_instalments"),
        next_due.alias("next_due_date"),
        dpd.alias("days_past_due"),
        state.alias("state"),
    ]


def loan_ledger(loans: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
                default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Loan state with the settled count and last settled date kept alongside."""
    d = _date(as_of)
    settled = settled_in_currency(payments, as_of)
    base = loans.where(F.col("origination_date") <= d).select(
        "loan_id", "origination_date", "currency", "monthly_emi", "term_months")
    joined = base.join(settled, ["loan_id", "currency"], "left")
    return joined.select(
        "loan_id", d.alias("as_of"), "origination_date", "currency",
        *state_columns(F.col("paid"), d, default_days),
        F.coalesce("settled_count", F.lit(0)).alias("settled_count"), "last_payment_date",
    )


LOAN_STATE_COLUMNS = ["loan_id", "as_of", "origination_date", "currency", "total_due", "paid", "balance",
                      "paid_instalments", "next_due_date", "days_past_due", "state"]


def loan_state(loans: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF,
               default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Each loan's balance and state (Active, Paid Off, Default) on ``as_of``."""
    return loan_ledger(loans, payments, as_of, default_days).select(*LOAN_STATE_COLUMNS)


def bucket_of(state: Column, dpd: Column) -> Column:
    """Days-past-due bucket: paid_off, current, 1-30, 31-60, 61-90 or 90+."""
    return (
        F.when(state == "Paid Off", F.lit("paid_off"))
        .when(dpd == 0, F.lit("current"))
        .when(dpd <= 30, F.lit("1-30"))
        .when(dpd <= 60, F.lit("31-60"))
        .when(dpd <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )


def delinquency_buckets(state: DataFrame) -> DataFrame:
    """Loan state rows placed in their days-past-due bucket."""
    return state.select("loan_id", "as_of", "currency", "days_past_due", "balance",
                        bucket_of(F.col("state"), F.col("days_past_due")).alias("bucket"))


def latest_usd_rate(fx_silver: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per currency, the latest daily USD rate on or before ``as_of`` (one row per currency)."""
    d = _date(as_of)
    daily = usd_daily_rates(fx_silver).where(F.col("rate_date") <= d)
    return daily.groupBy("currency").agg(F.max_by("usd_rate", "rate_date").alias("usd_rate"))


def portfolio_at_risk(buckets: DataFrame, fx_silver: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per currency: open loans, outstanding balance, balance more than 30 and 90 days past due, and the USD balance."""
    open_loans = buckets.where(F.col("bucket") != "paid_off")
    per_ccy = open_loans.groupBy("currency").agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum("balance").alias("outstanding_local"),
        F.coalesce(money_sum(F.when(F.col("days_past_due") > 30, F.col("balance"))), F.lit(0).cast(MONEY))
        .alias("par30_local"),
        F.coalesce(money_sum(F.when(F.col("days_past_due") > 90, F.col("balance"))), F.lit(0).cast(MONEY))
        .alias("par90_local"),
    )
    rates = latest_usd_rate(fx_silver, as_of)
    return per_ccy.join(rates, "currency", "left").select(
        "currency", "loan_count", "outstanding_local", "par30_local", "par90_local",
        F.when(F.col("outstanding_local") != 0, F.col("par30_local") / F.col("outstanding_local"))
        .cast("double").alias("par30_ratio"),
        convert_to_usd(F.col("outstanding_local"), F.col("usd_rate")).alias("outstanding_usd"),
    )


def overpaid_loans(ledger: DataFrame) -> DataFrame:
    """Loans whose settled payments exceed the total due, with the excess to refund."""
    return ledger.where(F.col("paid") > F.col("total_due")).select(
        "loan_id", "currency", "total_due", "paid", (F.col("paid") - F.col("total_due")).cast(MONEY).alias("excess"),
        "settled_count", "last_payment_date")


def risk_tier_performance(state: DataFrame, loans: DataFrame) -> DataFrame:
    """Default and payoff rates and mean APR per risk tier and 50-point credit score band."""
    attrs = loans.select("loan_id", "risk_tier", "internal_credit_score", "apr_pct")
    band = (F.floor(F.col("internal_credit_score") / 50) * 50).cast("int")
    joined = state.join(attrs, "loan_id", "left").withColumn("score_band", band)
    return joined.groupBy("risk_tier", "score_band").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(F.col("state") == "Default").alias("default_count"),
        F.count_if(F.col("state") == "Paid Off").alias("paid_off_count"),
        F.avg("apr_pct").alias("avg_apr_pct"),
    ).select("risk_tier", "score_band", "loan_count", "default_count", "paid_off_count",
             (F.col("default_count") / F.col("loan_count")).alias("default_rate"),
             (F.col("paid_off_count") / F.col("loan_count")).alias("paid_off_rate"), "avg_apr_pct")


def borrower_exposure(state: DataFrame, borrower_keys: DataFrame, fx_silver: DataFrame,
                      as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per borrower: loans, open and defaulted loans and the outstanding balance in USD."""
    rates = latest_usd_rate(fx_silver, as_of)
    rows = state.join(borrower_keys, "loan_id").join(rates, "currency", "left")
    usd = convert_to_usd(F.col("balance"), F.col("usd_rate"))
    open_loan = F.col("state") != "Paid Off"
    return rows.groupBy("borrower_key").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.count_if(open_loan).alias("open_loans"),
        F.count_if(F.col("state") == "Default").alias("defaulted_loans"),
        F.coalesce(money_sum(usd), F.lit(0).cast(MONEY)).alias("outstanding_usd"),
        F.count_if(open_loan & usd.isNull()).alias("unconverted_loans"),
        F.array_sort(F.collect_set("currency")).alias("currencies"),
    )


# ---------------------------------------------------------------- schedules

def payment_schedule(loans: DataFrame) -> DataFrame:
    """One row per loan and instalment; due dates always counted from origination (day clamped)."""
    valid = loans.where(F.col("term_months") >= 1)
    n = F.explode(F.sequence(F.lit(1), F.col("term_months"))).alias("instalment_no")
    return valid.select("loan_id", "origination_date", "monthly_emi", "currency", n).select(
        "loan_id", F.col("instalment_no").cast("int").alias("instalment_no"),
        F.add_months("origination_date", F.col("instalment_no")).alias("due_date"),
        F.col("monthly_emi").alias("amount_due"), "currency")


def instalment_allocation(loans: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Settled payments allocated to instalments oldest first.

    All instalments of a loan are equal, so instalment k is complete once the
    running total reaches k x instalment. Payments are summed per loan and day
    first; the running total then runs over a loan's payment days (bounded by
    the calendar), and each day emits only the instalments it completes.
    """
    d = _date(as_of)
    terms = loans.select("loan_id", "currency", "monthly_emi", "term_months")
    daily = (
        payments.where((F.col("status") == "SETTLED") & (F.col("payment_date") <= d))
        .groupBy(F.col("loan_reference_id").alias("loan_id"), "currency", "payment_date")
        .agg(money_sum("amount").alias("day_amount"))
        .join(terms, ["loan_id", "currency"])
    )
    running = Window.partitionBy("loan_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, 0)
    emi = F.col("monthly_emi")
    cum = daily.withColumn("cum", F.sum("day_amount").over(running)).withColumn(
        "prev", F.col("cum") - F.col("day_amount"))
    lo = (F.floor(F.try_divide(F.col("prev"), F.when(emi > 0, emi))) + 1).cast("int")
    hi = F.least(F.floor(F.try_divide(F.col("cum"), F.when(emi > 0, emi))).cast("int"), F.col("term_months"))
    completions = cum.where(hi >= F.greatest(lo, F.lit(1))).select(
        "loan_id", F.explode(F.sequence(F.greatest(lo, F.lit(1)), hi)).alias("instalment_no"),
        F.col("payment_date").alias("fully_paid_date"))
    completions = completions.groupBy("loan_id", "instalment_no").agg(F.min("fully_paid_date").alias("fully_paid_date"))
    totals = daily.groupBy("loan_id").agg(money_sum("day_amount").alias("total_paid"))
    sched = payment_schedule(loans)
    joined = sched.join(totals, "loan_id", "left").join(completions, ["loan_id", "instalment_no"], "left")
    total = F.coalesce(F.col("total_paid"), F.lit(0).cast(MONEY))
    due = F.col("amount_due")
    paid_amount = F.least(F.greatest(total - (F.col("instalment_no") - 1) * due, F.lit(0).cast(MONEY)), due).cast(MONEY)
    return joined.select(
        "loan_id", "instalment_no", "due_date", "amount_due", paid_amount.alias("paid_amount"),
        "fully_paid_date",
        F.greatest(F.lit(0), F.datediff(F.coalesce(F.col("fully_paid_date"), d), F.col("due_date"))).cast("int")
        .alias("days_late"),
    ).withColumn(
        "status",
        F.when(F.col("paid_amount") >= F.col("amount_due"), F.lit("paid"))
        .when(F.col("paid_amount") > 0, F.lit("partial")).otherwise(F.lit("unpaid")),
    )


# ---------------------------------------------------------------- month-end snapshots

def month_end_snapshots(loans: DataFrame, payments: DataFrame, end: str | dt.date = DEFAULT_AS_OF,
                        default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Loan state at every month-end (and ``end``) from each loan's origination month.

    Settled payments are summed per loan and snapshot period first, then a
    running total over a loan's snapshots (at most one per month) gives what
    was paid by each month-end.
    """
    e = _date(end)
    base = loans.where(F.col("origination_date") <= e).select(
        "loan_id", "origination_date", "currency", "monthly_emi", "term_months")
    months = F.sequence(F.trunc("origination_date", "MM"), F.trunc(e, "MM"), F.expr("INTERVAL 1 MONTH"))
    grid = base.select("*", F.explode(months).alias("_m")).select(
        "loan_id", "origination_date", "currency", "monthly_emi", "term_months",
        F.least(F.last_day("_m"), e).alias("snapshot_date"))
    first_snap = F.least(F.last_day("origination_date"), e)
    period = (
        payments.where((F.col("status") == "SETTLED") & (F.col("payment_date") <= e))
        .groupBy(F.col("loan_reference_id").alias("loan_id"), "currency",
                 F.least(F.last_day("payment_date"), e).alias("_snap"))
        .agg(money_sum("amount").alias("_amt"))
        .join(base.select("loan_id", "currency", first_snap.alias("_first")), ["loan_id", "currency"])
        .groupBy("loan_id", F.greatest("_snap", "_first").alias("snapshot_date"))
        .agg(money_sum("_amt").alias("_period_paid"))
    )
    running = Window.partitionBy("loan_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    snaps = grid.join(period, ["loan_id", "snapshot_date"], "left").withColumn(
        "_paid", F.sum(F.coalesce("_period_paid", F.lit(0).cast(MONEY))).over(running))
    return snaps.select("loan_id", "snapshot_date", "currency",
                        *state_columns(F.col("_paid"), F.col("snapshot_date"), default_days))


def loan_status_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 history: one row per loan and run of unchanged state between month-end snapshots."""
    order = Window.partitionBy("loan_id").orderBy("snapshot_date")
    changed = F.lag("state").over(order).isNull() | (F.lag("state").over(order) != F.col("state"))
    starts = snapshots.select("loan_id", "snapshot_date", "state", changed.alias("_start")).where("_start")
    nxt = F.lead("snapshot_date").over(Window.partitionBy("loan_id").orderBy("snapshot_date"))
    return starts.select("loan_id", "state", F.col("snapshot_date").alias("valid_from"), nxt.alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def roll_rates(snapshots: DataFrame) -> DataFrame:
    """Month-to-month transitions between delinquency buckets with their share of the source bucket."""
    b = snapshots.select("loan_id", "snapshot_date", bucket_of(F.col("state"), F.col("days_past_due")).alias("b"))
    prev = F.lag("b").over(Window.partitionBy("loan_id").orderBy("snapshot_date"))
    moves = b.select(F.col("snapshot_date").alias("month_end"), prev.alias("from_bucket"), F.col("b").alias("to_bucket")) \
        .where(F.col("from_bucket").isNotNull())
    counts = moves.groupBy("month_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loan_count"))
    total = F.sum("loan_count").over(Window.partitionBy("month_end", "from_bucket"))
    return counts.withColumn("share", F.col("loan_count") / total)
