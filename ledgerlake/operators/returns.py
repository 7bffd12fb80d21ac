"""What loans earned and what they are expected to lose."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.money import MONEY, money_sum
from ledgerlake.operators.ledger import DEFAULT_AS_OF, bucket_of, delinquency_buckets, loan_state, month_end_snapshots

DAYS_PER_YEAR = 365


def continuous_yield(principal: float, excess: float, days: np.ndarray, amounts: np.ndarray) -> float:
    """The yearly rate at which payments after so many ``days`` are worth ``principal`` at the start.

    ``excess`` is the sum of the payments less the principal, which decides the sign.
    The logarithm of the present value falls in the rate and is convex, so
    Newton steps from the lower end of the bracket rise to the root without passing it.
    """
    years, gain = days / DAYS_PER_YEAR, np.log1p(excess / principal)
    low, high = sorted((gain / years.max(), gain / years.min()))
    rate, logs = low, np.log(amounts) - np.log(principal)
    for _ in range(200):
        exponents = logs - rate * years
        top = exponents.max()
        weights = np.exp(exponents - top)
        total = weights.sum()
        step = (top + np.log(total)) * total / (weights @ years)
        moved = min(max(rate + step, low), high)
        if abs(moved - rate) <= 1e-14 * max(1.0, abs(rate)):
            return float(moved)
        rate = moved
    return float(rate)


def realised_yield(loans: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yearly yield of matured loans per currency and risk tier, from their settled payments.

    Loans whose last instalment was due by ``as_of`` count, whether they paid or
    not. Payments are summed per loan and day before they meet their loans, and
    per day since origination after that, so the solver sees one row for each day.
    """
    day = F.lit(str(as_of)).cast("date")
    group = ["currency", "risk_tier"]
    matured = loans.where((F.col("principal_amount") > 0) & (F.col("term_months") >= 1)
                          & (F.add_months("origination_date", F.col("term_months")) <= day))
    paid = payments.where((F.col("status") == "SETTLED") & (F.col("amount") > 0) & (F.col("payment_date") <= day)).groupBy(
        F.col("loan_reference_id").alias("loan_id"), "currency", "payment_date").agg(money_sum("amount").alias("amount"))
    flows = paid.join(matured.select("loan_id", *group, "origination_date"), ["loan_id", "currency"]).withColumn(
        "days", F.datediff("payment_date", "origination_date")).where("days > 0").groupBy(*group, "days").agg(
        money_sum("amount").alias("amount"))
    lent = matured.groupBy(*group).agg(F.count("*").alias("loan_count"), money_sum("principal_amount").alias("principal"))
    totals = lent.unionByName(flows, allowMissingColumns=True).groupBy(*group).agg(
        F.max("loan_count").alias("loan_count"), F.max("principal").alias("principal"),
        F.coalesce(money_sum("amount"), F.lit(0).cast(MONEY)).alias("collected"),
        F.sort_array(F.collect_list(F.when(F.col("days").isNotNull(), F.struct(
            "days", F.col("amount").cast("double").alias("amount"))))).alias("flows"))

    @F.pandas_udf("double")
    def solve(principal: pd.Series, excess: pd.Series, days: pd.Series, amounts: pd.Series) -> pd.Series:
        return pd.Series([continuous_yield(p, e, np.asarray(d, float), np.asarray(a, float)) if len(d) else None
                          for p, e, d, a in zip(principal, excess, days, amounts)], dtype="float64")

    excess = (F.col("collected") - F.col("principal")).cast("double")
    return totals.select(*group, "loan_count", "principal", "collected", solve(
        F.col("principal").cast("double"), excess, F.col("flows.days"), F.col("flows.amount")).alias("annual_yield"))


def loan_loss_provisions(loans: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What to set aside per currency and days-past-due bucket for loans expected to default within a year.

    The loans of each bucket a year before ``as_of`` are followed: the share that was
    in default at any month-end since, or is at ``as_of``, applies to the balances in that bucket now.
    """
    day = F.lit(str(as_of)).cast("date")
    base_day = F.add_months(day, -12)
    snapshots = month_end_snapshots(loans, payments, as_of)
    now = snapshots.where(F.col("snapshot_date") == day).select(
        "currency", "balance", bucket_of(F.col("state"), F.col("days_past_due")).alias("bucket"))
    fallen = snapshots.where((F.col("snapshot_date") > base_day) & (F.col("state") == "Default")).select("loan_id").distinct()
    base = delinquency_buckets(loan_state(loans, payments, base_day)).where("bucket != 'paid_off'").join(
        fallen.withColumn("fell", F.lit(1)), "loan_id", "left").groupBy("bucket").agg(
        F.count("*").alias("base_loans"), F.count("fell").alias("defaulted_loans"))
    held = now.where("bucket != 'paid_off'").groupBy("currency", "bucket").agg(
        F.count("*").alias("loan_count"), money_sum("balance").alias("balance"))
    cents = (F.col("balance") * 100).cast("decimal(18,0)")
    twice = F.col("base_loans").cast("decimal(18,0)") * 2
    # Half up from the exact quotient: (2 x balance x defaulted + base) div (2 x base), in cents.
    provision = F.call_function("div", cents * F.col("defaulted_loans").cast("decimal(15,0)") * 2 + F.col("base_loans"), twice)
    return held.join(F.broadcast(base), "bucket", "left").select(  # at most a row for each of the buckets
        "currency", "bucket", "loan_count", "balance", F.coalesce("base_loans", F.lit(0)).alias("base_loans"),
        F.coalesce("defaulted_loans", F.lit(0)).alias("defaulted_loans"),
        (F.col("defaulted_loans") / F.col("base_loans")).alias("default_rate"),
        (provision.cast("decimal(20,0)") / 100).cast(MONEY).alias("provision"))
