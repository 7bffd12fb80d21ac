"""What the open loan book may bring in, and what rate moves may cost it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.money import MONEY, money_sum
from ledgerlake.operators.fx import rate_calendar, usd_daily_rates
from ledgerlake.operators.ledger import DEFAULT_AS_OF, DEFAULT_DAYS, bucket_of, state_columns

MONTHS = 12


def collections_forecast(loans: DataFrame, payments: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cash expected from today's open loans in each of the next twelve months, per currency.

    The loans of each days-past-due bucket a year before ``as_of`` show which share of
    their balances was paid in each month since. Balances are counted in instalments
    there, so loans in different currencies weigh alike.
    """
    day = F.lit(str(as_of)).cast("date")
    base_day = F.add_months(day, -MONTHS)
    paid_until = {"now": day} | {f"m{k}": F.add_months(base_day, k) for k in range(MONTHS + 1)}
    paid = payments.where((F.col("status") == "SETTLED") & (F.col("payment_date") <= day)).groupBy(
        F.col("loan_reference_id").alias("loan_id"), "currency").agg(*[
            money_sum(F.when(F.col("payment_date") <= end, F.col("amount"))).alias(name) for name, end in paid_until.items()])
    book = loans.where(F.col("origination_date") <= day).select(
        "loan_id", "currency", "origination_date", "monthly_emi", "term_months").join(paid, ["loan_id", "currency"], "left")

    def standing(name: str, on):
        """Balance and bucket of the loans on one day."""
        rows = book.select("currency", "monthly_emi", "term_months", "origination_date", *paid_until,
                           *state_columns(F.col(name), on, DEFAULT_DAYS))
        return rows.withColumn("bucket", bucket_of(F.col("state"), F.col("days_past_due"))).where("bucket != 'paid_off'")

    def instalments_left(k: int):
        left = F.greatest(F.col("total_due") - F.coalesce(f"m{k}", F.lit(0)), F.lit(0))
        return F.sum(left.cast("double") / F.col("monthly_emi").cast("double"))

    cohort = standing("m0", base_day).where((F.col("origination_date") <= base_day) & (F.col("monthly_emi") > 0)).groupBy(
        "bucket").agg(F.array(*[instalments_left(k) for k in range(MONTHS + 1)]).alias("left"))
    held = standing("now", day).groupBy("currency", "bucket").agg(money_sum("balance").alias("balance"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(MONTHS))).alias("months_ahead")
    share = F.try_divide(F.col("left")[F.col("months_ahead") - 1] - F.col("left")[F.col("months_ahead")], F.col("left")[0])
    return held.join(F.broadcast(cohort), "bucket", "left").select("*", ahead).groupBy(  # at most a row for each of the buckets
        "currency", "months_ahead").agg(
        money_sum("balance").alias("open_balance"),
        F.sum(F.col("balance").cast("double") * F.coalesce(share, F.lit(0.0))).alias("expected_amount"),
    ).where("open_balance > 0").select(
        "currency", "months_ahead", F.add_months(day, F.col("months_ahead")).alias("period_end"), "open_balance", "expected_amount")


def fx_value_at_risk(state: DataFrame, fx_silver: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF, horizon_days: int = 10,
                     window_days: int = 730, confidence: float = 0.99) -> DataFrame:
    """USD that rate moves alone could cost the open balances within ``horizon_days``, per currency and for the whole book.

    Each of the last ``window_days`` days is a scenario: the move that ended on it
    befalls today's balances. The value at risk is the loss that only a share of
    1 - ``confidence`` of the scenarios exceeds, the expected shortfall the mean from there on. The book is the row
    without a currency. Its losses are added day by day, so currencies that moved apart offset each other.
    A currency without a rate has no figures and no part in the book.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence lies between 0 and 1")
    worst = int(window_days * (1 - Decimal(str(confidence)))) + 1
    day = F.lit(str(as_of)).cast("date")
    rate = F.col("exchange_rate")
    quoted = fx_silver.where((rate > 0) & (rate < float("inf")))  # not a number counts as greater than all numbers
    daily = usd_daily_rates(quoted).where(F.col("rate_date") <= day)
    days = Window.partitionBy("currency").orderBy("day")
    moves = rate_calendar(daily, day).select("currency", F.col("calendar_date").alias("day"), "usd_rate").withColumn(
        "move", 1 - F.lag("usd_rate", horizon_days).over(days) / F.col("usd_rate"))
    held = state.groupBy("currency").agg(money_sum("balance").alias("balance")).where("balance > 0").join(
        moves.where(F.col("day") == day).select("currency", "usd_rate"), "currency", "left").select(
        "currency", (F.col("balance").cast("double") / F.col("usd_rate")).alias("exposure_usd"))
    scenario = F.explode(F.sequence(F.date_sub(day, window_days - 1), day)).alias("day")
    losses = held.where("exposure_usd IS NOT NULL").select("*", scenario).join(
        moves.select("currency", "day", "move"), ["currency", "day"], "left").select(
        "currency", "day", "exposure_usd", (F.col("exposure_usd") * F.coalesce("move", F.lit(0.0))).alias("loss"))
    no_loss = state.sparkSession.range(1).select(F.lit(None).cast("string").alias("currency"), scenario,
                                                 F.lit(0.0).alias("exposure_usd"), F.lit(0.0).alias("loss"))
    book = losses.unionByName(no_loss).groupBy("day").agg(
        F.sum("exposure_usd").alias("exposure_usd"), F.sum("loss").alias("loss")).withColumn("currency", F.lit(None).cast("string"))
    rank = F.row_number().over(Window.partitionBy("currency").orderBy(F.desc("loss"), "day"))
    figures = losses.unionByName(book).withColumn("rank", rank).where(F.col("rank") <= worst).groupBy("currency").agg(
        F.max("exposure_usd").alias("exposure_usd"), F.min("loss").alias("value_at_risk_usd"),
        F.avg("loss").alias("expected_shortfall_usd"))
    unrated = held.where("exposure_usd IS NULL").select("currency", "exposure_usd", *[
        F.lit(None).cast("double").alias(c) for c in ("value_at_risk_usd", "expected_shortfall_usd")])
    return figures.unionByName(unrated)
