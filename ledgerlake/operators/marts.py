"""Gold marts: dimensions, facts and the monthly reports built on them.

Money is never summed across currencies: local totals are always grouped by
currency, and cross-currency totals use the USD restatement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.dates import date_key, year_month
from ledgerlake.functions.money import MONEY, convert_to_usd, money_sum
from ledgerlake.functions.text import borrower_key
from ledgerlake.operators.fx import usd_daily_rates
from ledgerlake.operators.payments import attach_as_of_rate
from ledgerlake.sources.tables import bounded_broadcast

LOOKUP_BROADCAST_ROWS = 100_000


def _date(value: str | dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def _lookup(lookup: DataFrame) -> DataFrame:
    return bounded_broadcast(lookup, LOOKUP_BROADCAST_ROWS)


# ---------------------------------------------------------------- dimensions

def borrower_keys(loans: DataFrame) -> DataFrame:
    """Each loan's derived borrower key."""
    return loans.select("loan_id", borrower_key(F.col("first_name"), F.col("last_name"), F.col("dob"))
                        .alias("borrower_key"))


def dim_borrower(loans: DataFrame) -> DataFrame:
    """One row per derived borrower key with the latest loan's contact and risk values."""
    attrs = ["first_name", "last_name", "email", "phone", "psn", "risk_tier", "internal_credit_score"]
    keyed = loans.withColumn("borrower_key", borrower_key(F.col("first_name"), F.col("last_name"), F.col("dob")))
    latest = F.max_by(F.struct(*attrs), F.struct("origination_date", "loan_id")).alias("latest")
    return keyed.groupBy("borrower_key").agg(
        latest,
        F.count(F.lit(1)).alias("loan_count"),
        F.min("origination_date").alias("first_origination_date"),
        F.max("origination_date").alias("last_origination_date"),
    ).select("borrower_key", *[F.col(f"latest.{a}").alias(a) for a in attrs], "loan_count",
             "first_origination_date", "last_origination_date")


def dim_currency(lookup: DataFrame, fx_silver: DataFrame, loans: DataFrame) -> DataFrame:
    """Per lookup currency: location, region, first and last quoted date, latest daily USD rate and loan count."""
    daily = usd_daily_rates(fx_silver)
    coverage = daily.groupBy("currency").agg(
        F.min("rate_date").alias("first_quote_date"),
        F.max("rate_date").alias("last_quote_date"),
        F.max_by("usd_rate", "rate_date").alias("latest_rate"),
    )
    counts = loans.groupBy("currency").agg(F.count(F.lit(1)).alias("loan_count"))
    return lookup.select("currency", "location", "region").join(coverage, "currency", "left") \
        .join(counts, "currency", "left") \
        .select("currency", "location", "region", "first_quote_date", "last_quote_date", "latest_rate",
                F.coalesce("loan_count", F.lit(0)).cast("bigint").alias("loan_count"))


def dim_date(loans: DataFrame, payments: DataFrame, fx_silver: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest loan, payment or quote date."""
    spans = [
        loans.agg(F.min("origination_date").alias("lo"), F.max("origination_date").alias("hi")),
        payments.agg(F.min("payment_date").alias("lo"), F.max("payment_date").alias("hi")),
        fx_silver.agg(F.min(F.to_date("exchange_rate_timestamp")).alias("lo"),
                      F.max(F.to_date("exchange_rate_timestamp")).alias("hi")),
    ]
    span = spans[0].unionByName(spans[1]).unionByName(spans[2]).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    d = F.col("calendar_date")
    iso = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"), d.alias("calendar_date"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        iso.alias("iso_weekday"), (iso >= 6).alias("is_weekend"), (d == F.last_day(d)).alias("is_month_end"),
    )


# ---------------------------------------------------------------- facts

def fct_new_loans(loans: DataFrame, lookup: DataFrame, fx_silver: DataFrame) -> DataFrame:
    """Loans with keys, terms and principal in local currency and in USD at the as-of rate."""
    regions = _lookup(lookup.select("currency", "region"))
    rows = attach_as_of_rate(loans, "origination_date", fx_silver).join(regions, "currency", "left")
    return rows.select(
        "loan_id", "origination_date", date_key(F.col("origination_date")).alias("date_key"),
        borrower_key(F.col("first_name"), F.col("last_name"), F.col("dob")).alias("borrower_key"),
        "currency", "region", "product_type", "risk_tier", "term_months", "apr_pct", "monthly_emi",
        F.col("principal_amount").alias("principal_local"), "rate_date", "usd_rate",
        convert_to_usd(F.col("principal_amount"), F.col("usd_rate")).alias("principal_usd"),
    )


def fct_collections_daily(adjusted: DataFrame) -> DataFrame:
    """Per day and currency, settled payments: count, distinct loans, local and USD totals, unconverted rows."""
    settled = adjusted.where(F.col("status") == "SETTLED")
    return settled.groupBy("payment_date", "currency").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("loan_reference_id").alias("loan_count"),
        money_sum("amount").alias("amount_local"),
        money_sum("amount_usd").alias("amount_usd"),
        F.count_if(F.col("amount_usd").isNull()).alias("unconverted_count"),
    )


def fct_settlements(adjusted: DataFrame) -> DataFrame:
    """Per day, channel and currency: counts and amounts by status, settled USD total and settled share."""
    status = F.col("status")
    zero = F.lit(0).cast(MONEY)

    def amount_of(s: str) -> Column:
        return F.coalesce(money_sum(F.when(status == s, F.col("amount"))), zero)

    return adjusted.groupBy("payment_date", "payment_channel", "currency").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(status == "SETTLED").alias("settled_count"),
        F.count_if(status == "FAILED").alias("failed_count"),
        F.count_if(status == "PENDING").alias("pending_count"),
        amount_of("SETTLED").alias("settled_amount"),
        amount_of("FAILED").alias("failed_amount"),
        amount_of("PENDING").alias("pending_amount"),
        money_sum(F.when(status == "SETTLED", F.col("amount_usd"))).alias("settled_amount_usd"),
    ).withColumn("settled_share", F.col("settled_count") / F.col("total_count"))


def originations_daily(new_loans: DataFrame) -> DataFrame:
    """Per day, currency and product: new loans and principal in local currency and USD."""
    return new_loans.groupBy("origination_date", "currency", "product_type").agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum("principal_local").alias("principal_local"),
        money_sum("principal_usd").alias("principal_usd"),
        F.count_if(F.col("principal_usd").isNull()).alias("unconverted_count"),
    )


def collections_monthly_rollup(daily: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly settled collections at four levels: currency, region, month and grand total."""
    regions = _lookup(lookup.select("currency", "region"))
    rows = daily.join(regions, "currency", "left").withColumn("year_month", year_month(F.col("payment_date")))
    gid = F.col("_gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3)
    return rows.rollup("year_month", "region", "currency").agg(
        F.grouping_id("year_month", "region", "currency").alias("_gid"),
        F.sum("payment_count").cast("bigint").alias("payment_count"),
        money_sum("amount_local").alias("_local"),
        money_sum("amount_usd").alias("amount_usd"),
    ).select(
        "year_month", "region", "currency", level.cast("int").alias("grouping_level"), "payment_count",
        F.when(F.col("_gid") == 0, F.col("_local")).alias("amount_local"), "amount_usd",
    )


def collection_efficiency_monthly(schedule: DataFrame, attached: DataFrame,
                                  end: str | dt.date = "2025-12-31") -> DataFrame:
    """Per month and currency: instalments scheduled against settled collections in the loan's currency."""
    e = _date(end)
    due = (
        schedule.where(F.trunc("due_date", "MM") <= F.trunc(e, "MM"))
        .groupBy(year_month(F.col("due_date")).alias("due_month"), "currency")
        .agg(F.count_distinct("loan_id").alias("loans_due"), money_sum("amount_due").alias("amount_due"))
    )
    collected = (
        attached.where((F.col("status") == "SETTLED") & ~F.col("is_orphan") & F.col("currency_matches"))
        .groupBy(year_month(F.col("payment_date")).alias("due_month"), F.col("loan_currency").alias("currency"))
        .agg(money_sum("amount").alias("collected"))
    )
    return due.join(collected, ["due_month", "currency"], "left").select(
        "due_month", "currency", "loans_due", "amount_due",
        F.coalesce("collected", F.lit(0).cast(MONEY)).alias("collected"),
    ).withColumn("efficiency", F.try_divide(F.col("collected"), F.col("amount_due")).cast("double"))


def vintage_curves(new_loans: DataFrame, adjusted: DataFrame, end: str | dt.date = "2025-12-31") -> DataFrame:
    """Cumulative USD collections over USD principal by origination month and months on book.

    Collections are summed per loan and month before meeting the loans, then per
    vintage and month offset; the running total runs over a vintage's months.
    """
    e = _date(end)
    end_month = F.trunc(e, "MM")
    loans = new_loans.where(F.col("principal_usd").isNotNull()).select(
        "loan_id", "currency", "principal_usd", F.trunc("origination_date", "MM").alias("vintage"))
    vintages = loans.groupBy("vintage").agg(F.count(F.lit(1)).alias("loan_count"),
                                            money_sum("principal_usd").alias("principal_usd"))
    monthly = (
        adjusted.where((F.col("status") == "SETTLED") & F.col("amount_usd").isNotNull() & (F.col("payment_date") <= e))
        .groupBy(F.col("loan_reference_id").alias("loan_id"), "currency", F.trunc("payment_date", "MM").alias("pm"))
        .agg(money_sum("amount_usd").alias("usd"))
    )
    offset = F.greatest(F.lit(0), F.months_between("pm", "vintage").cast("int"))
    per_offset = monthly.join(loans.select("loan_id", "currency", "vintage"), ["loan_id", "currency"]) \
        .groupBy("vintage", offset.alias("months_on_book")).agg(money_sum("usd").alias("usd"))
    horizon = F.months_between(end_month, "vintage").cast("int")
    grid = vintages.where(F.col("vintage") <= end_month).select(
        "*", F.explode(F.sequence(F.lit(0), horizon)).alias("months_on_book"))
    running = Window.partitionBy("vintage").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    curves = grid.join(per_offset, ["vintage", "months_on_book"], "left").withColumn(
        "cumulative_collected_usd", F.sum(F.coalesce("usd", F.lit(0).cast(MONEY))).over(running).cast(MONEY))
    return curves.select(
        F.date_format("vintage", "yyyy-MM").alias("vintage_month"), F.col("months_on_book").cast("int"),
        "loan_count", "principal_usd", "cumulative_collected_usd",
        F.try_divide(F.col("cumulative_collected_usd"), F.col("principal_usd")).cast("double").alias("collected_ratio"),
    )


def fx_gain_loss(new_loans: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Per loan: collections in USD at payment-date rates versus at the origination rate."""
    loans = new_loans.where(F.col("usd_rate").isNotNull() & (F.col("usd_rate") != 0)).select(
        "loan_id", "currency", F.col("usd_rate").alias("origination_rate"))
    paid = (
        adjusted.where((F.col("status") == "SETTLED") & F.col("amount_usd").isNotNull())
        .groupBy(F.col("loan_reference_id").alias("loan_id"), "currency")
        .agg(money_sum("amount").alias("collected_local"), money_sum("amount_usd").alias("collected_usd_actual"))
    )
    rows = loans.join(paid, ["loan_id", "currency"])
    at_origination = convert_to_usd(F.col("collected_local"), F.col("origination_rate"))
    return rows.select(
        "loan_id", "currency", "collected_local", "collected_usd_actual",
        at_origination.alias("collected_usd_at_origination"),
    ).withColumn("fx_effect_usd", (F.col("collected_usd_actual") - F.col("collected_usd_at_origination")).cast(MONEY))


def portfolio_fx_translation(snapshots: DataFrame, fx_silver: DataFrame) -> DataFrame:
    """Open loan book per month-end and currency in local currency and USD, with the translation effect.

    ``translation_usd`` is what the rate move alone did to the previous month's
    book: its local balance at this month's rate minus at last month's rate, in
    USD. It is null on a currency's first month-end or when a rate is missing or
    zero. Balances are summed per currency only.
    """
    open_book = snapshots.where(F.col("state") != "Paid Off").groupBy("snapshot_date", "currency").agg(
        F.count(F.lit(1)).alias("loan_count"), money_sum("balance").alias("outstanding_local"))
    rated = attach_as_of_rate(open_book, "snapshot_date", fx_silver)
    prev = Window.partitionBy("currency").orderBy("snapshot_date")
    prev_local = F.lag("outstanding_local").over(prev)
    prev_rate = F.lag("usd_rate").over(prev)
    effect = convert_to_usd(prev_local, F.col("usd_rate")) - convert_to_usd(prev_local, prev_rate)
    return rated.select(
        F.col("snapshot_date").alias("month_end"), "currency", "loan_count", "outstanding_local", "usd_rate",
        convert_to_usd(F.col("outstanding_local"), F.col("usd_rate")).alias("outstanding_usd"),
        effect.cast(MONEY).alias("translation_usd"),
    )
