"""What a lender knew about a borrower when they applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.money import MONEY, convert_to_usd, money_sum
from ledgerlake.functions.text import borrower_key
from ledgerlake.operators.ledger import DEFAULT_DAYS, state_columns
from ledgerlake.operators.payments import attach_as_of_rate


def paid_by_day(points: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid``: what the loan of each row had received by its ``cut_off``, in the loan's currency.

    Payments are summed per loan and day, then merged with the rows by date in one
    running total per loan, so no row meets the single payments before it.
    """
    flows = payments.where(F.col("status") == "SETTLED").groupBy(
        F.col("loan_reference_id").alias("loan_id"), "currency", F.col("payment_date").alias("cut_off")).agg(
        money_sum("amount").alias("_amount"))
    both = points.withColumn("_asked", F.lit(True)).unionByName(
        flows.withColumn("_asked", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("loan_id", "currency").orderBy("cut_off", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("paid", F.sum("_amount").over(so_far)).where("_asked").drop("_asked", "_amount")


def credit_history_at_application(loans: DataFrame, payments: DataFrame, fx_silver: DataFrame) -> DataFrame:
    """Per loan, how the borrower's earlier loans stood on the day before it was granted.

    Nothing dated after that day has a part in the row. Loans granted on one day
    share their history and do not see each other, so a borrower's loans are
    followed to each day with an application: at most one row for a loan and calendar day.
    """
    key = borrower_key(F.col("first_name"), F.col("last_name"), F.col("dob"))
    terms = loans.select("loan_id", key.alias("borrower_key"), "origination_date", "currency", "monthly_emi", "term_months")
    by_day = Window.partitionBy("borrower_key").orderBy("origination_date")
    applied = terms.groupBy("borrower_key", "origination_date").agg(F.count(F.lit(1)).alias("_loans")).select(
        "borrower_key", "origination_date", F.date_sub("origination_date", 1).alias("cut_off"),
        F.coalesce(F.sum("_loans").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("prior_loans"),
        F.datediff("origination_date", F.lag("origination_date").over(by_day)).alias("days_since_last_loan"))
    later = applied.where("prior_loans > 0").select("borrower_key", "cut_off")
    earlier = terms.join(later, "borrower_key").where(F.col("origination_date") <= F.col("cut_off"))
    standing = attach_as_of_rate(
        paid_by_day(earlier, payments).select("borrower_key", "cut_off", "currency", *state_columns(
            F.col("paid"), F.col("cut_off"), DEFAULT_DAYS)), "cut_off", fx_silver)
    history = standing.groupBy("borrower_key", "cut_off").agg(
        F.count_if(F.col("state") != "Paid Off").alias("open_loans"),
        F.count_if(F.col("state") == "Default").alias("defaulted_loans"),
        money_sum(convert_to_usd(F.col("balance"), F.col("usd_rate"))).alias("outstanding_usd"),
        F.max("days_past_due").alias("worst_days_past_due"))
    known = applied.join(history, ["borrower_key", "cut_off"], "left").drop("cut_off")
    return terms.select("loan_id", "borrower_key", "origination_date").join(
        known, ["borrower_key", "origination_date"]).select(
        "loan_id", "borrower_key", "origination_date", "prior_loans",
        F.coalesce("open_loans", F.lit(0)).alias("open_loans"),
        F.coalesce("defaulted_loans", F.lit(0)).alias("defaulted_loans"),
        F.coalesce("outstanding_usd", F.lit(0).cast(MONEY)).alias("outstanding_usd"),
        "worst_days_past_due", "days_since_last_loan")
