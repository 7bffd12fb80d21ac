"""Payments that name no known loan, and the loans they were meant for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.operators.ledger import is_due_on
from ledgerlake.sources.tables import store

RECENT_DAYS = 7


def unapplied_payments(attached: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Settled payments without a loan, with how many loans missed that very instalment on that day, and which if only one did.

    A candidate was due on the payment's date, had no settled payment in the
    seven days up to it, and has the payment's currency and amount as instalment.
    Candidates are counted, never listed: per currency, instalment and day, the loans
    due less those that paid lately. Each loan has a number; where one candidate is left,
    the same difference of the sums of numbers is its number. So an instalment
    that very many loans share costs no more than the days of the calendar.
    """
    key = ["currency", "amount", "payment_date"]
    open_payments = store(attached.where(F.col("is_orphan") & (F.col("status") == "SETTLED")).select(
        "transaction_id", "loan_reference_id", *key), "unapplied-payments")
    wanted = open_payments.select(*key).distinct()
    last_day = open_payments.agg(F.max("payment_date")).first()[0]
    in_question = store(loans.select("loan_id", "origination_date", "currency", F.col("monthly_emi").alias("amount")).join(
        wanted.select("currency", "amount").distinct(), ["currency", "amount"], "left_semi"
    ).withColumn("number", F.monotonically_increasing_id()), "unapplied-loans")

    def counted(rows: DataFrame, loans_in_row: Column, numbers: Column) -> DataFrame:
        return rows.where(is_due_on(F.col("payment_date"), F.col("origination_date"))).join(wanted, key, "left_semi").groupBy(
            *key).agg(F.sum(loans_in_row).alias("loans"), F.sum(numbers).alias("numbers"))

    alike = in_question.groupBy("currency", "amount", "origination_date").agg(
        F.count("*").alias("loans"), F.sum(F.col("number").cast("decimal(38,0)")).alias("numbers"))
    due = counted(alike.where(F.col("origination_date") <= F.lit(last_day)).withColumn(
        "payment_date", F.explode(F.sequence("origination_date", F.lit(last_day)))), F.col("loans"), F.col("numbers"))
    paid = payments.where("status = 'SETTLED'").select(F.col("loan_reference_id").alias("loan_id"), F.col("payment_date").alias("paid")) \
        .distinct().join(in_question, "loan_id").select(
        "number", "currency", "amount", "origination_date",
        F.explode(F.sequence("paid", F.date_add("paid", RECENT_DAYS - 1))).alias("payment_date")).distinct()
    paid = counted(paid, F.lit(-1), -F.col("number").cast("decimal(38,0)"))
    left = due.union(paid).groupBy(*key).agg(F.sum("loans").alias("candidate_loans"), F.sum("numbers").alias("number"))
    single = left.where("candidate_loans = 1").withColumn("number", F.col("number").cast("long")).join(
        in_question.select("number", F.col("loan_id").alias("suggested_loan_id")), "number").select(*key, "suggested_loan_id")
    return open_payments.join(left.drop("number"), key, "left").join(single, key, "left").select(
        "transaction_id", "loan_reference_id", "payment_date", "currency", "amount",
        F.coalesce("candidate_loans", F.lit(0)).cast("long").alias("candidate_loans"), "suggested_loan_id")
