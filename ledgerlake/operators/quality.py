"""Declared data tests on silver and gold tables: not null, unique, accepted values and relationships."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.operators.loans import typed_loan_lines
from ledgerlake.operators.payments import payment_check_columns, with_check_result
from ledgerlake.schemas import PAYMENT_STATUSES, RISK_TIERS


@dataclass
class TableTests:
    """The tests declared for one table."""

    name: str
    df: DataFrame
    not_null: list[str] = field(default_factory=list)
    unique: list[list[str]] = field(default_factory=list)
    accepted_values: dict[str, list[str]] = field(default_factory=dict)
    relationships: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)


def _row(table: str, rule: str, column: str, violations: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.lit(column).alias("column_name"), violations.cast("bigint").alias("violations"))


def run_tests(tests: list[TableTests]) -> DataFrame:
    """One row per (table, rule, column) with the count of offending rows and whether it passed.

    Not-null and accepted-value tests of a table share one scan; a unique test is
    a grouped count; a relationship is an anti-join against the target's keys.
    """
    parts: list[DataFrame] = []
    for t in tests:
        simple = [_row(t.name, "not_null", c, F.count_if(F.col(c).isNull())) for c in t.not_null]
        for c, values in t.accepted_values.items():
            bad = F.col(c).isNotNull() & ~F.col(c).isin(*values)
            simple.append(_row(t.name, "accepted_values", c, F.count_if(bad)))
        if simple:
            parts.append(t.df.agg(F.array(*simple).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
        for cols in t.unique:
            value = F.concat_ws(",", *[F.col(c).cast("string") for c in cols])
            any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
            value = F.when(~any_null, value)
            dup = t.df.select(value.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(
                F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            parts.append(dup.agg(F.array(_row(t.name, "unique", ",".join(cols),
                                              F.coalesce(F.sum("n"), F.lit(0)))).alias("r"))
                         .select(F.explode("r").alias("r")).select("r.*"))
        for c, (target, target_col) in t.relationships.items():
            keys = target.select(F.col(target_col).alias("_k")).distinct()
            orphans = t.df.where(F.col(c).isNotNull()).join(keys, F.col(c) == F.col("_k"), "left_anti")
            parts.append(orphans.agg(F.array(_row(t.name, "relationship", c, F.count(F.lit(1)))).alias("r"))
                         .select(F.explode("r").alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def lending_data_tests(loans: DataFrame, payments: DataFrame, gold_rates: DataFrame, lookup: DataFrame) -> DataFrame:
    """The declared tests of loans_silver, payments_silver and fx_gold_daily_rates."""
    return run_tests([
        TableTests(
            "loans_silver", loans,
            not_null=["loan_id", "origination_date", "currency", "principal_amount", "monthly_emi"],
            unique=[["loan_id"]],
            accepted_values={"status": ["Active"], "risk_tier": RISK_TIERS},
            relationships={"currency": (lookup, "currency")},
        ),
        TableTests(
            "payments_silver", payments,
            not_null=["transaction_id", "loan_reference_id", "amount", "payment_date"],
            unique=[["transaction_id", "loan_reference_id"]],
            accepted_values={"status": PAYMENT_STATUSES},
            relationships={"loan_reference_id": (loans, "loan_id")},
        ),
        TableTests(
            "fx_gold_daily_rates", gold_rates,
            not_null=["exchange_rate"],
            unique=[["exchange_date", "source_currency", "target_currency"]],
        ),
    ])


# ---------------------------------------------------------------- failing values by file

def _failing_values(lines: DataFrame, feed: str, file_column: str, values: dict[str, Column]) -> DataFrame:
    """Per file and column of ``values``, the values that ``failed_columns`` names, split into missing and invalid ones.

    A file's counts are summed in its tasks before the shuffle; only these sums are turned into a row for each column.
    """
    counts = [F.count(F.lit(1)).alias("line_count")]
    for name, value in values.items():
        fails, blank = F.array_contains("failed_columns", name), F.coalesce(F.trim(value.cast("string")) == "", F.lit(True))
        counts += [F.count_if(fails & blank).alias(f"{name}_missing"), F.count_if(fails & ~blank).alias(f"{name}_invalid")]
    per_column = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name}_missing").alias("missing_count"),
                 F.col(f"{name}_invalid").alias("invalid_count")) for name in values])).alias("c")
    return lines.groupBy(F.col(file_column).alias("file_name")).agg(*counts).select(
        F.lit(feed).alias("feed"), "file_name", "line_count", per_column).select(
        "feed", "file_name", "c.column_name", "line_count", "c.missing_count", "c.invalid_count").where(
        F.col("missing_count") + F.col("invalid_count") > 0)


def strict_schema_report(raw_loans: DataFrame, raw_payments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Which file broke which column of its feed's silver schema, and how often.

    The checks are those of the silver jobs, so a line is kept out of silver
    exactly when one of its columns is counted here. Every line and every
    failing column counts. A value is missing when it is null, empty or only spaces.
    """
    terms = F.col("raw.loan_terms")
    loan_values = {name: F.col(f"raw.{name}") for name in ("loan_id", "origination_date", "currency")} | {
        name: terms.getField(name) for name in ("principal_amount", "term_months")}
    payment_values = {name: F.col(name) for name in payment_check_columns()}
    return _failing_values(typed_loan_lines(raw_loans, lookup), "loans", "extract_file", loan_values).unionByName(
        _failing_values(with_check_result(raw_payments), "payments", "source_file", payment_values))
