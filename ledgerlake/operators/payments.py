"""Payment operators: typing checks, silver deduplication, loan attributes, USD restatement and audits.

A payment is keyed by (transaction_id, loan_reference_id) because gateway ids
carry only 40 random bits. The latest delivery of a key wins (greatest source
file, then the greatest typed row), so a PENDING payment re-sent later ends
with its final status. Winners are picked with a max over a struct, a partial
aggregate, so re-deliveries are reduced on the map side before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.functions.dates import file_name_date, parse_gateway_timestamp, year_month
from ledgerlake.functions.money import MONEY, convert_to_usd, money_sum
from ledgerlake.operators.fx import usd_daily_rates
from ledgerlake.schemas import PAYMENT_CSV_COLUMNS, PAYMENT_SILVER_COLUMNS, PAYMENT_STATUSES

KEY = ["transaction_id", "loan_reference_id"]
# The largest rate calendar (currencies x days) that is broadcast to the payments.
CALENDAR_BROADCAST_ROWS = 2_000_000


def _t(name: str) -> Column:
    return F.trim(F.col(name))


def _amount_text() -> Column:
    return F.regexp_replace(_t("amount"), ",", "")


def payment_check_columns() -> dict[str, Column]:
    """Per checked column, an expression that is true when the raw value passes."""
    return {
        "transaction_id": F.coalesce(F.length(_t("transaction_id")) > 0, F.lit(False)),
        "loan_reference_id": F.coalesce(F.length(_t("loan_reference_id")) > 0, F.lit(False)),
        "amount": F.coalesce(_amount_text().rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"), F.lit(False)),
        "currency": F.coalesce(F.upper(_t("currency")).rlike(r"^[A-Z]{3}\z"), F.lit(False)),
        "status": F.coalesce(F.upper(_t("status")).isin(*PAYMENT_STATUSES), F.lit(False)),
        "transaction_timestamp": parse_gateway_timestamp(F.col("transaction_timestamp")).isNotNull(),
    }


def failed_columns() -> Column:
    """The failing columns of a raw payment line, in table order; empty when it passes."""
    checks = payment_check_columns()
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]))


def with_check_result(raw: DataFrame) -> DataFrame:
    """Raw payment lines with the list of their failing columns."""
    return raw.withColumn("failed_columns", failed_columns())


def payment_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines failing a check, unchanged, with the failing columns named."""
    cols = PAYMENT_CSV_COLUMNS + ["source_file"]
    # Few lines fail, so only those have their columns named.
    return with_check_result(raw.where(~_passes())).select(*cols, "failed_columns")


def _passes() -> Column:
    """Whether a raw line passes every check; never null."""
    return reduce(and_, payment_check_columns().values())


def valid_payment_lines(raw: DataFrame) -> DataFrame:
    """Raw lines passing every check."""
    return raw.where(_passes())


def type_payments(valid: DataFrame) -> DataFrame:
    """Normalised key and typed columns of checked payment lines (one row per line)."""
    ts = parse_gateway_timestamp(F.col("transaction_timestamp"))
    return valid.select(
        F.upper(_t("transaction_id")).alias("transaction_id"),
        F.lower(_t("loan_reference_id")).alias("loan_reference_id"),
        _amount_text().try_cast(MONEY).alias("amount"),
        F.upper(_t("currency")).alias("currency"),
        _t("customer_location").alias("customer_location"),
        _t("payment_channel").alias("payment_channel"),
        F.upper(_t("status")).alias("status"),
        ts.alias("transaction_timestamp"),
        F.to_date(ts).alias("payment_date"),
        F.col("source_file"),
    )


def typed_payment_lines(raw: DataFrame) -> DataFrame:
    """Every passing raw line, keyed and typed (no deduplication)."""
    return type_payments(valid_payment_lines(raw))


def reconcile_drops(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per drop file, status and currency: the gateway's lines and amounts, and how much of them silver holds.

    A line reached silver when silver has its payment from the same file or a
    later one. Every line counts, repeats too; an amount that fails its check
    adds 0. Lines are summed per payment first, so the join moves one row each.
    """
    amount = F.when(payment_check_columns()["amount"], _amount_text().try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))
    lines = raw.select(
        F.upper(_t("transaction_id")).alias("transaction_id"), F.lower(_t("loan_reference_id")).alias("loan_reference_id"),
        "source_file", F.upper(_t("status")).alias("status"), F.upper(_t("currency")).alias("currency"),
        amount.alias("amount")).groupBy(*KEY, "source_file", "status", "currency").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    held = silver.select(*KEY, F.col("source_file").alias("held_from"))
    reached = F.coalesce(F.col("held_from") >= F.col("source_file"), F.lit(False))

    def total(column: str, where=None):
        value = F.col(column) if where is None else F.when(where, F.col(column)).otherwise(0)
        return F.sum(value).cast("bigint" if column == "lines" else MONEY)

    return lines.join(held, KEY, "left").groupBy("source_file", "status", "currency").agg(
        total("lines").alias("gateway_lines"), total("amount").alias("gateway_amount"),
        total("lines", reached).alias("silver_lines"), total("amount", reached).alias("silver_amount"),
        total("lines", ~reached).alias("missing_lines"), total("amount", ~reached).alias("missing_amount"))


def latest_per_key(typed: DataFrame) -> DataFrame:
    """One row per payment key: greatest source_file, then the greatest row left to right."""
    rest = [c for c in PAYMENT_SILVER_COLUMNS if c not in KEY and c != "source_file"]
    best = F.max(F.struct("source_file", *rest)).alias("w")
    return typed.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"w.{c}").alias(c) for c in rest],
                                                F.col("w.source_file").alias("source_file"))


def payments_silver(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated payments; rows failing checks never displace valid ones."""
    return latest_per_key(typed_payment_lines(raw)).select(*PAYMENT_SILVER_COLUMNS)


# ---------------------------------------------------------------- joins with loans and rates

def attach_loan_attributes(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Each payment with its loan's currency, location, instalment and product; orphans kept and flagged.

    A left join on the loan id. The loan side has one row per loan; a hot loan
    only skews the payment side, which adaptive execution splits.
    """
    lo = loans.select(
        F.col("loan_id").alias("loan_reference_id"),
        F.col("currency").alias("loan_currency"),
        F.col("customer_location").alias("loan_location"),
        "monthly_emi",
        "product_type",
        F.lit(True).alias("_known"),
    )
    joined = payments.join(lo, "loan_reference_id", "left")
    return joined.select(
        "transaction_id", "loan_reference_id", "payment_date", "amount", "currency", "status", "payment_channel",
        "loan_currency", "loan_location", "monthly_emi", "product_type",
        F.col("_known").isNull().alias("is_orphan"),
        F.when(F.col("_known").isNotNull(), F.col("currency") == F.col("loan_currency")).alias("currency_matches"),
    )


def payment_amount_classes(attached: DataFrame) -> DataFrame:
    """Each payment labelled orphan, currency_mismatch, no_instalment, under, exact or over, with the ratio to the instalment."""
    emi = F.col("monthly_emi")
    comparable = ~F.col("is_orphan") & F.col("currency_matches") & emi.isNotNull() & (emi != 0)
    cls = (
        F.when(F.col("is_orphan"), F.lit("orphan"))
        .when(~F.col("currency_matches"), F.lit("currency_mismatch"))
        .when(emi.isNull() | (emi == 0), F.lit("no_instalment"))
        .when(F.col("amount") < emi, F.lit("under"))
        .when(F.col("amount") == emi, F.lit("exact"))
        .when(F.col("amount") > emi, F.lit("over"))
    )
    ratio = F.when(comparable, F.round(F.try_divide(F.col("amount"), emi), 4)).cast("decimal(18,4)")
    return attached.select("transaction_id", "loan_reference_id", "status", "amount", "monthly_emi",
                           ratio.alias("ratio"), cls.alias("amount_class"))


# The largest number of currencies whose last known rate is broadcast.
LAST_RATE_BROADCAST_ROWS = 100_000


def attach_as_of_rate(df: DataFrame, date_col: str, fx_silver: DataFrame) -> DataFrame:
    """Add rate_date and usd_rate: the latest daily USD rate of the row's currency on or before ``date_col``.

    Days inside a currency's quoted span come from a calendar of carried-forward
    rates (currency x day, bounded by the calendar, not by the data); days after
    its last quote take the last rate. Both are equi-joins against small sides
    that are broadcast after a size check, so the fact side is never shuffled
    for the lookup and no hot currency lands in one task.
    """
    daily = usd_daily_rates(fx_silver)
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = daily.withColumn("_next", nxt)
    cal = spans.select(
        "currency",
        F.explode(F.sequence("rate_date", F.coalesce(F.date_sub("_next", 1), F.col("rate_date")))).alias(date_col),
        F.col("rate_date").alias("_cal_date"), F.col("usd_rate").alias("_cal_rate"))
    last = spans.where(F.col("_next").isNull()).select(
        "currency", F.col("rate_date").alias("_last_date"), F.col("usd_rate").alias("_last_rate"))
    # One small job over the daily rates sizes both sides before they are broadcast.
    sizes = spans.agg(
        F.sum(F.datediff(F.coalesce(F.date_sub("_next", 1), F.col("rate_date")), F.col("rate_date")) + 1),
        F.count_if(F.col("_next").isNull()),
    ).first()
    cal_rows, last_rows = (sizes[0] or 0), (sizes[1] or 0)
    if cal_rows <= CALENDAR_BROADCAST_ROWS:
        cal = F.broadcast(cal)
    if last_rows <= LAST_RATE_BROADCAST_ROWS:
        last = F.broadcast(last)
    joined = df.join(cal, ["currency", date_col], "left").join(last, "currency", "left")
    after = F.col(date_col) > F.col("_last_date")
    return joined.withColumn("rate_date", F.coalesce("_cal_date", F.when(after, F.col("_last_date")))) \
        .withColumn("usd_rate", F.coalesce("_cal_rate", F.when(after, F.col("_last_rate")))) \
        .drop("_cal_date", "_cal_rate", "_last_date", "_last_rate")


def payments_currency_adjusted(payments: DataFrame, fx_silver: DataFrame) -> DataFrame:
    """Every payment restated in USD at the latest daily rate on or before its payment date."""
    joined = attach_as_of_rate(payments, "payment_date", fx_silver)
    return joined.select(
        "transaction_id", "loan_reference_id", "payment_date", "currency", "amount", "status", "payment_channel",
        "rate_date", "usd_rate", convert_to_usd(F.col("amount"), F.col("usd_rate")).alias("amount_usd"),
    )


# ---------------------------------------------------------------- audits over raw lines

def payment_redelivery_audit(raw: DataFrame) -> DataFrame:
    """Payment keys delivered more than once: deliveries, distinct versions, files and statuses seen."""
    typed = typed_payment_lines(raw)
    version = F.struct(*[c for c in PAYMENT_SILVER_COLUMNS if c != "source_file"])
    return (
        typed.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("deliveries") > 1)
        .withColumn("status_changed", F.size("statuses") >= 2)
    )


def transaction_id_collisions(raw: DataFrame) -> DataFrame:
    """Gateway ids used by payments of two or more different loans."""
    keys = valid_payment_lines(raw).select(
        F.upper(_t("transaction_id")).alias("transaction_id"),
        F.lower(_t("loan_reference_id")).alias("loan_reference_id"))
    per_pair = keys.groupBy("transaction_id", "loan_reference_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("transaction_id").agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.sum("n").cast("bigint").alias("row_count"),
            F.array_sort(F.collect_list("loan_reference_id")).alias("loan_ids"),
        ).where(F.col("loan_count") >= 2)
    )


def pending_payment_outcomes(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Every key ever reported PENDING: its final status and, when resolved, the drop and days it took."""
    pending = (
        typed_payment_lines(raw).where(F.col("status") == "PENDING")
        .groupBy(*KEY).agg(F.min("source_file").alias("first_pending_file"))
    )
    final = silver.select(*KEY, "payment_date", F.col("status").alias("final_status"),
                          F.col("source_file").alias("final_file"))
    resolved = F.col("final_status") != "PENDING"
    return pending.join(final, KEY, "left").select(
        *KEY, "payment_date", "first_pending_file", "final_status",
        resolved.alias("resolved"),
        F.when(resolved, F.col("final_file")).alias("resolution_file"),
        F.when(resolved, F.datediff(file_name_date(F.col("final_file")),
                                    file_name_date(F.col("first_pending_file")))).cast("int")
        .alias("days_to_resolution"),
    )


def late_payment_deliveries(raw: DataFrame) -> DataFrame:
    """Per drop date and channel: lines, lines delivered more than a day after the payment, and their settled amount."""
    typed = typed_payment_lines(raw).withColumn("drop_date", file_name_date(F.col("source_file")))
    delay = F.datediff("drop_date", "payment_date")
    late = delay > 1
    return typed.groupBy("drop_date", "payment_channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
        F.coalesce(money_sum(F.when(late & (F.col("status") == "SETTLED"), F.col("amount"))),
                   F.lit(0).cast(MONEY)).alias("late_settled_amount"),
    )


def payment_load_audit(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per drop file: every raw line is rejected, kept (a silver row) or superseded."""
    checked = with_check_result(raw)
    per_file = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.size("failed_columns") > 0).alias("rejected_rows"),
    )
    cols = PAYMENT_CSV_COLUMNS + ["source_file"]
    repeats = (
        raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source_file").agg(F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeats"))
    )
    kept = silver.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        money_sum(F.when(F.col("status") == "SETTLED", F.col("amount"))).alias("settled_amount"),
    )
    out = per_file.join(kept, "source_file", "left").join(repeats, "source_file", "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "source_file", "raw_rows", "rejected_rows", kept_rows.alias("kept_rows"),
        (F.col("raw_rows") - F.col("rejected_rows") - kept_rows).alias("superseded_rows"),
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce("settled_amount", F.lit(0).cast(MONEY)).alias("settled_amount"),
    )


# ---------------------------------------------------------------- payment analytics

def top_loans_by_payments(silver: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` loans per currency by settled amount (ties by loan id).

    Totals are pre-aggregated per loan; the rank filter lets Spark keep only
    the top ``k`` per currency in each task before the final shuffle.
    """
    totals = silver.where(F.col("status") == "SETTLED").groupBy("currency", "loan_reference_id").agg(
        money_sum("amount").alias("settled_amount"), F.count(F.lit(1)).alias("settled_count"))
    w = Window.partitionBy("currency").orderBy(F.desc("settled_amount"), "loan_reference_id")
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("currency", F.col("rank").cast("int").alias("rank"), "loan_reference_id", "settled_amount",
                "settled_count")
    )


def approx_distinct_payers_daily(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct paying loans per day and currency with a mergeable HLL sketch.

    With 2^14 buckets the relative standard error is under 1%; small groups are
    counted exactly because the sketch keeps distinct hashes until it fills.
    """
    settled = silver.where(F.col("status") == "SETTLED")
    return settled.groupBy("payment_date", "currency").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_reference_id", lg_k)).cast("double").alias("approx_loans"),
        F.count(F.lit(1)).alias("settled_count"),
    ).select("payment_date", "currency", F.round("approx_loans", 0).alias("approx_loans"), "settled_count")


def payment_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of settled amounts (rank error about 1/accuracy)."""
    settled = silver.where((F.col("status") == "SETTLED") & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return settled.groupBy("currency", "payment_channel").agg(
        F.count(F.lit(1)).alias("settled_count"), q.alias("q")
    ).select("currency", "payment_channel", "settled_count", F.col("q")[0].alias("p50"),
             F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def channel_failure_rates(silver: DataFrame, recovery_days: int = 7) -> DataFrame:
    """Attempts, failures and failures recovered by a settled payment within ``recovery_days`` after.

    Payments are first counted per loan, day and channel. A window over the days
    of a loan then looks ahead for a settled payment, so its size follows the calendar, not the
    payments, and nothing has to be joined or sent to every task.
    """
    daily = silver.groupBy("loan_reference_id", "payment_date", "payment_channel").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "SETTLED").alias("settled"))
    ahead = Window.partitionBy("loan_reference_id").orderBy(F.unix_date("payment_date")).rangeBetween(1, recovery_days)
    # A payment without a loan or a day is never recovered.
    recovered = F.col("loan_reference_id").isNotNull() & F.col("payment_date").isNotNull() & (F.max("settled").over(ahead) > 0)
    flagged = daily.withColumn("recovered", F.when(recovered, F.col("failed")).otherwise(0))
    return flagged.groupBy("payment_channel", year_month(F.col("payment_date")).alias("year_month")).agg(
        F.sum("attempts").alias("attempts"), F.sum("failed").alias("failed"), F.sum("recovered").alias("recovered"),
    ).select(
        "payment_channel", "year_month", "attempts", "failed",
        (F.col("failed") / F.col("attempts")).alias("failure_rate"), "recovered",
        F.when(F.col("failed") > 0, F.col("recovered") / F.col("failed")).alias("recovery_rate"),
    )
