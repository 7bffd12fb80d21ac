"""Loan operators: flattening nested extracts, typing and validation, silver deduplication and audits.

A loan is keyed by its normalised id. Among valid lines the one from the
greatest extract file wins, then the greatest typed row, so a corrected
re-delivery replaces the first one. The winner keeps the raw line it came from
so that quality checks can look at the text as delivered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerlake.functions.dates import parse_origination_date
from ledgerlake.functions.money import MONEY, monthly_emi
from ledgerlake.functions.text import normalize_email
from ledgerlake.schemas import LOAN_RECORD_SCHEMA, LOAN_SILVER_COLUMNS
from ledgerlake.sources.tables import bounded_broadcast

LOOKUP_BROADCAST_ROWS = 100_000


# ---------------------------------------------------------------- flattening

def snake_case(name: str) -> str:
    """A field name in lower-case snake_case."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """The paths of all non-struct fields, in schema order."""
    out: list[tuple[str, ...]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append(path)
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Every leaf field as a column named by its snake_case path; a null parent gives null leaves.

    Two paths mapping to one name is an error rather than a silent drop.
    """
    cols = []
    seen: dict[str, tuple[str, ...]] = {}
    for path in leaf_paths(df.schema):
        name = "_".join(snake_case(p) for p in path)
        if name in seen:
            raise ValueError(f"flattened name {name!r} comes from both {seen[name]} and {path}")
        seen[name] = path
        ref = F.col(f"`{path[0]}`")
        for part in path[1:]:
            ref = ref.getField(part)
        cols.append(ref.alias(name))
    return df.select(*cols)


# ---------------------------------------------------------------- typing and validation

def _trim(c: Column) -> Column:
    return F.trim(c)


# Why a line is kept out of silver, by the first column that fails.
LOAN_REASONS = {
    "loan_id": "missing_loan_id",
    "origination_date": "invalid_origination_date",
    "currency": "unknown_currency",
    "principal_amount": "missing_principal",
    "term_months": "missing_term",
}


def loan_check_columns() -> dict[str, Column]:
    """Per checked column, an expression that is true when its typed value passes; ``_code`` is the currency's match in the lookup."""
    return {
        "loan_id": F.coalesce(F.col("loan_id") != "", F.lit(False)),
        "origination_date": F.col("origination_date").isNotNull(),
        "currency": F.col("_code").isNotNull(),
        "principal_amount": F.col("principal_amount").isNotNull(),
        "term_months": F.col("term_months").isNotNull(),
    }


def typed_loan_lines(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every raw loan line typed into silver columns, with all its failing columns, a quarantine reason
    (null when valid) and the raw record kept as the struct column ``raw``."""
    codes = bounded_broadcast(lookup.select(F.col("currency").alias("_code")).distinct(), LOOKUP_BROADCAST_ROWS)
    bd, lt = F.col("borrower_details"), F.col("loan_terms")
    rp, dm, fs = F.col("risk_profile"), F.col("device_metadata"), F.col("funding_status")
    pi, ct = bd.getField("personal_info"), bd.getField("contact")
    gps = dm.getField("gps_coordinates")
    dob_text = _trim(pi.getField("dob"))
    supplied = lt.getField("monthly_emi").try_cast(MONEY)
    principal = lt.getField("principal_amount").try_cast(MONEY)
    apr = lt.getField("apr_pct")
    term = lt.getField("term_months").try_cast("int")
    typed = raw.select(
        F.lower(_trim(F.col("loan_id"))).alias("loan_id"),
        parse_origination_date(F.col("origination_date")).alias("origination_date"),
        F.upper(_trim(F.col("currency"))).alias("currency"),
        _trim(F.col("customer_location")).alias("customer_location"),
        _trim(F.col("status")).alias("status"),
        _trim(pi.getField("first_name")).alias("first_name"),
        _trim(pi.getField("last_name")).alias("last_name"),
        _trim(pi.getField("psn")).alias("psn"),
        F.when(dob_text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(dob_text, "yyyy-MM-dd")).alias("dob"),
        normalize_email(ct.getField("email")).alias("email"),
        _trim(ct.getField("phone")).alias("phone"),
        _trim(lt.getField("product_type")).alias("product_type"),
        principal.alias("principal_amount"),
        apr.alias("apr_pct"),
        term.alias("term_months"),
        F.coalesce(supplied, monthly_emi(principal, apr, term)).alias("monthly_emi"),
        rp.getField("internal_credit_score").try_cast("int").alias("internal_credit_score"),
        _trim(rp.getField("risk_tier")).alias("risk_tier"),
        rp.getField("decision_latency_ms").try_cast("int").alias("decision_latency_ms"),
        _trim(rp.getField("liveness_check_status")).alias("liveness_check_status"),
        _trim(dm.getField("device_os")).alias("device_os"),
        _trim(dm.getField("app_version")).alias("app_version"),
        _trim(dm.getField("ip_address")).alias("ip_address"),
        gps.getField("lat").alias("gps_lat"),
        gps.getField("lon").alias("gps_lon"),
        _trim(fs.getField("disbursement_method")).alias("disbursement_method"),
        _trim(fs.getField("destination_bank")).alias("destination_bank"),
        F.col("extract_file"),
        F.struct(*[F.col(f.name) for f in LOAN_RECORD_SCHEMA.fields]).alias("raw"),
    )
    checked = typed.join(codes, typed["currency"] == codes["_code"], "left")
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in loan_check_columns().items()]))
    reason = F.coalesce(*[F.when(~ok, F.lit(LOAN_REASONS[name])) for name, ok in loan_check_columns().items()])
    return checked.select(*LOAN_SILVER_COLUMNS, "raw", failed.alias("failed_columns"), reason.alias("quarantine_reason"))


def loan_quarantine(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw loan lines that fail validation, with the reason."""
    lines = typed_loan_lines(raw, lookup).where(F.col("quarantine_reason").isNotNull())
    return lines.select("raw.*", "extract_file", "quarantine_reason")


def latest_loan_rows(typed: DataFrame, keep_raw: bool = True) -> DataFrame:
    """One row per loan id among valid lines: greatest extract file, then the greatest row.

    With ``keep_raw`` the raw record is the last member of the compared struct,
    so the winner also names one delivered line; without it the comparison is
    narrower and cheaper, and the silver columns are the same.
    """
    valid = typed.where(F.col("quarantine_reason").isNull())
    rest = [c for c in LOAN_SILVER_COLUMNS if c not in ("loan_id", "extract_file")]
    members = ["extract_file", *rest] + (["raw"] if keep_raw else [])
    best = F.max(F.struct(*members)).alias("w")
    out = [F.col(f"w.{c}").alias(c) for c in rest] + [F.col("w.extract_file").alias("extract_file")]
    if keep_raw:
        out.append(F.col("w.raw").alias("raw"))
    return valid.groupBy("loan_id").agg(best).select("loan_id", *out)


def loans_silver(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Flat, typed, cleaned loans: one row per loan, latest extract winning."""
    return latest_loan_rows(typed_loan_lines(raw, lookup).drop("raw"), keep_raw=False).select(*LOAN_SILVER_COLUMNS)


def latest_extract(extracts: DataFrame) -> DataFrame:
    """Rows of the newest extract only (greatest extract_file in text order)."""
    newest = extracts.agg(F.max("extract_file")).first()[0]
    return extracts.where(F.col("extract_file") == F.lit(newest))  # reaches the scan, which skips row groups


# ---------------------------------------------------------------- checks on the delivered text

def loan_quality_flags(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per silver loan, data-quality flags read from the line it came from, and their count."""
    rows = latest_loan_rows(typed_loan_lines(raw, lookup))
    r = F.col("raw")
    psn = r.getField("borrower_details").getField("personal_info").getField("psn")
    gps = r.getField("device_metadata").getField("gps_coordinates")
    email = r.getField("borrower_details").getField("contact").getField("email")
    liveness = r.getField("risk_profile").getField("liveness_check_status")
    flags = {
        "missing_psn": psn.isNull() | (F.trim(psn) == ""),
        "missing_gps": gps.isNull() | gps.getField("lat").isNull() | gps.getField("lon").isNull(),
        "non_iso_date": ~F.coalesce(r.getField("origination_date").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.lit(True)),
        "manual_review": F.coalesce(F.upper(F.trim(liveness)) == "MANUAL_REVIEW", F.lit(False)),
        "tagged_email": F.coalesce(F.substring_index(email, "@", 1).contains("+"), F.lit(False)),
    }
    count = sum((F.when(c, 1).otherwise(0) for c in flags.values()), F.lit(0))
    return rows.select("loan_id", *[c.alias(n) for n, c in flags.items()], count.cast("int").alias("flag_count"))


def instalment_recheck(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The supplied instalment against round(principal x (1 + apr/100) / term, 2) in exact decimals."""
    rows = latest_loan_rows(typed_loan_lines(raw, lookup))
    supplied = F.col("raw").getField("loan_terms").getField("monthly_emi").try_cast(MONEY)
    computed = monthly_emi(F.col("principal_amount"), F.col("apr_pct"), F.col("term_months"))
    staged = rows.select("loan_id", "principal_amount", "apr_pct", "term_months",
                         supplied.alias("supplied_emi"), computed.alias("computed_emi"))
    missing = F.col("supplied_emi").isNull() | F.col("computed_emi").isNull()
    return staged.select(
        "*",
        (F.col("supplied_emi") - F.col("computed_emi")).cast(MONEY).alias("difference"),
        F.when(missing, F.lit("missing")).when(F.col("supplied_emi") == F.col("computed_emi"), F.lit("match"))
        .otherwise(F.lit("mismatch")).alias("check"),
    ).withColumn("difference", F.when(~missing, F.col("difference")))


def borrower_contact_history(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Versions of each loan's contact details across extract re-deliveries, numbered from 1.

    When one extract holds two contacts of a loan, both versions may start at that file.
    """
    valid = typed_loan_lines(raw, lookup).where(F.col("quarantine_reason").isNull())
    contacts = valid.select("loan_id", "extract_file", "email", "phone").distinct()
    order = Window.partitionBy("loan_id").orderBy("extract_file", "email", "phone")
    prev_email = F.lag("email").over(order)
    prev_phone = F.lag("phone").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(F.col("email").eqNullSafe(prev_email) & F.col("phone").eqNullSafe(prev_phone))
    starts = contacts.withColumn("changed", changed).where("changed")
    nxt = F.lead("extract_file").over(order)
    return starts.select(
        "loan_id", F.row_number().over(order).alias("version"), "email", "phone", F.col("extract_file").alias("valid_from_file"),
        nxt.alias("valid_to_file"),
    ).withColumn("is_current", F.col("valid_to_file").isNull())


def loan_load_audit(raw: DataFrame, lookup: DataFrame, silver: DataFrame) -> DataFrame:
    """Per extract file: every raw line is quarantined, kept (a silver row) or superseded."""
    typed = typed_loan_lines(raw, lookup)
    valid = F.col("quarantine_reason").isNull()
    per_file = typed.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid).alias("quarantined_rows"),
        F.count_distinct(F.when(valid, F.col("loan_id"))).alias("distinct_loans"),
    )
    repeats = (
        raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("extract_file").agg(F.sum(F.col("n") - 1).cast("bigint").alias("exact_repeats"))
    )
    kept = silver.groupBy("extract_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    out = per_file.join(kept, "extract_file", "left").join(repeats, "extract_file", "left")
    kept_rows = F.coalesce("kept_rows", F.lit(0)).cast("bigint")
    return out.select(
        "extract_file", "raw_rows", "quarantined_rows", kept_rows.alias("kept_rows"),
        (F.col("raw_rows") - F.col("quarantined_rows") - kept_rows).alias("superseded_rows"),
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        "distinct_loans",
    )
