"""Borrower identity: clusters of loans linked by shared identifiers, and shared device addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.text import borrower_key, phone_digits
from ledgerlake.operators.components import connected_components
from ledgerlake.sources.tables import store

MIN_PHONE_DIGITS = 7


def identity_links(loans: DataFrame) -> DataFrame:
    """Edges from each loan to the identifiers it carries: national id, email and phone digits.

    Loans sharing an identifier meet at its node, so a link never needs the pairs
    of loans behind a popular identifier. Blank identifiers link nothing.
    """
    psn = F.trim(F.col("psn"))
    digits = phone_digits(F.col("phone"))
    nodes = F.array_compact(F.array(
        F.when(psn != "", F.concat(F.lit("psn:"), psn)),
        F.when(F.trim("email") != "", F.concat(F.lit("email:"), F.col("email"))),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), digits)),
    ))
    return loans.select("loan_id", F.explode(nodes).alias("node")).distinct()


def connected_loans(loans: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every loan with the least loan id of its connected group."""
    return loans.select("loan_id").distinct().join(linked_groups(edges), "loan_id", "left").select(
        "loan_id", F.coalesce("label", "loan_id").alias("label"))


def linked_groups(edges: DataFrame) -> DataFrame:
    """The label of each loan that shares an identifier with another.

    Each loan is linked to the least loan of each of its identifiers, which
    connects the same loans. Identifiers of one loan, most of them, then drop
    out before the links are followed.
    """
    edges = store(edges, "identity-links")
    shared = edges.groupBy("node").agg(F.min("loan_id").alias("least"), F.max("loan_id").alias("_most")).where("least < _most")
    links = edges.join(shared.drop("_most"), "node").where(F.col("loan_id") > F.col("least"))
    return connected_components(links, "loan_id", "least").toDF("loan_id", "label")


def borrower_identity_clusters(loans: DataFrame) -> DataFrame:
    """Per loan: its identity cluster (least loan id), the cluster size and the distinct borrower keys in it."""
    loans = store(loans.where("loan_id IS NOT NULL").select(
        "loan_id", "psn", "email", "phone", borrower_key(F.col("first_name"), F.col("last_name"), F.col("dob")).alias("bk")), "identities")
    keyed = store(loans.select("loan_id", "bk").join(linked_groups(identity_links(loans)), "loan_id", "left").select(
        "loan_id", F.coalesce("label", "loan_id").alias("label"), "bk"), "labelled-loans")
    sizes = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"),
                                       F.count_distinct("bk").alias("borrower_keys"))
    return keyed.join(sizes, "label").select("loan_id", F.col("label").alias("cluster_id"), "cluster_size",
                                             "borrower_keys")


def shared_device_ips(loans: DataFrame, min_borrowers: int = 5) -> DataFrame:
    """IP addresses used by loans of at least ``min_borrowers`` distinct borrowers."""
    ip = F.trim(F.col("ip_address"))
    rows = loans.where(ip.isNotNull() & (ip != "")).select(
        ip.alias("ip_address"), "origination_date", "liveness_check_status",
        borrower_key(F.col("first_name"), F.col("last_name"), F.col("dob")).alias("bk"))
    return rows.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_distinct("bk").alias("borrower_count"),
        F.min("origination_date").alias("first_origination"),
        F.max("origination_date").alias("last_origination"),
        F.count_if(F.col("liveness_check_status") == "MANUAL_REVIEW").alias("manual_review_count"),
    ).where(F.col("borrower_count") >= min_borrowers)
