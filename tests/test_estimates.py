"""Approximate and learned outputs checked against exact answers on the sample tables."""

from __future__ import annotations

from pyspark.sql import Window, functions as F

from ledgerlake.plans import batch_jobs


def test_distinct_payers_within_bounds(spark, sf001):
    approx = batch_jobs.approx_distinct_payers_daily(spark, sf001)
    silver = batch_jobs.payments_silver(spark, sf001).where("status = 'SETTLED'")
    exact = silver.groupBy("payment_date", "currency").agg(F.count_distinct("loan_reference_id").alias("n"),
                                                          F.count(F.lit(1)).alias("rows"))
    joined = approx.join(exact, ["payment_date", "currency"], "full_outer")
    bad = joined.where(
        F.col("approx_loans").isNull() | F.col("n").isNull() | (F.col("settled_count") != F.col("rows"))
        | ((F.col("n") < 50) & (F.col("approx_loans") != F.col("n")))
        | (F.abs(F.col("approx_loans") - F.col("n")) > 0.05 * F.col("n")))
    assert bad.count() == 0


def test_quantiles_have_small_rank_error(spark, sf001):
    q = batch_jobs.payment_amount_quantiles(spark, sf001)
    amounts = batch_jobs.payments_silver(spark, sf001).where("status = 'SETTLED' AND amount IS NOT NULL") \
        .select("currency", "payment_channel", F.col("amount").cast("double").alias("a"))
    joined = amounts.join(q, ["currency", "payment_channel"])
    for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        shares = joined.groupBy("currency", "payment_channel").agg(
            (F.count_if(F.col("a") < F.col(col)) / F.count(F.lit(1))).alias("below"),
            (F.count_if(F.col("a") <= F.col(col)) / F.count(F.lit(1))).alias("at_or_below"),
            F.count_if(F.col("a") == F.col(col)).alias("hits"))
        bad = shares.where((F.col("below") > p + 0.01) | (F.col("at_or_below") < p - 0.01) | (F.col("hits") == 0))
        assert bad.count() == 0, col


def _auc(df, score: str) -> float:
    """Rank-based AUC (ties share their average rank)."""
    ranked = df.withColumn("r", F.rank().over(Window.orderBy(score)).cast("double")) \
        .withColumn("r", F.avg("r").over(Window.partitionBy(score)) + (F.count(F.lit(1)).over(
            Window.partitionBy(score)) - 1) / 2.0)
    stats = ranked.agg(F.sum(F.when(F.col("defaulted"), F.col("r"))).alias("rs"),
                       F.count_if(F.col("defaulted")).alias("pos"), F.count_if(~F.col("defaulted")).alias("neg")).first()
    return (stats.rs - stats.pos * (stats.pos + 1) / 2) / (stats.pos * stats.neg)


def test_risk_model_beats_score_ranking(spark, sf001):
    scored = batch_jobs.default_risk_model(spark, sf001)
    loans = batch_jobs.loans_silver(spark, sf001).select("loan_id", "internal_credit_score")
    rows = scored.join(loans, "loan_id").withColumn("neg_score", -F.col("internal_credit_score").cast("double"))
    assert rows.where((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0
    model_auc = _auc(rows, "default_probability")
    score_auc = _auc(rows.where(F.col("neg_score").isNotNull()), "neg_score")
    assert model_auc >= score_auc - 0.02
    again = batch_jobs.default_risk_model(spark, sf001)
    diff = scored.join(again.withColumnRenamed("default_probability", "p2"), ["loan_id", "defaulted"])
    assert diff.where(F.abs(F.col("default_probability") - F.col("p2")) > 1e-12).count() == 0
