"""Default-risk model: learns a default probability for new loans from origination attributes.

Labels come from loan state at a cut-off day; features are only what is known
at origination (never payments). Training uses loans originated before the
training end, scoring the holdout window after it. Spark ML trains the model
distributed; the fitted model is a handful of coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

CATEGORICAL = ["product_type", "risk_tier", "device_os", "disbursement_method", "liveness_check_status", "region"]
NUMERIC = ["principal_usd", "apr_pct", "term_months", "internal_credit_score"]


def model_features(loans: DataFrame, new_loans: DataFrame, state: DataFrame) -> DataFrame:
    """Origination-time features and the default label per loan (no payment information)."""
    attrs = loans.select("loan_id", "origination_date", "product_type", "apr_pct", "term_months",
                         "internal_credit_score", "risk_tier", "device_os", "disbursement_method",
                         "liveness_check_status")
    usd = new_loans.select("loan_id", "principal_usd", "region")
    label = state.select("loan_id", (F.col("state") == "Default").alias("defaulted"))
    rows = attrs.join(usd, "loan_id", "left").join(label, "loan_id")
    casts = [F.col(c).cast("double").alias(c) for c in NUMERIC]
    cats = [F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL]
    return rows.select("loan_id", "origination_date", "defaulted", *casts, *cats)


def default_risk_model(loans: DataFrame, new_loans: DataFrame, state: DataFrame,
                       train_before: str | dt.date = "2024-07-01", holdout_end: str | dt.date = "2024-12-31") -> DataFrame:
    """Holdout loans with their predicted default probability and the observed label."""
    data = model_features(loans, new_loans, state)
    start = F.lit(str(train_before)).cast("date")
    end = F.lit(str(holdout_end)).cast("date")
    train = data.where(F.col("origination_date") < start)
    holdout = data.where((F.col("origination_date") >= start) & (F.col("origination_date") <= end))
    stages = [
        Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_f" for c in NUMERIC], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["numeric_s", *[f"{c}_v" for c in CATEGORICAL]], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                           maxIter=100),
    ]
    labelled = train.withColumn("label", F.col("defaulted").cast("double")).persist()  # every stage reads it
    model = Pipeline(stages=stages).fit(labelled)
    labelled.unpersist()
    scored = model.transform(holdout.withColumn("label", F.col("defaulted").cast("double")))
    return scored.select("loan_id", vector_to_array("probability")[1].alias("default_probability"), "defaulted")
