"""Declared schemas of the raw inputs and the column order of the silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

FX_RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A landed payload as bronze reads it. ``rates`` is a map so that a currency
# first seen in a later file is kept instead of being dropped by a pinned struct.
FX_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("result", T.StringType()),
    T.StructField("base_code", T.StringType()),
    T.StructField("time_last_update_unix", T.LongType()),
    T.StructField("time_next_update_unix", T.LongType()),
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
])

FX_LANDED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landing_date", T.DateType()),
    T.StructField("result", T.StringType()),
    T.StructField("base_code", T.StringType()),
    T.StructField("time_last_update_unix", T.LongType()),
    T.StructField("time_next_update_unix", T.LongType()),
    T.StructField("rates", T.MapType(T.StringType(), T.DoubleType())),
])

LOAN_RECORD_SCHEMA = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("origination_date", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("customer_location", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("borrower_details", T.StructType([
        T.StructField("personal_info", T.StructType([
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("psn", T.StringType()),
            T.StructField("dob", T.StringType()),
        ])),
        T.StructField("contact", T.StructType([
            T.StructField("email", T.StringType()),
            T.StructField("phone", T.StringType()),
        ])),
    ])),
    T.StructField("loan_terms", T.StructType([
        T.StructField("product_type", T.StringType()),
        T.StructField("principal_amount", T.DoubleType()),
        T.StructField("apr_pct", T.DoubleType()),
        T.StructField("term_months", T.LongType()),
        T.StructField("monthly_emi", T.DoubleType()),
    ])),
    T.StructField("risk_profile", T.StructType([
        T.StructField("internal_credit_score", T.LongType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("decision_latency_ms", T.LongType()),
        T.StructField("liveness_check_status", T.StringType()),
    ])),
    T.StructField("device_metadata", T.StructType([
        T.StructField("device_os", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("gps_coordinates", T.StructType([
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ])),
    ])),
    T.StructField("funding_status", T.StructType([
        T.StructField("disbursement_method", T.StringType()),
        T.StructField("destination_bank", T.StringType()),
    ])),
])

LOAN_EXTRACT_SCHEMA = T.StructType(LOAN_RECORD_SCHEMA.fields + [T.StructField("extract_file", T.StringType())])

# Column order of a payment CSV drop, as the gateway writes it.
PAYMENT_CSV_COLUMNS = [
    "transaction_id", "loan_reference_id", "amount", "currency", "customer_location",
    "payment_channel", "status", "transaction_timestamp",
]
PAYMENT_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PAYMENT_CSV_COLUMNS])
PAYMENT_DROP_SCHEMA = T.StructType(PAYMENT_CSV_SCHEMA.fields + [T.StructField("source_file", T.StringType())])

LOAN_SILVER_COLUMNS = [
    "loan_id", "origination_date", "currency", "customer_location", "status", "first_name", "last_name",
    "psn", "dob", "email", "phone", "product_type", "principal_amount", "apr_pct", "term_months",
    "monthly_emi", "internal_credit_score", "risk_tier", "decision_latency_ms", "liveness_check_status",
    "device_os", "app_version", "ip_address", "gps_lat", "gps_lon", "disbursement_method",
    "destination_bank", "extract_file",
]

PAYMENT_SILVER_COLUMNS = [
    "transaction_id", "loan_reference_id", "amount", "currency", "customer_location", "payment_channel",
    "status", "transaction_timestamp", "payment_date", "source_file",
]

FX_SILVER_COLUMNS = [
    "source_currency", "exchange_rate_timestamp", "target_currency", "exchange_rate",
    "bronze_ingestion_timestamp", "silver_processing_timestamp",
]

PAYMENT_STATUSES = ["SETTLED", "FAILED", "PENDING"]
RISK_TIERS = ["A+", "A", "B", "C", "Subprime"]
