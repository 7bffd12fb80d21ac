"""Incremental jobs: reruns add nothing, waves equal one load, late and corrected rows land right."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake.operators import fx
from tests.frames import spark_rows

RESPONSES = "request_id bigint, fetched_at timestamp, status_code int, body string"


def body(quote_unix: int, php: float, pretty: bool = False) -> str:
    # Made-up provider payloads for the test.
    doc = {"result": "success", "time_last_update_unix": quote_unix, "time_next_update_unix": quote_unix + 86400,
           "base_code": "USD", "rates": {"USD": 1, "PHP": php, "EUR": 0.9}}
    return json.dumps(doc, indent=2) if pretty else json.dumps(doc)


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


DAY = 86400
T0 = 1704067201  # 2024-01-01 00:00:01 UTC


def landed_row(i, quote, php):
    day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
    path = f"landing_date={day.isoformat()}/exchange_rates_{day.isoformat()}_0900{i:02d}.json"
    return (path, day, "success", "USD", quote, quote + DAY, {"USD": 1.0, "PHP": php, "NEW": None})


def drop(txn, loan, amount, status, ts, source):
    return (txn, loan, amount, "PHP", "Philippines", "GCash", status, ts, source)


def test_silver_stream_rows_equal_batch_rows(spark, sf001):
    landed = spark.read.parquet(f"{sf001}/fx_landed.parquet")
    rows = fx.fx_silver_rows(landed.withColumn("ingestion_timestamp", F.current_timestamp()))
    cols = ["source_currency", "exchange_rate_timestamp", "target_currency", "exchange_rate"]
    assert spark_rows(rows, cols) == spark_rows(fx.fx_quotes(landed), cols)
