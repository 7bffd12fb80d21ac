"""Spark jobs against independent DuckDB statements over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlake.plans import batch_jobs, io_jobs
from ledgerlake.sql import oracle_statements
from tests.frames import duck_rows, spark_rows

TABLES = ["currency_lookup", "fx_responses", "fx_landed", "loan_extracts", "payment_drops"]


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.mark.parametrize("name", sorted(oracle_statements()))
def test_matches_duckdb(spark, folder, name):
    job = getattr(io_jobs, name, None) or getattr(batch_jobs, name)
    df = job(spark, folder)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(_duck(folder), oracle_statements()[name], cols)
    assert sum(got.values()) == sum(want.values())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"{name}: {len(missing)} missing, e.g. {list(missing)[:2]}; extra {list(extra)[:2]}"
