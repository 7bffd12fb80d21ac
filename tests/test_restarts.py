"""Jobs that are stopped half way: the next run ends with what an uninterrupted run gives."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.operators import fx
from ledgerlake.plans import lending_job
from ledgerlake.plans.lending_job import LendingLayout
from ledgerlake.sources.tables import read_table
from tests.frames import spark_rows


@pytest.fixture()
def stop_after(monkeypatch):
    """Let a function finish its first call and then stop the run, before anything later is done."""
    def arrange(owner, name):
        work, stops = getattr(owner, name), [RuntimeError("stopped by the test")]

        def stopping(*args, **kwargs):
            out = work(*args, **kwargs)
            if stops:
                raise stops.pop()
            return out

        monkeypatch.setattr(owner, name, stopping)

    return arrange


@pytest.fixture()
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def test_marts_search_the_stored_quotes_only_once(spark, workdir, small, monkeypatch):
    lookup, layout, read = read_table(spark, small, "currency_lookup"), LendingLayout(workdir, "quotes_once"), {}
    lending_job.load_silver_batch(spark, read_table(spark, small, "loan_extracts"), read_table(spark, small, "payment_drops"),
                                  lookup, layout)
    lending_job.load_fx_silver_batch(spark, read_table(spark, small, "fx_landed"), layout)
    publish = lending_job.publish_table

    def watched(session, rows, table, root):
        read[table.split(".")[1]] = any("/exchange_rates/" in name for name in rows.inputFiles())
        return publish(session, rows, table, root)

    monkeypatch.setattr(lending_job, "publish_table", watched)
    lending_job.refresh_gold_marts(spark, lookup, layout)
    assert read == dict.fromkeys([*lending_job.GOLD_TABLES, "data_tests"], False)
    quotes = spark.table(layout.table("silver", "exchange_rates"))
    gold = spark.table(layout.table("gold", "fx_gold_daily_rates"))
    assert spark_rows(gold, gold.columns) == spark_rows(fx.fx_gold(quotes), gold.columns)
