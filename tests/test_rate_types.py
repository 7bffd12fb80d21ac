"""Types of rates are learned, remembered and widened, and nothing is lost on the way. The responses are made up."""

from __future__ import annotations

import datetime as dt
import json

from ledgerlake.streaming.rate_types import RateTypeStore, ingest_by_learned_types, learned_rates

SCHEMA = "request_id long, fetched_at timestamp, status_code int, body string"


def arrive(spark, store: RateTypeStore, responses: dict[int, str]) -> None:
    rows = [(number, dt.datetime(2024, 1, 1), 200, body) for number, body in responses.items()]
    if rows:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.root}/landing")
    ingest_by_learned_types(spark, spark.readStream.schema(SCHEMA).parquet(f"{store.root}/landing"), store)


def body(rates: str, result: str = "success") -> str:
    return f'{{"result": {json.dumps(result)}, "base_code": "USD", "time_last_update_unix": 1704067201, "rates": {rates}}}'


def test_types_widen_and_misfits_are_set_aside(spark, workdir):
    store = RateTypeStore(workdir)
    arrive(spark, store, {1: body('{"USD": 1, "JPY": 140, "php": "N/A", "EUR": null}'), 2: body('{"USD": 2}', "error")})
    assert {tuple(r) for r in learned_rates(spark, store).collect()} == {
        (1, "USD", "integer", 1.0, None), (1, "JPY", "integer", 140.0, None), (1, "php", None, None, "N/A"), (1, "EUR", None, None, None)}
    arrive(spark, store, {3: body('{"USD": 1, "JPY": 140.5, "php": 56, "XCG": 1.79, "EUR": true}')})
    expected = {
        (1, "USD", "integer", 1.0, None), (1, "JPY", "double", 140.0, None), (1, "php", "integer", None, "N/A"), (1, "EUR", None, None, None),
        (3, "USD", "integer", 1.0, None), (3, "JPY", "double", 140.5, None), (3, "php", "integer", 56.0, None),
        (3, "XCG", "double", 1.79, None), (3, "EUR", None, None, "true")}
    assert {tuple(r) for r in learned_rates(spark, store).collect()} == expected
    changes = {(r.batch, r.currency, r.change) for r in store.changes(spark).collect()}
    assert changes == {(0, "USD", "new"), (0, "JPY", "new"), (0, "php", "new"), (0, "EUR", "new"),
                       (1, "JPY", "widened"), (1, "php", "widened"), (1, "XCG", "new")}
    arrive(spark, store, {})
    assert learned_rates(spark, store).count() == len(expected)
    assert RateTypeStore(workdir, "other").types(spark).count() == 0
