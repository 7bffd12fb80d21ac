"""FX operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import fx

SILVER = "source_currency string, exchange_rate_timestamp timestamp, target_currency string, exchange_rate double"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_gold_keeps_earliest_quote_and_skips_gaps(spark):
    rows = [
        ("USD", ts("2024-01-01 00:05:00"), "PHP", 56.00004),
        ("USD", ts("2024-01-01 00:05:00"), "PHP", 56.00004),
        ("USD", ts("2024-01-01 18:00:00"), "PHP", 57.0),
        ("USD", ts("2024-01-02 00:05:00"), "PHP", 56.00016),
        ("USD", ts("2024-01-05 00:05:00"), "PHP", 55.5),
    ]
    gold = fx.fx_gold(spark.createDataFrame(rows, SILVER)).collect()
    got = [(r.exchange_date.isoformat(), r.exchange_rate, r.previous_day_rate, r.rate_variance) for r in gold]
    assert got == [
        ("2024-01-05", 55.5, 56.0002, -0.5002),
        ("2024-01-02", 56.0002, 56.0, 0.0001),
        ("2024-01-01", 56.0, None, None),
    ]


def test_equal_times_keep_the_lowest_rate(spark):
    rows = [("USD", ts("2024-03-01 00:00:01"), "EUR", 0.93), ("USD", ts("2024-03-01 00:00:01"), "EUR", 0.91)]
    daily = fx.first_rate_per_day(spark.createDataFrame(rows, SILVER)).collect()
    assert [r.exchange_rate for r in daily] == [0.91]


def test_struct_rates_unnest_without_nulls(spark):
    bronze = spark.createDataFrame(
        [("USD", 1704067200, (1.0, None, 56.5)), ("USD", 1704067200, None)],
        "base_code string, time_last_update_unix bigint, rates struct<USD:double,EUR:double,PHP:double>")
    rows = fx.fx_silver_rows(bronze).collect()
    assert sorted((r.target_currency, r.exchange_rate) for r in rows) == [("PHP", 56.5), ("USD", 1.0)]


def test_accept_responses_reasons(spark):
    # Made-up responses for the test: good, error status, invalid JSON, error result, missing rates.
    good = '{"result":"success","base_code":"USD","time_last_update_unix":1704067201,' \
           '"rates":{"USD":1,"PHP":56.1,"EUR":null,"XXX":"N/A"}}'
    rows = [
        (1, ts("2024-01-01 10:00:00"), 200, good),
        (2, ts("2024-01-01 10:00:00"), 503, good),
        (3, ts("2024-01-01 10:00:00"), 200, '{"result":"success",'),
        (4, ts("2024-01-01 10:00:00"), 200, None),
        (5, ts("2024-01-01 10:00:00"), 200, '{"result":"error","error-type":"quota"}'),
        (6, ts("2024-01-01 10:00:00"), 200, '{"result":"success","rates":[1,2]}'),
        (7, ts("2024-01-01 10:00:00"), 200, '[1,2,3]'),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, fetched_at timestamp, status_code int, body string")
    got = {r.request_id: r for r in fx.accept_responses(df).collect()}
    assert got[1].accepted and got[1].reason is None and got[1].rate_count == 2
    assert got[1].base_code == "USD" and got[1].quote_time == ts("2024-01-01 00:00:01")
    assert [got[i].reason for i in range(2, 8)] == [
        "status", "invalid_json", "invalid_json", "error_result", "no_rates", "invalid_json"]
    assert all(got[i].base_code is None and got[i].rate_count is None for i in range(2, 8))


def test_field_profile_types(spark):
    # Made-up payload bodies for the test.
    bodies = [
        (ts("2024-01-01 00:00:00"), '{"result":"success","rates":{"USD":1,"PHP":56.5,"XCG":null}}'),
        (ts("2024-01-02 00:00:00"), '{"result":"success","rates":{"USD":1,"PHP":57,"HRK":"N/A"}}'),
    ]
    df = spark.createDataFrame(bodies, "fetched_at timestamp, body string")
    got = {r.field: (r.value_type, r.payload_count) for r in fx.payload_field_profile(df).collect()}
    assert got["rates.USD"] == ("integer", 2)
    assert got["rates.PHP"] == ("double", 2)
    assert got["rates.XCG"] == ("null", 1)
    assert got["rates.HRK"] == ("string", 1)
    assert got["rates"] == ("object", 2)
    assert got["result"] == ("string", 2)


def test_stale_payloads_match_brute_force(spark):
    rows = []
    for i in range(60):
        day = 1 + i // 6
        path = f"landing_date=2024-01-{day:02d}/exchange_rates_2024-01-{day:02d}_{i:06d}.json"
        quote = 1704067200 + 86400 * day - (200000 if i % 7 == 3 else 0)
        rows.append((path, dt.date(2024, 1, day), "USD", quote))
    rows.append(rows[10])
    df = spark.createDataFrame(rows, "file_path string, landing_date date, base_code string, time_last_update_unix bigint")
    got = sorted((r.file_path, r.lag_seconds) for r in fx.stale_payloads(df).collect())
    want = []
    for p, _, base, t in rows:
        earlier = [t2 for p2, _, b2, t2 in rows if b2 == base and p2 < p]
        if earlier and t < max(earlier):
            want.append((p, max(earlier) - t))
    assert got == sorted(want)
    assert want


def test_rate_calendar_carries_forward(spark):
    daily = spark.createDataFrame(
        [("PHP", dt.date(2024, 1, 1), 56.0), ("PHP", dt.date(2024, 1, 4), 55.0)],
        "currency string, rate_date date, usd_rate double")
    cal = fx.rate_calendar(daily, "2024-01-06").orderBy("calendar_date").collect()
    assert [(r.calendar_date.day, r.rate_date.day, r.usd_rate, r.days_stale) for r in cal] == [
        (1, 1, 56.0, 0), (2, 1, 56.0, 1), (3, 1, 56.0, 2), (4, 4, 55.0, 0), (5, 4, 55.0, 1), (6, 4, 55.0, 2)]


def test_cross_rates_are_reciprocal(spark, sf001):
    silver = fx.fx_quotes(spark.read.parquet(f"{sf001}/fx_landed.parquet"))
    lookup = spark.read.parquet(f"{sf001}/currency_lookup.parquet")
    cr = fx.cross_rates(silver, lookup)
    a, b = cr.alias("a"), cr.alias("b")
    pairs = a.join(b, (F.col("a.exchange_date") == F.col("b.exchange_date"))
                   & (F.col("a.from_currency") == F.col("b.to_currency"))
                   & (F.col("a.to_currency") == F.col("b.from_currency")))
    bad = pairs.where(F.abs(F.col("a.cross_rate") * F.col("b.cross_rate") - 1) > 1e-9)
    assert bad.count() == 0


def test_rolling_stats_windows_use_calendar_days(spark):
    rows = [("USD", ts(f"2024-01-{d:02d} 00:00:01"), "PHP", float(r)) for d, r in [(1, 10), (2, 20), (9, 30)]]
    got = {r.exchange_date.day: r for r in fx.rolling_stats(spark.createDataFrame(rows, SILVER)).collect()}
    assert got[2].ma7 == 15.0
    assert got[9].ma7 == 30.0
    assert got[9].ma30 == 20.0
    assert got[1].log_change is None and got[1].vol30 is None
    assert got[9].vol30 is not None


def test_change_is_rounded_on_the_exact_decimal_value(spark):
    rows = [("USD", ts("2024-01-01 00:00:01"), "EUR", 0.779489), ("USD", ts("2024-01-02 00:00:01"), "EUR", 0.780539)]
    assert fx.fx_gold(spark.createDataFrame(rows, SILVER)).first().rate_variance == 0.0011


def test_a_number_with_a_point_is_a_double(spark):
    # A made-up payload for the test.
    body = '{"result":"success","time":1,"rates":{"PHP":57.0,"USD":1}}'
    bodies = spark.createDataFrame([(ts("2024-01-01 10:00:00"), body)], "fetched_at timestamp, body string")
    kinds = {r.field: r.value_type for r in fx.payload_field_profile(bodies).collect()}
    assert kinds == {"result": "string", "time": "integer", "rates": "object", "rates.PHP": "double", "rates.USD": "integer"}
