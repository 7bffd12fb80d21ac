"""Exchange-rate operators: accepting fetched responses, unnesting payloads, and daily rate marts.

Rates are quoted as units of the target currency per one unit of the base
(USD). Silver keeps every quote; the daily rate of a pair is its earliest quote
of the UTC day (equal times keep the lowest rate). The daily tables are small
(pairs x calendar days) whatever the volume of quotes, so the windows over a
pair's daily history are bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerlake.functions.dates import epoch_to_timestamp, exchange_date
from ledgerlake.sources.tables import bounded_broadcast

PAIR = ["source_currency", "target_currency"]

EXACT = "decimal(36,18)"
LOOKUP_BROADCAST_ROWS = 100_000

# JSON value kinds as Spark's variant type names them.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(_NUMBER_TYPE)


# ---------------------------------------------------------------- responses

def with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: why a response is rejected, null if it is accepted.

    Reasons in order: 'status' (not 200), 'invalid_json' (null, not JSON or not an
    object), 'error_result' (result is not 'success'), 'no_rates' (rates missing or
    not an object).
    """
    body = F.try_parse_json(F.col("body"))
    top_type = F.schema_of_variant(body)
    rates = F.variant_get(body, "$.rates", "variant")
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("status"))
        .when(body.isNull() | ~F.coalesce(top_type.startswith("OBJECT"), F.lit(False)), F.lit("invalid_json"))
        .when(~F.coalesce(F.try_variant_get(body, "$.result", "string") == "success", F.lit(False)),
              F.lit("error_result"))
        .when(~F.coalesce(F.schema_of_variant(rates).startswith("OBJECT"), F.lit(False)), F.lit("no_rates"))
    )
    return responses.withColumn("reason", reason)


def accept_responses(responses: DataFrame) -> DataFrame:
    """One row per fetched response: accepted, or rejected with the first reason that applies.

    Accepted rows carry base_code, quote_time and the count of numeric rates.
    """
    staged = with_rejection_reason(responses)
    accepted = F.col("reason").isNull()
    parsed = F.try_parse_json(F.col("body"))
    rate_map = F.try_variant_get(parsed, "$.rates", "map<string,variant>")
    return staged.select(
        "request_id",
        "fetched_at",
        "status_code",
        accepted.alias("accepted"),
        "reason",
        F.when(accepted, F.try_variant_get(parsed, "$.base_code", "string")).alias("base_code"),
        F.when(accepted, epoch_to_timestamp(F.try_variant_get(parsed, "$.time_last_update_unix", "bigint")))
        .alias("quote_time"),
        F.when(accepted, F.size(F.map_filter(rate_map, lambda k, v: _is_number(v)))).cast("int").alias("rate_count"),
    )


def accepted_bodies(responses: DataFrame) -> DataFrame:
    """The accepted responses with their raw body, for landing and schema profiling."""
    return with_rejection_reason(responses).where("reason IS NULL").select(*responses.columns)


# ---------------------------------------------------------------- payload fields

def _value_kind(v: Column, text: Column) -> Column:
    """Kind of a JSON value; ``text`` is the value as written, since a variant forgets the ".0" of 57.0."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None))
        .when(t.rlike(_NUMBER_TYPE) & text.rlike(r"^-?[0-9]+\z"), F.lit("integer"))
        .when(t.rlike(_NUMBER_TYPE), F.lit("double"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("other"))
    )


def rate_entries(bodies: DataFrame) -> DataFrame:
    """Every rates entry of accepted payloads: its ``kind``, and its number as ``rate`` or its text as ``set_aside``."""
    texts = "map<string,string>"
    entries = bodies.select(
        "request_id", F.from_json(F.try_element_at(F.from_json("body", texts), F.lit("rates")), texts).alias("written"),
        F.explode(F.try_variant_get(F.try_parse_json("body"), "$.rates", "map<string,variant>")).alias("currency", "value"))
    written = F.try_element_at("written", F.col("currency"))
    number = F.col("kind").isin("integer", "double")
    return entries.select("request_id", "currency", written.alias("text"), _value_kind(F.col("value"), written).alias("kind")).select(
        "request_id", "currency", "kind", F.when(number, F.col("text").try_cast("double")).alias("rate"),
        F.when(F.col("kind").isNotNull() & ~number, F.col("text")).alias("set_aside"))


def payload_field_profile(bodies: DataFrame) -> DataFrame:
    """Every field path of accepted payloads with its value type and first and last appearance.

    Paths are the top-level keys and 'rates.<code>' for each rate. The type is
    'integer', 'double', 'string', 'object', 'boolean' or 'null' (no non-null
    value); other mixes are 'string'.
    """
    texts = "map<string,string>"
    parsed = bodies.select("fetched_at", F.try_parse_json("body").alias("v"), F.from_json("body", texts).alias("written"))
    top = parsed.select("fetched_at", "written",
                        F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value"))
    rates = parsed.select(
        "fetched_at", F.from_json(F.try_element_at("written", F.lit("rates")), texts).alias("written"),
        F.explode(F.try_variant_get("v", "$.rates", "map<string,variant>")).alias("field", "value"))

    def kinds_of(entries: DataFrame, prefix: str) -> DataFrame:
        written = F.try_element_at("written", F.col("field"))
        return entries.select(F.concat(F.lit(prefix), "field").alias("field"), "fetched_at",
                              _value_kind(F.col("value"), written).alias("kind"))

    fields = kinds_of(top, "").unionByName(kinds_of(rates, "rates."))
    kinds = F.collect_set("kind")

    def has(kind: str) -> Column:
        return F.array_contains(kinds, kind)

    def only(*allowed: str) -> Column:
        return F.size(F.array_except(kinds, F.array(*[F.lit(k) for k in allowed]))) == 0

    value_type = (
        F.when(F.size(kinds) == 0, F.lit("null"))
        .when(only("integer"), F.lit("integer"))
        .when(only("integer", "double"), F.lit("double"))
        .when(has("string"), F.lit("string"))
        .when(only("object"), F.lit("object"))
        .when(only("boolean"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return fields.groupBy("field").agg(
        value_type.alias("value_type"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count(F.lit(1)).alias("payload_count"),
    )


def field_drift(profile: DataFrame, pinned: DataFrame) -> DataFrame:
    """Compare a field profile with a pinned one: 'new', 'vanished', 'retyped' or 'same'."""
    p = pinned.select("field", F.col("value_type").alias("pinned_type"))
    joined = profile.join(p, "field", "full_outer")
    change = (
        F.when(F.col("pinned_type").isNull(), F.lit("new"))
        .when(F.col("value_type").isNull(), F.lit("vanished"))
        .when(F.col("value_type") != F.col("pinned_type"), F.lit("retyped"))
        .otherwise(F.lit("same"))
    )
    return joined.select("field", "pinned_type", "value_type", change.alias("change"))


# ---------------------------------------------------------------- silver

def rates_as_map(col: Column, data_type: T.DataType) -> Column:
    """A rates column as map<string,double>; a struct with a field per currency goes through JSON."""
    if isinstance(data_type, T.MapType):
        return col.cast(T.MapType(T.StringType(), T.DoubleType()))
    return F.from_json(F.to_json(col), T.MapType(T.StringType(), T.DoubleType()))


def fx_silver_rows(bronze: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """One row per bronze payload and rates entry with a non-null value (works on streams too).

    Nothing is deduplicated: repeated payloads each give their rows.
    """
    rates = rates_as_map(F.col("rates"), bronze.schema["rates"].dataType)
    ingested = F.col("ingestion_timestamp") if "ingestion_timestamp" in bronze.columns else F.lit(None).cast("timestamp")
    rows = bronze.select(
        F.col("base_code").alias("source_currency"),
        epoch_to_timestamp(F.col("time_last_update_unix")).alias("exchange_rate_timestamp"),
        F.explode(rates).alias("target_currency", "exchange_rate"),
        ingested.alias("bronze_ingestion_timestamp"),
    ).where(F.col("exchange_rate").isNotNull())
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return rows.withColumn("silver_processing_timestamp", stamp)


def gives_no_rows(bronze: DataFrame) -> Column:
    """Whether a payload gives no silver row: null or empty rates, or only null values."""
    rates = rates_as_map(F.col("rates"), bronze.schema["rates"].dataType)
    kept = F.coalesce(F.size(F.filter(F.map_values(rates), lambda v: v.isNotNull())), F.lit(0))
    return kept == 0


def fx_quotes(landed: DataFrame) -> DataFrame:
    """The quote columns of silver straight from landed payloads, for batch marts."""
    rates = rates_as_map(F.col("rates"), landed.schema["rates"].dataType)
    return landed.select(
        F.col("base_code").alias("source_currency"),
        epoch_to_timestamp(F.col("time_last_update_unix")).alias("exchange_rate_timestamp"),
        F.explode(rates).alias("target_currency", "exchange_rate"),
    ).where(F.col("exchange_rate").isNotNull())


# ---------------------------------------------------------------- daily rates

def first_rate_per_day(silver: DataFrame) -> DataFrame:
    """The earliest quote per pair and UTC date; equal times keep the lowest rate.

    A quote without a time has no date, so it is not an observed day of its pair.
    A min over (time, rate) is a partial aggregate, so each task reduces its own
    quotes before the shuffle.
    """
    first = F.min(F.struct("exchange_rate_timestamp", "exchange_rate"))
    return (
        silver.where(F.col("exchange_rate_timestamp").isNotNull()).groupBy(*PAIR, exchange_date(F.col("exchange_rate_timestamp")).alias("exchange_date"))
        .agg(first.alias("q"))
        .select("exchange_date", *PAIR, F.col("q.exchange_rate_timestamp").alias("quote_time"),
                F.col("q.exchange_rate").alias("exchange_rate"))
    )


def opening_quotes(silver: DataFrame) -> DataFrame:
    """The quotes of silver that daily rates are made of: one per pair and UTC date.

    Every daily rate is the same whether it is taken from these few rows or from silver.
    """
    return first_rate_per_day(silver).select(*PAIR, F.col("quote_time").alias("exchange_rate_timestamp"), "exchange_rate")


def usd_daily_rates(silver: DataFrame) -> DataFrame:
    """Daily USD-based rates per currency: currency, rate_date, usd_rate."""
    return first_rate_per_day(silver.where(F.col("source_currency") == "USD")).select(
        F.col("target_currency").alias("currency"), F.col("exchange_date").alias("rate_date"),
        F.col("exchange_rate").alias("usd_rate"))


def fx_gold(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily opening rate per pair, the previous observed date's rate and the change.

    The previous rate skips missing dates. The change is taken on unrounded rates
    and then rounded; all three are rounded half up to 4 places, in exact decimals.
    """
    daily = first_rate_per_day(silver)
    w = Window.partitionBy(*PAIR).orderBy("exchange_date")
    prev = F.lag("exchange_rate").over(w)
    gold = daily.select(
        "exchange_date", *PAIR,
        F.round("exchange_rate", 4).alias("exchange_rate"),
        F.round(prev, 4).alias("previous_day_rate"),
        F.round(F.col("exchange_rate").cast(EXACT) - prev.cast(EXACT), 4).cast("double").alias("rate_variance"),
    )
    if ordered:
        gold = gold.orderBy(F.desc("exchange_date"), "target_currency", "source_currency")
    return gold


def monthly_average_rates(silver: DataFrame) -> DataFrame:
    """Per pair and month: observed days, mean, extremes, opening and closing daily rate (zero rates included)."""
    daily = first_rate_per_day(silver)
    return daily.groupBy(*PAIR, F.date_format("exchange_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).cast("int").alias("days_observed"),
        F.avg("exchange_rate").alias("avg_rate"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
        F.min_by("exchange_rate", "exchange_date").alias("open_rate"),
        F.max_by("exchange_rate", "exchange_date").alias("close_rate"),
    )


def rolling_stats(silver: DataFrame) -> DataFrame:
    """7 and 30 calendar-day moving averages, daily log change and 30-day volatility per pair."""
    daily = first_rate_per_day(silver).withColumn("day_no", F.unix_date("exchange_date"))
    by_pair = Window.partitionBy(*PAIR).orderBy("day_no")
    prev = F.lag("exchange_rate").over(by_pair)
    with_change = daily.withColumn(
        "log_change",
        F.when((F.col("exchange_rate") > 0) & (prev > 0), F.log(F.col("exchange_rate") / prev)),
    )
    last7 = by_pair.rangeBetween(-6, 0)
    last30 = by_pair.rangeBetween(-29, 0)
    return with_change.select(
        *PAIR, "exchange_date", "exchange_rate",
        F.avg("exchange_rate").over(last7).alias("ma7"),
        F.avg("exchange_rate").over(last30).alias("ma30"),
        "log_change",
        F.when(F.count("log_change").over(last30) >= 2, F.stddev_samp("log_change").over(last30)).alias("vol30"),
    )


def rate_outliers(silver: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Zero rates and moves larger than ``threshold`` times the previous date's 30-day volatility."""
    stats = rolling_stats(silver)
    prior_vol = F.lag("vol30").over(Window.partitionBy(*PAIR).orderBy("exchange_date"))
    flagged = stats.withColumn("prior_vol", prior_vol).withColumn(
        "reason",
        F.when(F.col("exchange_rate") == 0, F.lit("zero_rate")).when(
            F.col("log_change").isNotNull() & (F.col("prior_vol") > 0)
            & (F.abs("log_change") > F.lit(threshold) * F.col("prior_vol")),
            F.lit("jump"),
        ),
    )
    return flagged.where(F.col("reason").isNotNull()).select(
        *PAIR, "exchange_date", "exchange_rate", "log_change", "prior_vol", "reason")


def quote_gaps(silver: DataFrame) -> DataFrame:
    """Runs of calendar days without a quote between two observed dates of a pair."""
    days = silver.select(*PAIR, exchange_date(F.col("exchange_rate_timestamp")).alias("d")).distinct()
    nxt = F.lead("d").over(Window.partitionBy(*PAIR).orderBy("d"))
    return (
        days.withColumn("next_d", nxt)
        .where(F.datediff("next_d", "d") > 1)
        .select(*PAIR, F.col("d").alias("gap_start"), F.col("next_d").alias("gap_end"),
                (F.datediff("next_d", "d") - 1).cast("int").alias("missing_days"))
    )


def rate_calendar(usd_daily: DataFrame, end_date: Column | str | dt.date) -> DataFrame:
    """A row per currency and calendar day from its first quoted date to ``end_date``.

    Each day carries the latest daily rate on or before it (rate_date, usd_rate)
    and how many days old it is. The result has currencies x days rows, bounded by
    the calendar rather than by the volume of quotes, which makes it a cheap
    right side for as-of joins.
    """
    end = end_date if isinstance(end_date, Column) else F.lit(end_date).cast("date")
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = usd_daily.withColumn("span_end", F.least(F.coalesce(F.date_sub(nxt, 1), end), end)).where(
        F.col("rate_date") <= end)
    return spans.select(
        "currency",
        F.explode(F.sequence("rate_date", "span_end")).alias("calendar_date"),
        "rate_date",
        "usd_rate",
    ).withColumn("days_stale", F.datediff("calendar_date", "rate_date").cast("int"))


def lookup_rate_calendar(silver: DataFrame, lookup: DataFrame, end_date: str | dt.date = "2025-12-31") -> DataFrame:
    """Daily USD rate for every lookup currency and day up to ``end_date``, carried forward over gaps."""
    codes = bounded_broadcast(lookup.select("currency").distinct(), LOOKUP_BROADCAST_ROWS)
    daily = usd_daily_rates(silver).join(codes, "currency", "left_semi")
    return rate_calendar(daily, end_date).select("currency", "calendar_date", "rate_date", "usd_rate", "days_stale")


def cross_rates(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily cross rates for every ordered pair of distinct lookup currencies quoted that day.

    The output is pairs of lookup currencies per date by definition; each date
    side holds at most one row per lookup currency, so the join is bounded by the
    lookup, not by the data.
    """
    codes = bounded_broadcast(lookup.select("currency").distinct(), LOOKUP_BROADCAST_ROWS)
    daily = usd_daily_rates(silver).join(codes, "currency", "left_semi")
    a = daily.select(F.col("rate_date").alias("exchange_date"), F.col("currency").alias("from_currency"),
                     F.col("usd_rate").alias("from_rate"))
    b = daily.select(F.col("rate_date").alias("exchange_date"), F.col("currency").alias("to_currency"),
                     F.col("usd_rate").alias("to_rate"))
    pairs = a.join(b, "exchange_date").where(F.col("from_currency") != F.col("to_currency"))
    return pairs.select(
        "exchange_date", "from_currency", "to_currency",
        F.when(F.col("from_rate") != 0, F.col("to_rate") / F.col("from_rate")).alias("cross_rate"),
    )


# ---------------------------------------------------------------- landed payload audits

def payload_audit(landed: DataFrame) -> DataFrame:
    """Per landing date: payload counts by cause and the silver rows they yield."""
    values = F.map_values("rates")
    error = (F.col("result") != "success") | F.col("result").isNull() | F.col("rates").isNull()
    empty = ~error & (F.size("rates") == 0)
    usable = ~error & ~empty
    return landed.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(error).alias("error_payloads"),
        F.count_if(empty).alias("empty_payloads"),
        F.count_if(usable).alias("usable_payloads"),
        F.coalesce(F.sum(F.size(F.filter(values, lambda x: x.isNull()))), F.lit(0)).cast("bigint").alias("null_values"),
        F.coalesce(F.sum(F.size(F.filter(values, lambda x: x == 0))), F.lit(0)).cast("bigint").alias("zero_rates"),
        F.coalesce(F.sum(F.size(F.filter(values, lambda x: x.isNotNull()))), F.lit(0)).cast("bigint")
        .alias("silver_rows"),
        F.count_distinct(F.when(usable, F.struct("base_code", "time_last_update_unix"))).alias("distinct_quotes"),
    )


# File paths sort by fetch time; their first characters hold the landing folder.
_PATH_PREFIX = len("landing_date=YYYY-MM-DD/")


def stale_payloads(landed: DataFrame) -> DataFrame:
    """Payloads whose quote is older than one landed before them (by file path) for the same base.

    The running maximum is computed in two levels so no single task sees a whole
    base currency: first per fixed-length path prefix (the landing folder), then
    within each prefix. Truncating to a fixed length keeps the text order.
    """
    rows = landed.where(F.col("base_code").isNotNull() & F.col("time_last_update_unix").isNotNull()).select(
        "file_path", "landing_date", "base_code", "time_last_update_unix",
        F.substring("file_path", 1, _PATH_PREFIX).alias("prefix"))
    per_prefix = rows.groupBy("base_code", "prefix").agg(F.max("time_last_update_unix").alias("prefix_max"))
    before_prefix = per_prefix.select(
        "base_code", "prefix",
        F.max("prefix_max").over(
            Window.partitionBy("base_code").orderBy("prefix").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("carried_max"),
    )
    per_path = rows.groupBy("base_code", "prefix", "file_path").agg(F.max("time_last_update_unix").alias("path_max"))
    before_path = per_path.select(
        "base_code", "prefix", "file_path",
        F.max("path_max").over(
            Window.partitionBy("base_code", "prefix").orderBy("file_path").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("within_max"),
    )
    newest = (
        before_path.join(before_prefix, ["base_code", "prefix"])
        .select("base_code", "file_path", F.greatest("carried_max", "within_max").alias("newest"))
    )
    flagged = rows.join(newest, ["base_code", "file_path"]).where(F.col("time_last_update_unix") < F.col("newest"))
    return flagged.select(
        "file_path", "landing_date",
        epoch_to_timestamp(F.col("time_last_update_unix")).alias("quote_time"),
        epoch_to_timestamp(F.col("newest")).alias("newest_quote_time"),
        (F.col("newest") - F.col("time_last_update_unix")).cast("bigint").alias("lag_seconds"),
    )


def rates_filled_by_cross(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily USD rate of every lookup currency, taken through another base on days when the USD base lacks it.

    ``via_base`` names that base, the first in the alphabet with daily rates to both the
    currency and USD on the same date; it is null for a direct rate, which is never replaced.
    """
    rate = F.col("exchange_rate")
    daily = first_rate_per_day(silver.where((rate > 0) & (rate < float("inf")) & ~F.isnan(rate)))
    quoted = daily.join(bounded_broadcast(lookup.select(F.col("currency").alias("target_currency")).distinct(), LOOKUP_BROADCAST_ROWS),
                        "target_currency").select(F.col("target_currency").alias("currency"), "exchange_date", "source_currency", rate)
    in_usd = daily.where((F.col("target_currency") == "USD") & (F.col("source_currency") != "USD")).select(
        "source_currency", "exchange_date", F.col("exchange_rate").alias("usd"))
    direct = F.col("source_currency") == "USD"
    ways = quoted.join(in_usd, ["source_currency", "exchange_date"], "left").where(direct | F.col("usd").isNotNull()).select(
        "currency", "exchange_date", F.when(~direct, F.col("source_currency")).alias("via_base"),
        F.when(direct, rate).otherwise(rate / F.col("usd")).alias("usd_rate"))
    best = F.min(F.struct("via_base", "usd_rate")).alias("way")  # null, a direct rate, is the least
    return ways.groupBy("currency", "exchange_date").agg(best).select("currency", "exchange_date", "way.usd_rate", "way.via_base")
