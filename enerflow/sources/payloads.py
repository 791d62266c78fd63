"""Flatten landed API responses into raw feed rows, on the executors.

A payload row carries its request keys, the response ``body`` as JSON text and
``api_fetched_at``. Bodies are parsed with declared schemas (``from_json``);
a body that is not valid JSON parses to NULL and yields no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

BAR_SCHEMA = T.StructType([T.StructField(n, S) for n in
                           ("datetime", "open", "high", "low", "close", "volume")])
SERIES_BODY = T.StructType([
    T.StructField("values", T.ArrayType(BAR_SCHEMA))])
INDICATOR_ROWS = T.ArrayType(T.StructType([
    T.StructField("date", S), T.StructField("value", T.DoubleType())]))
ESTIMATES_BODY = T.StructType([T.StructField("values", T.StructType([
    T.StructField("NGDPD", T.MapType(S, T.MapType(S, T.DoubleType())))]))])

GDP_INDICATOR = ("NY.GDP.MKTP.CD", "GDP (current US$)")
MESSAGE_CHARS = 50
UNKNOWN_ERROR = "Unknown error"


def valid_json(body: Column) -> Column:
    """``body`` if it is one JSON value and nothing else, else NULL.

    The parser stops at the end of a value. As first entry of an array, a body with more text behind
    it breaks the array or moves the mark that follows.
    """
    entries = F.from_json(F.concat(F.lit("["), body, F.lit(',"end of body"]')), "array<string>")
    return F.when((F.size(entries) == 2) & (F.get(entries, F.lit(1)) == "end of body"), body)


def _feed(payloads: DataFrame, feed: str) -> DataFrame:
    return payloads.filter(F.col("feed") == feed).withColumn("body", valid_json(F.col("body")))


def parse_series_body(body: Column) -> Column:
    """Parse a price or FX body: ``values``, an array of bars."""
    return F.from_json(body, SERIES_BODY, {"mode": "PERMISSIVE"})


def flatten_prices(payloads: DataFrame) -> DataFrame:
    """One raw price row per element of ``values`` of each 'prices' payload,
    tagged with the requested ticker; text is passed through unchanged."""
    rows = _feed(payloads, "prices").select(
        "ticker", "api_fetched_at", F.explode(parse_series_body(F.col("body")).getField("values")).alias("v"))
    return rows.select(
        "ticker",
        F.col("v.datetime").alias("trade_date"), F.col("v.open").alias("open_price"),
        F.col("v.high").alias("high_price"), F.col("v.low").alias("low_price"),
        F.col("v.close").alias("close_price"), F.col("v.volume").alias("volume"),
        "api_fetched_at")


def flatten_fx(payloads: DataFrame) -> DataFrame:
    """One raw FX row per element of ``values`` of each 'fx' payload; any
    volume field is ignored."""
    rows = _feed(payloads, "fx").select(
        "currency_pair", "api_fetched_at",
        F.explode(parse_series_body(F.col("body")).getField("values")).alias("v"))
    return rows.select(
        "currency_pair",
        F.col("v.datetime").alias("trade_date"), F.col("v.open").alias("open_rate"),
        F.col("v.high").alias("high_rate"), F.col("v.low").alias("low_rate"),
        F.col("v.close").alias("close_rate"), "api_fetched_at")


def indicator_rows(body: Column) -> Column:
    """Element 1 of a ``[metadata, rows]`` body as an array of (date, value)."""
    return F.from_json(F.get_json_object(body, "$[1]"), INDICATOR_ROWS, {"mode": "PERMISSIVE"})


def flatten_indicators(payloads: DataFrame) -> DataFrame:
    """Yearly indicator rows from 'indicators' payloads, non-NULL values only,
    tagged 'World Bank'."""
    rows = _feed(payloads, "indicators").select(
        "country_code", "country_name", "indicator_code", "indicator_name", "api_fetched_at",
        F.explode(indicator_rows(F.col("body"))).alias("r"))
    return (rows.filter(F.col("r.value").isNotNull())
            .select("country_code", "country_name", "indicator_code", "indicator_name",
                    F.col("r.date").cast("bigint").alias("year"),
                    F.col("r.value").alias("value"),
                    F.lit("World Bank").alias("data_source"), "api_fetched_at"))


def estimates_by_country(payloads: DataFrame) -> DataFrame:
    """(payload, country code, years map) per entry of ``values.NGDPD``."""
    parsed = _feed(payloads, "gdp_estimates").select(
        "api_fetched_at",
        F.from_json("body", ESTIMATES_BODY).getField("values").getField("NGDPD").alias("m"))
    return parsed.select("api_fetched_at",
                         F.explode("m").alias("country_code", "years"))


def extract_gdp_estimates(payloads: DataFrame, countries: DataFrame, year: int = 2025) -> DataFrame:
    """GDP estimates for ``year`` of known countries, in US dollars, tagged 'IMF'.

    Missing, NULL and zero estimates give no row; unknown codes are ignored.
    """
    est = estimates_by_country(payloads)
    ctry = countries.select(F.col("eia_code").alias("country_code"), "country_name")
    value = F.try_element_at(F.col("years"), F.lit(str(year)))
    rows = est.join(ctry, "country_code", "inner").withColumn("estimate", value)
    return (rows.filter(F.col("estimate").isNotNull() & (F.col("estimate") != 0))
            .select("country_code", "country_name",
                    F.lit(GDP_INDICATOR[0]).alias("indicator_code"),
                    F.lit(GDP_INDICATOR[1]).alias("indicator_name"),
                    F.lit(year).cast("bigint").alias("year"),
                    (F.col("estimate") * F.lit(1e9)).alias("value"),
                    F.lit("IMF").alias("data_source"), "api_fetched_at"))


def failure_message(body: Column) -> Column:
    """The text that a failed response gives: the body's ``message``, or, if the body is an array, the
    ``value`` of the first entry of its first element's ``message``."""
    parsed = F.try_parse_json(body)
    text = lambda path: F.when(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")) == "STRING",
                               F.try_variant_get(parsed, path, "string"))
    return F.coalesce(F.substring(F.coalesce(text("$.message"), text("$[0].message[0].value")), 1, MESSAGE_CHARS),
                      F.lit(UNKNOWN_ERROR))


def series_status(payloads: DataFrame, feed: str, key: str) -> DataFrame:
    """Per price or FX request: OK with its row count when ``values`` is an
    array (even empty), else FAILED with the message or 'Unknown error'."""
    parsed = _feed(payloads, feed).select(
        "feed", F.col(key).alias("request_key"), "api_fetched_at", "body",
        parse_series_body(F.col("body")).alias("p"))
    ok = F.col("p.values").isNotNull()
    return parsed.select(
        "feed", "request_key", "api_fetched_at",
        F.when(ok, F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(ok, F.size("p.values")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, F.lit(None).cast("string"))
         .otherwise(failure_message(F.col("body"))).alias("message"))


def indicator_status(payloads: DataFrame) -> DataFrame:
    """Per indicator request: OK when element 1 is a non-empty array."""
    parsed = _feed(payloads, "indicators").select(
        "feed", F.concat_ws("|", "country_code", "indicator_code").alias("request_key"),
        "api_fetched_at", "body", indicator_rows(F.col("body")).alias("r"))
    ok = F.coalesce(F.size("r") > 0, F.lit(False))
    kept = F.size(F.filter("r", lambda x: x.getField("value").isNotNull()))
    return parsed.select(
        "feed", "request_key", "api_fetched_at",
        F.when(ok, F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(ok, kept).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, F.lit(None).cast("string"))
         .otherwise(failure_message(F.col("body"))).alias("message"))


def estimate_status(payloads: DataFrame, countries: DataFrame, year: int = 2025,
                    groups: int = 64) -> DataFrame:
    """Per (estimates payload, country): OK when an estimate row results, else MISSING.

    Every estimates payload is checked against every country on the list.
    Countries are spread over ``groups`` by a hash of their code; a payload is
    split into the same groups, each with its share of the estimates, and the
    two meet by group, so neither list is ever gathered in one row.
    """
    group_of = lambda code: F.pmod(F.hash(code), F.lit(groups))
    codes = countries.filter(F.col("eia_code").isNotNull()).select(
        F.col("eia_code").alias("request_key"), group_of(F.col("eia_code")).alias("part"))
    gdp = _feed(payloads, "gdp_estimates").select(
        "feed", "api_fetched_at",
        F.from_json("body", ESTIMATES_BODY).getField("values").getField("NGDPD").alias("all"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    gdp = gdp.select("feed", "api_fetched_at", "part",
                     F.map_filter("all", lambda code, _: group_of(code) == F.col("part")).alias("m"))
    gdp = gdp.join(codes, "part")
    value = F.try_element_at(F.try_element_at(F.col("m"), F.col("request_key")), F.lit(str(year)))
    ok = F.coalesce(value.isNotNull() & (value != 0), F.lit(False))
    return gdp.select(
        "feed", "request_key", "api_fetched_at",
        F.when(ok, F.lit("OK")).otherwise(F.lit("MISSING")).alias("status"),
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.lit(None).cast("string").alias("message"))


def ingest_status(payloads: DataFrame, countries: DataFrame, year: int = 2025) -> DataFrame:
    """Status of every landed request of every feed."""
    return (series_status(payloads, "prices", "ticker")
            .unionByName(series_status(payloads, "fx", "currency_pair"))
            .unionByName(indicator_status(payloads))
            .unionByName(estimate_status(payloads, countries, year)))


# ---- reference SQL (DuckDB) ------------------------------------------------

_BAR_JSON = ('[{"datetime":"VARCHAR","open":"VARCHAR","high":"VARCHAR","low":"VARCHAR",'
             '"close":"VARCHAR","volume":"VARCHAR"}]')

INGEST_PRICE_PAYLOADS_SQL = f"""SELECT ticker, v.datetime AS trade_date, v.open AS open_price,
       v.high AS high_price, v.low AS low_price, v.close AS close_price, v.volume AS volume,
       api_fetched_at
FROM (SELECT ticker, api_fetched_at, unnest(from_json(json_extract(body, '$.values'), '{_BAR_JSON}')) AS v
      FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_payloads)
      WHERE feed = 'prices' AND json_type(body, '$.values') = 'ARRAY')"""

INGEST_FX_PAYLOADS_SQL = f"""SELECT currency_pair, v.datetime AS trade_date, v.open AS open_rate,
       v.high AS high_rate, v.low AS low_rate, v.close AS close_rate, api_fetched_at
FROM (SELECT currency_pair, api_fetched_at,
             unnest(from_json(json_extract(body, '$.values'), '{_BAR_JSON}')) AS v
      FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_payloads)
      WHERE feed = 'fx' AND json_type(body, '$.values') = 'ARRAY')"""

_ROWS_JSON = '[{"date":"VARCHAR","value":"DOUBLE"}]'

INGEST_INDICATOR_PAYLOADS_SQL = f"""SELECT country_code, country_name, indicator_code, indicator_name,
       CAST(r.date AS BIGINT) AS year, r.value AS value, 'World Bank' AS data_source, api_fetched_at
FROM (SELECT *, unnest(from_json(json_extract(body, '$[1]'), '{_ROWS_JSON}')) AS r
      FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_payloads)
      WHERE feed = 'indicators' AND json_type(body, '$[1]') = 'ARRAY')
WHERE r.value IS NOT NULL"""

_ESTIMATE = """TRY_CAST(json_extract(p.body, '$.values.NGDPD."' || c.eia_code || '"."2025"') AS DOUBLE)"""

INGEST_GDP_ESTIMATES_SQL = f"""SELECT c.eia_code AS country_code, c.country_name,
       'NY.GDP.MKTP.CD' AS indicator_code, 'GDP (current US$)' AS indicator_name,
       CAST(2025 AS BIGINT) AS year, {_ESTIMATE} * 1e9 AS value, 'IMF' AS data_source, p.api_fetched_at
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_payloads) p
CROSS JOIN countries c
WHERE p.feed = 'gdp_estimates' AND {_ESTIMATE} IS NOT NULL AND {_ESTIMATE} <> 0"""

_MESSAGE = """CASE WHEN json_type(body, '$.message') = 'VARCHAR'
                 THEN substr(json_extract_string(body, '$.message'), 1, 50)
               WHEN json_type(body, '$[0].message[0].value') = 'VARCHAR'
                 THEN substr(json_extract_string(body, '$[0].message[0].value'), 1, 50) ELSE 'Unknown error' END"""

INGEST_STATUS_REPORT_SQL = f"""WITH _payloads AS (
  SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_payloads)
SELECT feed, ticker AS request_key, api_fetched_at,
       CASE WHEN ok THEN 'OK' ELSE 'FAILED' END AS status,
       CAST(CASE WHEN ok THEN json_array_length(body, '$.values') ELSE 0 END AS BIGINT) AS rows,
       CASE WHEN ok THEN NULL ELSE {_MESSAGE} END AS message
FROM (SELECT *, coalesce(json_type(body, '$.values') = 'ARRAY', FALSE) AS ok
      FROM _payloads WHERE feed = 'prices')
UNION ALL
SELECT feed, currency_pair, api_fetched_at, CASE WHEN ok THEN 'OK' ELSE 'FAILED' END,
       CAST(CASE WHEN ok THEN json_array_length(body, '$.values') ELSE 0 END AS BIGINT),
       CASE WHEN ok THEN NULL ELSE {_MESSAGE} END
FROM (SELECT *, coalesce(json_type(body, '$.values') = 'ARRAY', FALSE) AS ok
      FROM _payloads WHERE feed = 'fx')
UNION ALL
SELECT feed, concat_ws('|', country_code, indicator_code), api_fetched_at,
       CASE WHEN ok THEN 'OK' ELSE 'FAILED' END,
       CAST(CASE WHEN ok THEN len(list_filter(from_json(json_extract(body, '$[1]'), '{_ROWS_JSON}'),
                                             lambda r: r.value IS NOT NULL)) ELSE 0 END AS BIGINT),
       CASE WHEN ok THEN NULL ELSE {_MESSAGE} END
FROM (SELECT *, coalesce(json_type(body, '$[1]') = 'ARRAY'
                         AND json_array_length(body, '$[1]') > 0, FALSE) AS ok
      FROM _payloads WHERE feed = 'indicators')
UNION ALL
SELECT p.feed, c.eia_code, p.api_fetched_at,
       CASE WHEN coalesce({_ESTIMATE} <> 0, FALSE) THEN 'OK' ELSE 'MISSING' END,
       CAST(CASE WHEN coalesce({_ESTIMATE} <> 0, FALSE) THEN 1 ELSE 0 END AS BIGINT),
       CAST(NULL AS VARCHAR)
FROM _payloads p CROSS JOIN countries c WHERE p.feed = 'gdp_estimates'"""
