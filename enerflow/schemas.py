"""Declared schemas of the raw feed tables and reference lists.

Raw feed tables keep every value as the text the feed sent; typing happens in
the clean tables, with strict casts, so a malformed value fails the build.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_QUOTES = _struct(
    ("ticker", S), ("trade_date", S), ("open_price", S), ("high_price", S),
    ("low_price", S), ("close_price", S), ("volume", S), ("api_fetched_at", TS))

FX_QUOTES = _struct(
    ("currency_pair", S), ("trade_date", S), ("open_rate", S), ("high_rate", S),
    ("low_rate", S), ("close_rate", S), ("api_fetched_at", TS))

ENERGY_SERIES = _struct(
    ("period", S), ("country_region_id", S), ("product_id", S), ("activity_name", S),
    ("value", S), ("unit", S), ("data_flag_description", S), ("api_fetched_at", TS))

INDICATOR_VALUES = _struct(
    ("country_code", S), ("country_name", S), ("indicator_code", S),
    ("indicator_name", S), ("year", L), ("value", D), ("data_source", S),
    ("api_fetched_at", TS))

API_PAYLOADS = _struct(
    ("feed", S), ("ticker", S), ("currency_pair", S), ("country_code", S),
    ("country_name", S), ("indicator_code", S), ("indicator_name", S), ("body", S),
    ("api_fetched_at", TS))

COUNTRIES = _struct(
    ("country_id", L), ("country_name", S), ("eia_code", S), ("eia_name", S),
    ("world_bank_code", S), ("region", S), ("currency_code", S),
    ("has_stock_coverage", I))

INSTRUMENTS = _struct(
    ("ticker", S), ("company_name", S), ("country_id", L), ("category", S),
    ("asset_type", S), ("exchange", S), ("currency", S),
    ("primary_energy_product_id", L))

ENERGY_PRODUCTS = _struct(
    ("energy_product_id", L), ("product_name", S), ("product_description", S),
    ("eia_unit", S), ("eia_product_id", L), ("annual_conversion_factor", L),
    ("annual_unit", S), ("benchmark_ticker", S), ("price_unit", S),
    ("volume_to_price_conversion", L))

CRISIS_EVENTS = _struct(
    ("crisis_id", L), ("crisis_name", S), ("start_date", DT), ("end_date", DT),
    ("is_ongoing", I), ("affected_region", S), ("crisis_type", S))

RISK_FREE_RATES = _struct(("year", L), ("rate_pct", D), ("source", S))

TABLES: dict[str, T.StructType] = {
    "price_quotes": PRICE_QUOTES,
    "fx_quotes": FX_QUOTES,
    "energy_series": ENERGY_SERIES,
    "indicator_values": INDICATOR_VALUES,
    "api_payloads": API_PAYLOADS,
    "countries": COUNTRIES,
    "instruments": INSTRUMENTS,
    "energy_products": ENERGY_PRODUCTS,
    "crisis_events": CRISIS_EVENTS,
    "risk_free_rates": RISK_FREE_RATES,
}
