"""Test helpers: run reference SQL on DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("price_quotes", "fx_quotes", "energy_series", "indicator_values", "api_payloads",
          "countries", "instruments", "energy_products", "crisis_events", "risk_free_rates")


def data_dir(name: str) -> str:
    """A folder of the test data (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple], list[str]]:
    """Run ``sql`` on DuckDB with every table of ``folder`` as a view; returns
    column names, rows and column types (as Spark type strings)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols, types = rel.columns, [spark_type(str(t)) for t in rel.types]
    return cols, rel.fetchall(), types


def spark_type(duck: str) -> str:
    """The Spark type string matching a DuckDB type name."""
    simple = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
              "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean"}
    if duck in simple:
        return simple[duck]
    if duck.startswith("DECIMAL"):
        return duck.lower().replace(" ", "")
    if duck.endswith("[]"):
        return f"array<{spark_type(duck[:-2])}>"
    return duck


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "float", round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows.

    Doubles compare with a relative tolerance; decimals compare by value.
    Returns the number of rows compared.
    """
    cols, expected, types = duckdb_rows(folder, sql)
    assert cols == spark_df.columns, f"columns differ: {cols} vs {spark_df.columns}"
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert types == got_types, f"types differ: sql {types} vs spark {got_types}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            raise AssertionError(f"row differs:\n spark {g}\n sql   {e}")
    return len(got)
