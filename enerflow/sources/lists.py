"""Reference lists: from the CSV files in which people keep them to typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow import schemas
from enerflow.sources.sinks import read_current, replace_table
from enerflow.sources.tables import read_seed

LISTS = ("countries", "instruments", "energy_products", "crisis_events", "risk_free_rates")
# The column of ``list_values`` that holds values of a type.
VALUE_COLUMNS = {"whole_value": (T.LongType, T.IntegerType), "float_value": (T.DoubleType,),
                 "date_value": (T.DateType,), "text_value": (T.StringType,)}
VALUE_TYPES = {"whole_value": "bigint", "float_value": "double", "date_value": "date", "text_value": "string"}


def load_lists(spark: SparkSession, csv_folder: str, root: str) -> dict[str, DataFrame]:
    """Replace every list table under ``root`` by the rows of ``<csv_folder>/<list>.csv``.

    A file that can't be read as its list stops the load and leaves that list's table as it was.
    """
    for name in LISTS:
        replace_table(read_seed(spark, f"{csv_folder}/{name}.csv", schemas.TABLES[name]), f"{root}/{name}")
    return {name: read_current(spark, f"{root}/{name}") for name in LISTS}


def list_values(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, list row and column, with the value in the column for its type."""
    def cell(field: T.StructField):
        values = (F.col(field.name) if isinstance(field.dataType, types) else F.lit(None) for types in VALUE_COLUMNS.values())
        typed = (v.cast(VALUE_TYPES[c]).alias(c) for c, v in zip(VALUE_COLUMNS, values))
        return F.struct(F.lit(field.name).alias("column_name"), *typed)

    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_key"),
                    F.inline(F.array(*map(cell, rows.schema)))) for name, rows in tables.items()))
