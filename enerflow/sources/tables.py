"""Read the raw and reference tables of a data folder with declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerflow import schemas
from enerflow.session import apply_required_conf, scratch_path


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_pattern(folder: str, name: str) -> str:
    """File pattern a stream watches: the table plus batches landed beside it
    as ``<name>*.parquet``."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema; no inference."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a reference list kept as CSV, with the list's columns as header line.

    Quoted fields may hold commas, doubled quotes and line breaks, and text keeps its spaces. Empty
    fields are NULL. If lines end in CR LF, line breaks inside a text are read as LF. Another header or a
    malformed line fails the read.
    """
    rows = (spark.read.schema(schema)
            .option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))
    return rows.select(*(F.nullif(f.name, F.lit("")).alias(f.name) if f.dataType == T.StringType() else f.name
                         for f in schema))


@dataclass
class Tables:
    """Lazy access to the tables of one folder.

    ``stored`` names the derived tables that a job reads in several places.
    They are computed once and written to the shared checkpoint folder, so
    each raw feed is scanned once and a lost executor costs a re-read only.
    ``replaced`` has tables to read instead of the folder's.
    """

    spark: SparkSession
    folder: str
    stored: tuple[str, ...] = ()
    replaced: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict)
    _derived: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        apply_required_conf(self.spark)

    def has(self, key: str) -> bool:
        """Whether derived table ``key`` was already built in this job."""
        return key in self._derived

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table, built once per job and written first if it is in ``stored``."""
        if key not in self._derived:
            df = build()
            if key in self.stored:
                path = scratch_path(self.spark, "shared", key)
                df.write.parquet(path)
                df = self.spark.read.schema(df.schema).parquet(path)
            self._derived[key] = df
        return self._derived[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.replaced.get(name) or read_table(self.spark, self.folder, name)
        return self._cache[name]
