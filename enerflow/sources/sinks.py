"""Table sinks: append to raw tables, replace derived tables atomically.

A derived table lives in a folder of versions, ``<root>/version=<id>/``, plus a
small append-only manifest ``<root>/_manifest`` of committed versions. A
rebuild writes a new version and only then records it, so readers -- who
read the newest recorded version -- never see a half-written table, and a
failed or repeated build leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "version string, run_id string, row_count bigint, committed_ms bigint"
RUN_LOG_SCHEMA = f"table_name string, {MANIFEST_SCHEMA}"


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> int:
    """Append ``df`` to the raw table at ``path``; returns the rows appended
    by this batch, counted while writing (no second pass)."""
    obs = Observation("appended")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt).partitionBy(*partition_by).save(path)
    return int(obs.get["rows"])


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def ensure_manifest(spark: SparkSession, root: str) -> None:
    """Create the (empty) manifest of a derived table if it is missing."""
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("append").json(_manifest_path(root))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The committed versions of a derived table (empty when it has none)."""
    ensure_manifest(spark, root)
    return spark.read.schema(MANIFEST_SCHEMA).json(_manifest_path(root))


def committed_version(spark: SparkSession, root: str, run_id: str | None = None) -> dict | None:
    """The newest committed version (optionally of one run) as a small dict."""
    manifest = read_manifest(spark, root)
    if run_id is not None:
        manifest = manifest.filter(F.col("run_id") == run_id)
    newest = manifest.orderBy(F.col("committed_ms").desc(), F.col("version").desc()).limit(1).collect()
    return newest[0].asDict() if newest else None


def replace_table(df: DataFrame, root: str, run_id: str | None = None,
                  fmt: str = "parquet", commit: bool = True) -> dict:
    """Write ``df`` as a new version of the derived table at ``root`` and commit it.

    Returns the manifest entry (version, run id, row count). The row count is
    observed during the write. With ``commit=False`` the version is written
    but not recorded here; the caller records it in its own log (the nightly
    build keeps one log for all its tables).
    """
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
       .write.mode("errorifexists").format(fmt).save(f"{root.rstrip('/')}/version={version}"))
    entry = {"version": version, "run_id": run_id or version,
             "row_count": int(obs.get["rows"]), "committed_ms": int(time.time() * 1000)}
    if commit:
        (spark.createDataFrame([entry], MANIFEST_SCHEMA).coalesce(1)
              .write.mode("append").json(_manifest_path(root)))
    return entry


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read the newest committed version of the derived table at ``root``."""
    entry = committed_version(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/version={entry['version']}")


class RunLog:
    """One run of several steps, each of which writes a table under ``root``.

    A step counts once the log ``<root>/_runs`` lists its table. Without ``run_id`` the newest
    run goes on if it has stopped before its last step, else a new one begins.
    """

    def __init__(self, spark: SparkSession, root: str, steps: int, run_id: str | None = None) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/_runs"
        spark.createDataFrame([], RUN_LOG_SCHEMA).write.mode("append").json(self.log)
        self.run_id = run_id or self._unfinished(steps) or uuid.uuid4().hex
        rows = spark.read.schema(RUN_LOG_SCHEMA).json(self.log).filter(F.col("run_id") == self.run_id).collect()
        self.done = {r.table_name: r.asDict() for r in rows}

    def _unfinished(self, steps: int) -> str | None:
        runs = self.spark.read.schema(RUN_LOG_SCHEMA).json(self.log).groupBy("run_id").agg(
            F.max("committed_ms").alias("at"), F.count_distinct("table_name").alias("tables"))
        newest = runs.orderBy(F.col("at").desc()).limit(1).collect()
        return newest[0].run_id if newest and newest[0].tables < steps else None

    def write(self, name: str, build: Callable[[], DataFrame]) -> int:
        """Write table ``name`` unless this run already has; returns its number of rows."""
        if name not in self.done:
            entry = replace_table(build(), f"{self.root}/{name}", self.run_id, commit=False) | {"table_name": name}
            self.spark.createDataFrame([entry], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log)
            self.done[name] = entry
        return int(self.done[name]["row_count"])

    def path(self, name: str) -> str:
        """The folder of the table that this run has written as ``name``."""
        return f"{self.root}/{name}/version={self.done[name]['version']}"

    def read(self, name: str) -> DataFrame:
        """The table that this run has written as ``name``."""
        return self.spark.read.parquet(self.path(name))


def newest_version(spark: SparkSession, root: str, name: str) -> str:
    """The folder of the newest table ``name`` that a run has written under ``root``."""
    base = root.rstrip("/")
    log = spark.read.schema(RUN_LOG_SCHEMA).json(f"{base}/_runs").filter(F.col("table_name") == name)
    newest = log.orderBy(F.col("committed_ms").desc(), F.col("version").desc()).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    return f"{base}/{name}/version={newest[0].version}"
