"""A versioned Parquet table store.

Every write lands in a new folder ``<root>/<name>/version=<stamp>`` and is
recorded in an append-only manifest at ``<root>/_manifest`` (one entry folder
per write, so concurrent writers never share an output folder); readers take
the newest version of a name. Nothing is ever overwritten or deleted, so a job
that is retried after a lost executor or a crash never reads half-replaced
data and never clobbers its own input.

The root comes from the caller. ``store_root`` derives a default from the
session: ``spark.cinesift.store`` when set, else a folder under the cluster's
shared checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_CONF = "spark.cinesift.store"
# Rows per output file at most, so a large range partition is still written as
# several files of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("format", T.StringType(), False),
    ]
)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def store_root(spark: SparkSession) -> str:
    """Root folder of the table store, read from the session settings."""
    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_root(spark)
    if not ckpt:
        raise RuntimeError(
            f"No table store configured: set {STORE_CONF} or spark.checkpoint.dir to a shared folder"
        )
    return f"{ckpt}/cinesift-store"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Write and read named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions written through this object: read back without the manifest.
        self.written: dict[str, tuple[str, str]] = {}

    @classmethod
    def from_session(cls, spark: SparkSession) -> "TableStore":
        return cls(spark, store_root(spark))

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def write(
        self,
        df: DataFrame,
        name: str,
        cluster_by: list[str] | None = None,
        fmt: str = "parquet",
    ) -> DataFrame:
        """Write ``df`` as the newest version of ``name`` and return it read back.

        ``cluster_by`` range-partitions and sorts the files by those columns, so
        Parquet min/max statistics let later key lookups skip files. Give a
        second column after a key that may be hot (one movie holding a large
        share of all rows): range boundaries can then split that key's rows
        over several files instead of one task writing them all. ``fmt`` is
        any file format Spark writes (Parquet by default; JSON for documents).
        """
        version = _new_version()
        path = f"{self.root}/{name}/version={version}"
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        out.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).format(fmt).save(path)
        row = self.spark.createDataFrame([(name, version, path, fmt)], MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("errorifexists").parquet(f"{self.manifest_path}/entry={version}")
        self.written[name] = (path, fmt)
        return self.spark.read.schema(df.schema).format(fmt).load(path)

    def write_all(self, tables: dict[str, tuple[DataFrame, list[str] | None]], threads: int = 4) -> dict[str, DataFrame]:
        """Write several independent tables as concurrent Spark jobs.

        Small tables leave most cores idle when written one after another;
        submitting them together lets the scheduler interleave their tasks.
        """
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, df, name, keys) for name, (df, keys) in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def latest(self, name: str) -> tuple[str, str] | None:
        """(path, format) of the newest version of ``name``, if any."""
        if name in self.written:
            return self.written[name]
        try:
            manifest = self.spark.read.option("mergeSchema", "true").parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        fmt = F.coalesce(F.col("format"), F.lit("parquet")) if "format" in manifest.columns else F.lit("parquet")
        row = (
            manifest.filter(F.col("name") == name)
            .agg(F.max_by(F.struct(F.col("path").alias("path"), fmt.alias("format")), "version").alias("v"))
            .first()
        )
        return (row["v"]["path"], row["v"]["format"]) if row is not None and row["v"] is not None else None

    def latest_path(self, name: str) -> str | None:
        found = self.latest(name)
        return found[0] if found else None

    def read(self, name: str) -> DataFrame:
        found = self.latest(name)
        if found is None:
            raise KeyError(f"table {name!r} has not been written under {self.root}")
        path, fmt = found
        return self.spark.read.format(fmt).load(path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def scratch(self, name: str) -> str:
        """A fresh folder under the store for a job's own intermediate files."""
        return f"{self.root}/_scratch/{name}/{_new_version()}"
