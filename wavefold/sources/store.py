"""A folder of mart tables that are replaced whole, or one partition at a time.

Each write goes to a fresh snapshot folder and becomes visible only when a
commit record for it is appended to the store's ``_commits`` log. Readers take
the latest committed snapshot of each partition, so

* a rerun replaces a table whole without deleting anything first,
* a run that stops before its commit leaves the previous table readable,
* replacing one partition (one survey wave) leaves the others untouched,
* tables that belong together change in one commit.

Old snapshots stay on disk; removing them is left to the operator's retention
policy. The store root comes from the session setting ``wavefold.mart.root``,
else it is a folder under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavefold.sources.tables import local_frame

MART_ROOT_SETTING = "wavefold.mart.root"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("partition_column", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at_ns", T.LongType()),
])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no setting, a fresh folder is created and set, as a
    test session would; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wavefold-checkpoints-"))
    return sc.getCheckpointDir()


def stable_root(spark: SparkSession) -> str:
    """A folder that outlives the session: ``wavefold.mart.root`` if set, else the
    configured ``spark.checkpoint.dir`` itself (not the per-context folder Spark
    makes inside it). A local session with neither uses its checkpoint folder."""
    base = spark.conf.get(MART_ROOT_SETTING, None)
    if base:
        return base
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return os.path.join(configured, "wavefold")
    return os.path.join(shared_dir(spark), "wavefold")


def mart_root(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of one named mart (e.g. 'raw' or 'curated') built from the input folder `source`.

    Marts built from different input folders live apart, so one never
    replaces another's tables.
    """
    base = os.path.join(stable_root(spark), "marts")
    if source is None:
        return os.path.join(base, name)
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(base, f"{name}-{key}")


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class MartStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _table_dir(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _commits_dir(self) -> str:
        return os.path.join(self.root, "_commits")

    def _commit(self, records: list[tuple]) -> None:
        """Makes all records (table, version, partition column, value, path) visible at once, as one file."""
        now = time.time_ns()
        cols = [(f.name, f.dataType.simpleString()) for f in _COMMIT_SCHEMA.fields]
        (local_frame(self.spark, cols, [(*r, now) for r in records]).coalesce(1)
         .write.mode("append").json(self._commits_dir()))

    def _commits(self, name: str) -> list:
        """Latest commit per partition value; the log holds one small row per commit."""
        log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits_dir()).where(F.col("table") == name)
        latest = (log.groupBy("partition_column", "partition_value")
                  .agg(F.max_by(F.struct("path", "version"), "committed_at_ns").alias("c"))
                  .select("partition_column", "partition_value", "c.path", "c.version"))
        return latest.collect()

    def exists(self, name: str) -> bool:
        """Whether the table has a commit. A storage error is raised, not taken for a missing table."""
        try:
            return len(self._commits(name)) > 0
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def _written_partitions(self, snapshot: str, column: str) -> list[str]:
        files = self.spark.read.parquet(snapshot).inputFiles()
        values = set()
        prefix = f"{column}="
        for f in files:
            for part in f.split("/"):
                if part.startswith(prefix):
                    values.add(unquote(part[len(prefix):]))
        return sorted(values)

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the whole table with `df`."""
        version = _new_version()
        snapshot = os.path.join(self._table_dir(name), version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(snapshot)
        if partition_by:
            values = self._written_partitions(snapshot, partition_by)
            previous = {r.partition_value for r in self._commits(name)} if self.exists(name) else set()
            records = [(name, version, partition_by, v, os.path.join(snapshot, f"{partition_by}={v}")) for v in values]
            # Partitions that the new snapshot lacks become empty.
            records += [(name, version, partition_by, v, None) for v in sorted(previous - set(values))]
            self._commit(records)
        else:
            self._commit([(name, version, None, None, snapshot)])

    def replace_partitions(self, frames: dict[str, tuple[DataFrame, str]], value) -> None:
        """Replace one partition value of several tables, given as name -> (rows, partition column).

        All snapshots are written before one commit shows them, so no reader finds a new table
        beside an old one. Other partitions keep their snapshots.
        """
        version, records = _new_version(), []
        for name, (df, column) in frames.items():
            snapshot = os.path.join(self._table_dir(name), version)
            df.where(F.col(column) == F.lit(value)).drop(column).write.mode("errorifexists").parquet(snapshot)
            records.append((name, version, column, str(value), snapshot))
        self._commit(records)

    def read(self, name: str) -> DataFrame:
        """The latest committed rows of the table."""
        commits = self._commits(name)
        if not commits:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        if commits[0].partition_column is None:
            return self.spark.read.parquet(commits[0].path)
        frames = []
        schema = None
        for c in sorted(commits, key=lambda r: r.partition_value):
            if c.path is None:
                continue
            frame = self.spark.read.parquet(c.path)
            schema = schema or frame.schema
            frames.append((c.partition_column, c.partition_value, frame))
        if not frames:
            raise FileNotFoundError(f"table {name!r} under {self.root} has no rows")
        return _union_partitions(frames)

    def register_views(self, names) -> None:
        """Expose the latest snapshots as temporary views under the table names."""
        for n in names:
            self.read(n).createOrReplaceTempView(n)


def _union_partitions(frames) -> DataFrame:
    out = None
    for column, value, frame in frames:
        typed = frame.withColumn(column, F.lit(value).cast("int"))
        out = typed if out is None else out.unionByName(typed)
    return out
