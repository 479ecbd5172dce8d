"""State carried between runs of a feed, as plain Parquet under one root folder.

Layout (``<id>`` is the run id, the last logged id plus one)::

    run_log/run_id=<id>/     one row per committed run (written last: the commit marker)
    ledger/run_id=<id>/      ledger version written by run <id>
    seasons/run_id=<id>/     season state written by run <id>
    snapshot/run_id=<id>/    reporting snapshot read by run <id>
    staging/run_id=<id>/     the run's staged records
    archive/run_id=<id>/     the run's staged records with id and backup date

Readers trust only runs present in the run log, so a run that stops before its log row
leaves nothing visible; rerunning it recomputes the same run id and overwrites only that
run's own folders. A folder that a committed run wrote is never overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark import schemas


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and run state: ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local-mode session without it gets a
    folder of its own under the system temporary directory; a cluster must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    d = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def materialise(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``folder`` and return it read back.

    This cuts the lineage of a result that several later branches read: it is computed
    once, and a lost executor re-reads the files instead of recomputing the plan.
    """
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def new_state_root(spark: SparkSession, feed: str) -> str:
    """A fresh state folder for one feed under the shared folder."""
    return os.path.join(shared_dir(spark), "tidemark", f"{feed}-{uuid.uuid4().hex[:12]}")


class FeedState:
    """Versioned state of one feed. ``seed`` supplies the state before the first run."""

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, DataFrame]):
        self.spark, self.root, self.seed = spark, root, seed
        self._last: tuple[int | None] | None = None
        self._work: set[str] = set()
        # An empty run-0 partition makes the log readable before the first commit; readers
        # may be using one that is there already.
        empty = spark.createDataFrame([], schemas.RUN_LOG)
        empty.coalesce(1).write.mode("ignore").parquet(self._path("run_log", 0))

    def _path(self, table: str, run_id: int | None = None) -> str:
        p = os.path.join(self.root, table)
        return p if run_id is None else os.path.join(p, f"run_id={run_id}")

    def logged_runs(self) -> DataFrame:
        """Run-log rows written by this state store."""
        s = StructType(schemas.RUN_LOG.fields + [StructField("run_id", LongType(), True)])
        return self.spark.read.schema(s).parquet(self._path("run_log")).drop("run_id")

    def run_log(self) -> DataFrame:
        """The full run log: the seed log plus every committed run."""
        seed = self.seed.get("run_log")
        own = self.logged_runs()
        return own if seed is None else seed.unionByName(own)

    def last_committed(self) -> int | None:
        """The greatest run id committed by this store (one small aggregate, remembered
        until the next commit)."""
        if self._last is None:
            self._last = (self.logged_runs().agg(F.max("id")).first()[0],)
        return self._last[0]

    def current(self, table: str) -> DataFrame:
        """The version of ``table`` written by the last committed run, else the seed."""
        run = self.last_committed()
        if run is None:
            return self.seed[table]
        schema = schemas.INPUTS[table]
        return self.spark.read.schema(schema).parquet(self._path(table, run))

    def version(self, table: str, run_id: int, schema: StructType) -> DataFrame:
        """Run ``run_id``'s version of ``table``."""
        return self.spark.read.schema(schema).parquet(self._path(table, run_id))

    def versions(self, table: str, schema: StructType) -> DataFrame:
        """The versions of ``table`` of all committed runs, with their ``run_id``."""
        schema = StructType([*schema.fields, StructField("run_id", LongType(), True)])
        rows = self.spark.read.schema(schema).parquet(self._path(table))
        return rows.join(self.logged_runs().select(F.col("id").alias("run_id")), "run_id", "left_semi").select(*schema.names)

    def write(self, table: str, run_id: int, df: DataFrame, observe: Observation | None = None) -> DataFrame:
        """Write ``df`` as run ``run_id``'s version of ``table`` and return it read back."""
        out = df.observe(observe, F.count(F.lit(1)).alias("rows")) if observe is not None else df
        out.write.mode("overwrite").parquet(self._path(table, run_id))
        return self.spark.read.schema(df.schema).parquet(self._path(table, run_id))

    def new_work(self, run_id: int) -> str:
        """Name of a new folder for a run's intermediate tables."""
        folder = os.path.join(self.root, "work", f"{run_id}-{uuid.uuid4().hex[:12]}")
        self._work.add(folder)
        return folder

    def drop_work(self, folder: str) -> None:
        """Delete a folder that ``new_work`` of this store named."""
        self._work.remove(folder)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def commit(self, run_id: int, run_ts, records: int) -> DataFrame:
        """Append the run-log row; the run becomes visible to readers."""
        row = self.spark.createDataFrame([(run_id, run_ts, records)], schemas.RUN_LOG)
        row.coalesce(1).write.mode("overwrite").parquet(self._path("run_log", run_id))
        self._last = None
        return self.run_log()
