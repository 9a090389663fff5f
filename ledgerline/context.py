"""Run context and session helpers.

A run is described by one explicit ``as_of`` timestamp and a ``batch_id``; no
transformation reads the clock, so a job re-run with the same context gives
the same tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

DEFAULT_USER = "ETL_USER"
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def batch_id_for(as_of: datetime) -> int:
    """The batch id a run gets by default: its as_of as yyyyMMddHHmmss."""
    return int(as_of.strftime("%Y%m%d%H%M%S"))


@dataclass(frozen=True)
class RunContext:
    """Parameters shared by every step of one warehouse run."""

    as_of: datetime
    batch_id: int
    user: str = DEFAULT_USER
    run_type: str = "FULL"
    days_back: int = 30
    calendar_start_year: int = 2024
    calendar_end_year: int = 2026
    extra: dict = field(default_factory=dict, compare=False)

    @staticmethod
    def create(as_of: datetime, batch_id: int | None = None, **kwargs) -> "RunContext":
        return RunContext(as_of=as_of, batch_id=batch_id if batch_id is not None else batch_id_for(as_of), **kwargs)

    @property
    def run_day(self) -> datetime:
        """Midnight at the start of as_of's day."""
        return datetime(self.as_of.year, self.as_of.month, self.as_of.day)

    @property
    def window_start(self) -> datetime:
        """Earliest order timestamp the extract window admits (as_of - days_back days)."""
        return self.as_of - timedelta(days=self.days_back)

    @property
    def next_run(self) -> datetime:
        """The next nightly run: 02:00 on the day after as_of."""
        return self.run_day + timedelta(days=1, hours=2)


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the library relies on: UTC clock, ANSI SQL, adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a local-mode session that names none, a private folder is created and
    registered, as a local test run needs; a cluster session without the
    setting is an error, because a machine-local folder would not be shared.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    path = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_root(spark: SparkSession, label: str) -> str:
    """A fresh, run-scoped folder under the checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"ledgerline-{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds data files, checked through the Hadoop file system of the session.

    Checking first keeps a missing table from surfacing as a failed query.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def settle(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as a table under the checkpoint folder and read it back.

    This cuts the lineage where executors can be lost, gives the planner true
    sizes, and carries no constraints along, which pile up over many rounds.
    The shuffle files behind the table go as soon as it is written.
    """
    spark = df.sparkSession
    path, before = work_root(spark, label), spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
