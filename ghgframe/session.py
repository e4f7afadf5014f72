"""Spark session settings and the shared folders a job writes to.

Every job in this package is a lazy DataFrame plan; the session decides how
it runs.  The settings below are the ones the plans rely on:

* adaptive execution, so joins against small group tables turn into
  broadcasts at run time and skewed join partitions are split;
* UTC as the session time zone, so dates never shift between machines;
* Arrow for the few pandas steps.

Jobs that must cut lineage or keep state (iterative grouping, streams) use the
folder set with ``SparkContext.setCheckpointDir`` or named by
``spark.checkpoint.dir``.  On a cluster this must be a shared folder, so no
local folder is ever made up here; without a setting those jobs raise an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.python.filterPushdown.enabled": "true",
    "spark.ui.enabled": "false",
    # saved numberings are removed by Spark once no plan refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "ghgframe", checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings the plans expect.

    ``checkpoint_dir`` names the shared checkpoint folder; it applies when this call
    starts the Spark context.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: the context's own, else ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError("this job saves intermediate results: set spark.checkpoint.dir "
                             "to a folder that the driver and all executors share")
        sc.setCheckpointDir(root)
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the output root for one job run.

    The output root is ``ghgframe.output.dir`` when set, else a folder under the
    checkpoint root.  Each call returns a fresh path, so a run never touches the
    output of another run.
    """
    root = spark.conf.get("ghgframe.output.dir", None) or (
        f"{checkpoint_root(spark).rstrip('/')}/ghgframe-output")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later plans read the saved files: they all see the same rows (even when
    ``df`` holds values that could differ between evaluations, such as
    numbering after a sampled range partitioning), and a lost executor
    re-reads files instead of recomputing the lineage.  The data is cached
    while it is written, so it is computed only once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


#: Folders of the tables that this process saved, by application.
_SAVED: dict[str, list[str]] = {}


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new shared folder and return the table read back.

    Unlike a checkpoint the table keeps column pruning, filters and size statistics, so
    later joins can be planned on its real size.  ``remove_saved`` removes the folders.
    """
    path = run_folder(df.sparkSession, purpose)
    _SAVED.setdefault(df.sparkSession.sparkContext.applicationId, []).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_saved(spark: SparkSession) -> int:
    """Remove the intermediate tables that this application saved; returns their number.

    Call it between jobs, once their results are written: a result that was not written yet
    may still read these tables.  Output tables are not touched.
    """
    folders = _SAVED.pop(spark.sparkContext.applicationId, [])
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return len(folders)
