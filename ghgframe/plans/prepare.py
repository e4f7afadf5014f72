"""Prepared tables: the cleaned inputs most jobs start from, computed once and reused.

Every emitter job starts by removing exact repeated rows, which shuffles the
whole table on all its columns, and every reading job starts by keeping one
copy per reading id.  When many jobs run over the same data, ``prepare_tables``
does that work once and writes the results:

* ``emitter_rows``: distinct emitter rows with county key and emission,
  partitioned by state;
* ``unique_readings``: one row per reading id with the earliest copy's
  values, partitioned by reading year.

With ``ghgframe.prepared.dir`` set in the session, the jobs read these tables
instead of recomputing them, as long as they were prepared from the same input
files: their names, sizes and modification times are part of the prepared path.
After a change of the input, jobs compute from it again until ``prepare_tables``
is called anew.  Without the setting nothing changes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.operators import cleaning, temporal
from ghgframe.sources.tables import read_table, table_path

SETTING = "ghgframe.prepared.dir"


#: The input that each prepared table is computed from.
INPUTS = {"emitter_rows": "emitter_sector", "unique_readings": "facility_readings"}


def _input_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file of an input table."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath().toString()} {f.getLen()} {f.getModificationTime()}")
    return sorted(found)


def prepared_path(spark: SparkSession, root: str, data_dir: str, name: str) -> str:
    files = _input_files(spark, table_path(data_dir, INPUTS[name]))
    key = hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{key}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def prepared(spark: SparkSession, data_dir: str, name: str, like: DataFrame
             ) -> DataFrame | None:
    """The prepared table ``name`` of ``data_dir`` with the columns and types of ``like``
    (the plan it replaces), or None when there is none to use."""
    root = spark.conf.get(SETTING, None)
    if not root:
        return None
    path = prepared_path(spark, root, data_dir, name)
    if not _exists(spark, path):
        return None
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def prepare_tables(spark: SparkSession, data_dir: str, output_dir: str) -> dict[str, str]:
    """Write the prepared tables of ``data_dir`` under ``output_dir``; returns their paths.

    Set ``ghgframe.prepared.dir`` to ``output_dir`` for jobs to use them.  A table whose input
    has not changed since it was prepared is left as it is.
    """
    # named before the input is read, so a change in between leaves the tables unused
    paths = {name: prepared_path(spark, output_dir, data_dir, name) for name in INPUTS}
    rows = cleaning.emitter_rows(read_table(spark, data_dir, INPUTS["emitter_rows"]))
    readings = temporal.unique_readings(read_table(spark, data_dir, INPUTS["unique_readings"]))
    if not _exists(spark, paths["emitter_rows"]):
        (rows.hint("rebalance", "state").write.mode("errorifexists").partitionBy("state")
         .parquet(paths["emitter_rows"]))
    if not _exists(spark, paths["unique_readings"]):
        (readings.withColumn("reading_year", F.year("reading_date"))
         .hint("rebalance", "reading_year").sortWithinPartitions("facility_id", "reading_date")
         .write.mode("errorifexists").partitionBy("reading_year")
         .parquet(paths["unique_readings"]))
    return paths
