"""Parquet tables kept as committed versions, for logs and upserts without a table format.

``write_version`` keeps a whole table as one version in a folder of its own,
``v=<number>-<id>``; Spark's ``_SUCCESS`` marker commits it.

``merge_into`` keeps a table as a few additions, whose rows are combined when they are read.  A
merge writes its updates as one more addition, so its cost follows the batch.  Additions that
have grown to about the size of the updates are combined with them in the same step, so there
are never more than a few, each at least twice the size of the next.  A version lists its
additions.

Nothing is ever overwritten or deleted, so a failed write leaves the previous version
intact and a replayed batch (same version number) finds its version already committed
and changes nothing.  A replayed batch is still computed, since a stream's operators
commit their state only for batches that ran.

Batches are numbered by a stream's checkpoint, so each version's folder also names the
checkpoint that it was written with.  A stream with another checkpoint counts from 0 again;
its batches are no replays, and writing them to the same table raises an error.

Older versions can be removed by the owner of the folder when no reader
needs them.

Paths go through the Hadoop file system API, so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d{9})-([0-9a-f]*)[0-9a-f]{12}(-additions)?$")
ADDITIONS = "-additions"

#: Turns rows of several additions into the rows that they stand for.  Combining rows that were
#: combined before, in any grouping, must give the same.
Combine = Callable[[DataFrame], DataFrame]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _newest_first(spark: SparkSession, table_dir: str) -> Iterator[tuple[int, str]]:
    """(version, folder) of the committed versions, highest first, each checked when reached."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return
    found = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            found.append((int(m.group(1)), status.getPath().toString()))
    for number, folder in sorted(found, reverse=True):
        if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
            yield number, folder


def committed_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """(version, folder) of every committed version, lowest first."""
    return sorted(_newest_first(spark, table_dir))


def latest_version(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    return next(_newest_first(spark, table_dir), None)


def _additions(spark: SparkSession, version_folder: str) -> list[tuple[str, int]]:
    """(folder, relative to the table's, and rows) of a version's additions, oldest first."""
    listed = spark.read.schema("place int, folder string, n_rows bigint").parquet(version_folder)
    return [(r["folder"], r["n_rows"]) for r in sorted(listed.collect())]


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest version of a table written whole; None if there is none."""
    found = latest_version(spark, table_dir)
    return spark.read.parquet(found[1]) if found else None


def read_merged(spark: SparkSession, table_dir: str, combine: Combine, schema) -> DataFrame:
    """The latest version of a table that ``merge_into`` keeps with the same ``combine``."""
    found = latest_version(spark, table_dir)
    folders = [f"{table_dir.rstrip('/')}/{f}" for f, _ in _additions(spark, found[1])] if found else []
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if len(folders) == 1 else combine(rows)


def _writer(spark: SparkSession) -> str:
    """The id that the running stream keeps in its checkpoint; empty outside a stream."""
    return (spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "").replace("-", "")


def _new_name(spark: SparkSession, version: int) -> str:
    return f"{version:09d}-{_writer(spark)}{uuid.uuid4().hex[:12]}"


def _check_writer(spark: SparkSession, latest: tuple[int, str] | None, version: int) -> None:
    """Raise an error if the table was written with another checkpoint.

    Versions that name none can be continued, but not taken for a stream's replayed batch.
    """
    if latest is None:
        return
    number, folder = latest
    written_by = _VERSION.match(folder.rsplit("/", 1)[-1]).group(2)
    if written_by != _writer(spark) and (written_by or version <= number):
        raise ValueError(
            f"{folder} was written with another stream checkpoint: go on with that checkpoint, "
            "or write to a new output folder")


def _compute(rows: DataFrame) -> None:
    rows.write.format("noop").mode("overwrite").save()


def write_version(table: DataFrame, table_dir: str, version: int) -> str:
    """Write ``table`` as ``version`` unless that version is already committed."""
    spark = table.sparkSession
    _check_writer(spark, latest_version(spark, table_dir), version)
    for number, folder in _newest_first(spark, table_dir):
        if number == version:
            _compute(table)
            return folder
        if number < version:
            break
    folder = f"{table_dir.rstrip('/')}/v={_new_name(spark, version)}"
    table.write.mode("errorifexists").parquet(folder)
    return next(f for n, f in _newest_first(spark, table_dir) if n == version)


def _write_counted(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` as Parquet and return their number, taken while they are written."""
    written = Observation()
    rows.observe(written, F.count(F.lit(1)).alias("n_rows")).write.parquet(folder)
    return written.get["n_rows"]


def merge_into(updates: DataFrame, table_dir: str, combine: Combine, version: int | None = None,
               persisted: bool = False, combined: bool = False) -> int:
    """Add ``updates`` to the table; returns the version written (or found committed).

    Updates that are read from a ``persisted`` table are not persisted once more.  Updates that
    are ``combined`` already, which ``combine`` alone would not change, are written as they are.
    """
    spark, root = updates.sparkSession, table_dir.rstrip("/")
    previous = latest_version(spark, root)
    if version is None:
        version = (previous[0] + 1) if previous else 1
    _check_writer(spark, previous, version)
    if previous and previous[0] >= version:
        _compute(updates)
        return previous[0]
    additions = _additions(spark, previous[1]) if previous else []
    name = _new_name(spark, version)
    # combined updates that no earlier addition can be joined with are only written, not counted first
    read_once = combined and not additions
    keep = not (read_once or persisted)
    if keep:
        updates = updates.persist()
    try:
        size, joined = None if read_once else updates.count(), []
        if size != 0:
            while additions and additions[-1][1] <= 2 * size:
                folder, n_rows = additions.pop()
                joined.append(f"{root}/{folder}")
                size += n_rows
            rows = updates
            if joined:
                rows = spark.read.schema(updates.schema).parquet(*joined).unionByName(updates)
            n_rows = _write_counted(rows if combined and not joined else combine(rows),
                                    f"{root}/rows/{name}")
            if n_rows:
                additions.append((f"rows/{name}", n_rows))
    finally:
        if keep:
            updates.unpersist()
    (spark.createDataFrame([(i, *a) for i, a in enumerate(additions)],
                           "place int, folder string, n_rows bigint").coalesce(1)
     .write.parquet(f"{root}/v={name}{ADDITIONS}"))
    return version


def greatest(keys: list[str], order: list) -> Combine:
    """Keeps per key the row greatest in ``order``.

    The result depends only on the rows, not on how they were batched, so merging the same
    rows again changes nothing.
    """
    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_v"))
                .select(*keys, "_v.*"))
    return combine
