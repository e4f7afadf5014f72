"""Positions within groups, exact quantiles, box statistics and rolling means.

These operators need the sorted order of each group.  The obvious plans hold a
whole group in one task: a window partitioned by the group, or the
``percentile`` aggregate (which keeps every distinct value of a group in one
buffer).  A group holding a third of all rows would then run in a single task.

Quantiles are found from counts.  Rows are first counted per group and value, so
a value that fills a group is one row.  The counts are range-partitioned on
(group, value), which cuts a large group into pieces of bounded size; running
counts over the pieces, and within each, tell which value stands at a position.

``group_positions`` numbers all rows with a global sort:

1. range-partition on ``(group keys, order)`` into ``P`` partitions and sort
   within each, so a large group is spread over many partitions in order;
2. number the rows of each partition locally (``monotonically_increasing_id``
   holds the partition in its upper bits and the local row number below) and
   save the numbered rows with a reliable checkpoint, so every later step
   reads the same numbering;
3. add the row counts of all earlier partitions (a table of ``P`` rows, which
   is broadcast: its size is the partition count, not the data size);
4. subtract the global index of the group's first row, a per-group minimum
   from a partially aggregated ``groupBy``, joined back on the group keys.
   Adaptive execution broadcasts that join when the group table is small and
   splits skewed partitions when it is not.

Rows that tie on ``(keys, order)`` receive consecutive positions in an
arbitrary order, so the order columns should be unique within a group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.session import checkpointed


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
                    ) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


PARTITION_BYTES = 128 * 1024 * 1024


def sort_partitions(df: DataFrame) -> int:
    """Range partitions for a global sort of ``df``, sized from the plan's size estimate.

    At least ``spark.sql.shuffle.partitions``; beyond that one partition per
    ``ghgframe.sort.partitionBytes`` (128 MB by default) of estimated input,
    so the number of sort tasks grows with the data.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = int(spark.conf.get("ghgframe.sort.partitionBytes", str(PARTITION_BYTES)))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    return max(floor, min(-(-size // target), 1 << 20))


def group_positions(df: DataFrame, keys: list[str], order: list[str],
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position within the group by ``order``) and ``_n`` (group size)."""
    parts = num_partitions or sort_partitions(df)
    numbered = (df.repartitionByRange(parts, *keys, *order)
                .sortWithinPartitions(*keys, *order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_lid", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), 33)))
    ordered = checkpointed(numbered)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
               .select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0))
                       .alias("_base")))
    indexed = (ordered.join(F.broadcast(offsets), "_pid")
               .withColumn("_gidx", F.col("_base") + F.col("_lid"))
               .drop("_lid", "_base"))
    firsts = indexed.groupBy(*keys).agg(F.min("_gidx").alias("_first"),
                                        F.count(F.lit(1)).alias("_n"))
    return (_null_safe_join(indexed, firsts, keys)
            .withColumn("_pos", F.col("_gidx") - F.col("_first"))
            .drop("_gidx", "_first", "_pid"))


def running_totals(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add each row's place in its group, and per value its total so far and in the group.

    ``_place`` counts from 1 in ``order``, which should leave no ties; ``<value>_so_far``
    includes the row itself, ``<value>_all`` is the total of the group.  A group may lie in
    several sort partitions: each adds up its own rows and starts from the totals of those
    before it.
    """
    pieces = checkpointed(
        df.repartitionByRange(num_partitions or sort_partitions(df), *keys, *order)
        .withColumns({"_piece": F.spark_partition_id(), "_one": F.lit(1).cast("long")}))
    sums = {"_one": "_place", **{v: f"{v}_so_far" for v in values}}
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = (pieces.groupBy(*keys, "_piece").agg(*[F.sum(v).alias(f"_of_{v}") for v in sums])
              .select(*keys, "_piece", *[F.coalesce(F.sum(f"_of_{v}").over(earlier), F.lit(0))
                                         .alias(f"_before_{v}") for v in sums],
                      *[F.sum(f"_of_{v}").over(group).alias(f"{v}_all") for v in values]))
    here = (Window.partitionBy(*keys, "_piece").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0))
    placed = pieces.withColumns({name: F.sum(v).over(here) for v, name in sums.items()})
    return (_null_safe_join(placed, totals, [*keys, "_piece"])
            .withColumns({name: F.col(f"_before_{v}") + F.col(name) for v, name in sums.items()})
            .drop("_piece", "_one", *[f"_before_{v}" for v in sums]))


def _counted_values(df: DataFrame, keys: list[str], value: str,
                    num_partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Each group's distinct non-null values with their counts, and the pieces they lie in.

    The counts have ``_key`` (a struct of the keys, whose null fields compare as equal),
    the value, ``_count`` and ``_piece``.  The pieces have ``_key``, ``_piece``, ``_before``
    (the group's values in earlier pieces) and ``n`` (all its values).
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(F.struct(*keys).alias("_key"), value).agg(F.count(F.lit(1)).alias("_count")))
    counts = checkpointed(
        counted.repartitionByRange(num_partitions or sort_partitions(df), "_key", value)
        .withColumn("_piece", F.spark_partition_id()))
    group = Window.partitionBy("_key")
    earlier = group.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("_key", "_piece").agg(F.sum("_count").alias("_size"))
    return counts, sizes.select(
        "_key", "_piece", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_size").over(group).alias("n"))


def _quantiles_of_counts(counts: DataFrame, pieces: DataFrame, value: str,
                         probs: dict[str, float]) -> DataFrame:
    """(_key, n, one column per entry of ``probs``) from the tables of `_counted_values`."""
    so_far = (Window.partitionBy("_key", "_piece").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("_upto", F.sum("_count").over(so_far)).join(
        pieces, ["_key", "_piece"])
    end = F.col("_before") + F.col("_upto")

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < end) & (position >= end - F.col("_count")), F.col(value)))

    picks, results = [], []
    for name, p in probs.items():
        place = (F.col("n") - 1) * F.lit(float(p))
        picks += [value_at(F.floor(place)).alias(f"_{name}_low"),
                  value_at(F.ceil(place)).alias(f"_{name}_high")]
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        results.append((low + (place - F.floor(place)) * (high - low)).alias(name))
    return (placed.groupBy("_key").agg(F.max("n").alias("n"), *picks)
            .select("_key", "n", *results))


def exact_quantiles(df: DataFrame, keys: list[str], value: str,
                    probs: dict[str, float], num_partitions: int | None = None) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group, ignoring nulls.

    Quantile ``p`` of ``n`` sorted values is read at position ``p (n - 1)``
    (0-based), interpolating between its two neighbours.  Returns the group
    keys, ``n`` and one column per entry of ``probs``.  Groups without a
    non-null value are absent.
    """
    counts, pieces = _counted_values(df, keys, value, num_partitions)
    return _quantiles_of_counts(counts, pieces, value, probs).select("_key.*", "n", *probs)


BOX_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``iqr`` and the outlier fences 1.5 IQR beyond the quartiles."""
    iqr = F.col("q3") - F.col("q1")
    return (quartiles.withColumn("iqr", iqr)
            .withColumn("_low_fence", F.col("q1") - 1.5 * iqr)
            .withColumn("_high_fence", F.col("q3") + 1.5 * iqr))


def box_statistics(df: DataFrame, keys: list[str], value: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per group.

    The low whisker is the smallest value at or above ``q1 - 1.5 iqr`` but
    not above ``q1``; the high whisker mirrors it.  Outliers lie outside
    the fences.  Returns keys, n, q1, median, q3, low_whisker, high_whisker,
    n_outliers.
    """
    counts, pieces = _counted_values(df, keys, value, num_partitions)
    fences = box_fences(_quantiles_of_counts(counts, pieces, value, BOX_QUARTILES))
    v, low, high = F.col(value), F.col("_low_fence"), F.col("_high_fence")
    # the fences go to each piece of a group, so the values of a large group stay spread out
    fenced = counts.join(pieces.select("_key", "_piece").join(fences, "_key"), ["_key", "_piece"])
    box = ["n", "q1", "median", "q3"]
    return (fenced.groupBy("_key").agg(
        *[F.max(c).alias(c) for c in box],
        F.min(F.when(v >= low, v)).alias("_low"), F.max(F.when(v <= high, v)).alias("_high"),
        F.sum(F.when((v < low) | (v > high), F.col("_count")).otherwise(0)).alias("n_outliers"))
        .select("_key.*", *box, F.least("_low", "q1").alias("low_whisker"),
                F.greatest("_high", "q3").alias("high_whisker"), "n_outliers"))


def outside_fences(df: DataFrame, keys: list[str], value: str,
                   num_partitions: int | None = None) -> DataFrame:
    """Rows of ``df`` whose ``value`` lies outside its group's box fences.

    Adds ``side``: 'low' or 'high'.
    """
    fences = box_fences(exact_quantiles(df, keys, value, BOX_QUARTILES, num_partitions))
    joined = _null_safe_join(df.where(F.col(value).isNotNull()),
                             fences.select(*keys, "_low_fence", "_high_fence"), keys)
    v = F.col(value)
    return (joined.where((v < F.col("_low_fence")) | (v > F.col("_high_fence")))
            .withColumn("side", F.when(v < F.col("_low_fence"), F.lit("low"))
                        .otherwise(F.lit("high")))
            .drop("_low_fence", "_high_fence"))


def rolling_mean(df: DataFrame, keys: list[str], order: list[str], value: str,
                 size: int = 6, block: int = 4096, num_partitions: int | None = None
                 ) -> DataFrame:
    """Centred rolling mean over ``size`` rows of each series, in ``order``.

    With ``n`` rows in a series, ``w = min(size, n)``; the window of row ``i``
    is rows ``i - w // 2`` to ``i + (w - 1) // 2``.  ``rolling_avg`` is the
    window's mean when it lies inside the series and holds no null; else null.

    Rows are numbered by ``group_positions`` and cut into blocks of ``block``
    rows.  Each block also receives copies of the few rows just across its
    edges, so a window partitioned by ``(series, block)`` sees complete frames;
    only each row's home copy is kept.  No task ever holds more than one
    block, however long a series is.
    """
    before, after = size // 2, (size - 1) // 2
    ranked = group_positions(df, keys, order, num_partitions)
    blk = F.floor(F.col("_pos") / block)
    offset = F.col("_pos") % block
    copies = F.array(
        F.struct(blk.alias("_blk"), F.lit(True).alias("_home")),
        F.when(offset >= block - before, F.struct((blk + 1).alias("_blk"),
                                                  F.lit(False).alias("_home"))),
        F.when((offset < after) & (blk > 0), F.struct((blk - 1).alias("_blk"),
                                                      F.lit(False).alias("_home"))))
    spread = (ranked.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
              .select("*", "_copy._blk", "_copy._home").drop("_copy"))
    w_part = Window.partitionBy(*keys, "_blk").orderBy("_pos")
    frame = w_part.rowsBetween(-before, after)
    whole = w_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = F.least(F.col("_n"), F.lit(size))
    inside = ((F.col("_pos") - F.floor(w / 2) >= 0)
              & (F.col("_pos") + F.floor((w - 1) / 2) <= F.col("_n") - 1))
    short = F.col("_n") < size
    mean = F.when(short, F.avg(value).over(whole)).otherwise(F.avg(value).over(frame))
    filled = F.when(short, F.count(value).over(whole)).otherwise(F.count(value).over(frame))
    result = spread.withColumn("rolling_avg", F.when(inside & (filled == w), mean))
    return result.where(F.col("_home")).drop("_blk", "_home", "_pos", "_n")
