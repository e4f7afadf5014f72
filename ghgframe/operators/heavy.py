"""Joining rows with a value of their own key when some keys hold a large share of the rows.

A join of rows with an aggregate of themselves brings every row of a key to one task, and
adaptive execution does not split it, since the aggregate already lies where the join wants
it.  Here keys with more than a thousandth of the rows are told apart: there are fewer than a
thousand of them whatever the data, so they are broadcast and their rows stay where they are.
The rows of all other keys are shuffled, none of them enough to burden a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.session import saved

#: Keys that hold more than one row in this many are broadcast.
ONE_IN = 1000


def with_lowest(rows: DataFrame, key: str, value: str, into: str = "lowest") -> DataFrame:
    """``rows`` with the smallest ``value`` of their ``key`` in column ``into``.

    ``rows`` is read three times, so it should be a stored table or close to one.  Rows with a
    null key are left out.  The other keys can be as many as the rows; the hint keeps Spark from
    collecting them on the driver to broadcast them.
    """
    lowest = saved(rows.where(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.min(value).alias(into), F.count(F.lit(1)).alias("_rows")), "lowest")
    total = lowest.agg(F.sum("_rows")).first()[0] or 0
    is_heavy = F.col("_rows") * ONE_IN > total
    heavy = F.broadcast(lowest.where(is_heavy).drop("_rows"))
    others = lowest.where(~is_heavy).drop("_rows").hint("merge")
    columns = [*rows.columns, into]
    return (rows.join(heavy, key).select(*columns)
            .union(rows.join(heavy, key, "left_anti").join(others, key).select(*columns)))
