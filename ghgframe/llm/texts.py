"""Expressions and row helpers shared by the text operators.

A *word* is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str | Column = "text") -> Column:
    """The text with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array when it has none."""
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_key(doc_id: Column, text: Column, source: Column) -> list[Column]:
    """Two non-null hash columns that tell rows apart by id, text and source.

    Rows with equal keys hold the same document, so any of them can stand for another.
    Together the hashes have 96 bits, and equal ids are needed for a clash.
    """
    return [F.xxhash64(doc_id, source, text).alias("key_long"),
            F.hash(text, doc_id).alias("key_int")]


KEY = ["key_long", "key_int"]


def take_copies(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` as often as ``copies`` says, with the columns of ``docs``.

    ``copies`` has the columns of `row_key` and ``copies``, the number of rows wanted for
    the key; rows of ``docs`` with the same key are interchangeable.  A key that is not
    listed is left out.
    """
    rows = docs.select(F.struct("*").alias("row"),
                       *row_key(docs["doc_id"], docs["text"], docs["source"]))
    nth = F.row_number().over(Window.partitionBy(*KEY).orderBy(F.lit(0)))
    one = rows.withColumn("nth", nth).where("nth = 1").drop("nth")
    wanted = copies.groupBy(*KEY).agg(F.sum("copies").cast("int").alias("copies"))
    return (one.join(wanted.where("copies > 0"), KEY)
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("nth"))
            .select("row.*"))
