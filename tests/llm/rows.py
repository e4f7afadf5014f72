"""Small made-up tables with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, row int"


def documents(spark: SparkSession, texts: list[str | None], sources: list | None = None) -> DataFrame:
    """Documents numbered from 0, with two extra columns whose names the operators use too."""
    sources = sources or [None, "", "a", "b"]
    rows = [(i, t, "en" if i % 3 else None, sources[i % len(sources)], None, "x", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed: int, n: int, words: int, vocabulary: int = 5000) -> list[str]:
    """Invented texts of random words."""
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words)) for _ in range(n)]


#: Null, empty, blank, very long and repeated texts.
ODD = [None, "", " \n\t ", "one", "é 中文\n\n🙂", "Repeat " * 6000, "x" * 50_000, "one", "one"]
