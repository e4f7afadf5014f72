"""One entry point that reads emission rows from any supported source and cleans them.

A source is either

* ``"federal"``: the raw facility records and facts in a data folder, joined
  and cleaned (``operators.facts.join_facility_facts``);
* a ``Source`` object: any reader plus its own cleaning step;
* a path: Parquet, CSV (header, doubled quotes) or JSON lines, chosen by
  extension, then put through ``canonical.preprocess``.

State and year filters apply to the cleaned values.  Missing columns are logged and never
stop the read.  Values are checked as they are read: give an ``Observation`` to get the
number of records and of failed checks once the rows have been used.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ghgframe.operators import canonical, quality
from ghgframe.functions.text import state_code
from ghgframe.operators.facts import join_facility_facts
from ghgframe.sources.tables import read_table

log = logging.getLogger(__name__)

MISSING_TOKENS = ["NA", "n/a", "N/A", "NULL"]


@dataclass
class Source:
    """A user-supplied source: how to read it and how to clean what was read."""

    read: Callable[[SparkSession], DataFrame]
    clean: Callable[[DataFrame], DataFrame] = canonical.preprocess

    def get_data(self, spark: SparkSession, checks: Observation | None = None) -> DataFrame:
        return self.clean(_checked(self.read(spark), checks))


def _checked(raw: DataFrame, checks: Observation | None) -> DataFrame:
    if checks is None:
        return raw
    emission = next((c for c in canonical.ROLE_NAMES["emissions"] if c in raw.columns), None)
    return quality.observed(raw, emission, "year" if "year" in raw.columns else None, checks)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder by its extension; CSV keeps text as text."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".csv"):
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("mode", "PERMISSIVE").csv(path))
        return raw.select(*[F.when(F.col(c).isin(*MISSING_TOKENS), F.lit(None))
                            .otherwise(F.col(c)).alias(c) for c in raw.columns])
    if lower.endswith(".json") or lower.endswith(".jsonl"):
        return spark.read.json(path)
    return spark.read.parquet(path)


def ingest(spark: SparkSession, source, data_dir: str | None = None, state: str | None = None,
           year: int | None = None, validate: bool = True, checks: Observation | None = None,
           newest_first: bool = False) -> DataFrame:
    """Read and clean emission rows from ``source`` (see module docstring).

    ``checks`` counts the values of the federal facts, or of the other sources' records, that
    fail; ``newest_first`` sorts the result by year.
    """
    if isinstance(source, str) and source.lower() == "federal":
        if data_dir is None:
            raise ValueError("the federal source needs the folder of its tables")
        rows = join_facility_facts(read_table(spark, data_dir, "facility_dim"),
                                   _checked(read_table(spark, data_dir, "sector_facts"), checks))
    elif isinstance(source, Source):
        rows = source.get_data(spark, checks)
    elif isinstance(source, str):
        rows = canonical.preprocess(_checked(read_path(spark, source), checks))
    else:
        raise TypeError(f"unsupported source {source!r}")
    if state is not None:
        rows = rows.withColumn("state", state_code("state"))
    rows = canonical.filter_state_year(rows, state, year)
    if validate:
        for issue in canonical.validate_columns(rows):
            log.warning("validation: %s", issue)
    return canonical.sort_by_year(rows) if newest_first else rows
