"""Data-quality checks on the raw tables.  None of them drops a row.

Each check is one predicate.  The report counts every check in a single scan
per table (one aggregate of ``count_if`` columns), then turns the counts into
rows; the same predicates select the offending rows for quarantine.
``observed`` counts them while another step reads the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ghgframe.functions.text import is_non_numeric, nan_to_null, number_text, strip_space

EMISSION_MIN = 0.0
EMISSION_MAX = 1e9


def out_of_range(c: str = "co2e_emission"):
    """Number text whose value is below 0 or above 1e9 (both bounds valid)."""
    v = number_text(c)
    return (v < EMISSION_MIN) | (v > EMISSION_MAX)


def is_no_year(c: Column | str):
    """True for text that is present, not blank and not a whole number."""
    text, number = strip_space(c), number_text(c)
    return F.coalesce((text != "") & (number.isNull() | (number % 1 != 0)), F.lit(False))


CHECKS = ["type_errors", "value_errors", "date_errors"]


def value_checks(rows: DataFrame, emission: str | None, year: str | None) -> dict[str, Column]:
    """For each of `CHECKS` whether a row's values fail it; a missing value passes.

    Columns may hold text as sent or numbers; a number can only be out of range, or a year
    that is not whole.
    """
    def is_text(c):
        return isinstance(rows.schema[c].dataType, StringType)

    failed = dict.fromkeys(CHECKS, F.lit(False))
    if emission and is_text(emission):
        failed |= {"type_errors": is_non_numeric(emission), "value_errors": out_of_range(emission)}
    elif emission:
        value = nan_to_null(F.col(emission).cast("double"))
        failed["value_errors"] = (value < EMISSION_MIN) | (value > EMISSION_MAX)
    if year:
        failed["date_errors"] = is_no_year(year) if is_text(year) else F.col(year) % 1 != 0
    return failed


def observed(rows: DataFrame, emission: str | None, year: str | None, into: Observation,
             times: Column | None = None) -> DataFrame:
    """``rows``, with their number and failed checks counted in ``into`` when they are read.

    ``times`` is how many records a row stands for.  Counts are exact where the rows are
    written without a shuffle after this step; before a shuffle, tasks that run again because
    an executor was lost count again.
    """
    n = F.lit(1) if times is None else times
    counts = [F.coalesce(F.sum(F.when(failed, n)), F.lit(0)).cast("long").alias(name)
              for name, failed in value_checks(rows, emission, year).items()]
    return rows.observe(into, F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("records_read"),
                        F.count(F.lit(1)).alias("rows_written"), *counts)


def counts_of(found: Observation) -> dict[str, int]:
    """The observed counts; empty where Spark knew that there were no rows and read nothing."""
    return found.get if found._jo.getRow().schema() is not None else {}


def out_of_range_emissions(facts: DataFrame) -> DataFrame:
    """Raw fact rows with a numeric emission outside [0, 1e9], with the parsed value."""
    return (facts.where(out_of_range("co2e_emission"))
            .withColumn("value", number_text("co2e_emission")))


def non_numeric_emissions(facts: DataFrame) -> DataFrame:
    """Each distinct present, non-blank, non-numeric emission text with its counts."""
    return (facts.where(is_non_numeric("co2e_emission")).groupBy("co2e_emission")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("facility_id").alias("n_facilities")))


def _report(df: DataFrame, table_name: str, checks: list[tuple[str, str, object]]) -> DataFrame:
    counts = df.agg(*[F.count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(cat).alias("category"),
                              F.lit(col).alias("column_name"), F.col(f"c{i}").alias("n_rows"))
                     for i, (cat, col, _) in enumerate(checks)])
    return counts.select(F.inline(rows)).where(F.col("n_rows") > 0)


def validation_report(facilities: DataFrame, facts: DataFrame) -> DataFrame:
    """Counts of failing raw values per table, category and column.

    ``type_errors``: emission text that is not a number.  ``value_errors``:
    numeric emissions outside [0, 1e9].  ``date_errors``: year text that is
    not a whole number.  Checks without failures give no row.
    """
    fact_rows = _report(facts, "sector_facts", [
        ("type_errors", "co2e_emission", is_non_numeric("co2e_emission")),
        ("value_errors", "co2e_emission", out_of_range("co2e_emission")),
        ("date_errors", "year", is_no_year("year")),
    ])
    facility_rows = _report(facilities, "facility_dim", [
        ("date_errors", "year", is_no_year("year")),
    ])
    return fact_rows.unionByName(facility_rows)
