"""The canonical emission table: column names, preprocessing and light checks.

Inputs name the same thing differently (``co2e_emission``, ``ghg_quantity`` or
``emissions``; ``facility`` or ``facility_name``; half a dozen sector
columns).  ``resolve_columns`` picks, per table, the first present name of
each role and renames it to the canonical one; ``preprocess`` then applies
the cleaning chain.  All choices are made from the schema, so they cost no
Spark job.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from ghgframe.functions.dates import year_to_date
from ghgframe.functions.text import county_key, nan_to_null, number_text, whole_number

log = logging.getLogger(__name__)

# Accepted names of each role, canonical name first, in order of preference.
ROLE_NAMES = {
    "emissions": ["emissions", "ghg_quantity", "co2e_emission"],
    "facility_name": ["facility_name", "facility"],
    "sector_name": ["sector_name", "industry", "sector", "sector_type",
                    "reported_industry_types", "industry_type"],
    "county": ["county"],
    "date": ["date"],
}


def resolve_columns(df: DataFrame, roles: dict[str, list[str]] | None = None) -> DataFrame:
    """Rename the first present name of each role to its canonical name.

    Other columns pass through.  A role with no column is logged and left out.
    A candidate that is itself another role's canonical name is not taken.
    """
    roles = roles or ROLE_NAMES
    renames: dict[str, str] = {}
    for role, names in roles.items():
        if role in df.columns:
            continue
        found = next((n for n in names if n in df.columns and n not in roles
                      and n not in renames), None)
        if found is None:
            log.warning("no column for %s among %s", role, names)
            continue
        renames[found] = role
    return df.withColumnsRenamed(renames) if renames else df


def rename_columns(df: DataFrame) -> DataFrame:
    """The renames of the federal cleaning step, to canonical names where present."""
    return resolve_columns(df, {k: v for k, v in ROLE_NAMES.items() if k != "date"})


def coerce_numeric(df: DataFrame, columns=("year", "latitude", "longitude", "emissions")
                   ) -> DataFrame:
    """Make the given columns numeric: text through the number rule, NaN as null.

    ``year`` becomes an int only when whole; the others become doubles.
    """
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        if c == "year":
            out[c] = whole_number(c) if isinstance(dtype, StringType) else F.col(c).cast("int")
        elif isinstance(dtype, StringType):
            out[c] = number_text(c)
        else:
            out[c] = nan_to_null(F.col(c).cast("double"))
    return df.withColumns(out) if out else df


def add_year_date(df: DataFrame) -> DataFrame:
    """Give rows without a ``date`` column the date 1 January of their year."""
    if "date" in df.columns or "year" not in df.columns:
        return df
    return df.withColumn("date", year_to_date(F.col("year").cast("int")))


def clean_counties(df: DataFrame) -> DataFrame:
    """Replace ``county`` by its key."""
    return df.withColumn("county", county_key("county")) if "county" in df.columns else df


def sort_by_year(df: DataFrame) -> DataFrame:
    """Newest year first; apply at the output, ties in no particular order."""
    return df.orderBy(F.col("year").desc_nulls_last()) if "year" in df.columns else df


def preprocess(df: DataFrame, sort: bool = False) -> DataFrame:
    """Canonical names, numbers, dates (from the year where there are none), county keys, then
    distinct rows.

    Each step is skipped when its column is absent; empty input passes
    through.  Sorting by year is optional and belongs at the output.
    """
    out = (df.transform(rename_columns).transform(coerce_numeric).transform(add_year_date)
           .transform(parse_dates).transform(clean_counties).dropDuplicates())
    return sort_by_year(out) if sort else out


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Append tables by column name; a column one table lacks is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def semi_join_facts(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facts of the selected facilities only."""
    return facts.join(facilities.select("facility_id").distinct(), "facility_id", "left_semi")


def filter_state_year(df: DataFrame, state: str | None = None, year: int | None = None
                      ) -> DataFrame:
    """Rows of one state, by its code in any case, and of one year; None means all."""
    if state is not None:
        df = df.where(F.col("state") == state.strip().upper())
    if year is not None:
        df = df.where(F.col("year") == year)
    return df


def parse_dates(df: DataFrame, column: str = "date", fmt: str | None = None) -> DataFrame:
    """Make ``column``, if there, a date (or keep a timestamp); unparseable text becomes null."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return df
    text = F.col(column).cast("string")
    parsed = F.try_to_date(text, F.lit(fmt)) if fmt else F.coalesce(
        F.try_to_date(text), F.to_date(F.try_to_timestamp(text)))
    return df.withColumn(column, parsed)


REQUIRED_COLUMNS = ["emissions", "facility_name", "county", "sector_name"]


def validate_columns(df: DataFrame, required: list[str] | None = None) -> list[str]:
    """Messages for an empty table or each absent required column (none when fine)."""
    required = required or REQUIRED_COLUMNS
    if df.isEmpty():
        return ["table is empty"]
    return [f"missing column {c}" for c in required if c not in df.columns]


def validation_issues(df: DataFrame, raw_emission: str | None = None) -> DataFrame:
    """Issues of a canonical table as rows (category, column_name, message, n_rows).

    ``missing_columns`` issues stop the value checks.  ``value_errors``: emissions
    outside [0, 1e9]; ``type_errors``: emission text that is not a number (only
    when the raw text column is given); ``date_errors``: dates that are null
    while a year is present.  One scan computes all counts.
    """
    spark = df.sparkSession
    schema = "category string, column_name string, message string, n_rows bigint"
    missing = validate_columns(df)
    if missing:
        return spark.createDataFrame([("missing_columns", None, m, None) for m in missing],
                                     schema)
    emissions = nan_to_null(F.col("emissions").cast("double"))
    checks = [("value_errors", "emissions", "emission below 0 or above 1e9",
               (emissions < 0) | (emissions > 1e9))]
    if raw_emission:
        from ghgframe.functions.text import is_non_numeric
        checks.append(("type_errors", raw_emission, "emission text is not a number",
                       is_non_numeric(raw_emission)))
    if "date" in df.columns and "year" in df.columns:
        checks.append(("date_errors", "date", "date missing or unreadable",
                       F.col("date").isNull() & F.col("year").isNotNull()))
    counts = df.agg(*[F.count_if(p).alias(f"c{i}") for i, (_, _, _, p) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(cat).alias("category"), F.lit(col).alias("column_name"),
                              F.lit(msg).alias("message"), F.col(f"c{i}").alias("n_rows"))
                     for i, (cat, col, msg, _) in enumerate(checks)])
    return counts.select(F.inline(rows)).where(F.col("n_rows") > 0)


def validate_series(df: DataFrame) -> DataFrame:
    """Check a time series before charting: not empty, has date and emissions, two rows."""
    for c in ("date", "emissions"):
        if c not in df.columns:
            raise ValueError(f"series lacks column {c}")
    if df.limit(2).count() < 2:
        raise ValueError("series needs at least two rows")
    return df
