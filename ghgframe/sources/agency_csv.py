"""State agency CSV files with varying headers, read into canonical emission rows.

Agency files differ in column names and order, so one fixed CSV schema cannot
read them.  Each physical line is a row (``file_name``, ``line_no``, ``line``);
line 1 of a file is its header.  Lines are split on commas outside double
quotes with one regular expression and unquoted with built-in string
functions, and each file's header is joined back on ``file_name`` to find, per
file, which field holds each role.  Everything stays in the JVM; a file's
lines may sit in any partitions.

``read_agency_files`` turns CSV files on disk into the same line table, so the
loader works for staged files as well as for a table of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ghgframe.functions.text import county_key, is_non_numeric, nan_to_null, number_text
from ghgframe.operators.quality import out_of_range

# A comma followed by an even number of double quotes up to the end of the line.
FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'

# Header names that may hold each role, in order of preference.
ROLE_COLUMNS = {
    "facility_name": ["facility_name", "facility"],
    "county": ["county"],
    "sector_name": ["sector_name", "industry", "sector", "sector_type",
                    "reported_industry_types", "industry_type"],
    "emissions": ["emissions", "ghg_quantity", "co2e_emission"],
}

# Roles in the order in which a check names the missing ones.
REQUIRED_ROLES = ["emissions", "facility_name", "county", "sector_name"]

# Field texts that mean "no value".
MISSING_TOKENS = ["NA", "n/a", "N/A", "NULL", ""]

FILE_YEAR = r"_co2e_(\d+)_"


def split_fields(line: Column) -> Column:
    """CSV fields of one line: split outside quotes, outer quotes removed, '""' made '"'."""
    parts = F.split(line, FIELD_SEPARATOR, -1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)
    return F.transform(parts, unquote)


def _role_position(header: Column, names: list[str]) -> Column:
    found = [F.when(F.array_position(header, n) > 0, F.array_position(header, n)) for n in names]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def _field(fields: Column, position: Column) -> Column:
    value = F.try_element_at(fields, position.cast("int"))
    return F.when(value.isin(*MISSING_TOKENS), F.lit(None)).otherwise(value)


def load_agency_lines(lines: DataFrame, with_text: bool = False) -> DataFrame:
    """Canonical rows: file_name, line_no, state, year, facility_name, county, sector_name,
    emissions.  ``emissions`` is number text or null ('1,200' is null).

    ``with_text`` adds ``emissions_text``, the emission as sent, for files that have all
    required columns.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", split_fields(F.col("line")).alias("_header")))
    body = (lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
            .select("file_name", "line_no", "state", split_fields(F.col("line")).alias("_f")))
    joined = body.join(headers, "file_name", "left")
    pos = {role: _role_position(F.col("_header"), names) for role, names in ROLE_COLUMNS.items()}
    complete = F.lit(True)
    for role in REQUIRED_ROLES:
        complete = complete & pos[role].isNotNull()
    text = [F.when(complete, _field(F.col("_f"), pos["emissions"])).alias("emissions_text")]
    return joined.select(
        "file_name", F.col("line_no").cast("int"), "state",
        F.regexp_extract("file_name", FILE_YEAR, 1).try_cast("int").alias("year"),
        _field(F.col("_f"), pos["facility_name"]).alias("facility_name"),
        _field(F.col("_f"), pos["county"]).alias("county"),
        _field(F.col("_f"), pos["sector_name"]).alias("sector_name"),
        number_text(_field(F.col("_f"), pos["emissions"])).alias("emissions"),
        *(text if with_text else []))


def column_report(lines: DataFrame) -> DataFrame:
    """Per file and role, the header column chosen for it (null when none is present)."""
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", split_fields(F.col("line")).alias("_header")))
    entries = []
    for role, names in ROLE_COLUMNS.items():
        pos = _role_position(F.col("_header"), names)
        entries.append(F.struct(F.lit(role).alias("role"),
                                F.try_element_at(F.col("_header"), pos.cast("int"))
                                .alias("column_name")))
    return (headers.select("file_name", F.inline(F.array(*entries)))
            .withColumn("missing", F.col("column_name").isNull()))


def file_checks(lines: DataFrame) -> DataFrame:
    """One row per file: its rows, required columns it lacks, and bad emission values.

    ``type_errors`` counts emissions that are present but no number, ``value_errors``
    numbers outside [0, 1e9].  A file that lacks a column or has no rows gets null for both.
    """
    headers = (lines.where(F.col("line_no") == 1)
               .select("file_name", split_fields(F.col("line")).alias("_header")).distinct())
    pos = {role: _role_position(F.col("_header"), ROLE_COLUMNS[role]) for role in REQUIRED_ROLES}
    missing = F.concat_ws(", ", *[F.when(pos[role].isNull(), F.lit(role))
                                  for role in REQUIRED_ROLES])
    layout = headers.select("file_name", missing.alias("_missing"),
                            pos["emissions"].alias("_place"))
    is_row = (F.col("line_no") > 1) & (F.col("line") != "")
    value = _field(split_fields(F.col("line")), F.col("_place"))
    rows = lines.join(layout, "file_name", "left").select(
        "file_name", "_missing", is_row.alias("is_row"), F.when(is_row, value).alias("value"))
    counted = rows.groupBy("file_name").agg(
        F.count_if("is_row").alias("n_rows"),
        F.coalesce(F.max("_missing"), F.lit(", ".join(REQUIRED_ROLES))).alias("missing_columns"),
        F.count_if(is_non_numeric("value")).alias("type_errors"),
        F.count_if(out_of_range("value")).alias("value_errors"))
    checked = (F.col("missing_columns") == "") & (F.col("n_rows") > 0)
    return counted.select("file_name", "n_rows", "missing_columns",
                          *[F.when(checked, F.col(c)).alias(c)
                            for c in ("type_errors", "value_errors")])


def read_agency_files(spark: SparkSession, paths: list[str] | str, state: str | None = None
                      ) -> DataFrame:
    """Read CSV files into the line table (file_name, state, line_no, line).

    The state is taken from the file name prefix (``ma_co2e_2020_1.csv`` is
    MA) unless given.  Line numbers follow the file; each file is read whole
    by one task (``wholetext``), so numbering never crosses a split.
    """
    raw = spark.read.text(paths, wholetext=True)
    named = raw.select(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
                       F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n"))
                       .alias("_i", "line"))
    code = F.lit(state) if state else F.upper(F.regexp_extract("file_name", r"^([A-Za-z]+)_", 1))
    # a final line break does not start another line
    last = F.max("_i").over(Window.partitionBy("file_name"))
    return (named.withColumn("_last", last)
            .where(~((F.col("_i") == F.col("_last")) & (F.col("line") == "")))
            .select("file_name", code.alias("state"), (F.col("_i") + 1).cast("int")
                    .alias("line_no"), "line"))


def federal_rows(emitters: DataFrame) -> DataFrame:
    """Every emitter row in the combined layout, source 'federal'."""
    return emitters.select(
        F.lit("federal").alias("source"), "facility_id", "state",
        county_key("county").alias("county"), "facility_name", "sector_name", "year",
        nan_to_null("co2e_emission").alias("emissions"))


def agency_rows(loaded: DataFrame) -> DataFrame:
    """Loaded agency rows in the combined layout, source 'agency'."""
    return loaded.select(
        F.lit("agency").alias("source"), F.lit(None).cast("long").alias("facility_id"), "state",
        county_key("county").alias("county"), "facility_name", "sector_name", "year",
        "emissions")


def combine_agency_federal(loaded: DataFrame, emitters: DataFrame) -> DataFrame:
    """Agency rows appended to federal rows by column name; repeats stay."""
    return federal_rows(emitters).unionByName(agency_rows(loaded), allowMissingColumns=True)


def agency_federal_reconcile(combined: DataFrame) -> DataFrame:
    """Agency and federal county totals side by side per state, county and year.

    Only (state, year) pairs with an agency row are compared; federal rows
    equal in every column count once.
    """
    federal = combined.where(F.col("source") == "federal").dropDuplicates()
    rows = (federal.unionByName(combined.where(F.col("source") == "agency"))
            .where(F.col("county").isNotNull() & F.col("year").isNotNull()))
    scope = rows.where(F.col("source") == "agency").select("state", "year").distinct()
    in_scope = rows.join(scope, ["state", "year"], "left_semi")

    def total(src: str) -> Column:
        mine = F.col("source") == src
        return F.when(F.count_if(mine) > 0,
                      F.coalesce(F.sum(F.when(mine, F.col("emissions"))), F.lit(0.0)))
    out = in_scope.groupBy("state", "county", "year").agg(
        total("agency").alias("agency_total"), total("federal").alias("federal_total"))
    return out.withColumn("difference", F.col("agency_total") - F.col("federal_total"))


def agency_only(loaded: DataFrame, emitters: DataFrame) -> DataFrame:
    """Agency rows that no federal row equals in state, year, facility name and county key.

    A null matches nothing, so rows with a null among these are kept.
    """
    keys = ["state", "year", "facility_name", "county"]
    federal = emitters.select("state", "year", "facility_name",
                              county_key("county").alias("county")).distinct()
    return (loaded.withColumn("county", county_key("county")).join(federal, keys, "left_anti")
            .select("file_name", "line_no", "state", "year", "facility_name", "county",
                    "sector_name", "emissions"))


def merged_inventory(rows: DataFrame) -> DataFrame:
    """Emissions of rows in the combined layout per state, county and year, by source, and how
    many facilities only the agencies know.  Rows without county or year are left out."""
    rows = rows.where("county IS NOT NULL AND year IS NOT NULL")
    is_added = F.col("source") == "agency"

    def total(mine: Column) -> Column:
        return F.coalesce(F.sum(F.when(mine, F.col("emissions"))), F.lit(0.0))
    return (rows.groupBy("state", "county", "year")
            .agg(total(~is_added).alias("federal_total"), total(is_added).alias("added_total"),
                 F.count_distinct(F.when(is_added, F.col("facility_name"))).alias("n_added"))
            .select("state", "county", "year", "federal_total", "added_total",
                    (F.col("federal_total") + F.col("added_total")).alias("total_emissions"),
                    "n_added"))
