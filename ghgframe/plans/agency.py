"""Jobs over state agency CSV files and their comparison with federal rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.functions.text import county_key, name_key
from ghgframe.operators.names import nearest_names
from ghgframe.plans.emitters import EMITTER_ROWS_SQL, WS
from ghgframe.plans.facts import NUM, _num, _trim
from ghgframe.session import run_folder, saved
from ghgframe.sources import agency_csv
from ghgframe.sources.tables import read_table

log = logging.getLogger(__name__)


def load_agency_csv(spark: SparkSession, data_dir: str, report_dir: str | None = None
                    ) -> DataFrame:
    """Canonical facility emission rows of every agency file.

    Each file's chosen columns, and any role left without one, are written
    to ``report_dir`` (a new folder of this run when not given) and logged,
    one line per file.
    """
    lines = read_table(spark, data_dir, "agency_lines")
    target = report_dir or run_folder(spark, "agency-column-report")
    agency_csv.column_report(lines).write.mode("errorifexists").parquet(target)
    report = spark.read.parquet(target)
    per_file = report.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.concat_ws("=", "role", F.coalesce(
            "column_name", F.lit("MISSING"))))).alias("choices"),
        F.max(F.col("missing").cast("int")).alias("incomplete"))
    # one line per file, fetched a partition at a time rather than all at once
    for row in per_file.toLocalIterator():
        (log.warning if row["incomplete"] else log.info)(
            "agency file %s: %s", row["file_name"], ", ".join(row["choices"]))
    return agency_csv.load_agency_lines(lines)


def combine_agency_federal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency rows appended to federal emitter rows by column name."""
    loaded = agency_csv.load_agency_lines(read_table(spark, data_dir, "agency_lines"))
    return agency_csv.combine_agency_federal(loaded, read_table(spark, data_dir,
                                                                "emitter_sector"))


def agency_federal_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency and federal county totals for the same state, county and year."""
    return agency_csv.agency_federal_reconcile(combine_agency_federal(spark, data_dir))


# CSV fields of a line without look-ahead: with a comma put in front of the
# line, each field is a comma followed by a quoted run (with doubled quotes)
# or by a run without commas.
_FIELDS_SQL = """list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
   lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                  THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END)"""


def _field_sql(role: str) -> str:
    names = agency_csv.ROLE_COLUMNS[role]
    pos = "coalesce(" + ", ".join(f"nullif(list_position(h.hdr, '{n}'), 0)" for n in names) + ")"
    tokens = ", ".join(f"'{t}'" for t in agency_csv.MISSING_TOKENS)
    return f"(CASE WHEN b.f[{pos}] IN ({tokens}) THEN NULL ELSE b.f[{pos}] END)"


LOAD_AGENCY_CSV_SQL = f"""
WITH h AS (SELECT file_name, {_FIELDS_SQL} AS hdr FROM agency_lines WHERE line_no = 1),
b AS (SELECT file_name, line_no, state, {_FIELDS_SQL} AS f FROM agency_lines
      WHERE line_no > 1 AND line <> '')
SELECT b.file_name, b.line_no, b.state,
       CAST(regexp_extract(b.file_name, '_co2e_([0-9]+)_', 1) AS INT) AS year,
       {_field_sql('facility_name')} AS facility_name, {_field_sql('county')} AS county,
       {_field_sql('sector_name')} AS sector_name, {_num(_field_sql('emissions'))} AS emissions
FROM b LEFT JOIN h USING (file_name)
"""



def _county_key_sql(c: str) -> str:
    return f"regexp_replace(replace(upper({c}), ' COUNTY', ''), '^{WS}+|{WS}+$', '', 'g')"


COMBINE_AGENCY_FEDERAL_SQL = f"""
SELECT 'federal' AS source, facility_id, state, {_county_key_sql('county')} AS county,
       facility_name, sector_name, year,
       CASE WHEN isnan(co2e_emission) THEN NULL ELSE co2e_emission END AS emissions
FROM emitter_sector
UNION ALL
SELECT 'agency', CAST(NULL AS BIGINT), state, {_county_key_sql('county')}, facility_name,
       sector_name, year, emissions
FROM ({LOAD_AGENCY_CSV_SQL}) a
"""

AGENCY_FEDERAL_RECONCILE_SQL = f"""
WITH c AS ({COMBINE_AGENCY_FEDERAL_SQL}),
rows AS (SELECT DISTINCT * FROM c WHERE source = 'federal'
         UNION ALL SELECT * FROM c WHERE source = 'agency'),
kept AS (SELECT * FROM rows WHERE county IS NOT NULL AND year IS NOT NULL),
scope AS (SELECT DISTINCT state, year FROM kept WHERE source = 'agency')
SELECT state, county, year,
       CASE WHEN count(*) FILTER (WHERE source = 'agency') > 0
            THEN coalesce(sum(emissions) FILTER (WHERE source = 'agency'), 0) END AS agency_total,
       CASE WHEN count(*) FILTER (WHERE source = 'federal') > 0
            THEN coalesce(sum(emissions) FILTER (WHERE source = 'federal'), 0) END AS federal_total,
       agency_total - federal_total AS difference
FROM kept SEMI JOIN scope USING (state, year)
GROUP BY state, county, year
"""


def agency_only_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency rows whose facility and county no federal row of that state and year names."""
    loaded = agency_csv.load_agency_lines(read_table(spark, data_dir, "agency_lines"))
    return agency_csv.agency_only(loaded, read_table(spark, data_dir, "emitter_sector"))


AGENCY_ONLY_FACILITIES_SQL = f"""
SELECT file_name, line_no, state, year, facility_name, {_county_key_sql('county')} AS county,
       sector_name, emissions
FROM ({LOAD_AGENCY_CSV_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM emitter_sector e WHERE e.state = a.state AND e.year = a.year
                  AND e.facility_name = a.facility_name
                  AND {_county_key_sql('e.county')} = {_county_key_sql('a.county')})
"""


def merged_inventory(spark: SparkSession, data_dir: str, output_dir: str | None = None
                     ) -> DataFrame:
    """County emissions of all known facilities, of which each counts in one source only.

    All federal rows count, and the agency rows of facilities that the federal data lacks for
    that year.  The merged rows are written with their source to ``rows`` under ``output_dir``
    (a new folder of this run when not given).  Agency rows without facility name, county or
    year can't be told apart from federal ones; they go to ``set_aside``.
    """
    out = (output_dir or run_folder(spark, "merged-inventory")).rstrip("/")
    emitters = read_table(spark, data_dir, "emitter_sector")
    loaded = agency_csv.load_agency_lines(read_table(spark, data_dir, "agency_lines"))
    unmatched = saved(agency_csv.agency_only(loaded, emitters), "agency-only")
    known = F.col("facility_name").isNotNull() & F.col("county").isNotNull() & F.col("year").isNotNull()
    unmatched.where(~known).write.parquet(f"{out}/set_aside")
    federal = agency_csv.federal_rows(emitters.dropDuplicates())
    rows = federal.unionByName(agency_csv.agency_rows(unmatched.where(known)))
    rows.write.partitionBy("source").parquet(f"{out}/rows")
    merged = spark.read.schema(rows.schema).parquet(f"{out}/rows")
    return agency_csv.merged_inventory(merged)


MERGED_INVENTORY_SQL = EMITTER_ROWS_SQL + f""",
m AS (SELECT state, ckey AS county, year, em AS federal, NULL AS added, NULL AS name FROM rows
      UNION ALL SELECT state, county, year, NULL, emissions, facility_name
      FROM ({AGENCY_ONLY_FACILITIES_SQL}) a WHERE facility_name IS NOT NULL)
SELECT state, county, year, coalesce(sum(federal), 0) AS federal_total,
       coalesce(sum(added), 0) AS added_total, federal_total + added_total AS total_emissions,
       count(DISTINCT name) AS n_added
FROM m WHERE county IS NOT NULL AND year IS NOT NULL GROUP BY state, county, year
"""


def agency_facility_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The federal facility of the same county whose name is most like each agency facility's.

    The distance tells how far to trust a link: 0 for equal names, however they are spaced or
    capitalised.
    """
    place = ["state", "county"]
    loaded = agency_csv.load_agency_lines(read_table(spark, data_dir, "agency_lines"))

    def named(rows, *more):
        return (rows.select("state", county_key("county").alias("county"), "facility_name", *more)
                .dropna(subset=[*place, "facility_name"]).distinct())

    listed = saved(named(loaded).withColumn("name", name_key("facility_name")), "agency-names")
    federal = named(read_table(spark, data_dir, "emitter_sector"), "facility_id").select(
        *place, name_key("facility_name").alias("known_name"), F.col("facility_id").alias("id"))
    nearest = nearest_names(listed, federal, place)
    return listed.join(nearest, [*place, "name"], "left").select(
        *place, "facility_name", F.col("id").alias("facility_id"), "distance")


def agency_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency file: rows, missing columns, and emissions that are no number or out of range."""
    return agency_csv.file_checks(read_table(spark, data_dir, "agency_lines"))


def _missing_sql(role: str) -> str:
    names = ", ".join(f"'{n}'" for n in agency_csv.ROLE_COLUMNS[role])
    return f"CASE WHEN NOT coalesce(list_has_any(h.hdr, [{names}]), false) THEN '{role}' END"


AGENCY_FILE_VALIDATION_SQL = f"""
WITH h AS (SELECT file_name, {_FIELDS_SQL} AS hdr FROM agency_lines WHERE line_no = 1),
b AS (SELECT file_name, line_no > 1 AND line <> '' AS is_row, {_FIELDS_SQL} AS f
      FROM agency_lines),
v AS (SELECT b.file_name, is_row, CASE WHEN is_row THEN {_field_sql('emissions')} END AS v,
             concat_ws(', ', {', '.join(map(_missing_sql, agency_csv.REQUIRED_ROLES))}) AS gaps
      FROM b LEFT JOIN h USING (file_name)),
c AS (SELECT file_name, count(*) FILTER (WHERE is_row) AS n_rows, max(gaps) AS missing_columns,
             count(*) FILTER (WHERE {_trim('v')} <> '' AND NOT regexp_matches({_trim('v')}, '{NUM}'))
             AS type_errors,
             count(*) FILTER (WHERE {_num('v')} < 0 OR {_num('v')} > 1e9) AS value_errors
      FROM v GROUP BY file_name)
SELECT file_name, n_rows, missing_columns,
       CASE WHEN missing_columns = '' AND n_rows > 0 THEN type_errors END AS type_errors,
       CASE WHEN missing_columns = '' AND n_rows > 0 THEN value_errors END AS value_errors
FROM c
"""
