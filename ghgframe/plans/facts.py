"""Jobs over the raw facility records, emission facts and the sector lookup.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.  ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ghgframe.operators import facts as ops
from ghgframe.operators import quality
from ghgframe.session import run_folder
from ghgframe.sources.tables import read_table

# Shared SQL pieces: outer white space, number text and whole-number text.
WS = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"
NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _num(c: str) -> str:
    return f"(CASE WHEN regexp_matches({_trim(c)}, '{NUM}') THEN CAST({_trim(c)} AS DOUBLE) END)"


def _whole(c: str) -> str:
    v = _num(c)
    return f"(CASE WHEN {v} = floor({v}) AND abs({v}) < 2147483648 THEN CAST({v} AS INTEGER) END)"


def _county(c: str) -> str:
    return _trim(f"replace(upper({c}), ' COUNTY', '')")


def _state(c: str) -> str:
    return f"upper({_trim(c)})"


def facility_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value, fact rows and distinct gases per facility and year of the raw facts."""
    return ops.facility_year_totals(read_table(spark, data_dir, "sector_facts"))


FACILITY_YEAR_TOTALS_SQL = f"""
SELECT facility_id, {_whole('year')} AS year, coalesce(sum({_num('co2e_emission')}), 0)
       AS total_emissions, count(*) AS n_facts, count(DISTINCT gas_code) AS n_gases
FROM (SELECT DISTINCT * FROM sector_facts) f
WHERE {_whole('year')} IS NOT NULL GROUP BY 1, 2
"""


def gas_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value and distinct facilities per gas, year and sector name."""
    lookup = ops.sector_names(read_table(spark, data_dir, "sector_dim"))
    return ops.gas_totals(read_table(spark, data_dir, "sector_facts"), lookup)


GAS_TOTALS_SQL = f"""
SELECT gas_code, {_whole('f.year')} AS year, d.sector_name,
       coalesce(sum({_num('co2e_emission')}), 0) AS total_emissions,
       count(DISTINCT facility_id) AS n_facilities
FROM (SELECT DISTINCT * FROM sector_facts) f
LEFT JOIN (SELECT sector_id, min(sector_name) AS sector_name FROM sector_dim GROUP BY 1) d
  ON f.sector_id = d.sector_id
WHERE {_whole('f.year')} IS NOT NULL GROUP BY 1, 2, 3
"""


def conflicting_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys reported with more than one distinct value."""
    return ops.conflicting_facts(read_table(spark, data_dir, "sector_facts"))


CONFLICTING_FACTS_SQL = f"""
SELECT facility_id, year, sector_id, subsector_id, gas_code, count(*) AS n_rows,
       count(DISTINCT v) AS n_values, min(v) AS min_value, max(v) AS max_value
FROM (SELECT facility_id, {_whole('year')} AS year, sector_id, subsector_id, gas_code,
             {_num('co2e_emission')} AS v FROM sector_facts) f
WHERE year IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT v) >= 2
"""


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts without a facility record of the same id and cleaned year."""
    return ops.orphan_facts(read_table(spark, data_dir, "sector_facts"),
                            read_table(spark, data_dir, "facility_dim"))


ORPHAN_FACTS_SQL = f"""
SELECT f.*, {_whole('f.year')} AS clean_year,
       f.facility_id IN (SELECT facility_id FROM facility_dim) AS known_facility
FROM sector_facts f
WHERE NOT EXISTS (SELECT 1 FROM facility_dim d WHERE d.facility_id = f.facility_id
                  AND {_whole('d.year')} IS NOT DISTINCT FROM {_whole('f.year')})
"""


def missing_facts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, facility-years and those with no emission fact."""
    return ops.missing_facts_by_state(read_table(spark, data_dir, "facility_dim"),
                                      read_table(spark, data_dir, "sector_facts"))


MISSING_FACTS_BY_STATE_SQL = f"""
WITH fy AS (SELECT DISTINCT facility_id, {_whole('year')} AS y, {_state('state')} AS state
            FROM facility_dim),
fk AS (SELECT DISTINCT facility_id, {_whole('year')} AS y FROM sector_facts)
SELECT state, count(*) AS facility_years,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.facility_id = fy.facility_id
                                          AND fk.y = fy.y)) AS without_facts,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.facility_id = fy.facility_id
                                          AND fk.y = fy.y)) AS DOUBLE) / count(*) AS share_without
FROM fy WHERE y IS NOT NULL AND state IS NOT NULL GROUP BY state
"""


def distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct facility ids with their number of reporting years."""
    return ops.distinct_facilities(read_table(spark, data_dir, "facility_dim"))


DISTINCT_FACILITIES_SQL = f"""
SELECT facility_id, count(DISTINCT y) AS n_years, min(y) AS first_year, max(y) AS last_year
FROM (SELECT facility_id, {_whole('year')} AS y FROM facility_dim) d GROUP BY facility_id
"""


def facility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile row per facility from its latest record."""
    return ops.facility_profile(read_table(spark, data_dir, "facility_dim"))


FACILITY_PROFILE_SQL = f"""
WITH d AS (SELECT *, {_whole('year')} AS y FROM facility_dim),
ranked AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY y DESC NULLS LAST,
                  facility_name ASC NULLS LAST, county ASC NULLS LAST, state ASC NULLS LAST) AS rn,
                  count(DISTINCT y) OVER (PARTITION BY facility_id) AS n_years
           FROM d)
SELECT facility_id, y AS latest_year, n_years, {_state('state')} AS state,
       {_county('county')} AS county, facility_name, reported_industry_types AS sector_name
FROM ranked WHERE rn = 1
"""


def county_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings behind each cleaned county name."""
    return ops.county_name_variants(read_table(spark, data_dir, "facility_dim"))


COUNTY_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT {_state('state')} AS state, {_county('county')} AS county, county AS raw,
                  count(*) AS cnt
           FROM facility_dim WHERE county IS NOT NULL GROUP BY 1, 2, 3)
SELECT state, county, count(*) AS n_spellings, arg_min(raw, (-cnt, raw)) AS top_spelling,
       sum(cnt)::BIGINT AS n_rows
FROM s GROUP BY state, county
"""


def out_of_range_emissions(spark: SparkSession, data_dir: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Raw fact rows with a numeric emission below 0 or above 1e9, quarantined.

    The rows are written to their own table in ``quarantine_dir`` (a new
    folder of this run when not given) and returned as read back from it.
    """
    rows = quality.out_of_range_emissions(read_table(spark, data_dir, "sector_facts"))
    target = quarantine_dir or run_folder(spark, "out-of-range-facts")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


OUT_OF_RANGE_EMISSIONS_SQL = f"""
SELECT *, {_num('co2e_emission')} AS value FROM sector_facts
WHERE {_num('co2e_emission')} < 0 OR {_num('co2e_emission')} > 1e9
"""


def non_numeric_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-numeric emission texts with their row and facility counts."""
    return quality.non_numeric_emissions(read_table(spark, data_dir, "sector_facts"))


NON_NUMERIC_EMISSIONS_SQL = f"""
SELECT co2e_emission, count(*) AS n_rows, count(DISTINCT facility_id) AS n_facilities
FROM sector_facts
WHERE co2e_emission IS NOT NULL AND {_trim('co2e_emission')} <> ''
  AND NOT regexp_matches({_trim('co2e_emission')}, '{NUM}')
GROUP BY co2e_emission
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw values failing the range, numeric and year checks."""
    return quality.validation_report(read_table(spark, data_dir, "facility_dim"),
                                     read_table(spark, data_dir, "sector_facts"))


def _bad_year(c: str) -> str:
    return f"({c} IS NOT NULL AND {_trim(c)} <> '' AND {_whole(c)} IS NULL)"


VALIDATION_REPORT_SQL = f"""
SELECT * FROM (
  SELECT 'sector_facts' AS table_name, 'type_errors' AS category, 'co2e_emission' AS column_name,
         count(*) FILTER (WHERE co2e_emission IS NOT NULL AND {_trim('co2e_emission')} <> ''
                          AND NOT regexp_matches({_trim('co2e_emission')}, '{NUM}')) AS n_rows
  FROM sector_facts
  UNION ALL
  SELECT 'sector_facts', 'value_errors', 'co2e_emission',
         count(*) FILTER (WHERE {_num('co2e_emission')} < 0 OR {_num('co2e_emission')} > 1e9)
  FROM sector_facts
  UNION ALL
  SELECT 'sector_facts', 'date_errors', 'year', count(*) FILTER (WHERE {_bad_year('year')})
  FROM sector_facts
  UNION ALL
  SELECT 'facility_dim', 'date_errors', 'year', count(*) FILTER (WHERE {_bad_year('year')})
  FROM facility_dim) r
WHERE n_rows > 0
"""


def facility_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility records joined with their facts and cleaned (not written)."""
    return ops.join_facility_facts(read_table(spark, data_dir, "facility_dim"),
                                   read_table(spark, data_dir, "sector_facts"))


FACILITY_EMISSIONS_SQL = f"""
SELECT DISTINCT d.facility_id, {_whole('d.year')} AS year, {_state('d.state')} AS state,
       {_county('d.county')} AS county, d.facility_name, d.reported_industry_types AS sector_name,
       f.sector_id, f.subsector_id, f.gas_code, {_num('d.latitude')} AS latitude,
       {_num('d.longitude')} AS longitude, make_date({_whole('d.year')}, 1, 1) AS date,
       {_num('f.co2e_emission')} AS emissions
FROM facility_dim d LEFT JOIN sector_facts f
  ON f.facility_id = d.facility_id AND {_whole('f.year')} IS NOT DISTINCT FROM {_whole('d.year')}
"""


def facility_reporting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility, its longest run of reporting years and the years missing in its span."""
    return ops.reporting_streaks(read_table(spark, data_dir, "facility_dim"))


FACILITY_REPORTING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT facility_id, {_whole('year')} AS y FROM facility_dim),
isle AS (SELECT facility_id, y, y - row_number() OVER (PARTITION BY facility_id ORDER BY y) AS g
         FROM d WHERE y BETWEEN 1 AND 9999),
run AS (SELECT facility_id, min(y) AS s, max(y) AS e FROM isle GROUP BY facility_id, g),
best AS (SELECT facility_id, s, e FROM run
         QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY e - s DESC, e DESC) = 1),
span AS (SELECT facility_id, count(*) AS n, min(y) AS a, max(y) AS z, list(y) AS ys
         FROM isle GROUP BY facility_id)
SELECT i.facility_id, coalesce(n, 0) AS n_years, a AS first_year, z AS last_year,
       s AS streak_start, e AS streak_end, coalesce(e - s + 1, 0) AS streak_years,
       coalesce(list_filter(range(a, z + 1), lambda v: NOT list_contains(ys, v)), [])
       AS missing_years
FROM (SELECT DISTINCT facility_id FROM facility_dim) i
LEFT JOIN span ON span.facility_id IS NOT DISTINCT FROM i.facility_id
LEFT JOIN best ON best.facility_id IS NOT DISTINCT FROM i.facility_id
"""


def gas_mix_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gas's share of every sector's yearly total, to follow fuel switching."""
    return ops.gas_mix(read_table(spark, data_dir, "sector_facts"),
                       read_table(spark, data_dir, "sector_dim"))


GAS_MIX_BY_SECTOR_SQL = f"""
WITH n AS (SELECT sector_id, sector_name FROM sector_dim WHERE subsector_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY sector_id ORDER BY subsector_id) = 1),
g AS (SELECT sector_name, {_whole('year')} AS year, gas_code,
             coalesce(sum({_num('co2e_emission')}), 0) AS total_emissions
      FROM (SELECT DISTINCT * FROM sector_facts) f LEFT JOIN n USING (sector_id)
      WHERE {_whole('year')} IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, sum(total_emissions) OVER (PARTITION BY sector_name, year) AS sector_total,
       CASE WHEN sector_total <> 0 THEN total_emissions / sector_total END AS share
FROM g
"""


def facility_sector_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-years with other industry types than the year before, to explain sector totals."""
    return ops.sector_moves(read_table(spark, data_dir, "facility_dim"))


FACILITY_SECTOR_MOVES_SQL = f"""
WITH y AS (SELECT facility_id, {_whole('year')} AS year, reported_industry_types AS t
           FROM facility_dim),
s AS (SELECT facility_id, year,
             coalesce(list_sort(list(DISTINCT t) FILTER (WHERE t IS NOT NULL)), []) AS industry_types
      FROM y WHERE year BETWEEN 1 AND 9999 GROUP BY 1, 2),
p AS (SELECT *, lag(year) OVER w AS prev_year, lag(industry_types) OVER w AS prev_industry_types
      FROM s WINDOW w AS (PARTITION BY facility_id ORDER BY year))
SELECT facility_id, year, prev_year, industry_types, prev_industry_types
FROM p WHERE prev_year IS NOT NULL AND industry_types <> prev_industry_types
"""
