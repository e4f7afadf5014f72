"""Jobs over the emitter-by-sector table: county, sector and yearly statistics.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.functions.states import STATES, state_name
from ghgframe.functions.text import state_code
from ghgframe.operators import cleaning, industry, nearby, ranks, regional, temporal
from ghgframe.sources.tables import read_table


def emitter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct emitter rows with the emission and county key (see ``cleaning``).

    Read from the prepared tables when the session names them (see ``prepare``).
    """
    from ghgframe.plans.prepare import prepared
    rows = cleaning.emitter_rows(read_table(spark, data_dir, "emitter_sector"))
    ready = prepared(spark, data_dir, "emitter_rows", rows)
    return rows if ready is None else ready


# Shared SQL preamble: distinct emitter rows with the cleaned county key (ckey)
# and the emission with NaN as null (em).
WS = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"
EMITTER_ROWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM emitter_sector),
rows AS (
  SELECT *,
         regexp_replace(replace(upper(county), ' COUNTY', ''), '^{WS}+|{WS}+$', '', 'g') AS ckey,
         CASE WHEN isnan(co2e_emission) THEN NULL ELSE co2e_emission END AS em
  FROM r)
"""


def county_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and county: total, mean, facility and sector counts, per-facility total."""
    return regional.county_statistics(emitter_rows(spark, data_dir)).select(
        "state", "county", "total_emissions", "avg_emissions", "facility_count",
        "sector_count", "emissions_per_facility")


COUNTY_STATISTICS_SQL = EMITTER_ROWS_SQL + """
SELECT state, ckey AS county, coalesce(sum(em), 0) AS total_emissions, avg(em) AS avg_emissions,
       count(DISTINCT facility_name) AS facility_count, count(DISTINCT sector_name) AS sector_count,
       CASE WHEN count(DISTINCT facility_name) > 0
            THEN coalesce(sum(em), 0) / count(DISTINCT facility_name) END AS emissions_per_facility
FROM rows WHERE ckey IS NOT NULL GROUP BY state, ckey
"""


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five counties of each state with the largest totals."""
    return regional.top_counties(regional.county_statistics(emitter_rows(spark, data_dir)))


TOP_COUNTIES_SQL = f"""
SELECT state, CAST(rk AS INT) AS rank, county, total_emissions, facility_count FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_emissions DESC, county) AS rk
  FROM ({COUNTY_STATISTICS_SQL}) s) t
WHERE rk <= 5
"""


def county_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total emissions, distinct facility ids and rows per state, county and year."""
    return regional.county_year_totals(emitter_rows(spark, data_dir))


COUNTY_YEAR_TOTALS_SQL = EMITTER_ROWS_SQL + """
SELECT state, ckey AS county, year, coalesce(sum(em), 0) AS total_emissions,
       count(DISTINCT facility_id) AS facility_ids, count(*) AS n_rows
FROM rows WHERE ckey IS NOT NULL AND year IS NOT NULL GROUP BY state, ckey, year
"""


def facility_rank_in_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest-emitting facilities of each state and county."""
    return regional.facility_rank_in_county(emitter_rows(spark, data_dir))


FACILITY_RANK_IN_COUNTY_SQL = EMITTER_ROWS_SQL + """
SELECT state, county, CAST(rk AS INT) AS rank, facility_id, total_emissions FROM (
  SELECT *, row_number() OVER (PARTITION BY state, county
                               ORDER BY total_emissions DESC, facility_id) AS rk
  FROM (SELECT state, ckey AS county, facility_id, coalesce(sum(em), 0) AS total_emissions
        FROM rows WHERE ckey IS NOT NULL GROUP BY state, ckey, facility_id) a) t
WHERE rk <= 3
"""


def sector_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and sector: total, mean and count of non-null emissions."""
    return industry.sector_statistics(emitter_rows(spark, data_dir))


SECTOR_STATISTICS_SQL = EMITTER_ROWS_SQL + """
SELECT state, sector_name, coalesce(sum(em), 0) AS total_emissions, avg(em) AS mean_emissions,
       count(em) AS n_emissions
FROM rows WHERE sector_name IS NOT NULL GROUP BY state, sector_name
"""


def top_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sectors of each state with the largest totals."""
    return industry.top_sectors(industry.sector_statistics(emitter_rows(spark, data_dir)))


TOP_SECTORS_SQL = f"""
SELECT state, CAST(rk AS INT) AS rank, sector_name, total_emissions, mean_emissions, n_emissions
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_emissions DESC, sector_name)
             AS rk FROM ({SECTOR_STATISTICS_SQL}) s) t
WHERE rk <= 5
"""


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sector totals of each state, smallest first."""
    return industry.sector_ranking(industry.sector_statistics(emitter_rows(spark, data_dir)))


SECTOR_RANKING_SQL = f"""
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY total_emissions, sector_name)
                   AS INT) AS position, sector_name, total_emissions
FROM ({SECTOR_STATISTICS_SQL}) s
"""


def sector_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's share of its state's total."""
    return industry.sector_share_by_state(industry.sector_statistics(emitter_rows(spark, data_dir)))


SECTOR_SHARE_BY_STATE_SQL = f"""
SELECT state, sector_name, total_emissions, state_total,
       CASE WHEN state_total <> 0 THEN total_emissions / state_total END AS share
FROM (SELECT *, sum(total_emissions) OVER (PARTITION BY state) AS state_total
      FROM ({SECTOR_STATISTICS_SQL}) s) t
"""


def sector_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-by-sector sums per state in long form, zero for absent cells."""
    return industry.sector_by_county(emitter_rows(spark, data_dir))


def _matrix_sql(row_key: str, col_key: str, fill: bool) -> str:
    total = "coalesce(s.total_emissions, 0)" if fill else "s.total_emissions"
    return EMITTER_ROWS_SQL + f""",
kept AS (SELECT * EXCLUDE (county), ckey AS county FROM rows
         WHERE {row_key if row_key != 'county' else 'ckey'} IS NOT NULL
           AND {col_key} IS NOT NULL),
sums AS (SELECT state, {row_key}, {col_key}, coalesce(sum(em), 0) AS total_emissions
         FROM kept GROUP BY ALL),
a AS (SELECT DISTINCT state, {row_key} FROM kept),
b AS (SELECT DISTINCT state, {col_key} FROM kept)
SELECT a.state, a.{row_key}, b.{col_key}, {total} AS total_emissions
FROM a JOIN b ON a.state = b.state
LEFT JOIN sums s ON s.state = a.state AND s.{row_key} = a.{row_key} AND s.{col_key} = b.{col_key}
"""


SECTOR_BY_COUNTY_SQL = _matrix_sql("county", "sector_name", True)


def sector_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """County-by-sector sums per state; cells without rows stay null."""
    return industry.sector_composition(emitter_rows(spark, data_dir))


SECTOR_COMPOSITION_SQL = _matrix_sql("county", "sector_name", False)


def subsector_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector-by-subsector sums per state in long form, zero for absent cells."""
    return industry.subsector_by_sector(emitter_rows(spark, data_dir))


SUBSECTOR_BY_SECTOR_SQL = _matrix_sql("sector_name", "subsector_name", True)


def annual_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total emissions per state and year."""
    return temporal.annual_total(emitter_rows(spark, data_dir))


ANNUAL_TOTAL_SQL = EMITTER_ROWS_SQL + """
SELECT state, year, coalesce(sum(em), 0) AS total_emissions
FROM rows WHERE year IS NOT NULL GROUP BY state, year
"""


def annual_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean emission per state and year."""
    return temporal.annual_mean(emitter_rows(spark, data_dir))


ANNUAL_MEAN_SQL = EMITTER_ROWS_SQL + """
SELECT state, year, avg(em) AS mean_emissions FROM rows WHERE year IS NOT NULL GROUP BY state, year
"""


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each state's annual total against the year before."""
    return temporal.state_year_over_year(temporal.annual_total(emitter_rows(spark, data_dir)))


STATE_YEAR_OVER_YEAR_SQL = f"""
SELECT t.state, t.year, t.total_emissions, p.total_emissions AS prev_total,
       t.total_emissions - p.total_emissions AS change,
       CASE WHEN p.total_emissions <> 0
            THEN (t.total_emissions - p.total_emissions) / p.total_emissions END AS pct_change
FROM ({ANNUAL_TOTAL_SQL}) t LEFT JOIN ({ANNUAL_TOTAL_SQL}) p
  ON p.state = t.state AND p.year = t.year - 1
"""


def state_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of each state's annual totals and next year's value."""
    return temporal.state_trend_projection(temporal.annual_total(emitter_rows(spark, data_dir)))


STATE_TREND_PROJECTION_SQL = f"""
SELECT state, count(*) AS n_years, max(year) AS last_year,
       CASE WHEN count(*) >= 2 THEN regr_slope(total_emissions, year) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(total_emissions, year) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_intercept(total_emissions, year)
            + regr_slope(total_emissions, year) * (max(year) + 1) END AS projected
FROM ({ANNUAL_TOTAL_SQL}) t GROUP BY state
"""


def facility_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's annual total next to its previous reported year."""
    return temporal.facility_year_change(emitter_rows(spark, data_dir))


FACILITY_YEAR_CHANGE_SQL = EMITTER_ROWS_SQL + """
SELECT facility_id, year, total_emissions,
       lag(year) OVER w AS prev_year, lag(total_emissions) OVER w AS prev_total,
       total_emissions - lag(total_emissions) OVER w AS change
FROM (SELECT facility_id, year, coalesce(sum(em), 0) AS total_emissions
      FROM rows WHERE year IS NOT NULL GROUP BY facility_id, year) t
WINDOW w AS (PARTITION BY facility_id ORDER BY year)
"""


def state_totals_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total emissions and distinct facility ids per state code, with the state's name."""
    rows = emitter_rows(spark, data_dir).withColumn("state", state_code("state"))
    totals = rows.groupBy("state").agg(
        F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("total_emissions"),
        F.count_distinct("facility_id").alias("n_facility_ids"))
    return totals.select("state", state_name(F.col("state")).alias("state_name"),
                         "total_emissions", "n_facility_ids")


STATE_TOTALS_NAMED_SQL = EMITTER_ROWS_SQL + f""",
names(code, name) AS (VALUES {", ".join(f"('{c}', '{n}')" for c, n, _ in STATES)})
SELECT s.state, coalesce(names.name, s.state) AS state_name, s.total_emissions, s.n_facility_ids
FROM (SELECT upper(regexp_replace(state, '^{WS}+|{WS}+$', '', 'g')) AS state,
             coalesce(sum(em), 0) AS total_emissions, count(DISTINCT facility_id) AS n_facility_ids
      FROM rows GROUP BY 1) s
LEFT JOIN names ON names.code = s.state
"""


def latest_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each state's most recent reported year."""
    return cleaning.latest_year_rows(read_table(spark, data_dir, "emitter_sector"))


LATEST_YEAR_ROWS_SQL = """
SELECT e.* FROM emitter_sector e
JOIN (SELECT state, max(year) AS y FROM emitter_sector WHERE year IS NOT NULL GROUP BY state) m
  ON e.state = m.state AND e.year = m.y
"""


def distinct_emitter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct emitter row once with its number of copies."""
    return cleaning.distinct_emitter_rows(read_table(spark, data_dir, "emitter_sector"))


DISTINCT_EMITTER_ROWS_SQL = """
SELECT *, count(*) AS n_copies FROM emitter_sector GROUP BY ALL
"""


def county_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of row emissions per state and county."""
    rows = emitter_rows(spark, data_dir).where(F.col("county").isNotNull())
    return ranks.box_statistics(rows, ["state", "county"], "emissions")


def county_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emitter rows outside the box whiskers of their state and county."""
    rows = emitter_rows(spark, data_dir).where(F.col("county").isNotNull())
    out = ranks.outside_fences(rows, ["state", "county"], "emissions")
    return out.select("state", "county", "facility_id", "facility_name", "year", "sector_name",
                      F.col("emissions").alias("emission"), "side")


COUNTY_DISTRIBUTION_SQL = EMITTER_ROWS_SQL + """,
v AS (SELECT state, ckey AS county, em FROM rows WHERE ckey IS NOT NULL AND em IS NOT NULL),
q AS (SELECT state, county, count(*) AS n, quantile_cont(em, 0.25) AS q1,
             quantile_cont(em, 0.5) AS median, quantile_cont(em, 0.75) AS q3
      FROM v GROUP BY state, county),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.state, f.county, f.n, f.q1, f.median, f.q3,
       least(min(CASE WHEN v.em >= f.lo THEN v.em END), f.q1) AS low_whisker,
       greatest(max(CASE WHEN v.em <= f.hi THEN v.em END), f.q3) AS high_whisker,
       count(CASE WHEN v.em < f.lo OR v.em > f.hi THEN 1 END) AS n_outliers
FROM f JOIN v ON v.state = f.state AND v.county = f.county
GROUP BY f.state, f.county, f.n, f.q1, f.median, f.q3
"""

COUNTY_OUTLIERS_SQL = EMITTER_ROWS_SQL + """,
v AS (SELECT * FROM rows WHERE ckey IS NOT NULL AND em IS NOT NULL),
q AS (SELECT state, ckey, quantile_cont(em, 0.25) AS q1, quantile_cont(em, 0.75) AS q3
      FROM v GROUP BY state, ckey)
SELECT v.state, v.ckey AS county, facility_id, facility_name, year, sector_name, em AS emission,
       CASE WHEN em < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM v JOIN q ON v.state = q.state AND v.ckey = q.ckey
WHERE em < q1 - 1.5 * (q3 - q1) OR em > q3 + 1.5 * (q3 - q1)
"""


def approx_county_quartiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per state and county for very large groups.

    ``percentile_approx`` keeps a fixed-size sketch per group that merges
    map-side, so memory does not grow with the group.  ``accuracy`` 10000
    bounds the rank error by n / 10000, well inside 1% of n.
    """
    rows = (emitter_rows(spark, data_dir)
            .where(F.col("county").isNotNull() & F.col("emissions").isNotNull()))
    q = F.percentile_approx("emissions", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy("state", "county").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("state", "county", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def emitter_sector_page(spark: SparkSession, data_dir: str, state: str = "TX",
                        year: int = 2020, offset: int = 0, limit: int = 1000) -> DataFrame:
    """One page of one state's and year's emitter rows in a stable order.

    The filter reaches the Parquet scan; the sort keeps only ``offset +
    limit`` rows per task (a top-k), never the whole table.
    """
    cols = ["co2e_emission", "county", "facility_name", "latitude", "longitude", "year",
            "sector_name", "sector_type", "state", "subsector_desc", "subsector_name"]
    rows = (read_table(spark, data_dir, "emitter_sector")
            .where((F.col("state") == state) & (F.col("year") == year)).select(*cols))
    order = [F.col(c).asc_nulls_first() for c in cols]
    page = rows.orderBy(*order).offset(offset).limit(limit) if offset else \
        rows.orderBy(*order).limit(limit)
    from pyspark.sql import Window
    pos = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.select(pos.cast("long").alias("page_pos"), *cols)


EMITTER_SECTOR_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY co2e_emission NULLS FIRST, county NULLS FIRST,
         facility_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, year NULLS FIRST,
         sector_name NULLS FIRST, sector_type NULLS FIRST, state NULLS FIRST,
         subsector_desc NULLS FIRST, subsector_name NULLS FIRST) AS BIGINT) AS page_pos,
       co2e_emission, county, facility_name, latitude, longitude, year, sector_name, sector_type,
       state, subsector_desc, subsector_name
FROM emitter_sector WHERE state = 'TX' AND year = 2020
ORDER BY page_pos LIMIT 1000
"""


def facility_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility ids grouped by shared normalised name in a state or shared coordinates."""
    from ghgframe.operators import identity
    return identity.facility_identity_groups(read_table(spark, data_dir, "emitter_sector"))


def impute_missing_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct emitter rows with null or invalid emissions filled by estimates."""
    from ghgframe.operators import impute
    rows = emitter_rows(spark, data_dir)
    return impute.impute_emissions(rows).select(
        "facility_id", "facility_name", "state", "county", "sector_name", "subsector_name",
        "year", "original_emission", "emissions", "imputed", "method")


def county_sector_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sector's total and share of its county's total, per state, county and year."""
    from pyspark.sql import Window
    rows = emitter_rows(spark, data_dir).where(
        F.col("county").isNotNull() & F.col("year").isNotNull()
        & F.col("sector_name").isNotNull())
    totals = (rows.groupBy("state", "county", "year", "sector_name")
              .agg(F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("total_emissions")))
    county_total = F.sum("total_emissions").over(Window.partitionBy("state", "county", "year"))
    return (totals.withColumn("county_total", county_total)
            .withColumn("share", F.when(F.col("county_total") != 0,
                                        F.col("total_emissions") / F.col("county_total"))))


COUNTY_SECTOR_SHARE_BY_YEAR_SQL = EMITTER_ROWS_SQL + """,
t AS (SELECT state, ckey AS county, year, sector_name, coalesce(sum(em), 0) AS total_emissions
      FROM rows WHERE ckey IS NOT NULL AND year IS NOT NULL AND sector_name IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT *, sum(total_emissions) OVER (PARTITION BY state, county, year) AS county_total,
       CASE WHEN sum(total_emissions) OVER (PARTITION BY state, county, year) <> 0
            THEN total_emissions / sum(total_emissions) OVER (PARTITION BY state, county, year)
       END AS share
FROM t
"""


def facility_emission_jumps(spark: SparkSession, data_dir: str, factor: float = 3.0
                            ) -> DataFrame:
    """Facility-years whose total is over ``factor`` times, or under 1 / ``factor`` of,
    the facility's median year, to find reporting errors and real step changes.

    Only facilities with a positive median and at least three reported years
    are judged.  ``direction`` is 'up' or 'down'.
    """
    from ghgframe.operators.ranks import exact_quantiles
    totals = (emitter_rows(spark, data_dir).where(F.col("year").isNotNull())
              .groupBy("facility_id", "year")
              .agg(F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("total_emissions")))
    medians = exact_quantiles(totals, ["facility_id"], "total_emissions",
                              {"facility_median": 0.5}).where(
        (F.col("n") >= 3) & (F.col("facility_median") > 0))
    ratio = F.col("total_emissions") / F.col("facility_median")
    return (totals.join(medians.select("facility_id", "facility_median"), "facility_id")
            .withColumn("ratio", ratio)
            .where((F.col("ratio") > factor) | (F.col("ratio") < 1.0 / factor))
            .withColumn("direction", F.when(F.col("ratio") > factor, F.lit("up"))
                        .otherwise(F.lit("down")))
            .select("facility_id", "year", "total_emissions", "facility_median", "ratio",
                    "direction"))


FACILITY_EMISSION_JUMPS_SQL = EMITTER_ROWS_SQL + """,
t AS (SELECT facility_id, year, coalesce(sum(em), 0) AS total_emissions FROM rows
      WHERE year IS NOT NULL GROUP BY 1, 2),
m AS (SELECT facility_id, quantile_cont(total_emissions, 0.5) AS facility_median FROM t
      GROUP BY 1 HAVING count(*) >= 3)
SELECT t.facility_id, year, total_emissions, facility_median,
       total_emissions / facility_median AS ratio,
       CASE WHEN total_emissions / facility_median > 3.0 THEN 'up' ELSE 'down' END AS direction
FROM t JOIN m USING (facility_id)
WHERE facility_median > 0
  AND (total_emissions / facility_median > 3.0 OR total_emissions / facility_median < 1.0 / 3.0)
"""


# The same groups as a recursive closure over linked facility pairs: fine for
# checking small tables, while the job itself never forms pairs of facilities.
FACILITY_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE
toks AS (
  SELECT facility_id, 'n' || chr(1) || state || chr(1) ||
         regexp_replace(regexp_replace(upper(nfc_normalize(facility_name)), '{WS}+', ' ', 'g'),
                        '^ | $', '', 'g') AS token
  FROM emitter_sector WHERE facility_name IS NOT NULL AND state IS NOT NULL
  UNION
  SELECT facility_id, 'c' || chr(1) || CAST(latitude + 0.0 AS VARCHAR) || chr(1)
         || CAST(longitude + 0.0 AS VARCHAR)
  FROM emitter_sector
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
    AND NOT isnan(longitude)),
links AS (SELECT DISTINCT a.facility_id AS x, b.facility_id AS y
          FROM toks a JOIN toks b USING (token)
          UNION SELECT DISTINCT facility_id, facility_id FROM emitter_sector),
reach(x, y) AS (SELECT x, y FROM links
                UNION SELECT reach.x, links.y FROM reach JOIN links ON reach.y = links.x),
groups AS (SELECT x AS facility_id, min(y) AS group_id FROM reach GROUP BY x)
SELECT facility_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""


def state_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year, the change by facilities that began, stopped or went on reporting."""
    return temporal.change_drivers(emitter_rows(spark, data_dir))


STATE_CHANGE_DRIVERS_SQL = EMITTER_ROWS_SQL + """,
t AS (SELECT state, year, facility_id, coalesce(sum(em), 0) AS t FROM rows
      WHERE year IS NOT NULL GROUP BY ALL),
p AS (SELECT coalesce(a.state, b.state) AS state, coalesce(a.year, b.year + 1) AS year,
             a.t AS now, b.t AS before
      FROM t a FULL JOIN t b ON a.state IS NOT DISTINCT FROM b.state AND a.year = b.year + 1
           AND a.facility_id IS NOT DISTINCT FROM b.facility_id)
SELECT state, year, sum(before) AS prev_total, sum(now) AS total_emissions,
       coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS entered,
       coalesce(sum(before) FILTER (WHERE now IS NULL), 0) AS exited,
       coalesce(sum(now - before), 0) AS continuing_change,
       count(*) FILTER (WHERE before IS NULL) AS n_entered,
       count(*) FILTER (WHERE now IS NULL) AS n_exited, count(now - before) AS n_continuing
FROM p GROUP BY state, year HAVING count(now) > 0 AND count(before) > 0
"""


def national_emission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """All facilities of each year from the largest emitter down, with their cumulative share.

    It shows how few facilities cause most of the country's emissions.
    """
    totals = (emitter_rows(spark, data_dir).where(F.col("year").isNotNull())
              .groupBy("year", "facility_id").agg(regional.total().alias("total_emissions")))
    ranked = ranks.running_totals(totals, ["year"], [F.desc("total_emissions"), F.asc("facility_id")],
                                  ["total_emissions"])
    whole = F.col("total_emissions_all")
    return ranked.select(
        "year", "facility_id", "total_emissions", F.col("_place").alias("national_rank"),
        F.when(whole != 0, F.col("total_emissions_so_far") / whole).alias("cumulative_share"))


NATIONAL_EMISSION_CONCENTRATION_SQL = EMITTER_ROWS_SQL + """,
t AS (SELECT year, facility_id, coalesce(sum(em), 0) AS total_emissions
      FROM rows WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT year, facility_id, total_emissions, row_number() OVER w AS national_rank,
       CASE WHEN sum(total_emissions) OVER (PARTITION BY year) <> 0
            THEN sum(total_emissions) OVER (w ROWS UNBOUNDED PRECEDING)
                 / sum(total_emissions) OVER (PARTITION BY year) END AS cumulative_share
FROM t WINDOW w AS (PARTITION BY year ORDER BY total_emissions DESC, facility_id)
"""


def nearby_emissions(spark: SparkSession, data_dir: str, radius_km: float = 10.0) -> DataFrame:
    """The emissions of all other facilities near each facility and year.

    High sums mark places where many emitters stand close together.
    """
    return nearby.nearby_emissions(emitter_rows(spark, data_dir), radius_km)
