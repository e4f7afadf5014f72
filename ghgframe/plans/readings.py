"""Jobs over the daily unit readings: trends, distributions, rolling means and spikes.

Every job first keeps one copy of each reading (``temporal.unique_readings``).
``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.functions.dates import month_name, month_start
from ghgframe.operators import bootstrap, ranks, temporal
from ghgframe.operators.ranks import _null_safe_join
from ghgframe.plans.emitters import emitter_rows
from ghgframe.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading id, emissions with NaN as null.

    Read from the prepared tables when the session names them (see ``prepare``).
    """
    from ghgframe.plans.prepare import prepared
    unique = temporal.unique_readings(read_table(spark, data_dir, "facility_readings"))
    ready = prepared(spark, data_dir, "unique_readings", unique)
    return unique if ready is None else ready


# Shared SQL preamble: one row per reading id, emission with NaN as null (em).
READINGS_SQL = """
WITH u AS (SELECT reading_id, arg_min({'f': facility_id, 'u': unit_id, 'd': reading_date,
                                      'e': emissions}, received_at) AS c
           FROM facility_readings GROUP BY reading_id),
uv AS (SELECT reading_id, c.f AS facility_id, c.u AS unit_id, c.d AS reading_date,
             c.e AS emissions FROM u),
r AS (SELECT *, CASE WHEN isnan(emissions) THEN NULL ELSE emissions END AS em FROM uv)
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total emissions and readings per facility and calendar month."""
    return temporal.monthly_trend(readings(spark, data_dir))


MONTHLY_TREND_SQL = READINGS_SQL + """
SELECT facility_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
       coalesce(sum(em), 0) AS total_emissions, count(*) AS n_readings
FROM r GROUP BY 1, 2
"""


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per facility and month number across years."""
    return temporal.seasonal_pattern(readings(spark, data_dir))


SEASONAL_PATTERN_SQL = READINGS_SQL + """
SELECT facility_id, CAST(month(reading_date) AS INT) AS month,
       strftime(make_date(2000, CAST(month(reading_date) AS INT), 1), '%B') AS month_name,
       avg(em) AS mean_emissions
FROM r GROUP BY 1, 2, 3
"""


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per facility and date, the time-series line."""
    return temporal.daily_mean(readings(spark, data_dir))


DAILY_MEAN_SQL = READINGS_SQL + """
SELECT facility_id, reading_date, avg(em) AS mean_emissions, count(*) AS n
FROM r WHERE em IS NOT NULL GROUP BY 1, 2
"""


def daily_mean_band(spark: SparkSession, data_dir: str, seed: int = 20240101,
                    replicates: int = 1000) -> DataFrame:
    """Daily mean per facility with a seeded 95% percentile-bootstrap band."""
    return bootstrap.mean_band(readings(spark, data_dir), "facility_id", "reading_date",
                               "emissions", seed=seed, replicates=replicates)


def approx_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct facilities and units per month, exact row counts."""
    return temporal.approx_distinct_facilities(read_table(spark, data_dir, "facility_readings"))


def monthly_boxes(rows: DataFrame) -> DataFrame:
    """Box statistics per facility and calendar month of unique readings, always twelve months."""
    boxes = ranks.box_statistics(rows.withColumn("month", F.month("reading_date")),
                                 ["facility_id", "month"], "emissions")
    months = (rows.select("facility_id").distinct()
              .select("facility_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")))
    return (months.join(boxes, ["facility_id", "month"], "left")
            .select("facility_id", F.col("month").cast("int"),
                    month_name("month").alias("month_name"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3",
                    "low_whisker", "high_whisker", "n_outliers"))


def monthly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per facility and calendar month, always twelve months."""
    return monthly_boxes(readings(spark, data_dir))


MONTHLY_DISTRIBUTION_SQL = READINGS_SQL + """,
v AS (SELECT facility_id, CAST(month(reading_date) AS INT) AS month, em FROM r
      WHERE em IS NOT NULL),
q AS (SELECT facility_id, month, count(*) AS n, quantile_cont(em, 0.25) AS q1,
             quantile_cont(em, 0.5) AS median, quantile_cont(em, 0.75) AS q3
      FROM v GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
b AS (SELECT f.facility_id, f.month, f.n, f.q1, f.median, f.q3,
             least(min(CASE WHEN v.em >= f.lo THEN v.em END), f.q1) AS low_whisker,
             greatest(max(CASE WHEN v.em <= f.hi THEN v.em END), f.q3) AS high_whisker,
             count(CASE WHEN v.em < f.lo OR v.em > f.hi THEN 1 END) AS n_outliers
      FROM f JOIN v ON v.facility_id = f.facility_id AND v.month = f.month
      GROUP BY f.facility_id, f.month, f.n, f.q1, f.median, f.q3),
m AS (SELECT DISTINCT facility_id, CAST(m AS INT) AS month FROM r, range(1, 13) t(m))
SELECT m.facility_id, m.month, strftime(make_date(2000, m.month, 1), '%B') AS month_name,
       coalesce(b.n, 0) AS n, b.q1, b.median, b.q3, b.low_whisker, b.high_whisker, b.n_outliers
FROM m LEFT JOIN b ON b.facility_id = m.facility_id AND b.month = m.month
"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred six-reading rolling mean of each unit's readings in date order."""
    rows = readings(spark, data_dir).select("reading_id", "facility_id", "unit_id",
                                            "reading_date", "emissions")
    return ranks.rolling_mean(rows, ["facility_id", "unit_id"], ["reading_date", "reading_id"],
                              "emissions", size=6).select(
        "reading_id", "facility_id", "unit_id", "reading_date", "emissions", "rolling_avg")


ROLLING_MEAN_SQL = READINGS_SQL + """,
s AS (SELECT *, row_number() OVER w - 1 AS i, count(*) OVER (PARTITION BY facility_id, unit_id) AS n,
             avg(em) OVER (w ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) AS a6,
             count(em) OVER (w ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) AS c6,
             avg(em) OVER (PARTITION BY facility_id, unit_id) AS aall,
             count(em) OVER (PARTITION BY facility_id, unit_id) AS call
      FROM r WINDOW w AS (PARTITION BY facility_id, unit_id ORDER BY reading_date, reading_id))
SELECT reading_id, facility_id, unit_id, reading_date, em AS emissions,
       CASE WHEN n >= 6 AND i >= 3 AND i <= n - 3 AND c6 = 6 THEN a6
            WHEN n < 6 AND i = n // 2 AND call = n THEN aall END AS rolling_avg
FROM s
"""


def rolling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and date, the mean reading and the mean rolling average."""
    rolled = rolling_mean(spark, data_dir)
    return (rolled.groupBy("facility_id", "reading_date")
            .agg(F.avg("emissions").alias("actual"), F.avg("rolling_avg").alias("rolling")))


ROLLING_SERIES_SQL = f"""
SELECT facility_id, reading_date, avg(emissions) AS actual, avg(rolling_avg) AS rolling
FROM ({ROLLING_MEAN_SQL}) t GROUP BY 1, 2
"""


def reading_spikes(spark: SparkSession, data_dir: str, factor: float = 10.0) -> DataFrame:
    """Readings above ``factor`` times their unit's median reading."""
    rows = readings(spark, data_dir)
    medians = ranks.exact_quantiles(rows, ["facility_id", "unit_id"], "emissions",
                                    {"unit_median": 0.5})
    joined = _null_safe_join(rows, medians.select("facility_id", "unit_id", "unit_median"),
                             ["facility_id", "unit_id"])
    return (joined.where((F.col("unit_median") > 0)
                         & (F.col("emissions") > factor * F.col("unit_median")))
            .select("reading_id", "facility_id", "unit_id", "reading_date", "emissions",
                    "unit_median", (F.col("emissions") / F.col("unit_median")).alias("ratio")))


READING_SPIKES_SQL = READINGS_SQL + """,
m AS (SELECT facility_id, unit_id, quantile_cont(em, 0.5) AS unit_median FROM r
      WHERE em IS NOT NULL GROUP BY 1, 2)
SELECT reading_id, r.facility_id, r.unit_id, reading_date, em AS emissions, unit_median,
       em / unit_median AS ratio
FROM r JOIN m ON r.facility_id = m.facility_id AND r.unit_id = m.unit_id
WHERE unit_median > 0 AND em > 10 * unit_median
"""


def forecast_unit_readings(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Each unit's daily readings forecast for the ``horizon`` days after its last one."""
    from ghgframe.operators import forecast
    return forecast.forecast_readings(readings(spark, data_dir), horizon)


def unit_reading_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calendar days with a reading, per unit and month.

    Months run from each unit's first to its last reading month; a month in
    between without any reading shows 0 days.  The months of a unit are
    generated with ``sequence`` from its first and last reading, not by a join.
    """
    from ghgframe.functions.dates import month_start
    rows = readings(spark, data_dir)
    keys = ["facility_id", "unit_id"]
    days = (rows.groupBy(*keys, month_start("reading_date").alias("month"))
            .agg(F.count_distinct("reading_date").alias("days_reported")))
    span = rows.groupBy(*keys).agg(month_start(F.min("reading_date")).alias("_first"),
                                   month_start(F.max("reading_date")).alias("_last"))
    months = span.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")))
                         .alias("month"))
    out = months.join(days, [*keys, "month"], "left")
    in_month = F.dayofmonth(F.last_day("month"))
    return out.select(*keys, "month", F.coalesce("days_reported", F.lit(0)).alias("days_reported"),
                      in_month.alias("days_in_month"),
                      (F.coalesce("days_reported", F.lit(0)) / in_month).alias("share_reported"))


UNIT_READING_COMPLETENESS_SQL = READINGS_SQL + """,
d AS (SELECT facility_id, unit_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
             count(DISTINCT reading_date) AS days_reported FROM r GROUP BY 1, 2, 3),
s AS (SELECT facility_id, unit_id, CAST(date_trunc('month', min(reading_date)) AS DATE) AS f,
             CAST(date_trunc('month', max(reading_date)) AS DATE) AS l FROM r GROUP BY 1, 2),
m AS (SELECT facility_id, unit_id, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE)
             AS month FROM s)
SELECT m.facility_id, m.unit_id, m.month, coalesce(d.days_reported, 0) AS days_reported,
       CAST(day(last_day(m.month)) AS INT) AS days_in_month,
       coalesce(d.days_reported, 0) / day(last_day(m.month)) AS share_reported
FROM m LEFT JOIN d USING (facility_id, unit_id, month)
"""


def readings_reported_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility's yearly sum of readings against the emissions it reported."""
    return temporal.readings_against_reported(readings(spark, data_dir),
                                              emitter_rows(spark, data_dir))


READINGS_REPORTED_RECONCILE_SQL = READINGS_SQL + """,
m AS (SELECT facility_id, CAST(year(reading_date) AS INT) AS year,
             coalesce(sum(em), 0) AS reading_total,
             count(DISTINCT reading_date) FILTER (WHERE em IS NOT NULL) AS n_days
      FROM r GROUP BY 1, 2),
e AS (SELECT facility_id, year, coalesce(sum(CASE WHEN NOT isnan(co2e_emission)
             THEN co2e_emission END), 0) AS reported_total
      FROM (SELECT DISTINCT * FROM emitter_sector) d GROUP BY 1, 2)
SELECT m.facility_id, m.year, reading_total, n_days, reported_total,
       CASE WHEN reported_total <> 0 THEN reading_total / reported_total END AS ratio
FROM m LEFT JOIN e ON e.facility_id = m.facility_id AND e.year = m.year
"""


def monthly_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each facility's monthly total changed as late readings arrived."""
    return temporal.monthly_total_revisions(readings(spark, data_dir))


FIRST_RECEIVED_SQL = READINGS_SQL + """,
f AS (SELECT r.*, t.first_received_at FROM r JOIN (
        SELECT reading_id, min(received_at) AS first_received_at FROM facility_readings
        GROUP BY reading_id) t USING (reading_id))
"""

MONTHLY_TOTAL_REVISIONS_SQL = FIRST_RECEIVED_SQL + """,
a AS (SELECT facility_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
             CAST(date_trunc('month', first_received_at) AS DATE) AS received_month,
             count(*) AS n_added, coalesce(sum(em), 0) AS added_emissions
      FROM f GROUP BY 1, 2, 3)
SELECT *, sum(added_emissions) OVER (PARTITION BY facility_id, month ORDER BY received_month)
          AS total_so_far FROM a
"""


def unit_reading_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit and month, how long readings took to arrive, to find slow reporters."""
    keys = ["facility_id", "unit_id", "month"]
    delayed = readings(spark, data_dir).select(
        "facility_id", "unit_id", month_start("reading_date").alias("month"),
        temporal.delay_days("reading_date", "first_received_at").alias("delay"))
    return ranks.exact_quantiles(delayed, keys, "delay", {"median": 0.5, "longest": 1.0}).select(
        *keys, F.col("n").alias("n_readings"), F.col("median").alias("median_delay_days"),
        F.col("longest").alias("max_delay_days"))


UNIT_READING_DELAYS_SQL = FIRST_RECEIVED_SQL + """,
d AS (SELECT facility_id, unit_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
             epoch_us(first_received_at - CAST(reading_date AS TIMESTAMP)) / 86400e6 AS delay FROM f)
SELECT facility_id, unit_id, month, count(*) AS n_readings, quantile_cont(delay, 0.5)
       AS median_delay_days, max(delay) AS max_delay_days
FROM d GROUP BY 1, 2, 3
"""
