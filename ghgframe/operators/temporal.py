"""Yearly and monthly statistics of emitter rows and of daily unit readings.

Yearly figures come from the emitter rows; monthly, seasonal and daily figures
come from the daily readings, since the emitter rows carry only a year.

Readings can be delivered more than once; every copy of a reading has the same
``reading_id`` and values and differs only in arrival time.  ``unique_readings``
keeps one copy per id.  It is a hash aggregate on ``reading_id`` with a
map-side partial step, so double deliveries in one file are dropped before the
shuffle, and the shuffle is spread evenly over ids whatever the size of any
facility.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.functions.dates import month_name, month_start
from ghgframe.functions.text import nan_to_null


def total():
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum("emissions"), F.lit(0.0))


# --- emitter rows -------------------------------------------------------------------------

def annual_total(rows: DataFrame) -> DataFrame:
    """Total emissions per state and year (no growth rate)."""
    return (rows.where(F.col("year").isNotNull()).groupBy("state", "year")
            .agg(total().alias("total_emissions")))


def annual_mean(rows: DataFrame) -> DataFrame:
    """Mean emission per state and year."""
    return (rows.where(F.col("year").isNotNull()).groupBy("state", "year")
            .agg(F.avg("emissions").alias("mean_emissions")))


def state_year_over_year(totals: DataFrame) -> DataFrame:
    """Change of each state's total against the calendar year before.

    ``totals`` is ``annual_total``: one row per state and year, so the window
    holds a state's years only.
    """
    prev = F.lag("total_emissions").over(Window.partitionBy("state").orderBy("year"))
    prev_year = F.lag("year").over(Window.partitionBy("state").orderBy("year"))
    out = totals.select("state", "year", "total_emissions",
                        F.when(prev_year == F.col("year") - 1, prev).alias("prev_total"))
    return (out.withColumn("change", F.col("total_emissions") - F.col("prev_total"))
            .withColumn("pct_change", F.when(F.col("prev_total") != 0,
                                             F.col("change") / F.col("prev_total"))))


def facility_year_change(rows: DataFrame) -> DataFrame:
    """Each facility's annual total next to its previous reported year."""
    totals = (rows.where(F.col("year").isNotNull()).groupBy("facility_id", "year")
              .agg(total().alias("total_emissions")))
    w = Window.partitionBy("facility_id").orderBy("year")
    return (totals.select("facility_id", "year", "total_emissions",
                          F.lag("year").over(w).alias("prev_year"),
                          F.lag("total_emissions").over(w).alias("prev_total"))
            .withColumn("change", F.col("total_emissions") - F.col("prev_total")))


def state_trend_projection(totals: DataFrame) -> DataFrame:
    """Least-squares line through each state's annual totals and next year's value.

    The regression sums are ordinary aggregates, so a state with many years
    needs no more memory than one with few.
    """
    stats = totals.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.max("year").alias("last_year"),
        F.regr_slope("total_emissions", "year").alias("slope"),
        F.regr_intercept("total_emissions", "year").alias("intercept"))
    ok = F.col("n_years") >= 2
    return stats.select(
        "state", "n_years", "last_year",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("intercept") + F.col("slope") * (F.col("last_year") + 1))
        .alias("projected"))


# --- daily readings -----------------------------------------------------------------------

def unique_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``, emissions with NaN as null.

    The values are those of the earliest-received copy, as a stream that
    keeps the first delivery would have them; copies received at the same
    moment are identical.
    """
    def first(c: str):
        return F.min_by(c, "received_at").alias(c)
    # one min_by per fixed-width column keeps the aggregate hash-based
    return (readings.groupBy("reading_id")
            .agg(first("facility_id"), first("unit_id"), first("reading_date"),
                 first("emissions"),
                 F.min("received_at").alias("first_received_at"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select("reading_id", "facility_id", "unit_id", "reading_date",
                    F.col("emissions").alias("emissions_raw"), "first_received_at",
                    "n_copies", nan_to_null("emissions").alias("emissions")))


def monthly_trend(readings: DataFrame) -> DataFrame:
    """Total emissions and reading count per facility and calendar month."""
    return (readings.groupBy("facility_id", month_start("reading_date").alias("month"))
            .agg(total().alias("total_emissions"), F.count(F.lit(1)).alias("n_readings")))


def seasonal_pattern(readings: DataFrame) -> DataFrame:
    """Mean reading per facility and month number across all years."""
    return (readings.groupBy("facility_id", F.month("reading_date").alias("month"))
            .agg(F.avg("emissions").alias("mean_emissions"))
            .select("facility_id", "month", month_name("month").alias("month_name"),
                    "mean_emissions"))


def daily_mean(readings: DataFrame) -> DataFrame:
    """Mean non-null reading per facility and date, and how many were averaged."""
    return (readings.where(F.col("emissions").isNotNull())
            .groupBy("facility_id", "reading_date")
            .agg(F.avg("emissions").alias("mean_emissions"), F.count(F.lit(1)).alias("n")))


def approx_distinct_facilities(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct facilities and units per month, with the exact row count.

    HyperLogLog++ sketches are merged map-side, so each month costs a fixed
    few kilobytes however many readings it holds.  ``rsd`` 0.01 keeps the
    estimate well inside a 5% error.
    """
    return (readings.groupBy(month_start("reading_date").alias("month"))
            .agg(F.approx_count_distinct("facility_id", rsd).alias("facilities"),
                 F.approx_count_distinct(F.xxhash64("facility_id", "unit_id"), rsd)
                 .alias("units"),
                 F.count(F.lit(1)).alias("n_rows")))


def readings_against_reported(readings: DataFrame, rows: DataFrame) -> DataFrame:
    """Each facility's yearly sum of readings beside the emissions it reported.

    Readings are summed per day first, which spreads a facility with many units.
    """
    days = readings.groupBy("facility_id", "reading_date").agg(
        F.sum("emissions").alias("emissions"))
    measured = days.groupBy("facility_id", F.year("reading_date").alias("year")).agg(
        total().alias("reading_total"), F.count("emissions").alias("n_days"))
    reported = rows.groupBy("facility_id", "year").agg(total().alias("reported_total"))
    return measured.join(reported, ["facility_id", "year"], "left").withColumn(
        "ratio", F.when(F.col("reported_total") != 0,
                        F.col("reading_total") / F.col("reported_total")))


def change_drivers(rows: DataFrame) -> DataFrame:
    """Each state's change on the year before, split by facilities that entered, left or stayed.

    Every facility-year total is dealt to its own year and, as the earlier value, to the
    next one, so one aggregation pairs them without a join.
    """
    totals = (rows.where(F.col("year").isNotNull()).groupBy("state", "year", "facility_id")
              .agg(total().alias("t")))
    unknown = F.lit(None).cast("double")
    dealt = totals.select("state", "facility_id", F.inline(F.array(
        F.struct(F.col("year").alias("year"), F.col("t").alias("now"), unknown.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), unknown.alias("now"),
                 F.col("t").alias("before")))))
    pairs = dealt.groupBy("state", "year", "facility_id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    entered, exited = before.isNull(), now.isNull()
    stayed = now.isNotNull() & before.isNotNull()

    def part(which, value):
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0.0))

    return (pairs.groupBy("state", "year")
            .agg(F.sum("before").alias("prev_total"), F.sum("now").alias("total_emissions"),
                 part(entered, now).alias("entered"), part(exited, before).alias("exited"),
                 part(stayed, now - before).alias("continuing_change"),
                 F.count_if(entered).alias("n_entered"), F.count_if(exited).alias("n_exited"),
                 F.count_if(stayed).alias("n_continuing"))
            .where(F.col("prev_total").isNotNull() & F.col("total_emissions").isNotNull()))


def monthly_total_revisions(readings: DataFrame) -> DataFrame:
    """What each month of arrival added to a facility's monthly total, and the total so far."""
    added = (readings.groupBy("facility_id", month_start("reading_date").alias("month"),
                              month_start("first_received_at").alias("received_month"))
             .agg(F.count(F.lit(1)).alias("n_added"), total().alias("added_emissions")))
    so_far = Window.partitionBy("facility_id", "month").orderBy("received_month")
    return added.withColumn("total_so_far", F.sum("added_emissions").over(so_far))


def delay_days(day: str, received: str) -> Column:
    """Days of 24 hours, with their fraction, from the start of a day to a time without zone."""
    time_of_day = (F.hour(received) * 3600 + F.minute(received) * 60
                   + F.extract(F.lit("SECOND"), F.col(received)))
    return F.datediff(received, day) + time_of_day.cast("double") / 86400

