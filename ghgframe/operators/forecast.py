"""Next-month forecasts of each monitored unit's daily readings.

Each unit's history is fitted as a straight-line trend over the day number
(ordinary least squares with ``regr_slope`` and ``regr_intercept``) plus a
seasonal offset per calendar month (the mean residual of that month).  The
forecast for each of the ``horizon`` days after the unit's last reading is
trend plus the offset of the day's month (0 for a month never seen).

All fitting is grouped aggregation: the regression sums merge map-side, so
a unit with a long history costs no more memory than a short one, and the
forecast days are generated per unit with ``sequence``, not by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["facility_id", "unit_id"]


def forecast_readings(readings: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecasts per unit and day: facility_id, unit_id, forecast_date, forecast,
    trend, seasonal, n_history, last_date.  ``readings`` are unique readings
    with emissions NaN as null; null readings are ignored."""
    hist = (readings.where(F.col("emissions").isNotNull())
            .select(*KEYS, "reading_date", "emissions",
                    F.unix_date("reading_date").cast("double").alias("_t")))
    fit = hist.groupBy(*KEYS).agg(
        F.regr_slope("emissions", "_t").alias("_slope"),
        F.regr_intercept("emissions", "_t").alias("_intercept"),
        F.avg("emissions").alias("_mean"),
        F.count(F.lit(1)).alias("n_history"),
        F.max("reading_date").alias("last_date"))
    trend_of = (F.coalesce(F.col("_intercept") + F.col("_slope") * F.col("_t"), F.col("_mean")))
    season = (hist.join(fit, KEYS)
              .withColumn("_resid", F.col("emissions") - trend_of)
              .groupBy(*KEYS, F.month("reading_date").alias("_month"))
              .agg(F.avg("_resid").alias("_season")))
    days = fit.select(*KEYS, "_slope", "_intercept", "_mean", "n_history", "last_date",
                      F.explode(F.sequence(F.date_add("last_date", 1),
                                           F.date_add("last_date", horizon)))
                      .alias("forecast_date"))
    days = (days.withColumn("_t", F.unix_date("forecast_date").cast("double"))
            .withColumn("_month", F.month("forecast_date")))
    out = days.join(season, [*KEYS, "_month"], "left")
    trend = trend_of
    seasonal = F.coalesce(F.col("_season"), F.lit(0.0))
    return out.select(*KEYS, "forecast_date", (trend + seasonal).alias("forecast"),
                      trend.alias("trend"), seasonal.alias("seasonal"), "n_history",
                      "last_date")
