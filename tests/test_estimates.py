"""Imputation and forecasts, measured on held-out values against simple baselines."""

from __future__ import annotations

from pyspark.sql import functions as F

from ghgframe.operators import forecast, impute
from ghgframe.plans import emitters, readings


def test_imputation_beats_overall_median_on_held_out_values(spark, sf_dir):
    rows = emitters.emitter_rows(spark, sf_dir)
    valid = F.col("emissions").between(0, 1e9)
    held = F.pmod(F.xxhash64("facility_id", "year", "subsector_name", "sector_name"), F.lit(5)) == 0
    masked = rows.withColumn("truth", F.col("emissions")).withColumn(
        "emissions", F.when(valid & held, F.lit(None)).otherwise(F.col("emissions")))
    out = impute.impute_emissions(masked).where(F.col("truth").between(0, 1e9) & held)
    median = rows.where(valid).agg(F.percentile_approx("emissions", 0.5)).first()[0]
    res = out.agg(F.avg(F.abs(F.col("emissions") - F.col("truth"))).alias("ours"),
                  F.avg(F.abs(F.lit(median) - F.col("truth"))).alias("base"),
                  F.count(F.lit(1)).alias("n")).first()
    assert res["n"] > 50
    assert res["ours"] < 0.8 * res["base"], res


def test_imputation_keeps_valid_rows_and_fills_all_invalid(spark, odd_dir):
    out = emitters.impute_missing_emissions(spark, odd_dir)
    bad = out.where(~F.col("imputed") & (F.col("emissions") != F.col("original_emission")))
    assert bad.count() == 0
    assert out.where(F.col("emissions").isNull()).count() == 0
    assert out.count() == emitters.emitter_rows(spark, odd_dir).count()


def test_forecast_beats_unit_mean_on_the_next_month(spark, sf_dir):
    rows = readings.readings(spark, sf_dir)
    cutoff = "2023-06-01"
    train = rows.where(F.col("reading_date") < cutoff)
    truth = rows.where((F.col("reading_date") >= cutoff)
                       & (F.col("reading_date") < F.date_add(F.lit(cutoff), 30))
                       & F.col("emissions").isNotNull())
    pred = forecast.forecast_readings(train, 30)
    means = train.groupBy("facility_id", "unit_id").agg(F.avg("emissions").alias("m"))
    joined = (truth.join(pred.withColumnRenamed("forecast_date", "reading_date"),
                         ["facility_id", "unit_id", "reading_date"])
              .join(means, ["facility_id", "unit_id"]))
    res = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("emissions"))).alias("ours"),
                     F.avg(F.abs(F.col("m") - F.col("emissions"))).alias("base"),
                     F.count(F.lit(1)).alias("n")).first()
    assert res["n"] > 100
    assert res["ours"] < res["base"], res
