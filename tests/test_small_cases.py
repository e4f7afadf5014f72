"""Hand-worked cases: small invented tables with known answers, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ghgframe.functions.text import county_key, number_text, whole_number
from ghgframe.functions.dates import year_to_date
from ghgframe.operators import canonical, cleaning, industry, ranks, regional, temporal
from ghgframe.operators import facts as fact_ops
from ghgframe.sources import ingest
from tests.conftest import close

D = dt.date
ROWS = [
    ("ESSEX", "Alpha", "Power", "Gas", D(2020, 1, 15), 100.0),
    ("ESSEX", "Alpha", "Power", "Gas", D(2021, 1, 15), 300.0),
    ("ESSEX", "Beta", "Waste", "Landfill", D(2020, 2, 10), 50.0),
    ("ESSEX", "Beta", "Waste", "Landfill", D(2021, 2, 10), None),
    ("UNION", "Gamma", "Power", "Coal", D(2020, 1, 15), 200.0),
    ("SALEM", "Delta", "Waste", None, D(2021, 3, 1), None),
    (None, "Echo", "Power", "Gas", D(2021, 1, 15), 40.0),
    ("OCEAN", None, None, None, D(2020, 2, 10), 10.0),
]


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.createDataFrame(ROWS, "county string, facility_name string, sector_name string, "
                                     "subsector_name string, date date, emissions double")
    return (df.withColumn("state", F.lit("NJ")).withColumn("facility_id", F.lit(1).cast("long"))
            .withColumn("year", F.year("date")).withColumn("reading_date", F.col("date")))


def _by(df, key, *cols):
    return {r[key] if isinstance(key, str) else tuple(r[k] for k in key):
            tuple(r[c] for c in cols) for r in df.collect()}


def _same(got, want):
    assert got.keys() == want.keys(), (got, want)
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_county_statistics(rows):
    got = _by(regional.county_statistics(rows), "county", "total_emissions", "avg_emissions",
              "facility_count", "sector_count", "emissions_per_facility")
    _same(got, {"ESSEX": (450, 150, 2, 2, 225), "OCEAN": (10, 10, 0, 0, None),
                "SALEM": (0, None, 1, 1, 0), "UNION": (200, 200, 1, 1, 200)})


def test_sector_statistics_and_matrices(rows):
    _same(_by(industry.sector_statistics(rows), "sector_name", "total_emissions",
              "mean_emissions", "n_emissions"),
          {"Power": (640, 160, 4), "Waste": (50, 50, 1)})
    _same(_by(industry.sector_by_county(rows), ("county", "sector_name"), "total_emissions"),
          {("ESSEX", "Power"): (400,), ("ESSEX", "Waste"): (50,), ("SALEM", "Power"): (0,),
           ("SALEM", "Waste"): (0,), ("UNION", "Power"): (200,), ("UNION", "Waste"): (0,)})
    _same(_by(industry.sector_composition(rows), ("county", "sector_name"), "total_emissions"),
          {("ESSEX", "Power"): (400,), ("ESSEX", "Waste"): (50,), ("SALEM", "Power"): (None,),
           ("SALEM", "Waste"): (0,), ("UNION", "Power"): (200,), ("UNION", "Waste"): (None,)})
    _same(_by(industry.subsector_by_sector(rows), ("sector_name", "subsector_name"),
              "total_emissions"),
          {("Power", "Coal"): (200,), ("Power", "Gas"): (440,), ("Power", "Landfill"): (0,),
           ("Waste", "Coal"): (0,), ("Waste", "Gas"): (0,), ("Waste", "Landfill"): (50,)})


def test_time_statistics(rows):
    _same(_by(temporal.monthly_trend(rows), "month", "total_emissions"),
          {D(2020, 1, 1): (300,), D(2020, 2, 1): (60,), D(2021, 1, 1): (340,),
           D(2021, 2, 1): (0,), D(2021, 3, 1): (0,)})
    _same(_by(temporal.seasonal_pattern(rows), "month", "mean_emissions", "month_name"),
          {1: (160, "January"), 2: (30, "February"), 3: (None, "March")})
    _same(_by(temporal.annual_total(rows), "year", "total_emissions"),
          {2020: (360,), 2021: (340,)})
    _same(_by(temporal.annual_mean(rows), "year", "mean_emissions"), {2020: (90,), 2021: (170,)})
    _same(_by(temporal.daily_mean(rows), "reading_date", "mean_emissions"),
          {D(2020, 1, 15): (150,), D(2020, 2, 10): (30,), D(2021, 1, 15): (170,)})


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("2021", "Essex County", " 12.5 "), ("abc", " essex county\t", "1e3"),
         (None, "Orleans Parish", "n/a"), ("2015.0", "A County B County", "1,200"),
         (" 2015", None, "NaN"), ("1e9", "Fenburg County　", "5d")],
        "year string, county string, value string")
    got = df.select(year_to_date(whole_number("year")).alias("d"), county_key("county").alias("c"),
                    number_text("value").alias("v")).collect()
    assert [r["d"] for r in got] == [D(2021, 1, 1), None, None, D(2015, 1, 1), D(2015, 1, 1),
                                     None]
    assert [r["c"] for r in got] == ["ESSEX", "ESSEX", "ORLEANS PARISH", "A B", None,
                                     "FENBURG COUNTY"]
    assert [r["v"] for r in got] == [12.5, 1000.0, None, None, None, None]


def test_validation(spark):
    # made-up rows for the test
    no_county = spark.createDataFrame([("a", "Power", -1.0)],
                                      "facility_name string, sector_name string, emissions double")
    issues = canonical.validation_issues(no_county).collect()
    assert [(r["category"], r["message"]) for r in issues] == [
        ("missing_columns", "missing column county")]
    raw = spark.createDataFrame([(v,) for v in ["0", "1e9", None, "-1", "1000000001", "oops"]],
                                "raw string")
    table = raw.select("raw", number_text("raw").alias("emissions"),
                       F.lit("x").alias("facility_name"), F.lit("c").alias("county"),
                       F.lit("s").alias("sector_name"))
    got = {r["category"]: r["n_rows"] for r in canonical.validation_issues(table, "raw").collect()}
    assert got == {"value_errors": 2, "type_errors": 1}
    with pytest.raises(ValueError):
        canonical.validate_series(table.select("emissions"))


def test_join_then_preprocess(spark):
    facilities = spark.createDataFrame([(1, "2021", "nj", "Essex County", "A", "Power", "1", "2"),
                                        (2, "2021", "NJ", "Union", "B", "Waste", None, None)],
                                       "facility_id long, year string, state string, "
                                       "county string, facility_name string, "
                                       "reported_industry_types string, latitude string, "
                                       "longitude string")
    facts = spark.createDataFrame([(1, "2021", 1, 101, "CO2", "10"), (1, "2021", 1, 101, "CO2",
                                                                      "10.0"),
                                   (1, "2021", 1, 101, "CO2", "20")],
                                  "facility_id long, year string, sector_id int, "
                                  "subsector_id int, gas_code string, co2e_emission string")
    got = sorted((r["facility_id"], r["emissions"])
                 for r in fact_ops.join_facility_facts(facilities, facts).collect())
    assert got == [(1, 10.0), (1, 20.0), (2, None)]


def test_resolve_and_preprocess(spark):
    raw = spark.createDataFrame([("Plant", "Power", "12", "Essex County", "2020"),
                                 ("Plant", "Power", "12.0", "ESSEX", "2020")],
                                "facility string, industry_type string, ghg_quantity string, "
                                "county string, year string")
    out = canonical.preprocess(raw).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["facility_name"], row["sector_name"], row["emissions"], row["county"],
            row["year"], row["date"]) == ("Plant", "Power", 12.0, "ESSEX", 2020, D(2020, 1, 1))
    merged = canonical.union_batches([raw.select("facility"), raw.select("county")])
    assert merged.columns == ["facility", "county"] and merged.count() == 4
    src = ingest.Source(read=lambda s: raw)
    assert ingest.ingest(spark, src).count() == 1


@pytest.mark.parametrize("values,w,expected", [
    (list(range(1, 9)), 6, [None, None, None, 3.5, 4.5, 5.5, None, None]),
    (list(range(1, 6)), 5, [None, None, 3.0, None, None]),
    (list(range(1, 5)), 4, [None, None, 2.5, None]),
    ([1, 2], 2, [None, 1.5]),
])
def test_rolling_windows(spark, values, w, expected):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(values)],
                               "series long, i long, v double")
    got = ranks.rolling_mean(df, ["series"], ["i"], "v", size=6).orderBy("i").collect()
    assert [r["rolling_avg"] for r in got] == expected


def test_rolling_window_across_blocks(spark):
    values = [float(v) for v in range(1, 40)]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "s long, i long, v double")
    got = [r["rolling_avg"] for r in
           ranks.rolling_mean(df, ["s"], ["i"], "v", size=6, block=5).orderBy("i").collect()]
    want = [sum(values[i - 3:i + 3]) / 6 if 3 <= i <= len(values) - 3 else None
            for i in range(len(values))]
    assert got == pytest.approx(want)


@pytest.mark.parametrize("values,stats", [
    ([1, 2, 3, 4, 5, 100], (2.25, 3.5, 4.75, 1, 5, 1)),
    ([1, 1, 1, 100], (1, 1, 25.75, 1, 25.75, 1)),
    ([7], (7, 7, 7, 7, 7, 0)),
])
def test_box_statistics(spark, values, stats):
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("g", None)],
                               "g string, v double")
    row = ranks.box_statistics(df, ["g"], "v", num_partitions=3).first()
    got = (row["q1"], row["median"], row["q3"], row["low_whisker"], row["high_whisker"],
           row["n_outliers"])
    assert got == pytest.approx(stats)
    assert row["n"] == len(values)


def test_repeated_rows_count_once(spark):
    df = spark.createDataFrame([(1, "A", "NJ", "Essex", "P", None, None, None, 2020, None, None,
                                 float("nan"))] * 3,
                               "facility_id long, facility_name string, state string, "
                               "county string, sector_name string, sector_type string, "
                               "subsector_name string, subsector_desc string, year int, "
                               "latitude double, longitude double, co2e_emission double")
    assert cleaning.emitter_rows(df).count() == 1
    assert cleaning.distinct_emitter_rows(df).first()["n_copies"] == 3
