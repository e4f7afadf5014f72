"""Raw facility records and emission facts: cleaning, joining and summaries.

Facility records and facts arrive as text.  Years are cleaned to whole
numbers ('2015', ' 2015' and '2015.0' are 2015; 'n/a' is null), values to
decimal numbers ('1,200', 'NaN' and '5d' are null), states to trimmed upper
case and counties to their key.  All cleaning is built-in expressions.

Joins between facilities and facts are on ``(facility_id, cleaned year)``
with null-safe equality, so a null year matches a null year.  Both sides grow
with the data, so these are shuffle joins; adaptive execution splits the
partitions of a facility that reports far more facts than the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.functions.dates import year_to_date
from ghgframe.functions.text import county_key, number_text, state_code, whole_number

FACT_COLUMNS = ["facility_id", "year", "sector_id", "subsector_id", "gas_code", "co2e_emission"]


def total():
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum("value"), F.lit(0.0))


def clean_facts(facts: DataFrame) -> DataFrame:
    """Add ``clean_year`` and ``value`` (number text, else null) to raw facts."""
    return facts.select(*facts.columns, whole_number("year").alias("clean_year"),
                        number_text("co2e_emission").alias("value"))


def facility_year_keys(facilities: DataFrame) -> DataFrame:
    """Distinct ``(facility_id, clean_year)`` of the facility records."""
    return facilities.select("facility_id", whole_number("year").alias("clean_year")).distinct()


def facility_year_totals(facts: DataFrame) -> DataFrame:
    """Total value, fact rows and distinct gases per facility and cleaned year."""
    return (clean_facts(facts.dropDuplicates()).where(F.col("clean_year").isNotNull())
            .groupBy("facility_id", F.col("clean_year").alias("year"))
            .agg(total().alias("total_emissions"), F.count(F.lit(1)).alias("n_facts"),
                 F.count_distinct("gas_code").alias("n_gases")))


def sector_names(sectors: DataFrame) -> DataFrame:
    """One sector name per sector id (the rows of a sector agree; the smallest is kept)."""
    return sectors.groupBy("sector_id").agg(F.min("sector_name").alias("sector_name"))


def gas_totals(facts: DataFrame, sector_lookup: DataFrame) -> DataFrame:
    """Total value and distinct facilities per gas, year and sector name.

    ``sector_lookup`` is ``sector_names``: one row per sector id.  The join
    is left to the planner, which broadcasts the lookup only after checking
    its size and shuffles both sides otherwise.
    """
    rows = clean_facts(facts.dropDuplicates()).where(F.col("clean_year").isNotNull())
    named = rows.join(sector_lookup, "sector_id", "left")
    return (named.groupBy("gas_code", F.col("clean_year").alias("year"), "sector_name")
            .agg(total().alias("total_emissions"),
                 F.count_distinct("facility_id").alias("n_facilities")))


def conflicting_facts(facts: DataFrame) -> DataFrame:
    """Fact keys reported with two or more distinct values."""
    rows = clean_facts(facts).where(F.col("clean_year").isNotNull())
    keys = ["facility_id", "clean_year", "sector_id", "subsector_id", "gas_code"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return (stats.where(F.col("n_values") >= 2)
            .select("facility_id", F.col("clean_year").alias("year"), "sector_id",
                    "subsector_id", "gas_code", "n_rows", "n_values", "min_value", "max_value"))


def orphan_facts(facts: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facts whose facility id and cleaned year have no facility record.

    ``known_facility`` tells whether the facility id has any record at all.
    """
    rows = facts.withColumn("clean_year", whole_number("year"))
    keys = facility_year_keys(facilities)
    orphans = rows.join(keys, (rows.facility_id == keys.facility_id)
                        & rows.clean_year.eqNullSafe(keys.clean_year), "left_anti")
    ids = facilities.select(F.col("facility_id").alias("_known_id")).distinct()
    return (orphans.join(ids, orphans.facility_id == ids._known_id, "left")
            .select(*FACT_COLUMNS, "clean_year",
                    F.col("_known_id").isNotNull().alias("known_facility")))


def missing_facts_by_state(facilities: DataFrame, facts: DataFrame) -> DataFrame:
    """Per state, facility-years and those without any fact row."""
    years = (facilities.select("facility_id", whole_number("year").alias("clean_year"),
                               state_code("state").alias("state"))
             .where(F.col("clean_year").isNotNull() & F.col("state").isNotNull())
             .distinct())
    fact_keys = facts.select("facility_id", whole_number("year").alias("clean_year")).distinct()
    flagged = years.join(fact_keys.withColumn("_has", F.lit(True)),
                         ["facility_id", "clean_year"], "left")
    return (flagged.groupBy("state")
            .agg(F.count(F.lit(1)).alias("facility_years"),
                 F.count_if(F.col("_has").isNull()).alias("without_facts"))
            .withColumn("share_without", F.col("without_facts") / F.col("facility_years")))


def distinct_facilities(facilities: DataFrame) -> DataFrame:
    """Each facility id with its number of distinct cleaned years, first and last."""
    y = whole_number("year")
    return (facilities.select("facility_id", y.alias("clean_year")).groupBy("facility_id")
            .agg(F.count_distinct("clean_year").alias("n_years"),
                 F.min("clean_year").alias("first_year"),
                 F.max("clean_year").alias("last_year")))


def reporting_streaks(facilities: DataFrame) -> DataFrame:
    """Each facility's longest run of consecutive reporting years, and the years it missed.

    Years are whole numbers from 1 to 9999, so a facility's years fit one short array.  Of
    equally long runs the latest counts.  A facility without such a year keeps its row.
    """
    year = whole_number("year")
    years = facilities.groupBy("facility_id").agg(
        F.array_sort(F.collect_set(F.when(year.between(1, 9999), year))).alias("y"))
    y = F.col("y")
    starts = F.filter(y, lambda v, i: (i == 0) | (F.get(y, i - 1) != v - 1))
    ends = F.filter(y, lambda v, i: (i == F.size(y) - 1) | (F.get(y, i + 1) != v + 1))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct((b - a + 1).alias("length"),
                                                          b.alias("end"), a.alias("start")))
    first, last = F.array_min(y), F.array_max(y)
    return years.withColumn("best", F.array_max(runs)).select(
        "facility_id", F.size(y).cast("long").alias("n_years"), first.alias("first_year"),
        last.alias("last_year"), F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
        F.coalesce("best.length", F.lit(0)).alias("streak_years"),
        F.when(F.size(y) > 0, F.array_except(F.sequence(first, last), y))
        .otherwise(F.array().cast("array<int>")).alias("missing_years"))


def sector_moves(facilities: DataFrame) -> DataFrame:
    """Facility-years whose set of reported industry types differs from the year before.

    Years are whole numbers from 1 to 9999; the year before is the facility's latest earlier
    one with a record.  Texts are compared as sent.
    """
    year = whole_number("year")
    texts = F.array_sort(F.collect_set("reported_industry_types"))
    years = (facilities.select("facility_id", year.alias("year"), "reported_industry_types")
             .where(F.col("year").between(1, 9999))
             .groupBy("facility_id", "year").agg(texts.alias("industry_types")))
    in_time = Window.partitionBy("facility_id").orderBy("year")
    return (years.withColumns({"prev_year": F.lag("year").over(in_time),
                               "prev_industry_types": F.lag("industry_types").over(in_time)})
            .where("prev_year IS NOT NULL AND industry_types <> prev_industry_types")
            .select("facility_id", "year", "prev_year", "industry_types", "prev_industry_types"))


def gas_mix(facts: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each gas's total and share of its sector's total, per sector name and year.

    A sector is named by the row of its smallest subsector id; facts of unknown sectors
    form one sector without a name.
    """
    names = (sectors.where(F.col("subsector_id").isNotNull()).groupBy("sector_id")
             .agg(F.min_by("sector_name", "subsector_id").alias("sector_name")))
    rows = clean_facts(facts.dropDuplicates()).where(F.col("clean_year").isNotNull())
    gases = (rows.groupBy("sector_id", F.col("clean_year").alias("year"), "gas_code")
             .agg(total().alias("value")).join(names, "sector_id", "left")
             .groupBy("sector_name", "year", "gas_code").agg(total().alias("total_emissions")))
    of_sector = F.sum("total_emissions").over(Window.partitionBy("sector_name", "year"))
    return gases.withColumn("sector_total", of_sector).withColumn(
        "share", F.when(F.col("sector_total") != 0,
                        F.col("total_emissions") / F.col("sector_total")))


def _nulls_last(c: str) -> list:
    return [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]


def facility_profile(facilities: DataFrame) -> DataFrame:
    """One current profile row per facility from its latest raw record.

    The latest record is taken with ``min_by`` over a sort key (latest
    cleaned year first, then name, county, state ascending with nulls last),
    an aggregate with a map-side partial step.
    """
    rows = facilities.withColumn("clean_year", whole_number("year"))
    sort_key = F.struct(F.col("clean_year").isNull(), -F.coalesce("clean_year", F.lit(0)),
                        *_nulls_last("facility_name"), *_nulls_last("county"),
                        *_nulls_last("state"))
    record = F.struct("clean_year", "state", "county", "facility_name", "reported_industry_types")
    best = rows.groupBy("facility_id").agg(
        F.min_by(record, sort_key).alias("r"),
        F.count_distinct("clean_year").alias("n_years"))
    return best.select(
        "facility_id", F.col("r.clean_year").alias("latest_year"), "n_years",
        state_code(F.col("r.state")).alias("state"), county_key(F.col("r.county")).alias("county"),
        F.col("r.facility_name").alias("facility_name"),
        F.col("r.reported_industry_types").alias("sector_name"))


def county_name_variants(facilities: DataFrame) -> DataFrame:
    """Raw spellings behind each cleaned county name, per state."""
    spelled = (facilities.where(F.col("county").isNotNull())
               .select(state_code("state").alias("state"), county_key("county").alias("key"),
                       F.col("county").alias("raw"))
               .groupBy("state", "key", "raw").agg(F.count(F.lit(1)).alias("cnt")))
    return (spelled.groupBy("state", "key")
            .agg(F.count(F.lit(1)).alias("n_spellings"),
                 F.min_by("raw", F.struct(-F.col("cnt"), F.col("raw"))).alias("top_spelling"),
                 F.sum("cnt").alias("n_rows"))
            .select("state", F.col("key").alias("county"), "n_spellings", "top_spelling",
                    "n_rows"))


def join_facility_facts(facilities: DataFrame, facts: DataFrame) -> DataFrame:
    """Facility records left-joined to their facts and cleaned into analysis rows.

    A facility-year without facts gives one row with null fact columns; facts
    without a facility record are dropped.  Output rows equal in all columns
    appear once.
    """
    fac = facilities.select(
        "facility_id", whole_number("year").alias("year"), state_code("state").alias("state"),
        county_key("county").alias("county"), "facility_name",
        F.col("reported_industry_types").alias("sector_name"),
        number_text("latitude").alias("latitude"), number_text("longitude").alias("longitude"))
    fct = facts.select(F.col("facility_id").alias("_fid"), whole_number("year").alias("_year"),
                       "sector_id", "subsector_id", "gas_code",
                       number_text("co2e_emission").alias("emissions"))
    joined = fac.join(fct, (fac.facility_id == fct._fid) & fac.year.eqNullSafe(fct._year),
                      "left")
    return (joined.select("facility_id", "year", "state", "county", "facility_name",
                          "sector_name", "sector_id", "subsector_id", "gas_code", "latitude",
                          "longitude", year_to_date(F.col("year")).alias("date"), "emissions")
            .dropDuplicates())
