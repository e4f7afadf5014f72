"""Pages fetched from the federal emissions service, turned into typed records.

A page is one response: request parameters, status, fetch time and the raw
body.  A page is usable when its status is 200 and its body is a JSON array
of objects.  Bodies are parsed with ``from_json`` under an explicit record
schema whose fields are all text, so a number sent as ``2015``, ``"2015"`` or
``2015.0`` reaches the same cleaning rule; unknown fields are ignored and a
missing field is null.  Cut-off bodies fail to parse and are quarantined with
the failed requests, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.functions.text import number_text, strip_space, whole_id, whole_number

FACILITY_FIELDS = ["facility_id", "year", "state", "county", "facility_name",
                   "reported_industry_types", "latitude", "longitude"]
FACT_FIELDS = ["facility_id", "year", "sector_id", "subsector_id", "gas_code", "co2e_emission"]
FIELDS = {"facility": FACILITY_FIELDS, "facts": FACT_FIELDS}


def _record_schema(fields: list[str]) -> str:
    return "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"


def _parsed(fields: list[str]) -> Column:
    """The records of a body that is one strict JSON value.

    The body is parsed inside an array, so text after it makes it invalid or a second entry.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")),
                          f"array<{_record_schema(fields)}>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))


def _is_array_of_objects(parsed: Column) -> Column:
    return (strip_space(F.col("body")).startswith("[") & parsed.isNotNull()
            & ~F.exists(parsed, lambda r: r.isNull()))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their records in place of their bodies, for jobs that read them repeatedly.

    Every function of this module that takes pages takes these too, and parses nothing again.
    """
    fields = list(dict.fromkeys(FACILITY_FIELDS + FACT_FIELDS))
    # the reason why a page is unusable only needs to know whether it had a body
    return _flagged(pages, fields).withColumn("body", F.when(F.col("body").isNotNull(), ""))


def _flagged(pages: DataFrame, fields: list[str]) -> DataFrame:
    if "_records" in pages.columns:
        return pages
    parsed = _parsed(fields)
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & _is_array_of_objects(parsed)
    return pages.select("*", parsed.alias("_records"),
                        F.coalesce(ok, F.lit(False)).alias("_usable"))


def _with_parse(pages: DataFrame, resource: str, fields: list[str]) -> DataFrame:
    return _flagged(pages.where(F.col("resource") == resource), fields)


def _reason() -> Column:
    return (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status")))
            .when(F.col("body").isNull(), F.lit("empty body"))
            .otherwise(F.lit("body is not a JSON array of objects")))


def quarantined_pages(pages: DataFrame, resource: str) -> DataFrame:
    """Unusable pages of one resource with the reason they were set aside."""
    return (_with_parse(pages, resource, FIELDS[resource]).where(~F.col("_usable"))
            .select("response_id", "request_path", "resource", "status", "fetched_at",
                    _reason().alias("reason")))


def parse_facility_pages(pages: DataFrame) -> DataFrame:
    """One typed facility-year record per JSON object of each usable facility page."""
    usable = _with_parse(pages, "facility", FACILITY_FIELDS).where(F.col("_usable"))
    rec = usable.select("response_id", "fetched_at",
                        F.posexplode("_records").alias("record_pos", "r"))
    return rec.select(
        "response_id", F.col("record_pos").cast("int"), "fetched_at",
        whole_id(F.col("r.facility_id")).alias("facility_id"),
        whole_number(F.col("r.year")).alias("year"),
        F.col("r.state").alias("state"), F.col("r.county").alias("county"),
        F.col("r.facility_name").alias("facility_name"),
        F.col("r.reported_industry_types").alias("reported_industry_types"),
        number_text(F.col("r.latitude")).alias("latitude"),
        number_text(F.col("r.longitude")).alias("longitude"))


def parse_fact_pages(pages: DataFrame) -> DataFrame:
    """One typed emission fact per JSON object of each usable fact page."""
    usable = _with_parse(pages, "facts", FACT_FIELDS).where(F.col("_usable"))
    rec = usable.select("response_id", F.col("facility_id").alias("requested_facility_id"),
                        F.posexplode("_records").alias("record_pos", "r"))
    return rec.select(
        "response_id", F.col("record_pos").cast("int"), "requested_facility_id",
        whole_id(F.col("r.facility_id")).alias("facility_id"),
        whole_number(F.col("r.year")).alias("year"),
        whole_number(F.col("r.sector_id")).alias("sector_id"),
        whole_number(F.col("r.subsector_id")).alias("subsector_id"),
        F.col("r.gas_code").alias("gas_code"),
        number_text(F.col("r.co2e_emission")).alias("co2e_emission"))


def latest_records(pages: DataFrame, resource: str) -> DataFrame:
    """Raw records of each request's latest usable response, laid out like the raw tables.

    Of responses fetched at the same time the one with the larger id counts.
    """
    usable = _usable(pages, resource)
    latest = usable.groupBy(F.col("request_path").alias("_path")).agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("_id"))
    current = usable.join(latest, F.col("request_path").eqNullSafe(F.col("_path"))
                          & (F.col("response_id") == F.col("_id")), "left_semi")
    typed = {"facility_id": whole_id, "sector_id": whole_number, "subsector_id": whole_number}
    return _raw_records(current, resource).withColumns(
        {f: typed[f](f) for f in FIELDS[resource] if f in typed})


def all_records(pages: DataFrame, resource: str) -> DataFrame:
    """The records of every usable response as sent, earlier responses included."""
    return _raw_records(_usable(pages, resource), resource)


def _usable(pages: DataFrame, resource: str) -> DataFrame:
    return _with_parse(pages, resource, FIELDS[resource]).where(F.col("_usable"))


def _raw_records(pages: DataFrame, resource: str) -> DataFrame:
    return pages.select(F.explode("_records").alias("r")).select(
        *[F.col("r")[f].alias(f) for f in FIELDS[resource]])


def failed_requests(pages: DataFrame) -> DataFrame:
    """Requests none of whose responses is usable, with their last attempt."""
    last = F.max_by(F.struct("status", "fetched_at", "resource"),
                    F.struct("fetched_at", "response_id"))
    return (_flagged(pages, FACT_FIELDS).groupBy("request_path")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max("_usable").alias("_ok"),
                 last.alias("_last"))
            .where(~F.col("_ok"))
            .select("request_path", F.col("_last.resource").alias("resource"), "attempts",
                    F.col("_last.status").alias("last_status"),
                    F.col("_last.fetched_at").alias("last_fetched_at")))


def failed_fact_requests(pages: DataFrame) -> DataFrame:
    """Facility ids whose fact request never produced a usable page."""
    flagged = _with_parse(pages, "facts", FACT_FIELDS)
    return (flagged.groupBy("request_path", "facility_id")
            .agg(F.max("_usable").alias("_ok"), F.count(F.lit(1)).alias("attempts"))
            .where(~F.col("_ok")).select("facility_id", "request_path", "attempts"))


MERGE_KEYS = ["facility_id", "year"]
MERGE_ORDER = ["fetched_at", "response_id", "record_pos"]
OBSERVATION_KEYS = [*MERGE_KEYS, "fetched_at"]
FACILITY_TABLE_COLUMNS = ["facility_id", "year", "state", "county", "facility_name",
                          "reported_industry_types", "latitude", "longitude"]


def latest_facility_records(records: DataFrame) -> DataFrame:
    """Per (facility_id, year), the record of the latest fetch.

    Ties on fetch time go to the larger response id, then to the later record
    of the page.  The choice depends only on values, so merging the same
    records again, in any order or any batches, gives the same rows.  Keeps
    the ordering columns so later merges can compare against them.
    """
    keyed = records.where(F.col("facility_id").isNotNull() & F.col("year").isNotNull())
    value = F.struct(*[c for c in FACILITY_TABLE_COLUMNS if c not in MERGE_KEYS], *MERGE_ORDER)
    best = keyed.groupBy(*MERGE_KEYS).agg(F.max_by(value, F.struct(*MERGE_ORDER)).alias("_v"))
    return best.select(*MERGE_KEYS, "_v.*")


def facility_observations(records: DataFrame) -> DataFrame:
    """What each fetch saw of a facility-year: the last record of its latest page."""
    keyed = records.where(F.col("facility_id").isNotNull() & F.col("year").isNotNull())
    value = F.struct(*[c for c in FACILITY_TABLE_COLUMNS if c not in MERGE_KEYS], "response_id",
                     "record_pos")
    best = keyed.groupBy(*OBSERVATION_KEYS).agg(
        F.max_by(value, F.struct("response_id", "record_pos")).alias("_v"))
    return best.select(*OBSERVATION_KEYS, "_v.*")


def record_versions(observations: DataFrame) -> DataFrame:
    """Runs of equal successive observations of a facility-year, with their validity times."""
    in_time = Window.partitionBy(*MERGE_KEYS).orderBy("fetched_at")
    values = [c for c in FACILITY_TABLE_COLUMNS if c not in MERGE_KEYS]
    seen = observations.withColumn("_now", F.struct(*values))
    before = F.lag("_now").over(in_time)
    begun = (seen.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_now")))
             .where("_new"))
    return begun.select(
        *MERGE_KEYS, F.row_number().over(in_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"), *values)


def facility_table_view(table: DataFrame) -> DataFrame:
    """The merged facility table in its published columns."""
    return table.select(*FACILITY_TABLE_COLUMNS,
                        F.col("response_id").alias("source_response_id"))
