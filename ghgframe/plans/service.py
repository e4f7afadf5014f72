"""Jobs over the raw pages fetched from the federal service.

Parsing keeps every record of every usable page; failed and unparseable
pages go to a quarantine table with their reason, and the facility ids whose
fact request never succeeded are logged so they can be fetched again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ghgframe.plans.facts import _county, _num, _state, _whole
from ghgframe.session import run_folder
from ghgframe.sources import service_pages as pages_ops
from ghgframe.sources import store
from ghgframe.sources.tables import read_table

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_responses")


def parse_facility_pages(spark: SparkSession, data_dir: str,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Typed facility-year records of every usable facility page.

    Unusable facility pages are written with their reason to
    ``quarantine_dir`` (a new folder of this run when not given).
    """
    pages = _pages(spark, data_dir)
    target = quarantine_dir or run_folder(spark, "facility-page-quarantine")
    pages_ops.quarantined_pages(pages, "facility").write.mode("errorifexists").parquet(target)
    log.info("quarantined unusable facility pages under %s", target)
    return pages_ops.parse_facility_pages(pages)


def parse_fact_pages(spark: SparkSession, data_dir: str,
                     failed_dir: str | None = None) -> DataFrame:
    """Typed fact rows of every usable fact page.

    The facility ids whose fact request has no usable page are written to
    ``failed_dir`` and logged one by one; parsing goes on.
    """
    pages = _pages(spark, data_dir)
    target = failed_dir or run_folder(spark, "failed-fact-requests")
    failed = pages_ops.failed_fact_requests(pages)
    failed.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    log.warning("%d facility fact requests have no usable page; ids written to %s",
                written.count(), target)
    # one log line per id, fetched a partition at a time rather than all at once
    for row in written.select("facility_id", "attempts").toLocalIterator():
        log.warning("no usable fact page for facility %s after %s attempts",
                    row["facility_id"], row["attempts"])
    return pages_ops.parse_fact_pages(pages)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that never produced a usable page, with their last attempt."""
    return pages_ops.failed_requests(_pages(spark, data_dir))


FAILED_REQUESTS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND resource IN ('facility', 'facts')
                      AND json_valid(body)
                 THEN json_type(body) = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(
                          json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
                 ELSE false END AS usable
  FROM service_responses)
SELECT request_path, arg_max(resource, (fetched_at, response_id)) AS resource,
       count(*) AS attempts, arg_max(status, (fetched_at, response_id)) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM p GROUP BY request_path HAVING NOT bool_or(coalesce(usable, false))
"""


def merge_facility_pages(spark: SparkSession, data_dir: str,
                         table_dir: str | None = None) -> DataFrame:
    """Upsert the records of usable facility pages into the keyed facility table.

    The table lives in ``table_dir`` (a new folder of this run when not given)
    as committed versions; the latest fetch of a facility-year wins.  Merging
    pages that are already in the table changes nothing.
    """
    table_dir = table_dir or run_folder(spark, "facility-table")
    records = pages_ops.parse_facility_pages(_pages(spark, data_dir))
    latest = pages_ops.latest_facility_records(records)
    newest = store.greatest(pages_ops.MERGE_KEYS, pages_ops.MERGE_ORDER)
    store.merge_into(latest, table_dir, newest)
    return pages_ops.facility_table_view(
        store.read_merged(spark, table_dir, newest, latest.schema))


def facility_record_history(spark: SparkSession, data_dir: str,
                            table_dir: str | None = None) -> DataFrame:
    """Every version of each facility-year record, with the times between which it held.

    ``table_dir`` (a new folder of this run when not given) keeps what each fetch saw, in
    ``observations``, and the versions derived from it, in ``history``.  Pages may come
    again or in any order: an observation is kept once, and a late one can split a version.
    """
    table_dir = (table_dir or run_folder(spark, "facility-history")).rstrip("/")
    seen = pages_ops.facility_observations(pages_ops.parse_facility_pages(_pages(spark, data_dir)))
    last = store.greatest(pages_ops.OBSERVATION_KEYS, ["response_id", "record_pos"])
    version = store.merge_into(seen, f"{table_dir}/observations", last)
    versions = pages_ops.record_versions(
        store.read_merged(spark, f"{table_dir}/observations", last, seen.schema))
    return spark.read.schema(versions.schema).parquet(
        store.write_version(versions, f"{table_dir}/history", version))


def _usable_sql(resource: str) -> str:
    return f"""CASE WHEN status = 200 AND body IS NOT NULL AND resource = '{resource}'
                      AND json_valid(body)
                 THEN json_type(body) = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(
                          json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
                 ELSE false END"""


def _field_sql(name: str) -> str:
    return f"json_extract_string(body, '$[' || i || '].{name}')"


def _records_sql(resource: str) -> str:
    return f"""
WITH p AS (SELECT * FROM service_responses WHERE {_usable_sql(resource)}),
e AS (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM p)
"""


def raw_records_sql(resource: str, fields: list[str]) -> str:
    """The given fields, as text, of every record of a usable page."""
    return _records_sql(resource) + "SELECT " + ", ".join(
        f"{_field_sql(f)} AS {f}" for f in fields) + " FROM e"


PARSE_FACILITY_PAGES_SQL = _records_sql("facility") + f"""
SELECT response_id, CAST(i AS INT) AS record_pos, fetched_at,
       CAST({_whole(_field_sql('facility_id'))} AS BIGINT) AS facility_id,
       {_whole(_field_sql('year'))} AS year, {_field_sql('state')} AS state,
       {_field_sql('county')} AS county, {_field_sql('facility_name')} AS facility_name,
       {_field_sql('reported_industry_types')} AS reported_industry_types,
       {_num(_field_sql('latitude'))} AS latitude, {_num(_field_sql('longitude'))} AS longitude
FROM e
"""

PARSE_FACT_PAGES_SQL = _records_sql("facts") + f"""
SELECT response_id, CAST(i AS INT) AS record_pos, facility_id AS requested_facility_id,
       CAST({_whole(_field_sql('facility_id'))} AS BIGINT) AS facility_id,
       {_whole(_field_sql('year'))} AS year, {_whole(_field_sql('sector_id'))} AS sector_id,
       {_whole(_field_sql('subsector_id'))} AS subsector_id,
       {_field_sql('gas_code')} AS gas_code, {_num(_field_sql('co2e_emission'))} AS co2e_emission
FROM e
"""


MERGE_FACILITY_PAGES_SQL = f"""
WITH r AS ({PARSE_FACILITY_PAGES_SQL}),
m AS (SELECT facility_id, year,
             arg_max({{'state': state, 'county': county, 'facility_name': facility_name,
                      'types': reported_industry_types, 'latitude': latitude,
                      'longitude': longitude, 'response_id': response_id}},
                     (fetched_at, response_id, record_pos)) AS v
      FROM r WHERE facility_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT facility_id, year, v.state, v.county, v.facility_name,
       v.types AS reported_industry_types, v.latitude, v.longitude,
       v.response_id AS source_response_id
FROM m
"""

FACILITY_RECORD_HISTORY_SQL = f"""
WITH r AS ({PARSE_FACILITY_PAGES_SQL}),
o AS (SELECT * FROM r WHERE facility_id IS NOT NULL AND year IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY facility_id, year, fetched_at
                                 ORDER BY response_id DESC, record_pos DESC) = 1),
v AS (SELECT *, row(state, county, facility_name, reported_industry_types, latitude, longitude)
             AS v FROM o),
c AS (SELECT *, lag(response_id) OVER t IS NULL OR lag(v) OVER t IS DISTINCT FROM v AS begun
      FROM v WINDOW t AS (PARTITION BY facility_id, year ORDER BY fetched_at))
SELECT facility_id, year, row_number() OVER t AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER t AS valid_to, state, county, facility_name,
       reported_industry_types, latitude, longitude
FROM c WHERE begun WINDOW t AS (PARTITION BY facility_id, year ORDER BY fetched_at)
"""


def _latest_records_sql(resource: str, parsed: str) -> str:
    return f"""SELECT r.* FROM ({parsed}) r WHERE response_id IN (
  SELECT arg_max(response_id, (fetched_at, response_id)) FROM service_responses
  WHERE {_usable_sql(resource)} GROUP BY request_path)"""


SERVICE_EMISSIONS_SQL = f"""
SELECT DISTINCT d.facility_id, d.year, {_state('d.state')} AS state,
       {_county('d.county')} AS county, d.facility_name, d.reported_industry_types AS sector_name,
       f.sector_id, f.subsector_id, f.gas_code, d.latitude, d.longitude,
       make_date(d.year, 1, 1) AS date, f.co2e_emission AS emissions
FROM ({_latest_records_sql('facility', PARSE_FACILITY_PAGES_SQL)}) d
LEFT JOIN ({_latest_records_sql('facts', PARSE_FACT_PAGES_SQL)}) f
  ON f.facility_id = d.facility_id AND f.year IS NOT DISTINCT FROM d.year
"""
