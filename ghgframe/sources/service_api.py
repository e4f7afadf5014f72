"""A Spark data source for the federal emissions REST service.

The service answers table scans with ANDed equality filters and a row range:
``<base>/<table>/<col>/equals/<value>/and/.../<first>:<last>/json``, returning a
JSON array of records.  This reader

* splits the scan into one input partition per filter combination (for
  example one per state and year, or one per batch of facility ids), so
  requests run in parallel on executors, bounded by the partition count;
* turns filters on the result, such as ``where("state = 'TX'")``, into filters of the
  requests, so only matching records are sent;
* pages through each combination until a page comes back short, so large
  results are never cut at the first page;
* retries failed requests with back-off and, when a combination still fails,
  emits one row with the error instead of failing the job;
* returns every record field as text, so the caller types it with the same
  rules as saved pages (``service_pages``).

``fetch_facts`` keeps what it has fetched, so that a stopped run goes on with the requests that
are missing or failed.

The transport is pluggable: ``http`` uses the standard library; ``folder:<dir>``
reads saved responses, one file per request path, which is how it is tested.
"""

from __future__ import annotations

import json
import os
import time
import urllib.parse
import urllib.request
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from ghgframe.functions.text import number_text, whole_id, whole_number
from ghgframe.session import saved
from ghgframe.sources.store import path_exists

TABLE_FIELDS = {
    "facility_dim": ["facility_id", "year", "state", "county", "facility_name",
                     "reported_industry_types", "latitude", "longitude"],
    "sector_facts": ["facility_id", "year", "sector_id", "subsector_id", "gas_code",
                     "co2e_emission"],
}


# Address of the service and the names it gives to the tables.
SERVICE_URL = "https://data.epa.gov/efservice"
SERVICE_TABLES = {
    "facility_dim": "ghg.pub_dim_facility",
    "sector_facts": "ghg.pub_facts_sector_ghg_emission",
}


def request_path(base: str, table: str, filters: list[tuple[str, str]], first: int,
                 last: int) -> str:
    parts = [base.rstrip("/"), table]
    for i, (col, value) in enumerate(filters):
        if i:
            parts.append("and")
        parts += [col, "equals", urllib.parse.quote(str(value), safe="")]
    parts += [f"{first}:{last}", "json"]
    return "/".join(parts)


def folder_file(folder: str, path: str) -> str:
    """File holding the saved response of one request path."""
    return os.path.join(folder, urllib.parse.quote(path, safe="") + ".json")


def _fetch(transport: str, path: str, timeout: float) -> tuple[int, str | None]:
    if transport.startswith("folder:"):
        f = folder_file(transport[len("folder:"):], path)
        if not os.path.exists(f):
            return 404, None
        with open(f, encoding="utf-8") as fh:
            return 200, fh.read()
    with urllib.request.urlopen(path, timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


class _Combination(InputPartition):
    """The filters of one request; None asks for nothing."""

    def __init__(self, filters: list[tuple[str, str]] | None):
        super().__init__(filters)
        self.filters = filters


class ServiceReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["base_url"]
        self.table = options.get("table", "facility_dim")
        self.service_table = options.get("service_table", SERVICE_TABLES[self.table])
        self.page_size = int(options.get("page_size", "1000"))
        self.transport = options.get("transport", "http")
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.inclusive_end = options.get("inclusive_end", "false").lower() == "true"
        self.filters = json.loads(options.get("filters", "[]"))

    def partitions(self):
        return [_Combination(None if combo is None else [tuple(f) for f in combo])
                for combo in self.filters or [[]]]

    def _page(self, path: str):
        for attempt in range(self.retries + 1):
            try:
                status, body = _fetch(self.transport, path, self.timeout)
                if status == 200:
                    return body, None
                error = f"status {status}"
                if status not in (429, 500, 502, 503, 504):
                    return None, error
            except OSError as exc:
                error = f"{type(exc).__name__}: {exc}"
            time.sleep(min(2 ** attempt * 0.5, 8.0) if attempt < self.retries else 0)
        return None, error

    def read(self, partition):
        if partition.filters is None:
            return
        fields = TABLE_FIELDS[self.table]
        params = json.dumps(dict(partition.filters))
        first = 0
        while True:
            last = first + self.page_size - (1 if self.inclusive_end else 0)
            path = request_path(self.base, self.service_table, partition.filters, first, last)
            body, error = self._page(path)
            if error is not None:
                yield (params, path, None, error, *([None] * len(fields)))
                return
            try:
                records = json.loads(body)
            except ValueError as exc:
                yield (params, path, None, f"invalid JSON: {exc}", *([None] * len(fields)))
                return
            if not isinstance(records, list):
                yield (params, path, None, "body is not a JSON array", *([None] * len(fields)))
                return
            for pos, rec in enumerate(records):
                rec = rec if isinstance(rec, dict) else {}
                yield (params, path, first + pos, None,
                       *[None if rec.get(f) is None else str(rec.get(f)) for f in fields])
            if len(records) < self.page_size:
                return
            first += self.page_size


class FilteringServiceReader(ServiceReader):
    """Sends equality filters on record fields with the requests."""

    def pushFilters(self, filters):
        for f in filters:
            values = {EqualTo: lambda: [f.value], In: lambda: list(f.value)}.get(type(f))
            if values and len(f.attribute) == 1 and f.attribute[0] in TABLE_FIELDS[self.table]:
                self._narrow(f.attribute[0], [v for v in values() if v is not None])
            # Spark applies every filter again, whatever the service makes of it
            yield f

    def _narrow(self, field: str, values: list) -> None:
        narrowed = []
        for combo in self.filters or [[]]:
            asked = dict(combo or []).get(field)
            if combo is None or (asked is not None and asked not in map(str, values)):
                continue
            narrowed += [combo] if asked is not None else [
                [*combo, (field, str(v))] for v in values]
        self.filters = narrowed or [None]


class ServiceDataSource(DataSource):
    """``spark.read.format("ghg_service")`` with options base_url, table, service_table,
    filters, page_size, transport, timeout, retries, inclusive_end."""

    @classmethod
    def name(cls):
        return "ghg_service"

    def schema(self):
        fields = TABLE_FIELDS[self.options.get("table", "facility_dim")]
        return ("request string, request_path string, row_number long, error string, "
                + ", ".join(f"`{f}` string" for f in fields))

    def reader(self, schema):
        kind = FilteringServiceReader if self.options.get("push_filters") == "true" else ServiceReader
        return kind(self.options)


def read_service_table(spark: SparkSession, base_url: str, table: str,
                       filters: list[list[tuple[str, str]]], transport: str = "http",
                       page_size: int = 1000, **options) -> DataFrame:
    """Scan the service for each filter combination; typed records plus error rows.

    ``table`` names the record layout; further reader options (``service_table``, the
    table's name at the service, ``timeout``, ``retries``, ``inclusive_end``) may follow.

    Facility records are typed like parsed facility pages and facts like
    parsed fact pages; ``error`` is set (and the fields null) for a
    combination whose request failed after retries.  Filters on text columns become part of
    the requests where the session allows Python sources to take filters, as
    ``session.build_session`` does.
    """
    spark.dataSource.register(ServiceDataSource)
    pushed = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    raw = (spark.read.format("ghg_service").option("base_url", base_url).option("table", table)
           .option("push_filters", pushed)
           .option("filters", json.dumps(filters)).option("transport", transport)
           .option("page_size", str(page_size)).options(**options).load())
    if table != "facility_dim":
        return _typed_facts(raw)
    return raw.select(
        "request", "request_path", "row_number", "error",
        whole_id("facility_id").alias("facility_id"), whole_number(F.col("year")).alias("year"),
        "state", "county", "facility_name", "reported_industry_types",
        number_text("latitude").alias("latitude"), number_text("longitude").alias("longitude"))


def facts_for_facilities(spark: SparkSession, base_url: str, facility_ids: DataFrame,
                         transport: str = "http", year: int | None = None,
                         partitions: int | None = None, page_size: int = 1000,
                         **reader_options) -> DataFrame:
    """Fact rows of each distinct facility id in ``facility_ids``.

    The ids stay distributed: they are spread over ``partitions`` tasks and
    each task requests its own ids' pages (``mapInPandas``), so the number of
    parallel requests is the partition count.  A failed id comes back as an
    error row and the rest go on.  ``reader_options`` are those of ``read_service_table``.
    """
    ids = facility_ids.select("facility_id").where(F.col("facility_id").isNotNull()).distinct()
    if partitions:
        ids = ids.repartition(partitions)
    options = {"base_url": base_url, "transport": transport, "page_size": page_size,
               **reader_options}
    return _typed_facts(_requested_facts(ids, options, year).where(~F.col("finished")))


def fetch_facts(spark: SparkSession, base_url: str, facility_ids: DataFrame, table_dir: str,
                year: int | None = None, rounds: int = 16, **reader_options) -> DataFrame:
    """Fact rows of each facility id, kept in ``table_dir``; goes on where a run stopped.

    Ids whose request finished in an earlier run are not asked for again.  The others are
    fetched in ``rounds`` parts, each kept as soon as it is complete.  Returns the records of
    all finished requests and an error row for each id that has none.  A folder belongs to
    one year's, or all years', requests.
    """
    ids = facility_ids.select("facility_id").where(F.col("facility_id").isNotNull()).distinct()
    options = {"base_url": base_url, **reader_options}
    schema = _requested_facts(ids, options, year).withColumn("attempt", F.lit("")).schema

    def kept() -> DataFrame:
        if not path_exists(spark, table_dir):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(table_dir)

    left = ids.join(kept().where("finished").select(F.col("requested_id").alias("facility_id")),
                    "facility_id", "left_anti")
    left = saved(left, "ids-to-fetch")
    for i in range(rounds):
        part = left.where(F.pmod(F.xxhash64("facility_id"), F.lit(rounds)) == i)
        if not part.isEmpty():
            (_requested_facts(part, options, year).withColumn("attempt", F.lit(uuid.uuid4().hex))
             .write.mode("append").parquet(table_dir))
    rows = kept()
    done = rows.where("finished").select("requested_id", "attempt")
    records = rows.where("NOT finished AND error IS NULL").join(
        done, ["requested_id", "attempt"], "left_semi")
    failed = rows.where("error IS NOT NULL").join(done, "requested_id", "left_anti")
    return _typed_facts(records.unionByName(failed.dropDuplicates(["requested_id"])))


def _requested_facts(ids: DataFrame, options: dict, year: int | None) -> DataFrame:
    """Raw fact rows of every id, then one row that says its request finished."""
    fields = TABLE_FIELDS["sector_facts"]
    columns = ["requested_id", "finished", "request", "request_path", "row_number", "error", *fields]
    schema = ("requested_id long, finished boolean, request string, request_path string, "
              "row_number long, error string, " + ", ".join(f"`{f}` string" for f in fields))
    options = {"table": "sector_facts", **{name: str(value) for name, value in options.items()}}

    def fetch(batches):
        reader = ServiceReader(options)
        for pdf in batches:
            for fid in pdf["facility_id"]:
                combo = [("facility_id", str(int(fid)))] + ([("year", str(year))] if year else [])
                rows = [(fid, False, *row) for row in reader.read(_Combination(combo))]
                if not any(row[5] for row in rows):
                    rows.append((fid, True, *[None] * (len(columns) - 2)))
                yield pd.DataFrame(rows, columns=columns)

    return ids.mapInPandas(fetch, schema)


def _typed_facts(raw: DataFrame) -> DataFrame:
    return raw.select(
        "request", "request_path", "row_number", "error",
        whole_id("facility_id").alias("facility_id"),
        whole_number(F.col("year")).alias("year"),
        whole_number(F.col("sector_id")).alias("sector_id"),
        whole_number(F.col("subsector_id")).alias("subsector_id"), "gas_code",
        number_text("co2e_emission").alias("co2e_emission"))
