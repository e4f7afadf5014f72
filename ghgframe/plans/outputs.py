"""Jobs that write tables: the cleaned analysis table and per-state CSV exports.

Both write all partitions in one job into a staging folder of the run and
then move each partition folder into place.  A run replaces exactly the
partitions it produces and leaves every other partition as it was, so
rerunning one state and year never duplicates rows and never touches other
states; a replaced partition is set aside under ``_replaced`` (which Spark
readers skip), never deleted.  Each job returns the rows read back from what
it wrote.
"""

from __future__ import annotations

import logging
import urllib.parse
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ghgframe.functions.text import state_code
from ghgframe.operators import cleaning, quality, regional, to_date
from ghgframe.operators import facts as fact_ops
from ghgframe.operators.canonical import filter_state_year, semi_join_facts
from ghgframe.plans.agency import AGENCY_FILE_VALIDATION_SQL, LOAD_AGENCY_CSV_SQL
from ghgframe.plans.emitters import EMITTER_ROWS_SQL, emitter_rows
from ghgframe.plans.facts import FACILITY_EMISSIONS_SQL, NUM, _num, _trim
from ghgframe.plans.service import SERVICE_EMISSIONS_SQL, raw_records_sql
from ghgframe.session import run_folder, saved
from ghgframe.sources import agency_csv, service_pages, store
from ghgframe.sources.tables import read_table

log = logging.getLogger(__name__)

ANALYSIS_SCHEMA = (
    "facility_id bigint, county string, facility_name string, sector_name string, "
    "sector_id int, subsector_id int, gas_code string, latitude double, longitude double, "
    "date date, emissions double, blank_state boolean, state string, year int")
ANALYSIS_COLUMNS = ["facility_id", "year", "state", "county", "facility_name", "sector_name",
                    "sector_id", "subsector_id", "gas_code", "latitude", "longitude", "date",
                    "emissions"]
#: The folder name Spark gives to a missing or blank partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def ingest_state_emissions(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           state: str | None = None, year: int | None = None) -> DataFrame:
    """Join, clean and de-duplicate facility records and facts; write the analysis table.

    The table is written under ``output_dir`` (a new folder of this run when
    not given), partitioned by ``state`` and ``year``; the validation report
    of the raw inputs is written beside it in ``validation_report``.
    ``state`` and ``year`` select cleaned values; a rerun for them replaces
    just their partitions (earlier ones are set aside under ``_replaced``,
    never deleted).  The rows are rebalanced by ``(state, year)``
    before writing: adaptive execution sizes the write tasks by bytes,
    merging small state-years into one task and splitting a large one over
    several, so file counts follow the data size rather than the task count.
    """
    return _write_analysis_table(spark, read_table(spark, data_dir, "facility_dim"),
                                 read_table(spark, data_dir, "sector_facts"), output_dir, state,
                                 year)


def ingest_service_pages(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         state: str | None = None, year: int | None = None) -> DataFrame:
    """Turn saved pages of the federal service into the analysis table.

    The latest usable response of every request is read and written like the raw tables in
    ``ingest_state_emissions``.  Unusable pages go to ``quarantine`` beside the table, each run
    in its own folder; facility ids without a usable fact page are logged and left out.
    """
    out = (output_dir or run_folder(spark, "analysis-table")).rstrip("/")
    pages = saved(service_pages.parsed_pages(read_table(spark, data_dir, "service_responses")),
                  "parsed-pages")
    unusable = service_pages.quarantined_pages(pages, "facility").unionByName(
        service_pages.quarantined_pages(pages, "facts"))
    unusable.write.parquet(f"{out}/quarantine/run={uuid.uuid4().hex[:12]}")
    for row in service_pages.failed_fact_requests(pages).toLocalIterator():
        log.warning("no usable fact page for facility %s after %s attempts", row["facility_id"],
                    row["attempts"])
    return _write_analysis_table(spark, service_pages.latest_records(pages, "facility"),
                                 service_pages.latest_records(pages, "facts"), out, state, year)


def _write_analysis_table(spark: SparkSession, facilities: DataFrame, facts: DataFrame,
                          output_dir: str | None, state: str | None, year: int | None
                          ) -> DataFrame:
    out = (output_dir or run_folder(spark, "analysis-table")).rstrip("/")
    code = None if state is None else state.strip().upper()
    def replaced(names: list[str]) -> bool:
        wanted = [None if code is None else f"state={code or NO_VALUE}",
                  None if year is None else f"year={year}"]
        return all(w is None or w == urllib.parse.unquote(n) for w, n in zip(wanted, names))

    # a blank partition value is stored like a missing one, so a column tells them apart
    rows = _chosen_rows(facilities, facts, state, year).withColumn(
        "blank_state", F.col("state") == "")
    stage = f"{out}/table/_staging-{uuid.uuid4().hex[:12]}"
    (rows.hint("rebalance", "state", "year").write.partitionBy("state", "year").parquet(stage))
    _move_into_place(spark, stage, f"{out}/table", levels=2, replaced=replaced)
    report = quality.validation_report(facilities, facts).withColumn(
        "run_id", F.lit(run_folder(spark, "run").rsplit("/", 1)[-1]))
    report.write.mode("append").partitionBy("run_id").parquet(f"{out}/validation_report")
    return filter_state_year(read_analysis_table(spark, f"{out}/table"), state, year)


def _chosen_rows(facilities: DataFrame, facts: DataFrame, state: str | None, year: int | None
                 ) -> DataFrame:
    """The analysis rows of one state and year, or of all."""
    if state is not None:
        # facts of other states' facilities need not be joined at all
        of_state = facilities.where(state_code("state") == state.strip().upper())
        facts = semi_join_facts(facts, of_state)
    return filter_state_year(fact_ops.join_facility_facts(facilities, facts), state, year)


def read_analysis_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of a written analysis table, blank states as blank text."""
    written = spark.read.schema(ANALYSIS_SCHEMA).parquet(table_dir)
    return written.withColumn("state", F.when(F.col("blank_state"), "").otherwise(
        F.col("state"))).select(*ANALYSIS_COLUMNS)


#: The columns of the table of all sources; a source without one of them leaves it null.
ALL_SOURCES_SCHEMA = (
    "source string, facility_id bigint, facility_name string, state string, county string, "
    "year int, sector_name string, subsector_name string, sector_id int, subsector_id int, "
    "gas_code string, latitude double, longitude double, date date, emissions double, "
    "file_name string, line_no int")


def ingest_all_sources(spark: SparkSession, data_dir: str, output_dir: str | None = None
                       ) -> DataFrame:
    """Load every source into one emission table; one row per source with its failed checks.

    The table lies in ``emissions`` under ``output_dir`` (a new folder of this run when not
    given), partitioned by source.  Values are checked while they are read; a value that fails
    is counted and logged, and its row stays.
    """
    out = (output_dir or run_folder(spark, "all-sources")).rstrip("/")
    facilities, facts = (read_table(spark, data_dir, t) for t in ("facility_dim", "sector_facts"))
    in_tables = [_Read(facilities, None, "year"), _Read(facts, "co2e_emission", "year")]
    written = {"tables": _written(
        fact_ops.join_facility_facts(*(r.rows for r in in_tables)), f"{out}/emissions/source=tables")}
    counts = {"tables": [r.counts() for r in in_tables]}

    pages = saved(service_pages.parsed_pages(read_table(spark, data_dir, "service_responses")),
                  "parsed-pages")
    records = {r: service_pages.latest_records(pages, r) for r in ("facility", "facts")}
    written["pages"] = _written(fact_ops.join_facility_facts(records["facility"], records["facts"]),
                                f"{out}/emissions/source=pages")
    counts["pages"] = [_counted(service_pages.all_records(pages, "facility"), None, "year"),
                       _counted(service_pages.all_records(pages, "facts"), "co2e_emission", "year")]

    lines, files = read_table(spark, data_dir, "agency_lines"), Observation()
    loaded = quality.observed(agency_csv.load_agency_lines(lines, with_text=True),
                              "emissions_text", None, files)
    written["files"] = _written(loaded.drop("emissions_text"), f"{out}/emissions/source=files")
    counts["files"] = [quality.counts_of(files)]

    emitters, distinct = read_table(spark, data_dir, "emitter_sector"), Observation()
    rows = quality.observed(cleaning.distinct_emitter_rows(emitters), "co2e_emission", "year",
                            distinct, times=F.col("n_copies"))
    written["emitters"] = _written(rows.withColumnRenamed("co2e_emission", "emissions"),
                                   f"{out}/emissions/source=emitters")
    counts["emitters"] = [quality.counts_of(distinct)]

    names = ["records_read", *quality.CHECKS]
    found = []
    for source, parts in counts.items():
        read, *failed = (sum(p.get(name, 0) for p in parts) for name in names)
        found.append((source, read, written[source], *failed))
        for check, n in zip(quality.CHECKS, failed):
            if n:
                log.warning("source %s: %d records with %s", source, n, check)
    return spark.createDataFrame(found, "source string, records_read bigint, rows_written bigint, "
                                 + ", ".join(f"{c} bigint" for c in quality.CHECKS))


def _checks_sql(rows: str, emission: str, year: str) -> str:
    """Records of ``rows`` with their failed checks; the values are text as sent."""
    def fails(text: str, test: str) -> str:
        return f"count(*) FILTER (WHERE {_trim(text)} <> '' AND ({test}))"
    return f"""(SELECT count(*) AS n,
       {fails(emission, f"NOT regexp_matches({_trim(emission)}, '{NUM}')")} AS t,
       {fails(emission, f"{_num(emission)} < 0 OR {_num(emission)} > 1e9")} AS v,
       {fails(year, f"coalesce({_num(year)} % 1 <> 0, true)")} AS d FROM {rows})"""


INGEST_ALL_SOURCES_SQL = f"""
WITH checks AS (
  SELECT 'tables' AS source, * FROM {_checks_sql("facility_dim", "CAST(NULL AS VARCHAR)", "year")}
  UNION ALL SELECT 'tables', * FROM {_checks_sql("sector_facts", "co2e_emission", "year")}
  UNION ALL SELECT 'pages', * FROM {_checks_sql(
      f"({raw_records_sql('facility', ['year'])})", "CAST(NULL AS VARCHAR)", "year")}
  UNION ALL SELECT 'pages', * FROM {_checks_sql(
      f"({raw_records_sql('facts', ['year', 'co2e_emission'])})", "co2e_emission", "year")}
  UNION ALL SELECT 'files', sum(n_rows), sum(type_errors), sum(value_errors), 0
            FROM ({AGENCY_FILE_VALIDATION_SQL}) f
  UNION ALL SELECT 'emitters', count(*), 0,
                   count(*) FILTER (WHERE co2e_emission < 0 OR (co2e_emission > 1e9
                                    AND NOT isnan(co2e_emission))), 0 FROM emitter_sector),
written(source, n) AS (
  SELECT 'tables', count(*) FROM ({FACILITY_EMISSIONS_SQL}) t
  UNION ALL SELECT 'pages', count(*) FROM ({SERVICE_EMISSIONS_SQL}) p
  UNION ALL SELECT 'files', count(*) FROM ({LOAD_AGENCY_CSV_SQL}) f
  UNION ALL SELECT 'emitters', count(*) FROM (SELECT DISTINCT * FROM emitter_sector) e)
SELECT source, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS records_read, any_value(w.n) AS rows_written,
       CAST(coalesce(sum(t), 0) AS BIGINT) AS type_errors,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS value_errors,
       CAST(coalesce(sum(d), 0) AS BIGINT) AS date_errors
FROM checks c JOIN written w USING (source) GROUP BY source
"""


def read_all_sources(spark: SparkSession, output_dir: str) -> DataFrame:
    """The emission table that ``ingest_all_sources`` wrote."""
    return spark.read.schema(ALL_SOURCES_SCHEMA).parquet(f"{output_dir.rstrip('/')}/emissions")


def _written(rows: DataFrame, folder: str) -> int:
    """Write the rows with the columns that the table of all sources has; their number."""
    known = [c.split()[0] for c in ALL_SOURCES_SCHEMA.split(", ")]
    counted = Observation()
    (rows.select(*[c for c in known if c in rows.columns])
     .observe(counted, F.count(F.lit(1)).alias("n")).write.parquet(folder))
    return quality.counts_of(counted).get("n", 0)


def _counted(rows: DataFrame, emission: str | None, year: str | None) -> dict[str, int]:
    failed = quality.value_checks(rows, emission, year)
    return rows.agg(F.count(F.lit(1)).alias("records_read"),
                    *[F.count_if(c).alias(name) for name, c in failed.items()]).first().asDict()


class _Read:
    """A table whose values are checked while a join reads it."""

    def __init__(self, table: DataFrame, emission: str | None, year: str):
        self.table, self.columns, self.found = table, (emission, year), Observation()
        self.rows = quality.observed(table, emission, year, self.found)

    def counts(self) -> dict[str, int]:
        """The counts, taken anew if tasks ran twice because an executor was lost."""
        counts = quality.counts_of(self.found)
        if counts.get("records_read") != self.table.count():
            counts = _counted(self.table, *self.columns)
        return counts


def county_statistics_to_date(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                              years: list[int] | None = None) -> DataFrame:
    """Each county's statistics over all years up to each year, kept current as years are added.

    ``table_dir`` (a new folder of this run when not given) keeps what each year contributes.
    Only rows of ``years`` are read, all years of the input when not given; adding a year again
    replaces it.
    """
    table = table_dir or run_folder(spark, "statistics-to-date")
    emitters = read_table(spark, data_dir, "emitter_sector")
    if years is None:
        found = emitters.where("year IS NOT NULL").select("year").distinct()
        years = sorted(r["year"] for r in found.collect())      # calendar years, so a few
    rows = cleaning.emitter_rows(emitters.where(F.col("year").isin(years)))
    last = store.latest_version(spark, table)
    store.merge_into(to_date.yearly_partials(rows, years, last[0] + 1 if last else 1), table,
                     to_date.latest_loads)
    return to_date.statistics_to_date(
        store.read_merged(spark, table, to_date.latest_loads, to_date.PARTIAL_SCHEMA))


COUNTY_STATISTICS_TO_DATE_SQL = EMITTER_ROWS_SQL + """,
years AS (SELECT DISTINCT state, ckey, year FROM rows WHERE ckey IS NOT NULL AND year IS NOT NULL)
SELECT y.state, y.ckey AS county, y.year, coalesce(sum(em), 0) AS total_emissions,
       avg(em) AS avg_emissions, count(DISTINCT facility_name) AS facility_count,
       count(DISTINCT sector_name) AS sector_count,
       CASE WHEN count(DISTINCT facility_name) > 0
            THEN coalesce(sum(em), 0) / count(DISTINCT facility_name) END AS emissions_per_facility
FROM years y JOIN rows r ON r.state = y.state AND r.ckey = y.ckey AND r.year <= y.year
GROUP BY y.state, y.ckey, y.year
"""


STATISTICS_SCHEMA = ("state string, county string, total_emissions double, "
                     "avg_emissions double, facility_count bigint, sector_count bigint, "
                     "emissions_per_facility double")
STATISTICS_COLUMNS = ["state", "county", "total_emissions", "avg_emissions", "facility_count",
                      "sector_count", "emissions_per_facility"]


def export_state_statistics(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Write each state's county statistics as CSV with a header, one folder per state.

    Each state gets ``<output_dir>/<lower-case code>``; text with commas or
    quotes is quoted with doubled quotes.  All states are written in one job
    into a staging folder of this run, and each state's folder is then moved
    into place.  An earlier export of a state is replaced: it is moved aside
    under ``_replaced`` (which Spark readers skip), never deleted.  Returns
    every row read back from ``output_dir``.
    """
    out = (output_dir or run_folder(spark, "state-statistics")).rstrip("/")
    stats = regional.county_statistics(emitter_rows(spark, data_dir)).select(
        *STATISTICS_COLUMNS, F.lower("state").alias("code"))
    stage = f"{out}/_staging-{uuid.uuid4().hex[:12]}"
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
             "ignoreTrailingWhiteSpace": False}
    (stats.hint("rebalance", "code").write.options(**exact)
     .option("emptyValue", '""').partitionBy("code").csv(stage))
    _move_into_place(spark, stage, out, levels=1, replaced=lambda names: True,
                     rename=lambda name: urllib.parse.unquote(name.split("=", 1)[1]))
    back = (spark.read.schema(STATISTICS_SCHEMA).options(**exact).option("multiLine", True)
            .option("recursiveFileLookup", True).csv(out))
    return back.select(*STATISTICS_COLUMNS)


def _move_into_place(spark: SparkSession, stage: str, out: str, levels: int,
                     replaced, rename=lambda name: name) -> None:
    """Move the partition folders ``levels`` deep under ``stage`` to the same place under ``out``.

    A folder already at the destination (an earlier run's partition) is moved
    aside under ``out/_replaced/<run>/`` first, which Spark readers skip; it is
    never deleted.  So is a partition that this run replaces (``replaced`` is given its
    folder names) but has no rows for any more, if it holds nothing but Spark's data files.
    ``rename`` maps each folder name (such as ``code=ma`` to ``ma``).  The staging folder,
    made by this run, is removed at the end.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    staged = path(stage)
    fs = staged.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    run = uuid.uuid4().hex[:12]

    def move(source, target):
        if not fs.rename(source, target):
            raise OSError(f"could not move {source} to {target}; the new rows are in {stage}")

    def set_aside(target, relative):
        aside = path(f"{out}/_replaced/{run}/{relative}")
        fs.mkdirs(aside.getParent())
        move(target, aside)

    def partitions(folder, names):
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and not name.startswith(("_", ".")):
                if len(names) + 1 < levels:
                    yield from partitions(status.getPath(), names + [name])
                else:
                    yield status.getPath(), names + [name]

    def only_data(folder):
        return all(s.isFile() and s.getPath().getName().startswith(("part-", "_", "."))
                   for s in fs.listStatus(folder))

    fresh = {"/".join(map(rename, names)) for _, names in partitions(staged, [])}
    for folder, names in list(partitions(path(out), [])):
        relative = "/".join(names)
        if relative not in fresh and replaced(names) and only_data(folder):
            set_aside(folder, relative)

    def walk(folder, names, depth):
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if not status.isDirectory() or name.startswith(("_", ".")):
                continue
            parts = names + [rename(name)]
            relative = "/".join(parts)
            target = path(f"{out}/{relative}")
            if depth + 1 < levels:
                if fs.exists(target):
                    walk(status.getPath(), parts, depth + 1)
                else:
                    # nothing of this branch exists yet: move it whole
                    fs.mkdirs(target.getParent())
                    move(status.getPath(), target)
                continue
            if fs.exists(target):
                set_aside(target, relative)
            fs.mkdirs(target.getParent())
            move(status.getPath(), target)

    walk(staged, [], 0)
    fs.delete(staged, True)
