"""Streaming jobs over arriving unit readings.

Readings arrive in ``received_at`` order and can be delivered more than once.
The jobs below read them with a file stream source and keep exactly-once
results across restarts:

* ``ledger_stream`` keeps, per reading id, the values of its earliest copy,
  its first arrival and its number of copies, as a stateful aggregation whose
  updates are logged batch by batch; each reading is delivered once from it,
  late readings are read from it, and state daily totals are kept current
  from its updates;
* ``gap_sink`` keeps each unit's stretches of covered days, so reporting gaps
  are updated from the units a batch touches;
* ``monthly_totals_stream`` counts only readings that arrive within 30 days.
  Its de-duplication state is keyed by reading date under a watermark, so a
  month's state is dropped once no on-time reading can still arrive for it;
  each batch refreshes the totals of the months it touched;
* ``unit_latest_stream`` upserts the newest reading of every unit into a
  keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from ghgframe.functions.dates import month_start
from ghgframe.functions.text import nan_to_null, state_code
from ghgframe.plans.emitters import WS
from ghgframe.session import run_folder, saved
from ghgframe.sources import store
from ghgframe.sources.tables import read_table, stream_table
from ghgframe.streaming.runner import reused, run_to_completion, start_stream, stream_checkpoint

LATE_DAYS = 30

LEDGER_SCHEMA = ("reading_id bigint, facility_id bigint, unit_id int, reading_date date, "
                 "emissions double, first_received_at timestamp_ntz, n_copies bigint, "
                 "first_batch_at timestamp, last_batch_at timestamp")


def _deadline(days: int = LATE_DAYS):
    """Midnight ``days`` after the reading date, as a local timestamp."""
    return F.date_add("reading_date", days).cast("timestamp_ntz")


def ledger_stream(readings: DataFrame) -> DataFrame:
    """Per reading id: earliest copy's values, first arrival and copies so far.

    One ``min_by`` per fixed-width column keeps the state rows fixed-width;
    copies received at the same moment are identical, so the columns agree.
    ``first_batch_at`` and ``last_batch_at`` are the times of the first and
    latest micro-batch that held a copy (a stream evaluates
    ``current_timestamp`` once per batch), so a reading is new in a batch
    exactly when the two are equal.
    """
    def first(c: str):
        return F.min_by(c, "received_at").alias(c)
    return (readings.withColumn("_batch_at", F.current_timestamp())
            .groupBy("reading_id")
            .agg(first("facility_id"), first("unit_id"), first("reading_date"),
                 first("emissions"), F.min("received_at").alias("first_received_at"),
                 F.count(F.lit(1)).alias("n_copies"),
                 F.min("_batch_at").alias("first_batch_at"),
                 F.max("_batch_at").alias("last_batch_at")))


def _latest_updates(updates: DataFrame) -> DataFrame:
    """The last of several updates of a reading, which has the largest count."""
    # one max_by per fixed-width column keeps the aggregate hash-based
    return updates.groupBy("reading_id").agg(
        *[F.max_by(c, "n_copies").alias(c) for c in updates.columns if c != "reading_id"])


def ledger_sink(folder: str):
    """Keep the ledger table current: each persisted batch adds its updates, one per reading."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        store.merge_into(batch, folder, _latest_updates, batch_id + 1, persisted=True,
                         combined=True)
    return sink


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger: the last update of every reading id."""
    return store.read_merged(spark, folder, _latest_updates, LEDGER_SCHEMA)


READING_COLUMNS = ["reading_id", "facility_id", "unit_id", "reading_date", "emissions",
                   "first_received_at"]


def new_readings(updates: DataFrame) -> DataFrame:
    """The readings of a batch of ledger updates that no earlier batch held."""
    return (updates.where(F.col("first_batch_at") == F.col("last_batch_at"))
            .select(*READING_COLUMNS))


def stream_dedup_readings(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver each reading once; return every reading with first arrival and copy count.

    One stream keeps the reading ledger.  Each batch adds its updates to the ledger
    and the readings first seen in it to ``<output_dir>/readings``, as one
    committed version each, so a restart neither loses nor repeats
    a reading.  The returned table comes from the ledger.
    """
    out = (output_dir or run_folder(spark, "dedup-readings")).rstrip("/")
    ledger = ledger_sink(f"{out}/ledger")

    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger(batch, batch_id)
        store.merge_into(new_readings(batch), f"{out}/readings", _as_they_are, batch_id + 1,
                         persisted=True, combined=True)

    source = stream_table(spark, data_dir, "facility_readings", max_files_per_trigger)
    run_to_completion(ledger_stream(source), "dedup_readings",
                      stream_checkpoint(out, "dedup-readings", checkpoint_dir),
                      sink=reused(sink), output_mode="update")
    return read_ledger(spark, f"{out}/ledger").select(*READING_COLUMNS, "n_copies")


DELIVERED_SCHEMA = ("reading_id bigint, facility_id bigint, unit_id int, reading_date date, "
                    "emissions double, first_received_at timestamp_ntz")


def _as_they_are(rows: DataFrame) -> DataFrame:
    return rows


def delivered_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The de-duplicated readings appended so far by ``stream_dedup_readings``."""
    return store.read_merged(spark, f"{output_dir.rstrip('/')}/readings", _as_they_are,
                             DELIVERED_SCHEMA)


def late_readings(ledger: DataFrame) -> DataFrame:
    """Readings first received 30 days or more after their reading date."""
    return (ledger.where(F.col("first_received_at") >= _deadline())
            .select("reading_id", "facility_id", "unit_id", "reading_date", "emissions",
                    "first_received_at",
                    F.datediff(F.to_date("first_received_at"), "reading_date").cast("int")
                    .alias("days_late")))


LATE_SCHEMA = ("reading_id bigint, facility_id bigint, unit_id int, reading_date date, "
               "emissions double, first_received_at timestamp_ntz, days_late int")


def _first_arrivals(late: DataFrame) -> DataFrame:
    return late.groupBy("reading_id").agg(
        *[F.min_by(c, "first_received_at").alias(c) for c in late.columns if c != "reading_id"])


def stream_late_readings(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         checkpoint_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Side output of late readings.

    Each batch of ledger updates goes to the ledger, and its late readings
    to the quarantine table ``<output_dir>/late_readings`` in the same batch.
    """
    out = (output_dir or run_folder(spark, "late-readings")).rstrip("/")
    ledger, late = ledger_sink(f"{out}/ledger"), f"{out}/late_readings"

    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger(batch, batch_id)
        store.merge_into(late_readings(batch), late, _first_arrivals, batch_id + 1,
                         persisted=True, combined=True)

    source = stream_table(spark, data_dir, "facility_readings", max_files_per_trigger)
    run_to_completion(ledger_stream(source), "late_readings",
                      stream_checkpoint(out, "late-readings", checkpoint_dir),
                      sink=reused(sink), output_mode="update")
    return store.read_merged(spark, late, _first_arrivals, LATE_SCHEMA)


def monthly_totals_stream(readings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """On-time readings, each once, with bounded de-duplication state.

    A reading is on time when it arrives before midnight ``late_days`` after
    its date.  Only on-time copies pass the filter, so the first copy decides.
    The watermark trails the newest reading date by ``late_days + 1`` days;
    an on-time copy is never older than that, and a reading's state is
    dropped once the watermark passes its date.
    """
    # the event time never runs ahead of the arrival, so a reading dated in the
    # future cannot push the watermark past readings still arriving on time
    day = F.least(F.col("reading_date").cast("timestamp"), F.col("received_at").cast("timestamp"))
    on_time = (readings.where(F.col("received_at") < _deadline(late_days))
               .withColumn("_day", day)
               .withWatermark("_day", f"{late_days + 1} days"))
    return (on_time.groupBy("reading_id", "_day", "reading_date")
            .agg(F.min_by("facility_id", "received_at").alias("facility_id"),
                 F.min_by("emissions", "received_at").alias("emissions"),
                 F.min("received_at").alias("first_received_at"))
            .select("reading_id", "reading_date", "facility_id", "emissions",
                    "first_received_at"))


ON_TIME_SCHEMA = ("reading_id bigint, reading_date date, facility_id bigint, emissions double, "
                  "first_received_at timestamp_ntz, batch bigint, month date")
TOTALS_SCHEMA = ("facility_id bigint, month date, total_emissions double, n_readings bigint, "
                 "batch bigint")


LAST_BATCH = store.greatest(["facility_id", "month"], ["batch"])


def _month_totals(on_time: DataFrame) -> DataFrame:
    once = on_time.groupBy("reading_id").agg(
        *[F.min_by(c, "first_received_at").alias(c)
          for c in ("month", "facility_id", "emissions")])
    return (once.where(F.col("facility_id").isNotNull()).groupBy("facility_id", "month")
            .agg(F.coalesce(F.sum(nan_to_null("emissions")), F.lit(0.0)).alias("total_emissions"),
                 F.count(F.lit(1)).alias("n_readings")))


def monthly_totals_sink(log_dir: str, totals_dir: str):
    """Refresh the totals of the months a batch touches, then log its on-time readings by month.

    The log is one table partitioned by month, appended to by each batch.
    Only the (facility, month) pairs of the batch are recomputed, from its own
    rows and the log's partitions of those months, and upserted into the keyed totals
    table; the batch id orders the upserts.  A replayed batch may append its
    rows again, which changes nothing, since totals count each reading id once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.withColumn("month", month_start("reading_date"))
                .withColumn("batch", F.lit(batch_id).cast("long")))
        months = [r[0] for r in rows.select("month").distinct().collect()]
        if not months:
            return
        if store.path_exists(spark, log_dir):
            log = (spark.read.schema(ON_TIME_SCHEMA).parquet(log_dir)
                   .where(F.col("month").isin(months)))
            touched = rows.select("facility_id", "month").distinct()
            fresh = _month_totals(log.unionByName(rows)).join(
                touched, ["facility_id", "month"], "left_semi")
        else:
            fresh = _month_totals(rows)
        store.merge_into(fresh.withColumn("batch", F.lit(batch_id).cast("long")), totals_dir,
                         LAST_BATCH, batch_id + 1, combined=True)
        # one writer per month keeps the log at one file per month and batch
        rows.repartition("month").write.mode("append").partitionBy("month").parquet(log_dir)
    return reused(sink)


def stream_monthly_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running monthly totals per facility counting only readings that arrive within 30 days.

    The totals table under ``<output_dir>/totals`` is brought up to date by
    every batch; the returned table is its latest version.
    """
    out = (output_dir or run_folder(spark, "monthly-totals")).rstrip("/")
    source = stream_table(spark, data_dir, "facility_readings", max_files_per_trigger)
    run_to_completion(monthly_totals_stream(source), "monthly_totals",
                      stream_checkpoint(out, "monthly-totals", checkpoint_dir),
                      sink=monthly_totals_sink(f"{out}/on_time", f"{out}/totals"),
                      output_mode="update")
    totals = store.read_merged(spark, f"{out}/totals", LAST_BATCH, TOTALS_SCHEMA)
    return totals.select("facility_id", "month", "total_emissions", "n_readings")


def facility_states(facilities: DataFrame) -> DataFrame:
    """Each facility's most frequent non-null cleaned state (ties to the smallest)."""
    counted = (facilities.select("facility_id", state_code("state").alias("state"))
               .where(F.col("state").isNotNull())
               .groupBy("facility_id", "state").agg(F.count(F.lit(1)).alias("n")))
    return (counted.groupBy("facility_id")
            .agg(F.min_by("state", F.struct(-F.col("n"), F.col("state"))).alias("state")))


FACILITY_DAY_SCHEMA = ("state string, reading_date date, facility_id bigint, "
                       "total_emissions double")


def _facility_day_sums(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("state", "reading_date", "facility_id")
            .agg(F.sum("total_emissions").alias("total_emissions")))


def state_daily_sink(states: DataFrame, table_dir: str):
    """Add each batch's new readings to the totals per state, day and facility.

    ``states`` is the static facility-to-state table; the join with each
    batch is planned by Spark (broadcast when the table is small).  The ledger
    delivers a reading as new once, so no earlier reading is read again.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = (new_readings(batch).join(states, "facility_id")
                 .select("state", "reading_date", "facility_id",
                         F.coalesce(nan_to_null("emissions"), F.lit(0.0))
                         .alias("total_emissions")))
        store.merge_into(_facility_day_sums(fresh), table_dir, _facility_day_sums, batch_id + 1)
    return reused(sink)


def state_daily_totals(facility_days: DataFrame) -> DataFrame:
    return facility_days.groupBy("state", "reading_date").agg(
        F.sum("total_emissions").alias("total_emissions"),
        F.count("facility_id").alias("n_facilities"))


def stream_state_daily_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily totals per state, kept current batch by batch from the reading ledger.

    Each reading counts once with its earliest copy's values; a reading's
    state is its facility's most frequent state in the facility records.
    """
    out = (output_dir or run_folder(spark, "state-daily-totals")).rstrip("/")
    states = saved(facility_states(read_table(spark, data_dir, "facility_dim")), "facility-states")
    source = stream_table(spark, data_dir, "facility_readings", max_files_per_trigger)
    run_to_completion(ledger_stream(source), "state_daily_totals",
                      stream_checkpoint(out, "state-daily-totals", checkpoint_dir),
                      sink=state_daily_sink(states, f"{out}/facility_days"), output_mode="update")
    return state_daily_totals(store.read_merged(spark, f"{out}/facility_days", _facility_day_sums,
                                                FACILITY_DAY_SCHEMA))


STRETCH_SCHEMA = "facility_id bigint, unit_id int, stretch_start date, stretch_end date"


def merge_stretches(stretches: DataFrame, min_gap: int = 3) -> DataFrame:
    """Merge each unit's date intervals that lie fewer than ``min_gap`` missing days apart.

    A classic gaps-and-islands pass: a window per unit over its intervals
    (one row per interval, not per reading) starts a new island where an
    interval begins more than ``min_gap`` days after everything before it.
    """
    unit = ["facility_id", "unit_id"]
    w = Window.partitionBy(*unit).orderBy("stretch_start", "stretch_end")
    reach = F.max("stretch_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.datediff("stretch_start", reach) > min_gap), 1)
    islands = (stretches.withColumn("_new", F.coalesce(starts, F.lit(0)))
               .withColumn("_island", F.sum("_new").over(w)))
    return (islands.groupBy(*unit, "_island")
            .agg(F.min("stretch_start").alias("stretch_start"),
                 F.max("stretch_end").alias("stretch_end"))
            .drop("_island"))


def gaps_from_stretches(stretches: DataFrame) -> DataFrame:
    """The gaps between consecutive stretches of each unit."""
    w = Window.partitionBy("facility_id", "unit_id").orderBy("stretch_start")
    nxt = stretches.withColumn("_next", F.lead("stretch_start").over(w))
    return (nxt.where(F.col("_next").isNotNull())
            .select("facility_id", "unit_id",
                    F.date_add("stretch_end", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end"),
                    (F.datediff("_next", "stretch_end") - 1).cast("int").alias("missing_days")))


def gap_sink(table_dir: str, min_gap: int = 3):
    """Fold each batch's reading dates into the units' stretches of covered days.

    Each batch adds its own days; a late reading inside a gap splits or closes it.
    """
    unit = ["facility_id", "unit_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = (batch.select(*unit, F.col("reading_date").alias("stretch_start"),
                             F.col("reading_date").alias("stretch_end")).distinct())
        store.merge_into(days, table_dir, lambda rows: merge_stretches(rows, min_gap), batch_id + 1)
    return reused(sink)


def stream_reporting_gaps(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Units that stopped reporting for three or more days, late readings included.

    The stream keeps, per unit, the stretches of days without such a gap;
    each batch updates the stretches of the units it touched, and the gaps
    are the spaces between stretches.
    """
    out = (output_dir or run_folder(spark, "reporting-gaps")).rstrip("/")
    source = stream_table(spark, data_dir, "facility_readings", max_files_per_trigger)
    run_to_completion(source.select("facility_id", "unit_id", "reading_date"), "reporting_gaps",
                      stream_checkpoint(out, "reporting-gaps", checkpoint_dir),
                      sink=gap_sink(f"{out}/stretches"))
    return gaps_from_stretches(
        store.read_merged(spark, f"{out}/stretches", merge_stretches, STRETCH_SCHEMA))


UNIT_KEYS = ["facility_id", "unit_id"]
UNIT_SCHEMA = ("facility_id bigint, unit_id int, reading_id bigint, reading_date date, "
               "emissions double, received_at timestamp_ntz")


def _newest() -> list:
    """Order of a unit's readings; of copies of one reading the earliest received counts."""
    return ["reading_date", "reading_id", -F.unix_micros(F.col("received_at").cast("timestamp"))]


def unit_latest_stream(readings: DataFrame) -> DataFrame:
    """Per unit, its reading with the greatest date (ties to the larger id)."""
    return readings.groupBy(*UNIT_KEYS).agg(
        *[F.max_by(c, F.struct(*_newest())).alias(c)
          for c in ("reading_id", "reading_date", "emissions", "received_at")])


def unit_latest_sink(table_dir: str):
    """Upsert each batch's newest readings into the table keyed by facility and unit."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        # the aggregate's output is sorted, which Spark cannot keep track of in a persisted batch
        store.merge_into(batch.repartition(*UNIT_KEYS), table_dir,
                         store.greatest(UNIT_KEYS, _newest()), batch_id + 1)
    return sink


def stream_unit_latest_reading(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None, checkpoint_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert every unit's newest reading into a table keyed by facility and unit."""
    out = (output_dir or run_folder(spark, "unit-latest")).rstrip("/")
    source = stream_table(spark, data_dir, "facility_readings", max_files_per_trigger)
    run_to_completion(unit_latest_stream(source), "unit_latest",
                      stream_checkpoint(out, "unit-latest", checkpoint_dir),
                      sink=unit_latest_sink(f"{out}/units"), output_mode="update")
    latest = store.read_merged(spark, f"{out}/units", store.greatest(UNIT_KEYS, _newest()),
                               UNIT_SCHEMA)
    return latest.select("facility_id", "unit_id", "reading_id", "reading_date", "emissions")


def start_reading_ledger(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the reading ledger under ``<output_dir>/ledger`` current as readings arrive.

    Returns the running query; ``read_ledger(spark, <output_dir>/ledger)``
    gives the current ledger at any time, and the stream views above can be
    computed from it.
    """
    source = stream_table(spark, data_dir, "facility_readings")
    return start_stream(ledger_stream(source), "reading_ledger", checkpoint_dir,
                        sink=reused(ledger_sink(f"{output_dir.rstrip('/')}/ledger")),
                        output_mode="update", processing_time=processing_time)


def start_unit_latest(spark: SparkSession, data_dir: str, output_dir: str, checkpoint_dir: str,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the table of every unit's newest reading current; returns the running query."""
    source = stream_table(spark, data_dir, "facility_readings")
    return start_stream(unit_latest_stream(source), "unit_latest", checkpoint_dir,
                        sink=unit_latest_sink(f"{output_dir.rstrip('/')}/units"),
                        output_mode="update", processing_time=processing_time)


# The final tables of the streams, stated in SQL over the whole readings table.
FIRST_COPY_SQL = """
SELECT reading_id, c.f AS facility_id, c.u AS unit_id, c.d AS reading_date, c.e AS emissions,
       first_received_at, n_copies
FROM (SELECT reading_id, arg_min({'f': facility_id, 'u': unit_id, 'd': reading_date,
                                  'e': emissions}, received_at) AS c,
             min(received_at) AS first_received_at, count(*) AS n_copies
      FROM facility_readings GROUP BY reading_id) t
"""

STREAM_DEDUP_READINGS_SQL = FIRST_COPY_SQL

STREAM_LATE_READINGS_SQL = f"""
SELECT reading_id, facility_id, unit_id, reading_date, emissions, first_received_at,
       CAST(CAST(first_received_at AS DATE) - reading_date AS INT) AS days_late
FROM ({FIRST_COPY_SQL}) t
WHERE first_received_at >= CAST(reading_date + INTERVAL 30 DAY AS TIMESTAMP)
"""

STREAM_MONTHLY_TOTALS_SQL = f"""
SELECT facility_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
       coalesce(sum(CASE WHEN isnan(emissions) THEN NULL ELSE emissions END), 0)
       AS total_emissions, count(*) AS n_readings
FROM ({FIRST_COPY_SQL}) t
WHERE first_received_at < CAST(reading_date + INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY 1, 2
"""

STREAM_STATE_DAILY_TOTALS_SQL = f"""
WITH s AS (SELECT facility_id, upper(regexp_replace(state, '^{WS}+|{WS}+$', '', 'g')) AS st,
                  count(*) AS n
           FROM facility_dim WHERE state IS NOT NULL GROUP BY 1, 2),
fs AS (SELECT facility_id, arg_min(st, (-n, st)) AS state FROM s GROUP BY 1)
SELECT fs.state, reading_date,
       coalesce(sum(CASE WHEN isnan(emissions) THEN NULL ELSE emissions END), 0)
       AS total_emissions, count(DISTINCT t.facility_id) AS n_facilities
FROM ({FIRST_COPY_SQL}) t JOIN fs USING (facility_id)
GROUP BY 1, 2
"""

STREAM_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT facility_id, unit_id, reading_date FROM facility_readings),
n AS (SELECT *, lead(reading_date) OVER (PARTITION BY facility_id, unit_id
                                         ORDER BY reading_date) AS nxt FROM d)
SELECT facility_id, unit_id, CAST(reading_date + 1 AS DATE) AS gap_start,
       CAST(nxt - 1 AS DATE) AS gap_end, CAST(nxt - reading_date - 1 AS INT) AS missing_days
FROM n WHERE nxt - reading_date > 3
"""

STREAM_UNIT_LATEST_READING_SQL = """
SELECT facility_id, unit_id, c.r AS reading_id, c.d AS reading_date, c.e AS emissions
FROM (SELECT facility_id, unit_id,
             arg_max({'r': reading_id, 'd': reading_date, 'e': emissions},
                     (reading_date, reading_id)) AS c
      FROM facility_readings GROUP BY 1, 2) t
"""
