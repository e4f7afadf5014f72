"""Streaming jobs: split the input into arrival-ordered files, stream them in two runs
(stop, then restart from the checkpoint) and compare the final tables with DuckDB."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from ghgframe.streaming import pages as page_streams
from ghgframe.streaming import readings as streams
from tests.conftest import close


def _split(src_dir: str, table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Write ``table`` as ``parts`` files in ``order``; return (data_dir, file paths)."""
    data_dir = tempfile.mkdtemp(prefix="stream-data-")
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{src_dir}/{table}.parquet'").fetchone()[0]
    size = n // parts + 1
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src_dir}/{table}.parquet' ORDER BY {order} "
                    f"LIMIT {size} OFFSET {i * size}) TO '{path}' (FORMAT parquet)")
        files.append(path)
    os.makedirs(os.path.join(data_dir, f"{table}.parquet"))
    for other in ("facility_dim",):
        con.execute(f"COPY (SELECT * FROM '{src_dir}/{other}.parquet') TO "
                    f"'{data_dir}/{other}.parquet' (FORMAT parquet)")
    return data_dir, files


def _arrive(data_dir: str, table: str, files: list[str]) -> None:
    for path in files:
        target = os.path.join(data_dir, f"{table}.parquet", os.path.basename(path))
        os.link(path, target)
        t = time.time() + len(os.listdir(os.path.dirname(target)))
        os.utime(target, (t, t))


def _compare(got_df, want_rows, keys):
    got = {tuple(r[k] for k in keys): tuple(r) for r in got_df.collect()}
    want = {tuple(r[i] for i in range(len(keys))): r for r in want_rows}
    assert got.keys() == want.keys(), (len(got), len(want))
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


FIRST_COPY = """
SELECT reading_id, c.f AS facility_id, c.u AS unit_id, c.d AS reading_date, c.e AS emissions,
       first_received_at, n_copies
FROM (SELECT reading_id, arg_min({'f': facility_id, 'u': unit_id, 'd': reading_date,
                                  'e': emissions}, received_at) AS c,
             min(received_at) AS first_received_at, count(*) AS n_copies
      FROM '{src}/facility_readings.parquet' GROUP BY reading_id) t
"""


@pytest.fixture(scope="module")
def split_readings(sf_dir):
    return _split(sf_dir, "facility_readings", "received_at, reading_id", 4)


def _two_runs(spark, job, split):
    data_dir, files = split
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    for chunk in (files[:2], files[2:]):
        _arrive(data_dir, "facility_readings", chunk)
        result = job(spark, data_dir, out, ckpt, max_files_per_trigger=1)
    return result, out


def _fresh(split):
    data_dir, files = split
    fresh = tempfile.mkdtemp(prefix="stream-data-")
    os.makedirs(os.path.join(fresh, "facility_readings.parquet"))
    os.link(os.path.join(data_dir, "facility_dim.parquet"),
            os.path.join(fresh, "facility_dim.parquet"))
    return fresh, files


def test_stream_dedup_readings(spark, sf_dir, split_readings):
    got, out = _two_runs(spark, streams.stream_dedup_readings, _fresh(split_readings))
    want = duckdb.sql(FIRST_COPY.replace("{src}", sf_dir)).fetchall()
    _compare(got, want, ["reading_id"])
    appended = streams.delivered_readings(spark, out)
    assert appended.count() == len(want)
    assert appended.select("reading_id").distinct().count() == len(want)
    _compare(appended, [w[:6] for w in want], ["reading_id"])


@pytest.mark.parametrize("job", [streams.stream_dedup_readings, streams.stream_late_readings])
def test_ledger_updates_of_a_batch_are_computed_once(spark, small_dir, monkeypatch, job):
    seen, ledger = spark.sparkContext.accumulator(0), streams.ledger_stream

    def counted(batches):
        for rows in batches:
            seen.add(len(rows))
            yield rows

    def watched(readings):
        updates = ledger(readings)
        return updates.mapInPandas(counted, updates.schema)

    monkeypatch.setattr(streams, "ledger_stream", watched)
    job(spark, small_dir)
    ids = duckdb.sql("SELECT count(DISTINCT reading_id) "
                     f"FROM '{small_dir}/facility_readings.parquet'").fetchall()[0][0]
    assert seen.value == ids


def test_stream_late_readings(spark, sf_dir, split_readings):
    got, _ = _two_runs(spark, streams.stream_late_readings, _fresh(split_readings))
    want = duckdb.sql(f"""
        SELECT reading_id, facility_id, unit_id, reading_date, emissions, first_received_at,
               CAST(CAST(first_received_at AS DATE) - reading_date AS INT) AS days_late
        FROM ({FIRST_COPY.replace('{src}', sf_dir)}) t
        WHERE first_received_at >= CAST(reading_date + INTERVAL 30 DAY AS TIMESTAMP)""").fetchall()
    _compare(got, want, ["reading_id"])


def test_stream_monthly_totals(spark, sf_dir, split_readings):
    got, _ = _two_runs(spark, streams.stream_monthly_totals, _fresh(split_readings))
    want = duckdb.sql(f"""
        SELECT facility_id, CAST(date_trunc('month', reading_date) AS DATE) AS month,
               coalesce(sum(CASE WHEN isnan(emissions) THEN NULL ELSE emissions END), 0),
               count(*)
        FROM ({FIRST_COPY.replace('{src}', sf_dir)}) t
        WHERE first_received_at < CAST(reading_date + INTERVAL 30 DAY AS TIMESTAMP)
        GROUP BY 1, 2""").fetchall()
    _compare(got, want, ["facility_id", "month"])


def test_monthly_totals_do_not_read_a_batch_back_from_the_log(spark, tmp_path, monkeypatch):
    import datetime as dt
    files, merge = [], streams.store.merge_into

    def watched(rows, *more, **named):
        files.append(len(rows.inputFiles()))
        return merge(rows, *more, **named)

    monkeypatch.setattr(streams.store, "merge_into", watched)
    sink = streams.monthly_totals_sink(f"{tmp_path}/log", f"{tmp_path}/totals")
    day, month = dt.date(2020, 1, 5), dt.date(2020, 1, 1)
    # made-up readings: one comes again later, one has no facility, one no value
    batches = [[(1, 10, 5.0, 6), (2, 10, 1.0, 6), (3, None, 4.0, 7), (4, 20, 8.0, 7)], [],
               [(1, 10, 5.0, 9), (5, 10, 2.0, 9), (6, 10, None, 9)]]
    for i, batch in enumerate(batches):
        rows = [(r, day, f, v, dt.datetime(2020, 1, at)) for r, f, v, at in batch]
        sink(spark.createDataFrame(rows, "reading_id long, reading_date date, facility_id long, "
                                         "emissions double, first_received_at timestamp_ntz"), i)
    assert files == [0, 1]
    totals = streams.store.read_merged(spark, f"{tmp_path}/totals", streams.LAST_BATCH,
                                       streams.TOTALS_SCHEMA)
    assert sorted(tuple(r)[:4] for r in totals.collect()) == [(10, month, 8.0, 4), (20, month, 8.0, 1)]


def test_stream_unit_latest_reading(spark, sf_dir, split_readings):
    got, _ = _two_runs(spark, streams.stream_unit_latest_reading, _fresh(split_readings))
    want = duckdb.sql(f"""
        SELECT facility_id, unit_id, c.r, c.d, c.e FROM (
          SELECT facility_id, unit_id,
                 arg_max({{'r': reading_id, 'd': reading_date, 'e': emissions}},
                         (reading_date, reading_id)) AS c
          FROM '{sf_dir}/facility_readings.parquet' GROUP BY 1, 2) t""").fetchall()
    _compare(got, want, ["facility_id", "unit_id"])


def test_stream_state_daily_totals(spark, sf_dir, split_readings):
    got, _ = _two_runs(spark, streams.stream_state_daily_totals, _fresh(split_readings))
    ws = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"
    want = duckdb.sql(f"""
        WITH s AS (SELECT facility_id,
                          upper(regexp_replace(state, '^{ws}+|{ws}+$', '', 'g')) AS st,
                          count(*) AS n
                   FROM '{sf_dir}/facility_dim.parquet' WHERE state IS NOT NULL GROUP BY 1, 2),
        fs AS (SELECT facility_id, arg_min(st, (-n, st)) AS state FROM s GROUP BY 1)
        SELECT fs.state, reading_date,
               coalesce(sum(CASE WHEN isnan(emissions) THEN NULL ELSE emissions END), 0),
               count(DISTINCT t.facility_id)
        FROM ({FIRST_COPY.replace('{src}', sf_dir)}) t JOIN fs USING (facility_id)
        GROUP BY 1, 2""").fetchall()
    _compare(got, want, ["state", "reading_date"])


def test_stream_reporting_gaps(spark, sf_dir, split_readings):
    got, _ = _two_runs(spark, streams.stream_reporting_gaps, _fresh(split_readings))
    want = duckdb.sql(f"""
        WITH d AS (SELECT DISTINCT facility_id, unit_id, reading_date
                   FROM '{sf_dir}/facility_readings.parquet'),
        n AS (SELECT *, lead(reading_date) OVER (PARTITION BY facility_id, unit_id
                                                 ORDER BY reading_date) AS nxt FROM d)
        SELECT facility_id, unit_id, reading_date + 1, nxt - 1,
               CAST(nxt - reading_date - 1 AS INT)
        FROM n WHERE nxt - reading_date > 3""").fetchall()
    _compare(got, want, ["facility_id", "unit_id", "gap_start"])


def test_stream_facility_pages_equals_batch_merge(spark, sf_dir):
    from ghgframe.plans import service
    data_dir, files = _split(sf_dir, "service_responses", "fetched_at, response_id", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    for chunk in (files[:1], files[1:]):
        _arrive(data_dir, "service_responses", chunk)
        got = page_streams.stream_facility_pages(spark, data_dir, out, ckpt,
                                                 max_files_per_trigger=1)
    want = service.merge_facility_pages(spark, sf_dir, tempfile.mkdtemp(prefix="merge-"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_long_running_ledger_picks_up_new_files(spark, sf_dir, split_readings):
    data_dir, files = _fresh(split_readings)
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    _arrive(data_dir, "facility_readings", files[:1])
    query = streams.start_reading_ledger(spark, data_dir, out, ckpt, processing_time="1 second")
    try:
        query.processAllAvailable()
        first = streams.read_ledger(spark, f"{out}/ledger").count()
        _arrive(data_dir, "facility_readings", files[1:])
        query.processAllAvailable()
        total = streams.read_ledger(spark, f"{out}/ledger").count()
    finally:
        query.stop()
    want = duckdb.sql(f"SELECT count(DISTINCT reading_id) "
                      f"FROM '{sf_dir}/facility_readings.parquet'").fetchall()[0][0]
    assert 0 < first < total == want


def test_future_dated_reading_does_not_drop_later_readings(spark):
    import datetime as dt
    data_dir = tempfile.mkdtemp(prefix="stream-data-")
    folder = os.path.join(data_dir, "facility_readings.parquet")
    os.makedirs(folder)
    t = dt.datetime
    # invented readings: the first file holds one reading dated years ahead
    batches = [
        [(1, 10, 1, dt.date(2030, 1, 1), 5.0, t(2020, 1, 2, 8))],
        [(2, 10, 1, dt.date(2020, 1, 3), 1.0, t(2020, 1, 4, 8)),
         (2, 10, 1, dt.date(2020, 1, 3), 1.0, t(2020, 1, 9, 8))],
        [(3, 10, 1, dt.date(2020, 1, 5), 2.0, t(2020, 1, 6, 8)),
         (4, 10, 1, dt.date(2020, 1, 5), 7.0, t(2020, 3, 1, 8))],
    ]
    schema = ("reading_id bigint, facility_id bigint, unit_id int, reading_date date, "
              "emissions double, received_at timestamp_ntz")
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    files = []
    for i, rows in enumerate(batches):
        path = os.path.join(staged, f"part-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        target = os.path.join(staged, f"part-{i:03d}.parquet")
        os.link(os.path.join(path, part), target)
        files.append(target)
    _arrive(data_dir, "facility_readings", files)
    got = {(r["facility_id"], r["month"]): (r["total_emissions"], r["n_readings"])
           for r in streams.stream_monthly_totals(spark, data_dir, tempfile.mkdtemp(),
                                                   tempfile.mkdtemp(),
                                                   max_files_per_trigger=1).collect()}
    assert got == {(10, dt.date(2030, 1, 1)): (5.0, 1), (10, dt.date(2020, 1, 1)): (3.0, 2)}


def test_late_days_split_and_close_gaps(spark):
    import datetime as dt

    def d(n):
        return dt.date(2024, 1, n)
    schema = "facility_id bigint, unit_id int, stretch_start date, stretch_end date"
    # invented stretches of one unit, then three late days folded in
    old = [(1, 1, d(1), d(5)), (1, 1, d(20), d(25))]
    late = [(1, 1, d(12), d(12)), (1, 1, d(7), d(7)), (1, 1, d(17), d(17))]
    merged = streams.merge_stretches(spark.createDataFrame(old + late, schema))
    got = sorted((r["stretch_start"], r["stretch_end"]) for r in merged.collect())
    assert got == [(d(1), d(7)), (d(12), d(12)), (d(17), d(25))]
    gaps = sorted((r["gap_start"], r["gap_end"], r["missing_days"])
                  for r in streams.gaps_from_stretches(merged).collect())
    assert gaps == [(d(8), d(11), 4), (d(13), d(16), 4)]


@pytest.mark.parametrize("name", ["stream_dedup_readings", "stream_late_readings",
                                  "stream_monthly_totals", "stream_state_daily_totals",
                                  "stream_reporting_gaps", "stream_unit_latest_reading"])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stream_results_match_sql(spark, request, folder, name):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    job = getattr(streams, name)
    sql = getattr(streams, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-9)


def test_later_files_are_added_with_the_output_folder_alone(spark, tmp_path):
    # made-up readings of one unit, delivered in two files
    schema = ("reading_id long, facility_id long, unit_id int, reading_date date, emissions double, "
              "received_at timestamp_ntz")
    folder = f"{tmp_path}/in"

    def deliver(*rows):
        (spark.createDataFrame(rows, "r long, v double").selectExpr(
            "r AS reading_id", "1L AS facility_id", "1 AS unit_id", "DATE'2020-01-05' AS reading_date",
            "v AS emissions", "TIMESTAMP_NTZ'2020-01-06 00:00:00' AS received_at")
         .to(spark.createDataFrame([], schema).schema)
         .coalesce(1).write.mode("append").parquet(f"{folder}/facility_readings.parquet"))

    for rows, total in [([(1, 5.0)], 5.0), ([(2, 6.0), (3, 8.0)], 19.0)]:
        deliver(*rows)
        got = streams.stream_monthly_totals(spark, folder, output_dir=f"{tmp_path}/out").collect()
        assert [v for r in got for v in r if v == total], got


def test_new_checkpoint_never_skips_readings(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    for job in (streams.stream_unit_latest_reading, streams.stream_dedup_readings):
        folder = f"{out}/{job.__name__}"
        first = job(spark, small_dir, folder, f"{folder}-a").count()
        with pytest.raises(StreamingQueryException, match="another stream checkpoint"):
            job(spark, small_dir, folder, f"{folder}-b")
        assert job(spark, small_dir, folder, f"{folder}-a").count() == first
