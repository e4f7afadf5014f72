"""Streaming upsert of the facility table from fetched service pages.

Pages arrive in fetch order.  Each micro-batch parses its usable facility
pages, keeps the latest record per facility-year within the batch and merges
it into the keyed facility table as a new committed version (the batch id is
the version, so a replayed batch changes nothing).  Unusable pages go to a
quarantine log.  Because the merge keeps, per key, the record greatest in
(fetch time, response id, position), the table does not depend on how pages
were split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ghgframe.session import run_folder
from ghgframe.sources import service_pages as pages_ops
from ghgframe.sources import store
from ghgframe.sources.tables import read_table, stream_table
from ghgframe.streaming.runner import reused, run_to_completion, start_stream, stream_checkpoint


NEWEST = store.greatest(pages_ops.MERGE_KEYS, pages_ops.MERGE_ORDER)


def facility_page_sink(table_dir: str, quarantine_dir: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        records = pages_ops.parse_facility_pages(batch)
        latest = pages_ops.latest_facility_records(records)
        store.write_version(pages_ops.quarantined_pages(batch, "facility"), quarantine_dir,
                            batch_id + 1)
        store.merge_into(latest, table_dir, NEWEST, batch_id + 1)
    return reused(sink)


def stream_facility_pages(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the facility table current from the page stream; return its latest version."""
    out = (output_dir or run_folder(spark, "facility-pages")).rstrip("/")
    source = stream_table(spark, data_dir, "service_responses", max_files_per_trigger)
    run_to_completion(source, "facility_pages",
                      stream_checkpoint(out, "facility-pages", checkpoint_dir),
                      sink=facility_page_sink(f"{out}/facility_table", f"{out}/quarantine"))
    layout = pages_ops.latest_facility_records(pages_ops.parse_facility_pages(
        read_table(spark, data_dir, "service_responses"))).schema
    return pages_ops.facility_table_view(
        store.read_merged(spark, f"{out}/facility_table", NEWEST, layout))


def start_facility_pages(spark: SparkSession, data_dir: str, output_dir: str,
                         checkpoint_dir: str, processing_time: str = "1 minute"
                         ) -> StreamingQuery:
    """Keep the facility table current as pages arrive; returns the running query."""
    out = output_dir.rstrip("/")
    source = stream_table(spark, data_dir, "service_responses")
    return start_stream(source, "facility_pages", checkpoint_dir,
                        sink=facility_page_sink(f"{out}/facility_table", f"{out}/quarantine"),
                        processing_time=processing_time)
