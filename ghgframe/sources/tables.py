"""Explicit schemas of the input tables and a reader that applies them.

Reading under a declared schema means a job never infers types from data,
and a file with a drifted type fails at the scan instead of deep in a plan.
Each table is one Parquet file or folder named ``<table>.parquet`` under the
data folder the caller passes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw facility record per facility and reporting year; numbers are text as sent.
    "facility_dim": (
        "facility_id bigint, year string, state string, county string, facility_name string, "
        "reported_industry_types string, latitude string, longitude string"
    ),
    # Raw emission facts per facility, year, subsector and gas; the value is text.
    "sector_facts": (
        "facility_id bigint, year string, sector_id int, subsector_id int, gas_code string, "
        "co2e_emission string"
    ),
    # Sector and subsector names, one row per subsector.
    "sector_dim": (
        "subsector_id int, sector_id int, sector_name string, subsector_name string, "
        "subsector_desc string, sector_type string"
    ),
    # Typed emitter rows per facility, year and subsector.
    "emitter_sector": (
        "facility_id bigint, facility_name string, state string, county string, sector_name string, "
        "sector_type string, subsector_name string, subsector_desc string, year int, "
        "latitude double, longitude double, co2e_emission double"
    ),
    # County boundaries in file order; geometry is polygons > rings > points > [x, y].
    "county_shapes": (
        "pos int, statefp string, geoid string, name string, "
        "geometry array<array<array<array<double>>>>"
    ),
    # Daily readings per monitored unit, in arrival order.
    "facility_readings": (
        "reading_id bigint, facility_id bigint, unit_id int, reading_date date, emissions double, "
        "received_at timestamp_ntz"
    ),
    # Raw pages fetched from the federal service.
    "service_responses": (
        "response_id bigint, request_path string, resource string, state string, year int, "
        "facility_id bigint, status int, fetched_at timestamp_ntz, body string"
    ),
    # State agency CSV files, one row per physical line.
    "agency_lines": "line_id bigint, file_name string, state string, line_no int, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream under its declared schema.

    A table stored as a single file is matched through a one-file glob, since
    a file stream source watches folders and patterns rather than files.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
