"""Ready jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``emitters`` (county, sector and yearly statistics of emitter rows), ``facts``
(raw facility records and facts), ``readings`` (daily unit readings), ``geo``
(county map tables), ``service`` (fetched service pages), ``agency`` (state
agency CSV files), ``outputs`` (jobs that write tables), ``reports`` (report
bundles) and ``prepare`` (cleaned inputs written once for reuse).
"""
