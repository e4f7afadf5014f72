"""ghgframe: Spark jobs for facility-level greenhouse-gas emission data.

The package reads raw facility, emission, reading, boundary, service-page and
state-agency tables; cleans, joins and validates them; and computes county,
sector and time statistics, distributions, rankings, map tables and streaming
views for every state and year in one Spark application.

Layout:

* ``functions`` - column expressions (text cleaning, dates, state codes);
* ``sources``   - table schemas, readers of JSON pages, CSV lines, GeoJSON,
  the REST connector and the writers;
* ``operators`` - DataFrame-in, DataFrame-out statistics;
* ``plans``     - ready jobs taking ``(spark, data_dir)``;
* ``streaming`` - Structured Streaming jobs over arriving readings and pages.
"""

__version__ = "0.1.0"
