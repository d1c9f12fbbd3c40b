"""panelcast: prepare, check and forecast statistical panel data with Spark.

The library works on the raw feeds of a statistics office (house-price indexes,
average wages, their deliveries and code lists).  Every job is a composition of
DataFrame operations so that Catalyst plans it and the work scales out with the
cluster; only model-sized state (dictionary sizes, moments, coefficients) ever
reaches the driver.

Sub-packages:

* ``sources``   -- declared schemas, table readers, CSV sinks, raw feed parsing.
* ``functions`` -- column expressions (period parsing, code cleaning, hashing).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``plans``     -- the named jobs and reports, each a function of
  ``(spark, root)`` where ``root`` holds one Parquet file per table.
* ``streaming`` -- Structured Streaming versions of the upsert and volume jobs.
"""

__version__ = "0.1.0"
