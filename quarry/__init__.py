"""quarry: product and marketing analytics as Spark DataFrame jobs.

Layout:

* ``quarry.sources``    -- typed table loaders, file/JDBC/report readers and
                           writers, and a paged REST API data source.
* ``quarry.functions``  -- column expressions (safe ratios, decimal-comma
                           numbers, calendar arithmetic, normal tail).
* ``quarry.operators``  -- ``DataFrame -> DataFrame`` analyses, one module per
                           domain (commerce, subscriptions, ads, ...).
* ``quarry.plans``      -- jobs over a folder of tables: load, run operators,
                           optionally write reports.
* ``quarry.streaming``  -- incremental versions of selected jobs on
                           Structured Streaming.
"""

__version__ = "0.1.0"
