"""farebox: Spark-native cleaning, loading and reporting of taxi trip records.

The package is organised the way a Spark job is built:

* ``functions``  -- column expressions (hour of day, weekday, payment labels,
  exact decimal means) that stay inside whole-stage code generation;
* ``sources``    -- Parquet scans that keep file order, atomic table
  publication, appends and JDBC delivery;
* ``operators``  -- DataFrame -> DataFrame building blocks (keep-first dedup,
  cleaning rules, profiles, sketches, graph ranking, models);
* ``plans``      -- the jobs a data team runs, one function per report or
  load, each taking ``(spark, data_dir)`` or DataFrames;
* ``streaming``  -- the same cleaning and reports as Structured Streaming
  queries over arriving raw files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schema"]
