"""panelkit: Spark jobs for regional epidemic, election and economy time series.

The package reads daily running totals per county, state and country, together with
election returns, county GDP, labour force and population tables, and computes trends,
daily changes, growth rates, moving averages, cross-tabs and cohort comparisons with the
built-in DataFrame API.  Layout:

* ``sources``   -- declared schemas, strict readers, cleaning of published exports, table writes
* ``functions`` -- column expressions (time buckets, growth formulas, safe ratios)
* ``operators`` -- generic DataFrame operators (current report, increments, cross-tab, cohorts)
* ``plans``     -- the analyses, as functions of DataFrames, with reference SQL beside them
* ``jobs``      -- one function per analysis taking ``(spark, folder)``: read the tables, run it
* ``streaming`` -- Structured Streaming jobs that keep rollups current as files arrive
"""

__version__ = "0.1.0"
