"""enerflow: energy, trade and market analytics as Spark DataFrame jobs.

Raw feed tables (prices, exchange rates, energy statistics, macro indicators and
landed API payloads) are cleaned into typed tables and turned into analytic
tables: energy balances, import dependency and cost, benchmark price trends,
crisis event studies and instrument risk scorecards.

Sub-packages:

* ``sources``   -- declared-schema readers, payload flattening, table sinks.
* ``functions`` -- column expressions (safe division, percent change, periods).
* ``operators`` -- reusable DataFrame operators (latest row per key, lag
  changes, as-of lookups, interval joins, conditional pivots, sketches).
* ``plans``     -- the clean, analytic, quality and report tables.
* ``streaming`` -- Structured Streaming versions of the incremental loads.
* ``jobs``      -- one ``(spark, folder)`` entry point per table or report.
"""

__version__ = "0.1.0"
