"""The clean, analytic, quality and report tables, as functions of DataFrames.

* ``clean``   -- typed, de-duplicated feeds: prices, FX, energy, macro, calendar.
* ``energy``  -- yearly balance, overview, trade analysis and energy reports.
* ``market``  -- benchmark trends, bars, scorecards and price reports.
* ``crisis``  -- crisis windows, event study and crisis reports.
* ``quality`` -- validation of raw rows and reference lists, load audits.
* ``ingest``  -- loading landed API responses into the raw tables.
* ``merge``   -- incremental upserts into the clean price and FX tables.
* ``refresh`` -- the resumable nightly build of every table.
* ``profile`` -- country profile and instrument energy exposure.

Each module also carries reference SQL (DuckDB dialect) stating what its
tables contain, used by the tests.
"""
