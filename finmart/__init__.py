"""finmart: a Spark-native card-transaction, market-price and FX warehouse.

The package is organised by what the code does:

* ``functions``  -- Column-to-Column helpers (keys, text cleaning, calendar, ratios).
* ``sources``    -- readers that turn landed data (CSV lines, JSON payloads,
  price bars) into typed raw DataFrames.
* ``operators``  -- generic DataFrame operators: dedup, upsert, high-water marks,
  type-2 history, lookups, data-quality checks, time-series windows.
* ``plans``      -- the warehouse itself: staging, dimensions, facts, incremental
  facts, history, reports, cost analytics, the quality suite and the daily job.
* ``streaming``  -- Structured Streaming versions of the incremental loads.

Every public builder takes DataFrames (or a directory of tables) and returns a
lazy DataFrame; only the functions that must persist state write anything.
"""

__version__ = "0.1.0"
