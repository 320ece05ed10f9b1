"""covera: health-insurance portfolio analytics and underwriting on PySpark.

Subpackages:
  sources    -- reading and writing tables (Parquet, CSV, JSON landing, JDBC, snapshots)
  functions  -- Column-level rules (rounding, tariffs, bands, fingerprints, text, dates)
  operators  -- DataFrame -> DataFrame jobs (reports, analytics, ETL, maintenance, models)
  plans      -- runnable jobs of (spark, base_dir) that wire stored tables to operators
  streaming  -- incremental Structured Streaming loaders
"""

__version__ = "0.1.0"
