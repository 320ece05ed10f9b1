"""Runnable jobs: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding one Parquet data set per table (see sources.tables).
Jobs that write tables put them in a fresh folder under the session's work root.
"""
