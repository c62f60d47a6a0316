"""End-to-end analyses.

Each public job is a function ``job(spark, tables_dir, ...) -> DataFrame`` that
reads the input tables from ``tables_dir`` and returns a lazy plan; the
DataFrame-level building blocks they are made of take and return DataFrames
so the streaming jobs and callers with their own tables can reuse them.
"""
