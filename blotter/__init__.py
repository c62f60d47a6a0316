"""Spark-native analytics over large feeds of dated, geolocated incident reports.

The package is organised by the kind of work each module does:

* ``blotter.sources``   -- readers and writers for the incident feed, the area
  profile and the lookup tables (Parquet, CSV, JSON lines).
* ``blotter.functions`` -- column expressions: time parsing, calendar names,
  census periods, map-grid cells, seeded splits.
* ``blotter.operators`` -- reusable DataFrame operators: version merging,
  lookups, analysis populations, shares, model metrics.
* ``blotter.plans``     -- the end-to-end analyses, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``blotter.streaming`` -- Structured Streaming versions of the curation and
  counting jobs, with checkpointed state.

Every analysis is a lazy DataFrame plan; only model fitting and the writing
jobs run eagerly.
"""

__version__ = "0.1.0"
