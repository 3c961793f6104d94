"""casebook: DataFrame operators and jobs for warehouse and case-record data.

The package is organised by layer:

* ``casebook.sources``   -- readers and writers (Parquet tables, delimited and
  fixed-width feeds, source-code corpora, result stores).
* ``casebook.functions`` -- column expressions (grading, names, calendars, codes).
* ``casebook.operators`` -- generic DataFrame -> DataFrame operators (joins,
  windows, aggregates, set operations, profiling, features and models).
* ``casebook.plans``     -- domain workflows built from the operators (load
  validation, record linkage, retention, code search, peer scores, cohorts).
* ``casebook.streaming`` -- Structured Streaming versions of file pick-up and
  model scoring.
* ``casebook.jobs``      -- ready-to-run jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
