"""cohortkit: Spark jobs that turn messy patient and encounter extracts into
analysis-ready cohort tables and patient-portal activation summaries.

Layout:

* ``functions`` - ``Column -> Column`` cleaners (trim, missing-value labels,
  status flag, smoking recode, date parsing, usage bands).
* ``sources`` - header matching, extract readers, CSV ingest, versioned output
  publishing.
* ``operators`` - generic ``DataFrame -> DataFrame`` building blocks (keep-first
  dedup, roll-ups, rate tables, statistics, profiles).
* ``plans`` - the cohort job and the analyses assembled from the operators.
* ``streaming`` - incremental versions of the jobs over arriving extract files.
* ``jobs`` - ready-to-run entry points taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
