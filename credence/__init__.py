"""credence: prepare, classify and explore large collections of labelled news articles on Spark.

The package is a set of DataFrame -> DataFrame functions and stock Spark ML stages:

- ``credence.functions``: column expressions (label vocabulary, seeded per-row uniforms, text
  clean-up, time-stamp parsing, CSV record splitting).
- ``credence.operators``: reusable distributed operators (global positions and running sums
  without a single-task window, keep-first-per-key).
- ``credence.sources``: table reads and writes (corpus CSV, split Parquet, prediction store,
  versioned tables).
- ``credence.plans``: the jobs themselves (preparation, profiling, feed ingestion, metrics,
  the explorer, features, model training and scoring, exports).
- ``credence.streaming``: Structured Streaming versions of the incremental jobs.
- ``credence.jobs``: one ``(spark, folder)`` function per job, reading the tables by name;
  ``python -m credence JOB FOLDER`` runs one from a shell.
"""

__version__ = "0.1.0"
