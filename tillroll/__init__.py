"""tillroll: retail and operations analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   -- readers and writers for tables and raw files (CSV, JSON arrays, Parquet).
* ``functions`` -- column expressions: date parsing, text cleaning, exact money rounding, vectors.
* ``operators`` -- reusable DataFrame operators: constraints, majority values, surrogate keys,
                   ranking, profiling, documents, similarity search, text passages, time series.
* ``plans``     -- end-to-end batch jobs and reports: normalization, star schema, lake files,
                   product catalogue, semantic search and monitor readings.
* ``streaming`` -- Structured Streaming jobs over monitor readings.
"""

__version__ = "0.1.0"
