"""strata: a Spark-native toolkit for turning raw landed files into answers.

The package is organised by layer of work:

* ``sources``   - readers for landed files, catalog tables, JDBC and paged HTTP APIs.
* ``sinks``     - writers for Parquet, CSV, JSON and Avro datasets, day-replacing writes and logs.
* ``functions`` - column-level parsers and cleaners (lenient casts, money, dates, names).
* ``operators`` - DataFrame-to-DataFrame building blocks (latest row per key, upsert,
                  multiset difference, keyed sampling, statistics, feature fitting, text counts).
* ``plans``     - the jobs themselves: the retail lake, nutrient statistics, rental analytics,
                  bulk loads, daily ingestion, the measurement feature mart and model training.
* ``streaming`` - Structured Streaming versions of the jobs that run as data arrives.

Every job is a lazy DataFrame plan; actions happen only where a job must write or check.
"""

__version__ = "0.1.0"
