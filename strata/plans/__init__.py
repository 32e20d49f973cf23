"""The jobs: each module holds DataFrame-level functions and, for every job, a function of
``(spark, tables_dir)`` that reads the input tables and returns the result DataFrame."""
