"""Readers beyond ``spark.read``: JDBC range and query reads, the paged sales API, text lines with a header flag."""
