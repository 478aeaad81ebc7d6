"""Predefined queries. Each takes ``(spark, data_dir)``, reads its input tables from there and returns a DataFrame.

Queries that write tables or models also take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference queries in DuckDB SQL; the tests compare their results.
"""
