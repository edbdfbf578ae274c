"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write files put them in a new folder under `spark.checkpoint.dir`. The `*_sql`
modules provide reference implementations in plain DuckDB SQL as an independent check.
"""
