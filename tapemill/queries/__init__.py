"""Predefined queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Each query binds an operator or job to its input tables and default parameters. Jobs write to a new scratch
lake in the cluster's shared directory and never modify their inputs. Each module has a companion ``_sql``
module with independent DuckDB SQL reference implementations for the tests.
"""
