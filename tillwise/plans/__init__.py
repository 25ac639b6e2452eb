"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and keyword settings and returns a DataFrame.
It reads its tables from ``data_dir`` and passes them to a DataFrame transformation in the same
module; call that directly for data from other sources. Each package's ``sql`` module provides
reference implementations in plain DuckDB SQL, which the tests compare the jobs against.
"""
