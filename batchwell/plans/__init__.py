"""Batch jobs and reports, one package per domain.

Each package's modules define jobs that take DataFrames, locations and parameters. Its ``queries`` module runs them
on the input tables, as functions of ``(spark, data_dir)`` that write their output to scratch space. A ``.sql`` file
named after a query contains the equivalent DuckDB SQL, which the tests use as the reference result.
"""
