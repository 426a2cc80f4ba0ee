"""Pipelines that apply operators to tables, with one package per domain.

`jobs` contains the multi-step jobs that write named tables. `queries` contains
`(spark, sf_dir)` entry points that read a directory of input tables. `sql` contains the equivalent
DuckDB SQL, which the tests use as an independent reference.
"""
