"""Predefined queries over a directory of feed tables, each a function of ``(spark, data_dir)``.

Queries backed by a streaming job run it until all input is processed and return the contents of the sink.
The ``*_SQL`` constant below a query is its DuckDB SQL equivalent; the tests compare the two results.
"""
