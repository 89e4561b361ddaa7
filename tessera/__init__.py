"""tessera: lookup-heavy order handling and dimensional warehouse loading on Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``tessera.sources``   readers and writers (parquet tables, XML order files, xlsx
  workbooks, delimited text, JDBC) and versioned snapshot tables for safe publishing.
* ``tessera.functions`` column expressions (dates, audit stamps, number masks).
* ``tessera.operators`` reusable building blocks: lookups, first-row and ordered
  concatenation aggregates, dense surrogate keys, dimension maintenance (combination
  lookup, Type 1, Type 2, unknown member, point-in-time lookup), table checks and
  reject routing, top-n substitutes.
* ``tessera.plans``     the shop's jobs, each a function of the input DataFrames plus
  a ``run_*(spark, tables_dir)`` wrapper that reads the parquet tables.
* ``tessera.streaming`` incremental versions of the order and catalogue jobs on
  Structured Streaming.
"""

__version__ = "0.1.0"
