"""Jobs: each reads landed tables from a base folder and returns its result DataFrame.

Every job function takes ``(spark, base_dir)``.  Modules also hold, as
top-level ``*_SQL`` constants, plain SQL that states the same result over
the same tables; the test suite runs it on DuckDB and compares.
"""
