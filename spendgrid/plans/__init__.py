"""Jobs: each reads the tables of a data folder and returns one analysis as a DataFrame.

Every job takes ``(spark, data_dir)``. Reference SQL for DuckDB sits beside
the jobs whose result plain SQL can state; tests compare the two.
"""
