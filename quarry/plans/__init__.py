"""Jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, loads the tables it needs with their
declared schemas, runs the operators and returns the result DataFrame
(writing reports where the job's purpose is to write them).  Where a job's
result can be stated in plain SQL, the module also carries that SQL as a
constant, used by the tests as an independent check in DuckDB.
"""
