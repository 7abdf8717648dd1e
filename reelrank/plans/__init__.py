"""Jobs: each module holds DataFrame-level functions and thin ``*_job(spark, data_dir)`` runners.

Where a job's result can be stated in SQL, the module also holds that SQL as a
top-level ``*_SQL`` constant (DuckDB dialect, over tables registered as views
under their names); the tests compare the Spark plan with it.
"""
