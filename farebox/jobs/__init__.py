"""Ready-to-run jobs over a folder of tables.

Each job takes a session and a folder holding the tables as Parquet
(``taxi_trips``, ``early_trips``, ``source_listing``, ``staged_csv_lines``,
``crm_trips``, ``trip_exports``, ``events``) and returns its result as a
DataFrame.  Jobs that write keep their tables in a fresh run folder and database
under the session's ``spark.checkpoint.dir``.

Where a job's result can be stated in SQL, its module holds that statement as a
constant named ``*_SQL`` (DuckDB dialect, over the same tables registered as
views under their names); the tests compare each job with it.
"""
