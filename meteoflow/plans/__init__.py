"""Named jobs: each reads the tables of a data folder and returns a DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table (``readings.parquet``, ``weather_history.parquet``, ...).
Jobs set the session time zone to UTC, the zone every report is defined in.
Where a job's answer can be stated in SQL, the statement sits beside the
job as ``<job>.sql`` (DuckDB dialect, tables as views under their names);
``meteoflow.plans.statements`` loads them for tests.
"""
