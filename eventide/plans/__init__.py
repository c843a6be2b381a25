"""Named jobs over the input tables.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Where a job's result can be stated in
SQL, the module keeps that SQL beside it as a constant (DuckDB dialect,
over views named like the tables); tests compare the two.
"""
