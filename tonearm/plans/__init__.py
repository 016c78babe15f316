"""End-to-end jobs over a directory of change feeds, each a function of ``(spark, data_dir)``.

Stateful jobs run in their own scratch lake (see ``replay``). When a job's result can be expressed
in SQL, the function is followed by a ``*_SQL`` reference query in the DuckDB dialect, which the
tests compare with the job's output.
"""
