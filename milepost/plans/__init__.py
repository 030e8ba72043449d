"""Jobs: functions that take ``(spark, root)``, read the model outputs under ``root`` and return a DataFrame.

Jobs that write output take their paths as keyword arguments and default to a new directory in the
shared workspace. Each module has a ``*_sql.py`` counterpart with equivalent DuckDB queries, which the
tests use as the reference implementation.
"""
