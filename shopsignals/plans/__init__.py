"""The shop's batch analyses, one package per domain.

In each package, ``analysis`` transforms event DataFrames into results, and ``jobs`` adds the I/O:
``run_NAME(spark, source, output, ...)`` is the fully parameterized job, and
``NAME(spark, data_dir)`` runs the same analysis with default parameters on a directory of log tables.
The ``.sql`` files are independent reference implementations in DuckDB SQL, used by the tests.
"""
