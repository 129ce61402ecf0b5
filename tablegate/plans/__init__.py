"""Built-in jobs that read from a data directory, with one subpackage per domain.

Each public function in a ``queries`` module takes ``(spark, data_dir)`` and returns a DataFrame.
An adjacent ``<name>.sql`` file holds the equivalent DuckDB query, and the tests compare the two results.
"""
