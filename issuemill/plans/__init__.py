"""Predefined queries: functions that take a SparkSession and an input table directory and return a DataFrame.

Queries never modify their input. If the underlying job writes output, the query directs it to a new
scratch directory and returns the job's result. Each module has a companion ``*_sql.py`` with
equivalent DuckDB SQL, which the tests use as a reference.
"""
