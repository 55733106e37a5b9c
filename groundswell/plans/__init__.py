"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job end to end from the input tables.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in the tests.
"""
