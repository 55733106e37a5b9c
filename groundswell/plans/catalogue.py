"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from groundswell.plans import (
    audits,
    charts,
    forecasts,
    ingest,
    kpis,
    series,
    streams,
    tiers,
    topics,
    trends,
)

MODULES = (
    ingest,
    tiers,
    kpis,
    trends,
    charts,
    series,
    forecasts,
    topics,
    audits,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function in the query modules whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_sql_statements() -> dict[str, str]:
    """Return each query's DuckDB statement, if any, from the matching uppercase constant in its ``*_sql`` module."""
    modules = {
        name: import_module(f"{query.__module__}_sql")
        for name, query in discover_queries().items()
    }
    return {
        name: getattr(module, name.upper())
        for name, module in modules.items()
        if hasattr(module, name.upper())
    }
