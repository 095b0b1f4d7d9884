"""Registry of named queries that run against the tables in a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cabstand.graphs import queries as graphs
from cabstand.models import queries as models
from cabstand.plans import queries as plans
from cabstand.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(plans, reports, graphs, models)
