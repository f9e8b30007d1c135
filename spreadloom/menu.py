"""Registry of built-in queries by name. Each takes a SparkSession and a landing directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spreadloom.analytics import queries as analytics
from spreadloom.learning import queries as learning
from spreadloom.plans import queries as plans
from spreadloom.plans import steps
from spreadloom.quality import queries as quality
from spreadloom.store import queries as store
from spreadloom.streaming import queries as streaming

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(plans, store, quality, analytics, streaming, learning, steps)
