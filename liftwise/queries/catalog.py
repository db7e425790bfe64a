"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftwise.queries import (
    cohorts,
    experiments,
    funnels,
    inspection,
    loading,
    maintained,
    modelling,
    money,
    simulation,
)

QUERY_MODULES = (
    inspection,
    funnels,
    money,
    cohorts,
    experiments,
    modelling,
    loading,
    maintained,
    simulation,
)

# Register every public function defined in a query module.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
