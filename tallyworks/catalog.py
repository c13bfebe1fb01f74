"""Registry of the queries that run on a directory of stored tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.actions import queries as actions
from tallyworks.plans.cells import queries as cells
from tallyworks.plans.loads import queries as loads
from tallyworks.plans.staff import queries as staff
from tallyworks.plans.topics import queries as topics
from tallyworks.plans.visits import queries as visits
from tallyworks.plans.weblog import queries as weblog
from tallyworks.plans.words import queries as words
from tallyworks.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def collect_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = collect_queries(
    staff, weblog, visits, actions, words, loads, cells, topics, streaming
)
