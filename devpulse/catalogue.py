"""Registry of predefined queries by name. Each takes a SparkSession and a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from devpulse.analytics import queries as analytics
from devpulse.audits import queries as audits
from devpulse.learning import queries as learning
from devpulse.networks import queries as networks
from devpulse.plans import landing_queries, model_queries

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        landing_queries,
        model_queries,
        audits,
        analytics,
        networks,
        learning,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and name[0] != "_"
}


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
