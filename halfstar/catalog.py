"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.jobs import queries as jobs
from halfstar.operators.evaluation import queries as evaluation
from halfstar.operators.factors import queries as factors
from halfstar.operators.graph import queries as graph
from halfstar.operators.history import queries as history
from halfstar.operators.prediction import queries as prediction
from halfstar.operators.quality import queries as quality
from halfstar.operators.recommendation import queries as recommendation
from halfstar.operators.similarity import queries as similarity
from halfstar.operators.statistics import queries as statistics
from halfstar.sources import queries as sources
from halfstar.streaming import queries as streaming

_QUERY_MODULES = (
    sources,
    quality,
    history,
    statistics,
    prediction,
    evaluation,
    recommendation,
    similarity,
    graph,
    factors,
    jobs,
    streaming,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes (spark, data_dir) and may accept additional options."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a `queries` module."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
