"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.plans import (
    alternatives,
    baselines,
    evaluation,
    factorization,
    ids,
    ingestion,
    item_cf,
    maintenance,
    predictions,
    profiling,
    ratings,
    serving,
    similarity,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    ratings,
    ids,
    profiling,
    baselines,
    similarity,
    item_cf,
    factorization,
    serving,
    alternatives,
    predictions,
    evaluation,
    maintenance,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function of ``(spark, data_dir)`` and its reference SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
