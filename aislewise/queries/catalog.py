"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.queries import (
    ingestion,
    jobs,
    lookups,
    patterns,
    preparation,
    scoring,
    similarity,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    ingestion,
    preparation,
    similarity,
    patterns,
    scoring,
    training,
    lookups,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def supports_output_folder(query: Query) -> bool:
    """Return whether the query accepts an ``output`` folder for persisting its results beyond the run."""
    return "output" in inspect.signature(query).parameters
