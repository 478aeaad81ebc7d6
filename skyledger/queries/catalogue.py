"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from skyledger.queries import (
    climate,
    features,
    history,
    ingest,
    jobs,
    models,
    quality,
    streams,
    summaries,
)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _get_public_functions(
    ingest, history, quality, features, summaries, climate, models, streams, jobs
)
STREAMS = _get_public_functions(streams)
