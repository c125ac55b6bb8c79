"""Registry of predefined queries: the query modules' public functions, keyed by name."""

import inspect

from demandlab.queries import (
    cleaning,
    csv_files,
    evaluation,
    features,
    production,
    profiling,
    streams,
    training,
)

_MODULES = (
    csv_files,
    cleaning,
    profiling,
    features,
    training,
    evaluation,
    production,
    streams,
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
