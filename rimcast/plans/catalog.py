"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect

from rimcast.plans import (
    evaluation,
    loading,
    matchups,
    modelling,
    predictors,
    profiles,
    scoring,
    streams,
)

QUERIES = {
    name: function
    for module in (
        profiles,
        matchups,
        predictors,
        modelling,
        scoring,
        evaluation,
        loading,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
