"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from snapmart.queries import (
    batches,
    ecosystem,
    elt,
    extraction,
    fetching,
    history,
    languages,
    marts,
    predictions,
    quality,
    streams,
)

_MODULES = (
    elt,
    extraction,
    fetching,
    batches,
    marts,
    quality,
    history,
    languages,
    ecosystem,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
