"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from appvitals.queries import (
    anomalies,
    audience,
    contacts,
    digests,
    engagement,
    estimates,
    models,
    reports,
    streams,
    tables,
)

_QUERY_MODULES = (
    reports,
    digests,
    anomalies,
    tables,
    audience,
    engagement,
    contacts,
    estimates,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
