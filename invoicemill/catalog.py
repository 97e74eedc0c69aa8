"""Registry of the library's queries by name, for the CLI and tools that run every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from invoicemill.audits import queries as audits
from invoicemill.maintenance import queries as maintenance
from invoicemill.models import queries as models
from invoicemill.plans import queries as plans
from invoicemill.reports import queries as reports
from invoicemill.sketches import queries as sketches
from invoicemill.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, dataset, ...)` functions of each `queries` module, by name."""
    return {
        name: function
        for module in (plans, audits, reports, maintenance, streaming, sketches, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "dataset"]
    }
