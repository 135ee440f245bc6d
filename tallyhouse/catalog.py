"""Registry of sales and customer queries, keyed by name.

A query is a public function whose first two parameters are ``spark`` and ``location``. It reads the
tables at that location without modifying them, and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "audits",
    "customers",
    "models",
    "plans",
    "reports",
    "sales",
    "streaming",
    "synthetic",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries, sorted by name."""
    queries = {}
    for module in _iter_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and _is_query(inspect.signature(function)):
                queries[name] = function
    return dict(sorted(queries.items()))


def _iter_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"tallyhouse.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_query(signature: inspect.Signature) -> bool:
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "location"] and signature.return_annotation is DataFrame
    )
