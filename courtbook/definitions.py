"""Discover named queries and load their SQL definitions.

A query is a public function that takes `(spark, data_dir)` in a package's `queries` module. If it
can be expressed in SQL, the package's `sql/<query>.sql` holds the DuckDB equivalent, and the tests
compare the two. A `-- include <package>/<name>` line expands to the contents of that SQL file.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "extract",
    "crawl",
    "messages",
    "curate",
    "quality",
    "reports",
    "analytics",
    "streaming",
    "models",
)
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in _PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(query: Query) -> str | None:
    """Return a query's equivalent SQL, which references tables by name, or None if it has none."""
    module_match = re.fullmatch(rf"{__package__}\.(\w+)\.queries", query.__module__)
    has_sql = module_match and _sql_file(module_match[1], query.__name__).is_file()
    return _expand_sql_includes(module_match[1], query.__name__) if has_sql else None


def _sql_file(package: str, name: str) -> Traversable:
    return files(f"{__package__}.{package}") / "sql" / f"{name}.sql"


def _expand_sql_includes(package: str, name: str) -> str:
    sql = _sql_file(package, name).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_sql_includes(*match.groups()), sql
    )
