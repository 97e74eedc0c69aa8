"""Reference definitions of the queries, written in DuckDB SQL over a dataset's tables.

Each package stores its definitions in its `sql` directory, and the tests compare the Spark
results against them. Within a statement, `${name}` references another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named SQL definition with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Recursively replace each `${name}` reference with its SQL definition."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_definition(match[1]), statement)
