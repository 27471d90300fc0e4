"""Reference SQL for the queries, used to validate their results against a second engine.

Each ``.sql`` file is stored next to the code it describes and is written for DuckDB, over views named after the input
tables. A directive such as ``-- uses: plans.fact_trips`` includes another file's query as a CTE named after that file.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_USES_DIRECTIVE = re.compile(r"^-- uses: (\S+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``, given as ``package.query``."""
    return _sql_file(name).is_file()


def load_sql(name: str) -> str:
    """Load the SQL for ``name``, given as ``package.query``, with its dependencies inlined."""
    return resolve_uses(_sql_file(name).read_text(encoding="utf-8"))


def resolve_uses(statement: str) -> str:
    """Prepend a CTE for each ``-- uses:`` directive in ``statement``."""
    ctes = [
        f"{name.rpartition('.')[2]} AS (\n{load_sql(name)}\n)"
        for name in _USES_DIRECTIVE.findall(statement)
    ]
    if not ctes:
        return statement
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"


def _sql_file(name: str) -> Traversable:
    package, _, stem = name.rpartition(".")
    return files(f"meterhouse.{package}") / f"{stem}.sql"
