"""Reference SQL queries for validating job output against DuckDB on sample data.

Each query is stored in a `sql` directory next to its job and reads the input tables as views.
A `{{name}}` placeholder expands to the query with that name, as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def names() -> set[str]:
    """Return the names of all reference queries."""
    return {path.stem for path in _PACKAGE_DIR.glob("**/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named query and expand its placeholders."""
    paths = list(_PACKAGE_DIR.glob(f"**/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"Expected one SQL statement called {name}, found {len(paths)}."
        )
    return render_sql(paths[0].read_text(encoding="utf-8"))


def render_sql(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with the corresponding subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", sql)
