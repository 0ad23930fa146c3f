"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify the Spark results.

Each statement is a file in the sql/ directory next to its job and reads the input tables by name.
Statements are written for clarity rather than scale, and may include another one as a subquery with ${name}.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_files())


def render_statement(name: str) -> str:
    """Return the named statement with its ${name} references recursively expanded into subqueries."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)}", lambda match: f"(\n{render_statement(match[1])})", template
    )
