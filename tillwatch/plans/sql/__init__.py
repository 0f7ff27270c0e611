"""Reference DuckDB SQL for each plan, written against the input tables for clarity rather than performance.

No job runs these statements. They document the expected results, and the tests validate the plans against them.
"""

import re
from importlib.resources import files


def read_statement(name: str) -> str:
    """Read `<name>.sql` and expand its subquery placeholders."""
    return expand_subqueries(
        (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(statement: str) -> str:
    """Replace each `$name` placeholder with the subquery in `parts/<name>.sql`."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{read_statement('parts/' + match[1])})",
        statement,
    )
