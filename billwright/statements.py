"""Independent DuckDB SQL reference implementations of some jobs, over views named after the input tables.

The statements live in ``sql`` folders next to the jobs. They favour readability over speed, and the
tests compare job results against them. A ``<<name>>`` placeholder expands to the named statement as a subquery.
"""

import re
from importlib.resources import files

_FOLDERS = ("plans/sql", "streaming/sql")


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its placeholders."""
    for folder in _FOLDERS:
        path = files("billwright") / folder / f"{name}.sql"
        if path.is_file():
            return re.sub(
                r"<<(\w+)>>",
                lambda match: f"({load_statement(match[1])})",
                path.read_text("utf-8").strip(),
            )
    raise KeyError(f"There is no SQL statement called '{name}'.")
