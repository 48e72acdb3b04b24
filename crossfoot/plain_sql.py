"""Reference DuckDB SQL implementations of the jobs, used by the tests to verify the Spark code.

Each statement lives in a ``sql`` folder next to its job and favors readability over scalability.
A ``$name`` placeholder expands to the statement with that name.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_plain_sql(name: str) -> str:
    """Recursively expand a statement into SQL that queries views named after the input tables."""
    template = Template(statement_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: build_plain_sql(ref) for ref in template.get_identifiers()}
    )
